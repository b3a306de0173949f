"""Isotonic calibration: how often a score came true, as a curve that never falls.

Ordered by score, the running number of positives over the running number of rows
is a path.  The slopes of its lower convex hull are the rising curve with the
smallest squared error.  The hull of the whole path is the hull of its stretches'
hulls, so stretches are worked on alone.  Their corners have whole numbers as
places, and a hull over ``n`` rows has at most about ``n ** (2 / 3)`` of those,
which bounds what the last step holds of a series.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.frames import running_totals

#: Rows behind the scores of one stretch.
STRETCH_ROWS = 200_000


def _hull(points: pd.DataFrame) -> pd.DataFrame:
    """The corners of the lower convex hull of ``(x, y)``, from left to right."""
    corners: list[tuple[int, int]] = []
    for x, y in sorted(zip(points.x.tolist(), points.y.tolist(), strict=True)):
        while len(corners) > 1:
            (ax, ay), (bx, by) = corners[-2:]
            if (by - ay) * (x - bx) < (y - by) * (bx - ax):
                break
            corners.pop()
        corners.append((x, y))
    return pd.DataFrame({"series": points.series.iloc[0], "x": [c[0] for c in corners], "y": [c[1] for c in corners]})


def _edges(points: pd.DataFrame) -> pd.DataFrame:
    """The hull's edges, which start at no rows and no positives, as ``(after, upto, slope)``."""
    start = pd.DataFrame({"series": [points.series.iloc[0]], "x": [0], "y": [0]})
    hull = _hull(pd.concat([start, points[["series", "x", "y"]]]))
    step = hull.shift(-1)[:-1]
    hull = hull[:-1]
    return pd.DataFrame({"series": hull.series, "after": hull.x, "upto": step.x.astype("int64"), "calibrated": (step.y - hull.y) / (step.x - hull.x)})


def isotonic(scored: DataFrame, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """``(series, score, n, n_pos, calibrated)`` for each distinct score of ``scored(series, score, label)``.

    Only the order of the scores matters.  Rows without a score are left out; a
    missing label counts as negative.
    """
    counts = scored.filter("score is not null").groupBy("series", "score").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("n_pos"))
    path = running_totals(counts, ["series"], ["score"], ["n", "n_pos"])
    stretch = F.floor((F.col("cum_n") - 1) / stretch_rows)
    points = path.select("series", F.col("cum_n").alias("x"), F.col("cum_n_pos").alias("y"), stretch.alias("stretch"))
    corners = points.groupBy("series", "stretch").applyInPandas(_hull, "series string, x long, y long")
    edges = corners.groupBy("series").applyInPandas(_edges, "series string, after long, upto long, calibrated double")
    # An edge is looked up from each stretch that it passes.
    edges = edges.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("after") / stretch_rows), F.floor((F.col("upto") - 1) / stretch_rows))))
    return (path.withColumn("stretch", stretch).join(edges, ["series", "stretch"]).filter("cum_n > after and cum_n <= upto")
            .select("series", "score", "n", "n_pos", "calibrated"))
