"""Derived tables of one input folder, written once per application run and reused.

Every derived table is written as parquet below the shared checkpoint folder
and read back, which cuts lineage (a lost executor recomputes from the
written table, not from the raw export) and gives later queries column
pruning and filter push-down on the intermediate.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import enrich, impact, versions
from roadpulse.session import path_tag, work_path
from roadpulse.sources.tables import read_table

_LOCK = threading.RLock()
_CATALOGS: dict[tuple[str, str], "Catalog"] = {}


def catalog(spark: SparkSession, base: str) -> "Catalog":
    key = (spark.sparkContext.applicationId, base)
    with _LOCK:
        if key not in _CATALOGS:
            _CATALOGS[key] = Catalog(spark, base)
        return _CATALOGS[key]


def forget_all() -> None:
    """Drop the memo (the written tables stay where they are)."""
    with _LOCK:
        _CATALOGS.clear()


class Catalog:
    """Lazily built, written-once derived tables of an input folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._tables: dict[str, DataFrame] = {}
        # A folder of its own: tables read from an earlier catalog of the same input stay whole.
        self._root = work_path(spark, f"{path_tag(base)}-{uuid.uuid4().hex}")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def _materialize(self, name: str, build) -> DataFrame:
        with _LOCK:
            if name not in self._tables:
                df = build()
                df.write.mode("overwrite").parquet(self.path(name))
                self._tables[name] = self.spark.read.parquet(self.path(name))
            return self._tables[name]

    # -- ingest --------------------------------------------------------------
    def winners(self) -> DataFrame:
        return self._materialize("winners", lambda: versions.latest_versions(self.read("incident_log")))

    def current(self) -> DataFrame:
        # One pass from the raw export; the winners table is only written when a job needs it.
        return self._materialize("current", lambda: versions.current_incidents(self.read("incident_log")))

    def quarantine(self) -> DataFrame:
        return self._materialize("quarantine", lambda: versions.split_winners(self.winners())[1])

    # -- impact labels -------------------------------------------------------
    def window_counts(self) -> DataFrame:
        return self._materialize("window_counts", lambda: impact.window_counts(self.current()))

    def split(self) -> DataFrame:
        return impact.assign_split(self.current().select("incident_id"))

    def scored_base(self) -> DataFrame:
        """Current incidents with split and window_count (before baselines), joined once for all steps that read them."""
        def build():
            cur = self.current().select("incident_id", "corridor", "zone", "hour_band", "day_of_week", "start_ts",
                                        "event_cause", "authenticated", "requires_road_closure")
            wc = self.window_counts().select("incident_id", "window_count")
            return impact.assign_split(cur.join(wc, "incident_id"))
        return self._materialize("scored", build)

    def baselines(self) -> DataFrame:
        def build():
            train = self.scored_base().filter(F.col("split") == "train")
            return impact.corridor_baselines(train)
        return self._materialize("baselines", build)

    def _labels_and_thresholds(self):
        return impact.impact_labels(self.scored_base(), self.baselines())

    def _labelled(self) -> DataFrame:
        return self._materialize("labels", lambda: self._labels_and_thresholds()[0])

    def labels(self) -> DataFrame:
        return self._labelled().select("incident_id", "corridor", "hour_band", "day_of_week", "split",
                                       "window_count", "baseline", "impact_score", "severity")

    def thresholds(self) -> DataFrame:
        def build():
            return impact.tertiles(self.labels().filter(F.col("split") == "train"), "impact_score")
        return self._materialize("thresholds", build)

    def train_rows(self) -> DataFrame:
        """Labelled train incidents with their cause, authentication and closure."""
        return self._labelled().filter(F.col("split") == "train")

    def train_incidents(self) -> DataFrame:
        """All columns of the train incidents, which need no labels."""
        return impact.assign_split(self.current()).filter(F.col("split") == "train")

    # -- analysis enrichment -------------------------------------------------
    def enriched(self) -> DataFrame:
        return self._materialize("enriched", lambda: enrich.enrich(self.current()))

    def text_flags(self) -> DataFrame:
        return self._materialize("text_flags", lambda: enrich.text_flags(self.current()))

    # -- planning inputs -------------------------------------------------------
    def upcoming(self) -> DataFrame:
        return self.read("upcoming_events")

    def corridor_metadata(self) -> DataFrame:
        from roadpulse.operators import recommend
        return self._materialize("corridor_metadata", lambda: recommend.corridor_metadata(
            self.train_incidents(), self.upcoming()))

    def corridor_stats(self) -> DataFrame:
        from roadpulse.operators import recommend
        return self._materialize("corridor_stats", lambda: recommend.corridor_stats(
            self.train_rows(), self.upcoming()))

    def train_val_rows(self) -> DataFrame:
        return self.scored_base().filter(F.col("split").isin("train", "val"))

    def cooccurrence(self) -> DataFrame:
        """Not stored: there is a row for every incident and each corridor active after it, many times the incidents."""
        from roadpulse.operators import recommend
        return recommend.forward_cooccurrence(self.train_val_rows())

    def diversion_graph(self) -> DataFrame:
        from roadpulse.operators import recommend
        return self._materialize("diversion_graph", lambda: recommend.diversion_graph(
            self.cooccurrence(), self.train_val_rows()))

    def holiday_dimension(self) -> DataFrame:
        from roadpulse.operators import calendar
        return self._materialize("holiday_dimension", lambda: calendar.holiday_dimension(
            self.read("holiday_calendar")))

    def barricades(self) -> DataFrame:
        from roadpulse.operators import recommend

        def build():
            tr = self.train_incidents()
            closures = tr.filter(F.col("requires_road_closure") & (F.col("junction") != "unknown"))
            return recommend.barricade_positions(self.upcoming(), self.corridor_metadata(), closures)
        return self._materialize("barricades", build)

    # -- models --------------------------------------------------------------
    def memo(self, name: str, build):
        """Per-run memo of fitted objects (models, small summaries)."""
        with _LOCK:
            if not hasattr(self, "_objects"):
                self._objects = {}
            if name not in self._objects:
                self._objects[name] = build()
            return self._objects[name]

    def model_features(self) -> DataFrame:
        from roadpulse.models.features import incident_features
        return self._materialize("model_features", lambda: incident_features(
            self.current(), self.labels(), self.text_flags(), self.holiday_dimension()))

    def event_features(self) -> DataFrame:
        from roadpulse.models.features import event_features
        return self._materialize("event_features", lambda: event_features(
            self.upcoming(), self.corridor_metadata(), self.holiday_dimension()))
