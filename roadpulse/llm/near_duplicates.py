"""Near-duplicate documents, found with bottom-k sketches and confirmed on whole shingle sets.

Every document becomes the set of its distinct word shingles, hashed once.  The
``SKETCH_SIZE`` smallest hashes are its sketch.  Inverted lists of sketch values
propose pairs, the sketch of the pair's union estimates their similarity, and
the exact Jaccard similarity of the whole sets decides.

What keeps the work in line with the input:

* Documents with equal sets are one class, which is searched once.
* Two similar sets share many sketch values, so it is enough to list each class
  under its rarest values (a prefix under one common order).  Passages that
  thousands of documents share thus propose few pairs.
* In each list, every class is first compared only with the one whose values are
  the most common, which a group of edited copies resembles most.  Only classes
  that stay apart after that are listed once more, now under the rarest of all
  their shingles, and compared with those of other components there.  At that
  length a list can't miss a link.  Loosely edited copies of one text share most
  lists and yet are no near-duplicates.  The join tells them apart by their
  parity bits and never makes those pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.hashing import batches_of, mix, shingle_sets
from roadpulse.llm.tables import saved

SKETCH_SIZE = 48
#: Sets with a similarity of 0.8 share fewer than this part of a sketch with a chance below one in a million.
SHARED_PART = 0.5
#: Shingles whose frequency is known where the rarest are chosen; all others count as rarer.
COMMON_SHINGLES = 200_000
#: Bits that hold the parity of a set's shingles.  They tell apart sets of up to about 500 shingles.
PARITY_BITS = 512

_SET = "set_a long, set_b long, n_shingles long, parity array<long>"


def _sets(docs: DataFrame, shingle_words: int, keep: int | None) -> DataFrame:
    """``(id, set_a, set_b, n_shingles, parity, hashes)`` of ``docs(id, text)``.

    Two numbers name a set, and ``hashes`` are its smallest ``keep``.  ``parity``
    has a bit for each slot of a hash table: whether it holds an odd number of
    shingles.  Two sets differ by as many shingles, at least, as their parities
    differ by bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in batches_of(batch.column(1)):
                names, sizes, kept = [], [], []
                odd = np.zeros((j - i, PARITY_BITS), np.uint8)
                for row, own in enumerate(shingle_sets(batch.column(1).slice(i, j - i), shingle_words)):
                    odd[row] = np.bincount(own & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
                    u = own.view(np.uint64)
                    names.append((mix(u, 11).sum(dtype=np.uint64), mix(u, 12).sum(dtype=np.uint64)))
                    sizes.append(len(own))
                    kept.append(own[:keep])
                ends = np.concatenate(([0], np.cumsum([len(x) for x in kept])))
                both = np.array(names, np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, j - i), pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.arange(j - i + 1) * (PARITY_BITS // 64), pa.int32()), pa.array(np.packbits(odd).view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept)))],
                    names=["id", "set_a", "set_b", "n_shingles", "parity", "hashes"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, {_SET}, hashes array<long>")


def _listed(classes: DataFrame) -> DataFrame:
    """``(value, node, n_shingles, weight)``: each class under the rarest values of its sketch.

    Classes that share too few values with any other to be similar aren't
    listed.  ``weight`` is high where a sketch consists of common values.
    """
    values = classes.select("node", "n_shingles", F.size("hashes").alias("k"), F.explode("hashes").alias("value"))
    common = values.groupBy("value").agg(F.count("node").alias("n")).filter("n > 1")
    need = F.ceil(F.col("k") * SHARED_PART)
    own = (values.join(common, "value")
           .groupBy("node", "n_shingles", "k")  # at most SKETCH_SIZE values each
           .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("v"), F.sum(F.log2("n")).alias("weight"))
           .filter(F.size("v") >= need))
    return own.select(F.explode(F.slice("v", F.lit(1), (F.size("v") - need + 1).cast("int"))).alias("v"),
                      "node", "n_shingles", (F.col("weight") / F.col("k")).alias("weight")).select(
                          F.col("v.value").alias("value"), "node", "n_shingles", "weight")


def _whole_sets(docs: DataFrame, classes: DataFrame, shingle_words: int) -> DataFrame:
    """``(node, hashes)`` with all shingles of ``classes(node, set_a, set_b, rep)``, read anew from their documents."""
    # Written first, so that Spark knows the ids' true size and shuffles the texts only if it has to.
    ids = saved(classes.select(F.col("rep").alias("id")).distinct(), "ids")
    found = _sets(docs.join(ids, "id", "left_semi"), shingle_words, None)
    return (found.groupBy("set_a", "set_b").agg(F.first("hashes").alias("hashes"))
            .join(classes.select("node", "set_a", "set_b"), ["set_a", "set_b"]).select("node", "hashes"))


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` that may be similar by their sizes and the sketch of their union, with both sizes."""
    a, b = (classes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("hashes").alias(f"sketch_{x}")) for x in "ab")
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect("sketch_a", F.array_intersect("sketch_b", "u")))
    return (pairs.join(a, "a").join(b, "b")
            .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .withColumn("u", union).filter(shared >= F.size("u") * SHARED_PART).select("a", "b", "n_a", "n_b"))


def _similar(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b, n_a, n_b)`` whose whole shingle sets are similar enough."""
    a, b = (whole.select(F.col("node").alias(x), F.col("hashes").alias(f"all_{x}")) for x in "ab")
    both = F.col("both")
    return (pairs.join(a, "a").join(b, "b").withColumn("both", F.size(F.array_intersect("all_a", "all_b")))
            .filter(both * 100 >= (F.col("n_a") + F.col("n_b") - both) * percent).select("a", "b"))


def _rarest(whole: DataFrame, percent: int) -> DataFrame:
    """``(value, node, after)``: each class under so many of its rarest shingles that two similar ones must share one.

    ``after`` counts the class's shingles from this one on, in the common order.
    """
    common = (whole.select(F.explode("hashes").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 2")
              .orderBy(F.desc("n"), "value").limit(COMMON_SHINGLES).toArrow().sort_by("value"))
    known = whole.sparkSession.sparkContext.broadcast(tuple(common.column(c).to_numpy() for c in ("value", "n")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = known.value
        for batch in batches:
            lists, left = [], []
            for own in batch.column(1):
                own = own.values.to_numpy()
                n = np.zeros(len(own), np.int64)
                if len(values):
                    at = np.minimum(np.searchsorted(values, own), len(values) - 1)
                    n = np.where(values[at] == own, counts[at], 0)
                lists.append(own[np.lexsort((own, n))[:len(own) * (100 - percent) // 100 + 1]])
                left.append(len(own) - np.arange(len(lists[-1])))
            nodes = np.repeat(batch.column(0).to_numpy(), [len(x) for x in lists])
            if len(nodes):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lists)), pa.array(nodes), pa.array(np.concatenate(left))],
                                                 names=["value", "node", "after"])

    return whole.select("node", "hashes").mapInArrow(run, "value long, node long, after long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similarity: ``(id, n_shingles, component_id, kept)``.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` hundredths.  One row per
    input row.  ``component_id`` is the smallest id that links lead to, the own
    one included; the document with that id is the one to keep.

    A document with fewer words than a shingle is one shingle.  Null, empty and
    blank texts have none and stay alone.  A row without an id is never a
    group's representative: it is kept only if no row of its group has an id.
    Rows with one id and different texts are judged by their own text.  Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = saved(_sets(docs, shingle_words, SKETCH_SIZE), "sketches")
    classes = saved(rows.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles", "hashes")
                    .agg(F.min("id").alias("rep"), F.first("parity").alias("parity")).withColumn("node", F.monotonically_increasing_id()), "classes")
    named = classes.filter("rep is not null")
    listed = saved(_listed(named), "inverted-lists")

    heads = listed.groupBy("value").agg(F.max(F.struct("weight", "node")).alias("head"), F.count("node").alias("n"))
    first = (listed.join(heads.filter("n > 1"), "value").filter("node <> head.node")
             .select(F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")).distinct())
    close = saved(_promising(first, named, percent), "close-pairs")
    nodes = close.select(F.col("a").alias("node")).union(close.select("b")).distinct()
    links = saved(_similar(close, _whole_sets(docs, named.join(nodes, "node"), shingle_words), percent), "links")

    # Lists whose classes aren't all in one component yet.
    parts = saved(connected_components(links), "components")
    placed = listed.join(parts, "node", "left").select("value", "node", F.coalesce("component", "node").alias("part"))
    split = placed.groupBy("value").agg(F.min("part").alias("a"), F.max("part").alias("b")).filter("a <> b").select("value")
    apart = placed.join(split, "value").select("node").distinct()
    whole = saved(_whole_sets(docs, named.join(apart, "node"), shingle_words), "whole-sets")
    placed = saved(_rarest(whole, percent).join(parts, "node", "left").join(named.select("node", "n_shingles"), "node")
                   .select("value", "node", "n_shingles", "after", F.coalesce("component", "node").alias("part")), "rare-lists")
    largest = (placed.groupBy("value", "part").agg(F.count("node").alias("n"))
               .groupBy("value").agg(F.max(F.struct("n", "part")).alias("most"), F.count("part").alias("parts"))
               .filter("parts > 1").select("value", F.col("most.part").alias("most")))
    mixed = placed.join(largest, "value").join(named.select("node", "parity"), "node")
    few = mixed.filter("part <> most").select("value", *[F.col(c).alias(f"{c}_x") for c in ("node", "n_shingles", "after", "parity", "part")])
    one, other = (F.struct(F.col(f"node{x}").alias("a"), F.col(f"n_shingles{x}").alias("n")) for x in ("", "_x"))
    # Similar sets of these sizes share `enough / (100 + percent)` shingles.  From the first shared value on, both must have as
    # many left, and those that differ by their parities can't be shared.
    total = F.col("n_shingles") + F.col("n_shingles_x")
    enough = total * percent
    differ = reduce(add, [F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_x")[i])) for i in range(PARITY_BITS // 64)])
    rest = (few.join(mixed, "value")
            .filter((F.col("part") != F.col("part_x")) & (F.least("after", "after_x") * (100 + percent) >= enough)
                    & ((total - differ) * (100 + percent) >= 2 * enough))
            .select(F.least(one, other).alias("x"), F.greatest(one, other).alias("y")).distinct()
            .select("x.a", F.col("y.a").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")))
    links = links.union(_similar(rest, whole, percent))

    parts = saved(connected_components(links).join(named.select("node", "rep"), "node"), "components")
    smallest = parts.groupBy("component").agg(F.min("rep").alias("component_id"))
    found = (classes.select("node", "set_a", "set_b", "rep")
             .join(parts.join(smallest, "component").select("node", "component_id"), "node", "left")
             .select("set_a", "set_b", F.coalesce("component_id", "rep").alias("component_id")))
    return (rows.select("id", "set_a", "set_b", "n_shingles")
            .join(found, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they are.

    An id stands for one document: of several rows with a kept id, one stays.
    Rows without an id can't be told apart and all stay.
    """
    found = saved(near_duplicates(docs, id_col, text_col, shingle_words, percent)
                  .filter(F.col(id_col).isNotNull() & F.col("kept")).groupBy(id_col).agg(F.count(F.lit(1)).alias("n")), "kept")
    out = docs.join(found.select(id_col), id_col, "left_semi")
    if not found.filter("n > 1").isEmpty():
        out = out.dropDuplicates([id_col])
    return out.unionByName(docs.filter(F.col(id_col).isNull())).select(*docs.columns)
