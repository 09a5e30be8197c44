"""Exact candidate generation for a Jaccard join by prefix and positional filters (Xiao et al., 2008).

Shingles are ordered by ascending frequency. The overlap of two sets is bounded by the length of
each one's suffix from their first shared shingle. A set's `reach` at a shingle is the size of the
largest set it could still match if that were their first shared shingle. Boilerplate sorts last,
where `reach` is too small for any match, so it generates no candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from termheft.llm.narrow_tables import materialize_narrow
from termheft.operators.joins import SALTS_PER_TASK, TILE_ROWS, lookup_join, tiled_join
from termheft.sizing import get_shuffle_partitions

MIN_TILE_ROWS = 32


def build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return `(shingle, doc_id, size, reach)` for each shared shingle in a set's prefix.

    `sets` has the columns `(doc_id, size, shingles)` and a unique row id, `serial`.
    """
    postings = sets.select(
        "doc_id", "size", "serial", explode("shingles").alias("shingle")
    )
    shingle_counts = materialize_narrow(
        postings.groupBy("shingle").count().filter("count > 1"), "common-shingles"
    )
    by_frequency_desc = Window.partitionBy("serial").orderBy(
        desc("count"), desc("shingle")
    )
    with_counts = lookup_join(
        postings, shingle_counts, ["shingle"], uses="count", spread_by="doc_id"
    )
    ranked = with_counts.withColumn("rest", row_number().over(by_frequency_desc))
    suffix_length = col("rest").cast("long")
    max_match_size = floor(suffix_length * (100 + percent) / percent) - col("size")
    prefixes = ranked.filter(100 * suffix_length >= percent * col("size"))
    return materialize_narrow(
        prefixes.select("shingle", "doc_id", "size", max_match_size.alias("reach")),
        "prefixes",
    )


def find_hub_pairs(postings: DataFrame) -> DataFrame:
    """Return `(doc_id, other)`, pairing each set with its candidate of highest `reach / size`.

    Variants of a document may each be more similar to the original than to one another. The
    original has no rare shingles and so the highest ratio, which finds it with one pair per variant.
    """
    reach_ratio = (col("reach") / col("size")).alias("room")
    best_posting = F.max(struct(reach_ratio, "doc_id", "size", "reach"))
    hubs = postings.groupBy("shingle").agg(
        best_posting.alias("hub"), count("*").alias("n_postings")
    )
    hubs = materialize_narrow(hubs.filter("hub.room >= 1 and n_postings > 1"), "hubs")
    candidates = lookup_join(
        postings, hubs, ["shingle"], uses="n_postings", spread_by="doc_id"
    )
    candidates = candidates.filter(
        _passes_size_filter("", "hub.") & (col("doc_id") != col("hub.doc_id"))
    )
    return candidates.groupBy("doc_id").agg(F.max("hub")["doc_id"].alias("other"))


def find_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Return all candidate pairs `(doc_id, other)` whose postings differ in `component`.

    The smaller set of a pair has `reach >= size`, so only such postings form the probe side. For
    each shingle, the component with the most probe postings is never self-joined, so a large,
    already connected component is only compared with sets outside it.
    """
    is_probe = col("reach") >= col("size")
    component_counts = postings.groupBy("shingle", "component").agg(
        count_if(is_probe).alias("n_leading"), count("*").alias("n_postings")
    )
    largest = F.max(struct("n_leading", "component")).alias("largest")
    shared_shingles = component_counts.groupBy("shingle").agg(
        largest, count("*").alias("n_parties"), F.sum("n_postings").alias("n_postings")
    )
    shared_shingles = shared_shingles.filter("n_parties > 1 and largest.n_leading > 0")
    is_in_largest = (col("component") == col("largest.component")).alias("is_settled")
    shared_shingles = materialize_narrow(shared_shingles, "contested")
    shared_postings = lookup_join(
        postings, shared_shingles, ["shingle"], uses="n_postings", spread_by="doc_id"
    )
    shared_postings = materialize_narrow(
        shared_postings.select(*postings.columns, is_in_largest), "contenders"
    )

    def build_join_side(
        df: DataFrame, prefix: str, probe_in_largest: Column
    ) -> DataFrame:
        columns = [
            col(name).alias(prefix + name)
            for name in ("doc_id", "component", "size", "reach")
        ]
        return df.select(xxhash64("shingle", probe_in_largest).alias("place"), *columns)

    probe_side = build_join_side(
        shared_postings.filter(is_probe), "", col("is_settled")
    )
    index_side = build_join_side(shared_postings, "other_", lit(False)).union(
        build_join_side(shared_postings.filter(~col("is_settled")), "other_", lit(True))
    )
    pairs = tiled_join(
        probe_side, index_side, "place", _choose_tile_rows(shared_postings)
    )
    pairs = pairs.filter(
        _passes_size_filter("", "other_") & (col("component") != col("other_component"))
    )
    id_cols = "doc_id", "other_doc_id"
    return pairs.select(
        greatest(*id_cols).alias("doc_id"), least(*id_cols).alias("other")
    )


def _choose_tile_rows(postings: DataFrame) -> int:
    """Size tiles at a fraction of one task's postings, so that no hot shingle overloads a task.

    The lower bound keeps the cost of replicating a posting small relative to its comparisons.
    """
    n_slots = SALTS_PER_TASK * get_shuffle_partitions(postings.sparkSession)
    return min(max(postings.count() // n_slots, MIN_TILE_ROWS), TILE_ROWS)


def _passes_size_filter(left_prefix: str, right_prefix: str) -> Column:
    return expr(
        f"{left_prefix}size <= {right_prefix}reach and {right_prefix}size <= {left_prefix}reach"
    )
