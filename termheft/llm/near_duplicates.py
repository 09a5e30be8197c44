"""Near-duplicate clustering: an LSH forest generates candidates, and exact Jaccard verifies them.

Only connectivity matters, so a cluster of n near duplicates needs about n comparisons, not n * n:

1. Documents with identical shingle sets are linked to the smallest id and indexed only once.
2. Each document's best candidates are verified, which connects almost every cluster.
3. All candidates that still span two components are verified. For documents in dense LSH regions,
   these come from an exact prefix filter, so no pairs are lost to a candidate limit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    monotonically_increasing_id,
    size,
    struct,
)

from termheft.llm import prefix_filter
from termheft.llm.arrays import to_list_array, lengths_to_offsets
from termheft.llm.batches import with_computed_columns
from termheft.llm.columns import quoted, sanitize_text
from termheft.llm.components import find_component_roots
from termheft.llm.lsh_forest import LshForest
from termheft.llm.narrow_tables import materialize_narrow
from termheft.llm.shingles import shingle_sets
from termheft.operators.joins import lookup_join, salted_join
from termheft.sources.scratch import materialize

SHINGLE_WORDS = 5
BROADCAST_IDS = 1 << 20


@dataclass(frozen=True)
class DuplicateGroups:
    """Near-duplicate clusters. `links` maps each non-root document to its cluster's smallest id."""

    docs: DataFrame
    sketches: DataFrame
    links: DataFrame

    def report(self) -> DataFrame:
        """Return `(doc_id, n_shingles, component_id, kept)` for every input row."""
        rows = _with_component(
            self.sketches.select("doc_id", "n_shingles"), self.links, "doc_id"
        )
        rows = rows.withColumnRenamed("component", "component_id")
        return rows.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))

    def survivors(self) -> DataFrame:
        """Return the input rows of each cluster's root document, with duplicate rows removed."""
        root_docs = self.docs.join(_materialize_ids(self.links), "doc_id", "left_anti")
        if not self.sketches.groupBy("doc_id").count().filter("count > 1").isEmpty():
            root_docs = root_docs.dropDuplicates(["doc_id", "text"])
        return root_docs.select(*map(quoted, self.docs.columns))


def find_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(percent=80),
    shingle_words: int = SHINGLE_WORDS,
) -> DuplicateGroups:
    """Transitively cluster `(doc_id, text)` rows that meet the forest's Jaccard threshold.

    The threshold is inclusive. Rows with a null id are never linked, nor are null or blank texts,
    which have no shingles. Rows that share an id count as one document, which is linked to the
    matches of any of its texts. Other columns are unchanged, and empty input yields no clusters.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, forest, shingle_words), "sketches")
    distinct_sketches, exact_edges = _split_exact_duplicates(sketches)
    neighbors = materialize_narrow(forest.neighbors(distinct_sketches), "neighbors")
    candidates = neighbors.filter("other is not null")
    dense_docs = neighbors.filter("other is null")
    candidate_ids = materialize_narrow(_endpoint_ids(neighbors).distinct(), "involved")
    sets = _materialize_shingle_sets(texts, candidate_ids, shingle_words)
    postings = prefix_filter.build_prefix_postings(
        _filter_by_ids(sets, dense_docs), forest.percent
    )

    best_match = F.min(struct(-col("strength"), "other"))["other"].alias("other")
    best_pairs = (
        candidates.groupBy("doc_id")
        .agg(best_match)
        .union(prefix_filter.find_hub_pairs(postings))
    )
    best_pairs = materialize_narrow(best_pairs.distinct(), "likely-pairs")
    # Each `doc_id` has at most two of these pairs, so only the `other` join key can be skewed.
    edges = _confirm(best_pairs, best_pairs.join(sets, "doc_id"), sets, forest.percent)
    components = find_component_roots(
        materialize_narrow(edges.union(exact_edges), "links")
    )

    remaining_pairs = _cross_component_candidates(candidates, postings, components)
    if not remaining_pairs.isEmpty():
        sets = materialize(_filter_by_ids(sets, _endpoint_ids(remaining_pairs)), "sets")
        pairs_with_sets = lookup_join(
            remaining_pairs, sets, ["doc_id"], spread_by="other"
        )
        edges = _confirm(remaining_pairs, pairs_with_sets, sets, forest.percent)
        components = find_component_roots(
            components.union(materialize_narrow(edges, "links"))
        )
    return DuplicateGroups(docs, sketches, components)


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and edges from duplicates to its smallest id."""
    valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
    distinct_sketches = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_copies"),
        *(first(name).alias(name) for name in ("n_shingles", "regions", "paths")),
    )
    distinct_sketches = materialize_narrow(distinct_sketches, "distinct-sets")
    canonical = distinct_sketches.filter("n_copies > 1").selectExpr(
        "digest", "n_copies", "doc_id as other"
    )
    duplicates = lookup_join(
        valid_sketches, canonical, ["digest"], uses="n_copies", spread_by="doc_id"
    )
    return distinct_sketches, duplicates.filter("doc_id != other").select(
        "doc_id", "other"
    )


def _cross_component_candidates(
    candidates: DataFrame, postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the LSH and prefix filter candidate pairs that span two components."""
    labeled_pairs = _with_component(candidates, components, "other").withColumnRenamed(
        "component", "far"
    )
    cross_pairs = _with_component(labeled_pairs, components, "doc_id").filter(
        "component != far"
    )
    postings = materialize(_with_component(postings, components, "doc_id"), "postings")
    pairs = cross_pairs.select("doc_id", "other").union(
        prefix_filter.find_cross_component_pairs(postings)
    )
    return materialize_narrow(pairs.distinct(), "open-pairs")


def _compute_sketches(
    texts: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple:
        sets = list(shingle_sets(batch, shingle_words))
        offsets = np.arange(len(sets) + 1) * forest.n_trees
        labels = [
            to_list_array(label.ravel(), offsets) for label in forest.labels(sets)
        ]
        return list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), *labels

    schema = "n_shingles long, digest binary, regions array<long>, paths array<int>"
    return with_computed_columns(texts, sanitize_text(), schema, sketch_batch).drop(
        "text"
    )


def _materialize_shingle_sets(
    texts: DataFrame, ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Materialize the shingle sets for `ids`. Recomputing them is cheaper than storing all sets."""

    def shingle_batch(batch: pa.Array) -> tuple:
        sets = list(shingle_sets(batch, shingle_words))
        sizes = list(map(len, sets))
        return sizes, to_list_array(
            np.concatenate(sets).view(np.int64), lengths_to_offsets(sizes)
        )

    schema = "size long, shingles array<long>"
    sets = with_computed_columns(
        _filter_by_ids(texts, ids), sanitize_text(), schema, shingle_batch
    ).drop("text")
    sets = materialize(sets.withColumn("serial", monotonically_increasing_id()), "sets")
    if sets.count() > ids.count():
        sets = materialize(sets.dropDuplicates(["doc_id", "shingles"]), "sets")
    return sets


def _confirm(
    pairs: DataFrame, loaded: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Filter the materialized `pairs` to those whose exact Jaccard similarity meets the threshold.

    `loaded` is `pairs` joined with the shingle set of each `doc_id`. The narrow `pairs` table is
    used to detect skewed `other` keys, so they can be salted before the wide rows are shuffled.
    """
    other_sets = sets.select("doc_id", "size", "shingles").toDF(
        "other", "other_size", "other_shingles"
    )
    joined = salted_join(loaded, other_sets, ["other"], pairs, spread_by="doc_id")
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    is_similar = (100 + percent) * overlap >= percent * (
        col("size") + col("other_size")
    )
    return joined.filter(is_similar).select("doc_id", "other")


def _with_component(rows: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    joined = rows.join(components.toDF(id_col, "component"), id_col, "left")
    return joined.withColumn("component", coalesce("component", id_col))


def _endpoint_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("doc_id", "other")).alias("doc_id")).dropna()


def _filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(_materialize_ids(ids), "doc_id", "left_semi")


def _materialize_ids(rows: DataFrame) -> DataFrame:
    """Select the ids of materialized rows for a filtering join, broadcasting only if few enough."""
    ids = rows.select("doc_id")
    return broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.hint("merge")
