"""Spherical k-means clustering of an unlabelled corpus, using the full vocabulary."""

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    posexplode,
    when,
    xxhash64,
    zip_with,
)

from termheft.models.sparse import UnitVectors, build_factor_array
from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import top_k_by_score, global_top_k
from termheft.session import run_concurrently
from termheft.sources.scratch import materialize
from termheft.sources.tables import publish_table

MIN_GAIN = 1e-12


@dataclass(frozen=True)
class Clustering:
    """`members` is `(doc_id, cluster, similarity)` and `centres` is `(cluster, term, weight)`."""

    members: DataFrame
    centres: DataFrame

    def heaviest_terms(self, k: int = 10) -> DataFrame:
        ranked = top_k_by_score(self.centres, k, ["cluster"], "weight", "term")
        return ranked.select("cluster", "rank", "term", "weight")

    def save(self, base: str) -> None:
        run_concurrently(
            self.centres.sparkSession,
            lambda: publish_table(self.centres, base, "centres"),
            lambda: publish_table(self.heaviest_terms(), base, "cluster_terms"),
        )


def cluster_documents(
    matrix: TermMatrix, k: int = 12, restless_share: float = 0.04, max_passes: int = 100
) -> Clustering:
    """Cluster documents by repeatedly assigning each one to its nearest centroid.

    The fit converges when the fraction of documents that would change cluster is at most
    `restless_share`. A centroid is the sum of its members' unit vectors. The member most similar to
    its centroid is never reassigned, so no cluster becomes empty.
    """
    vectors = UnitVectors.of(matrix)
    with vectors.entries.resident():
        fitted, centroids = _run_kmeans(vectors, k, restless_share, max_passes)
    weights = centroids.join(vectors.terms, "term_key").select(
        "term", posexplode("factor").alias("cluster", "weight")
    )
    return Clustering(
        fitted.join(vectors.docs, "doc_key").select("doc_id", "cluster", "similarity"),
        weights.filter(col("weight") > 0).select("cluster", "term", "weight"),
    )


def _run_kmeans(
    vectors: UnitVectors, k: int, restless_share: float, max_passes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their final `cluster` and `similarity`, and the centroids."""
    assignments = _initialize_clusters(vectors, k)
    for _ in range(max_passes):
        fitted, centroids = _compute_centroid_similarities(vectors, assignments, k)
        fitted = fitted.withColumn("similarity", col("cosines")[col("cluster")])
        has_closer_centroid = array_max("cosines") > col("similarity") + MIN_GAIN
        stats = fitted.groupBy("cluster").agg(
            count("*").alias("size"),
            count_if(has_closer_centroid).alias("restless"),
            max_by("doc_key", "similarity").alias("anchor"),
        )
        stats = stats.collect()
        if sum(row.restless for row in stats) <= restless_share * sum(
            row.size for row in stats
        ):
            break
        should_reassign = has_closer_centroid & ~col("doc_key").isin(
            [row.anchor for row in stats]
        )
        new_cluster = when(should_reassign, _arg_max("cosines")).otherwise(
            col("cluster")
        )
        assignments = fitted.select("doc_key", new_cluster.alias("cluster"))
    else:
        warnings.warn(
            f"the clusters have not settled after {max_passes} passes", stacklevel=3
        )
    return fitted, centroids


def _initialize_clusters(vectors: UnitVectors, k: int) -> DataFrame:
    """Pick the first `k` documents in hash order as seeds and assign every document to one.

    A very long seed is slightly similar to every document and would attract most of the corpus, so
    similarities are mean-centred per seed before the highest is chosen.
    """
    seeds = global_top_k(vectors.docs, k, [xxhash64("doc_id"), "doc_id"])
    seeds = seeds.select("doc_key", (col("position") - 1).alias("cluster"))
    similarities, _ = _compute_centroid_similarities(
        vectors, materialize(seeds, "seeds"), k
    )
    means = lit(
        similarities.agg(
            build_factor_array("nvl(avg(cosines[{}]), 0)", range(k))
        ).first()[0]
    )
    centred_cosines = zip_with("cosines", means, lambda cosine, mean: cosine - mean)
    cluster = coalesce("cluster", _arg_max("excess"), pmod(F.hash("doc_id"), lit(k)))
    all_docs = vectors.docs.join(similarities, "doc_key", "left").withColumn(
        "excess", centred_cosines
    )
    return materialize(
        all_docs.select("doc_key", cluster.alias("cluster")), "assignment"
    )


def _compute_centroid_similarities(
    vectors: UnitVectors, assignments: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their `cluster` and per-centroid `cosines`, and the centroids."""
    one_hot = build_factor_array("double(cluster = {})", range(k))
    centroids = materialize(
        vectors.gather(assignments.withColumn("factor", one_hot), k), "centres"
    )
    products = vectors.project(centroids, k).join(assignments, "doc_key", "left")
    stored_products, norms = run_concurrently(
        assignments.sparkSession,
        lambda: materialize(products, "products"),
        lambda: centroids.agg(
            build_factor_array("sqrt(sum(pow(factor[{}], 2)))", range(k))
        ).first()[0],
    )
    scales = lit([1 / norm if norm else 0.0 for norm in norms])
    cosines = zip_with("factor", scales, lambda product, scale: product * scale)
    return stored_products.withColumn("cosines", cosines).drop("factor"), centroids


def _arg_max(array_col: str) -> Column:
    return (array_position(array_col, array_max(array_col)) - 1).cast("int")
