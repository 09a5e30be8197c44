"""Iterative algorithms on undirected graphs, given as one row `(a, b)` per edge."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from termheft.operators.joins import lookup_join
from termheft.sources.scratch import materialize

EDGES_PER_SALT = 100_000
STEPS_PER_CHECKPOINT = 4


def page_rank(
    edges: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    links_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Return `(node, score)` after `steps` PageRank iterations over edges with a `weight` column.

    The edges of high-degree nodes are salted, and their scores are replicated to each salt. Between
    checkpoints the edges are shuffled once, and only the scores are shuffled on every iteration.
    """
    directed_edges = _symmetrize_edges(materialize(edges, "links"))
    nodes = directed_edges.groupBy("node").agg(
        F.sum("weight").alias("strength"),
        count("*").alias("degree"),
        ceil(count("*") / links_per_salt).alias("n_salts"),
    )
    nodes = materialize(nodes.withColumn("key", monotonically_increasing_id()), "nodes")
    out_edges = lookup_join(directed_edges, nodes, ["node"], uses="degree").select(
        col("key").alias("source"),
        pmod(xxhash64("other"), "n_salts").alias("salt"),
        col("other").alias("node"),
        (col("weight") / col("strength")).alias("share"),
    )
    transitions = lookup_join(out_edges, nodes, ["node"], uses="degree")
    transitions = materialize(
        transitions.select("source", "salt", "key", "n_salts", "share"), "flows"
    )

    uniform_score = 1 / max(nodes.count(), 1)
    salts = explode(sequence(lit(0), col("n_salts") - 1)).alias("salt")
    message_cols = col("key").alias("source"), salts, "score"
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    scores = nodes.withColumn("score", lit(uniform_score))
    for step in range(1, steps + 1):
        contributions = transitions.join(
            scores.select(*message_cols), ["source", "salt"]
        )
        scores = contributions.groupBy("key", "n_salts").agg(
            updated_score.alias("score")
        )
        if step % STEPS_PER_CHECKPOINT == 0 and step < steps:
            scores = materialize(scores, "scores")
    return scores.select("key", "score").join(nodes, "key").select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each connected node, using a member node as the component id.

    Each iteration merges every node into the neighbour, or itself, with the smallest hash. That
    shrinks a component by a constant factor on average, so even a long chain takes logarithmically
    many iterations, each on a smaller graph (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    edges = materialize(edges.filter(col("a") != col("b")), "links")
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        merges.append(
            materialize(_choose_merge_targets(edges, seed=len(merges)), "merges")
        )
        edges = materialize(_contract_edges(edges, merges[-1]), "links")
    if not merges:
        return edges.select(col("a").alias("node"), col("b").alias("component"))
    return reduce(_resolve_merge_targets, reversed(merges)).select(
        "node", col("target").alias("component")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select("*", inline(array(*directions))).drop("a", "b")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("node", "other")
    ]
    target = F.min(least(*hashed_endpoints))["node"].alias("target")
    return (
        _symmetrize_edges(edges).groupBy("node").agg(target, count("*").alias("degree"))
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = lookup_join(
            edges,
            targets.withColumnRenamed("node", endpoint),
            [endpoint],
            uses="degree",
        )
        edges = joined.withColumn(endpoint, col("target")).select("a", "b")
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _resolve_merge_targets(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the nodes of an earlier iteration to their final merge targets."""
    final_targets = later.select(
        col("node").alias("target"), col("target").alias("final")
    )
    joined = lookup_join(earlier, final_targets, ["target"], "left")
    resolved_target = coalesce("final", "target").alias("target")
    return materialize(joined.select("node", resolved_target), "merges")
