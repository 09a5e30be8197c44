"""Unsupervised topic modelling with latent Dirichlet allocation over all documents and terms.

The model is fitted by collapsed variational inference (Asuncion et al., "On smoothing and inference
for topic models", 2009), distributed as in Newman et al., "Distributed algorithms for topic
models", 2009. The matrix is split into partitions of a few thousand documents, and the model holds
each term's expected count per topic. In each pass, every partition runs a few sweeps to update its
partial counts for the terms it contains, and the partial counts are summed. Partitions are grouped
into blocks that are persisted on the executors. A block receives and returns each of its terms once
per pass, however many of its partitions use the term.

The vocabulary is not pruned. Instead, a fixed background topic accounts for terms that are common
across the corpus, and a count f is weighted as 1 + ln f so that bursty terms do not form their own
topics.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from termheft.models.block_matrix import (
    BLOCK_SCALE,
    BlockMatrix,
    factors_to_matrix,
    matrix_to_factors,
    pack_for_shards,
)
from termheft.models.sparse import build_factor_array
from termheft.operators.blocks import PAYLOAD_SCHEMA, choose_block_count, index_in
from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import top_k
from termheft.session import run_concurrently
from termheft.sizing import estimate_task_count
from termheft.sources.scratch import materialize
from termheft.sources.tables import publish_table

SMOOTHING = 0.1
BACKGROUND_ODDS = 1.0
BLOCK_CELLS = 1 << 18
PASSES_PER_CHECKPOINT = 6


@dataclass(frozen=True)
class TopicMixtures:
    """`terms` is `(topic, rank, term, probability)` and `mixes` is `(doc_id, topic, share)`."""

    terms: DataFrame
    mixes: DataFrame

    def save(self, base: str) -> "TopicMixtures":
        """Publish both tables and return an instance backed by the saved data."""
        return TopicMixtures(
            *run_concurrently(
                self.terms.sparkSession,
                lambda: publish_table(self.terms, base, "topic_terms"),
                lambda: publish_table(self.mixes, base, "topic_mixes"),
            )
        )

    def described_mixes(self) -> DataFrame:
        """Return the mixtures with each topic's `top_terms`, broadcast as one short row per topic."""
        ranked_terms = sort_array(collect_list(struct("rank", "term")))["term"]
        labels = self.terms.groupBy("topic").agg(
            array_join(ranked_terms, " ").alias("top_terms")
        )
        labelled = self.mixes.join(broadcast(labels), "topic")
        return labelled.select("doc_id", "topic", "share", "top_terms")


def fit_topics(
    matrix: TermMatrix,
    n_topics: int = 12,
    terms_per_topic: int = 10,
    passes: int = 12,
    sweeps: int = 8,
    seed: int = 1,
    block_cells: int = BLOCK_CELLS,
) -> TopicMixtures:
    """Fit an LDA model and compute the topic mixture of every document with at least one term.

    Each partition holds about `block_cells` cells. Oversized documents are split across partitions,
    and their expected counts are summed.
    """
    cells, n_blocks = _partition_cells(matrix, block_cells)
    vocab = cells.groupBy("term").agg(F.sum("weight").alias("weight"))
    vocab = materialize(
        vocab.withColumn("term_key", monotonically_increasing_id()), "terms"
    )
    n_terms, corpus_weight = vocab.agg(F.count("*"), F.sum("weight")).first()
    block_matrix = BlockMatrix.of(cells, vocab, n_blocks)

    def run_pass(
        sharded: DataFrame, group_by: str, schema: StructType | str
    ) -> DataFrame:
        """Compute each block's updated partial expected counts, per term or per document."""
        fit_block = _make_block_fitter(
            n_topics, n_terms, corpus_weight, sweeps, n_blocks, group_by
        )
        return block_matrix.blocks.apply(
            fit_block, schema, block_matrix.distribute(sharded)
        )

    noise = f"-ln((pmod(xxhash64(term, {seed:d}, {{}}), 1000) + 0.5) / 1000)"
    model = vocab.withColumn("counts", build_factor_array(noise, range(n_topics)))
    model = model.select("term_key", _normalize_counts(col("weight")).alias("factor"))
    with block_matrix.resident():
        for completed_passes in range(0, passes, PASSES_PER_CHECKPOINT):
            sharded = block_matrix.sharded(model, block_matrix.precision)
            for _ in range(min(PASSES_PER_CHECKPOINT, passes - completed_passes)):
                sharded = run_pass(sharded, "term", PAYLOAD_SCHEMA)
            factor = col("factor").cast(f"array<{block_matrix.precision}>")
            model = materialize(
                block_matrix.add_up(sharded).select("term_key", factor), "topic-counts"
            )
        schema = cells.select("doc_id", array("weight").alias("counts")).schema
        partial_counts = run_pass(
            block_matrix.sharded(model, block_matrix.precision), "doc", schema
        )
        summed_counts = build_factor_array("sum(counts[{}])", range(n_topics)).alias(
            "counts"
        )
        doc_counts = materialize(
            partial_counts.groupBy("doc_id").agg(summed_counts), "topic-counts"
        )

    totals = model.agg(
        build_factor_array("nvl(sum(factor[{}]), 0)", range(n_topics))
    ).first()[0]
    term_factors = model.join(vocab, "term_key")
    counts = term_factors.select("term", posexplode("factor").alias("topic", "count"))
    counts = counts.mapInArrow(_make_top_k_prefilter(terms_per_topic), counts.schema)
    smoothed_total = lit(totals)[col("topic")] + n_terms * SMOOTHING
    terms = top_k(counts, terms_per_topic, ["topic"], [desc("count"), "term"]).select(
        "topic",
        "rank",
        "term",
        ((col("count") + SMOOTHING) / smoothed_total).alias("probability"),
    )
    shares = posexplode(_normalize_counts(lit(1.0), SMOOTHING)).alias("topic", "share")
    return TopicMixtures(terms, doc_counts.select("doc_id", shares))


def _partition_cells(matrix: TermMatrix, block_cells: int) -> tuple[DataFrame, int]:
    """Return `(part, doc_id, term, weight, block)` rows and the number of blocks."""
    n_partitions = max(
        matrix.cells.count() // block_cells + 1, estimate_task_count(matrix.cells)
    )
    n_blocks = min(n_partitions, choose_block_count(matrix.cells, BLOCK_SCALE))
    n_splits = ceil(4 * col("total") / block_cells)
    partition_id = pmod(
        F.hash("doc_id") + pmod(xxhash64("term"), n_splits), lit(n_partitions)
    )
    weight = (1 + log("f")).alias("weight")
    cells = matrix.cells.select(
        partition_id.cast("int").alias("part"), "doc_id", "term", weight
    )
    return cells.withColumn("block", col("part") % n_blocks), n_blocks


def _make_top_k_prefilter(k: int):
    """Build a filter that keeps each batch's top `k` rows per topic, including ties.

    This avoids sorting the whole model for the final ranking.
    """

    def prefilter(batches):
        for batch in batches:
            topics = batch["topic"].to_numpy()
            counts = batch["count"].to_numpy()
            thresholds = np.zeros(topics.max(initial=0) + 1)
            for topic in np.unique(topics):
                thresholds[topic] = np.sort(counts[topics == topic])[-max(k, 1) :][0]
            yield batch.filter(counts >= thresholds[topics])

    return prefilter


def _normalize_counts(target_sum: Column, prior: float = 0.0) -> Column:
    current_sum = aggregate("counts", lit(0.0), lambda acc, count: acc + count + prior)
    return transform("counts", lambda count: (count + prior) * target_sum / current_sum)


def _make_block_fitter(
    n_topics: int,
    n_terms: int,
    corpus_weight: float,
    sweeps: int,
    n_blocks: int,
    group_by: str,
):
    """Build the function that runs one pass on a block. Its matrices have one row per topic."""

    def fit_partition(
        doc_idx, term_idx, weight, term_weight, counts, totals
    ) -> np.ndarray:
        def sum_by(group_idx: np.ndarray) -> np.ndarray:
            return np.stack(
                [np.bincount(group_idx, topic_row) for topic_row in assignments]
            )

        background = BACKGROUND_ODDS * term_weight[term_idx] / corpus_weight
        other_partition_counts = counts * (
            1 - np.bincount(term_idx, weight) / term_weight
        )
        other_term_totals = totals - counts.sum(axis=1) + n_terms * SMOOTHING
        assignments = (counts / term_weight).take(term_idx, axis=1) * weight
        for _ in range(sweeps):
            # Exclude each cell's own contribution, or a rare term would just reinforce its topic.
            odds = sum_by(doc_idx).take(doc_idx, axis=1) - assignments + SMOOTHING
            odds /= odds.sum(axis=0)
            odds *= counts.take(term_idx, axis=1) - assignments + SMOOTHING
            odds /= (other_term_totals + counts.sum(axis=1))[:, None]
            assignments = odds * (weight / (odds.sum(axis=0) + background))
            counts = other_partition_counts + sum_by(term_idx)
        return sum_by(term_idx if group_by == "term" else doc_idx)

    def fit_block(block: int, cells, docs, terms, factors, totals) -> list[pa.Array]:
        model = factors_to_matrix(factors, n_topics)[
            :, index_in(terms["term_key"], factors["term_key"])
        ]
        totals = factors_to_matrix(totals, n_topics).sum(axis=1)
        partition_ids = cells["part"].to_numpy()
        term_weight = terms["weight"].to_numpy()
        partial_counts = np.zeros(
            (n_topics, len(terms if group_by == "term" else docs))
        )
        for partition_id in np.unique(partition_ids):
            partition = cells.filter(partition_ids == partition_id)
            local_docs, doc_idx = np.unique(
                partition["doc"].to_numpy(), return_inverse=True
            )
            local_terms, term_idx = np.unique(
                partition["term"].to_numpy(), return_inverse=True
            )
            counts = model[:, local_terms].astype(np.float64, order="C")
            partial_counts[
                :, local_terms if group_by == "term" else local_docs
            ] += fit_partition(
                doc_idx,
                term_idx,
                partition["weight"].to_numpy(),
                term_weight[local_terms],
                counts,
                totals,
            )
        if group_by == "term":
            return pack_for_shards(
                terms["term_key"].to_numpy(),
                partial_counts.astype(model.dtype),
                n_blocks,
            )
        return [docs["doc_id"], matrix_to_factors(partial_counts)]

    return fit_block
