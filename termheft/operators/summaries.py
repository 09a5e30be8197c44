"""Extractive summarization: select a few representative lines from each document."""

from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
)

from termheft.functions.scalars import RANKING_DECIMALS
from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.blocks import (
    BlockedTables,
    choose_block_count,
    factorize,
    pack,
    index_in,
    replicate_to_blocks,
    with_block,
)
from termheft.operators.counting import LINE_OVERHEAD_BYTES, SHARDS_PER_TASK
from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import top_k_by_score
from termheft.sources.scratch import materialize

BLOCK_TEXT_BYTES = 1 << 24


def select_summary_lines(
    docs: DataFrame, n_lines: int = 3, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return `(doc_id, rank, line, gain)` for up to `n_lines` `(doc_id, text)` lines per document.

    Each round greedily selects the line whose uncovered terms have the highest total tfidf; ties
    go to the line that sorts first. Lines and scores are partitioned into blocks once, with large
    documents split across several. After that, only each block's best lines and the terms they
    cover are shuffled.
    """
    if n_lines < 1:
        raise ValueError("a summary needs at least one line")
    matrix = TermMatrix.from_lines(docs, tokenizer)
    lines = docs.select("doc_id", "text").dropna()
    splits, n_blocks = _plan_document_splits(lines, choose_block_count(matrix.cells))

    def with_block_and_split_count(df: DataFrame) -> DataFrame:
        return (
            with_block(df, n_blocks)
            .join(splits, "doc_id", "left")
            .fillna(1, "n_pieces")
        )

    def salt_block(df: DataFrame) -> DataFrame:
        block = (col("block") + col("piece")) % n_blocks
        return df.withColumn("block", block).drop("piece", "n_pieces")

    lines = salt_block(
        with_block_and_split_count(lines).withColumn(
            "piece", pmod(F.hash("text"), "n_pieces")
        )
    )
    terms = array_distinct(tokenizer.terms("text"))
    scores = matrix.scores.select("doc_id", "term", "tfidf")
    if splits.isEmpty():
        scores = with_block(scores, n_blocks)
    else:
        scores = materialize(scores, "scores")
        split_terms = lines.join(splits, "doc_id", "left_semi").withColumn(
            "term", explode(terms)
        )
        scores = with_block(
            scores.join(splits, "doc_id", "left_anti"), n_blocks
        ).unionByName(
            replicate_to_blocks(
                scores.join(splits, "doc_id", "left_semi"),
                split_terms,
                "doc_id",
                "term",
            )
        )
    packed = pack(lines=lines.withColumn("terms", terms), scores=scores)
    blocks = BlockedTables(materialize(packed, "lines"), n_blocks)
    schema = lines.select("doc_id", "text", lit(0.0).alias("gain")).schema

    selections, covered = [], None
    with blocks.resident():
        for rank in range(1, n_lines + 1):
            candidates = blocks.apply(_make_best_lines_selector(), schema, covered)
            selected = top_k_by_score(
                candidates, 1, ["doc_id"], "gain", "text"
            ).withColumn("rank", lit(rank))
            selections.append(materialize(selected, "choices"))
            summaries = reduce(DataFrame.union, selections)
            covered_terms = with_block_and_split_count(
                summaries.select("doc_id", terms.alias("terms"))
            )
            all_salts = explode(sequence(lit(0), col("n_pieces") - 1))
            covered = pack(
                covered=salt_block(covered_terms.withColumn("piece", all_salts))
            )
    return summaries.select("doc_id", "rank", col("text").alias("line"), "gain")


def _plan_document_splits(lines: DataFrame, n_blocks: int) -> tuple[DataFrame, int]:
    """Return `(doc_id, n_pieces)` for oversized documents, and a block count of at least `n_blocks`.

    Each such document exceeds 1 / SHARDS_PER_TASK of a block's bytes, which bounds their number.
    """
    n_bytes = F.sum(octet_length("text") + LINE_OVERHEAD_BYTES).alias("n_bytes")
    sizes = materialize(lines.groupBy("doc_id").agg(n_bytes), "sizes")
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 1
    n_blocks = max(n_blocks, total_bytes // BLOCK_TEXT_BYTES + 1)
    n_splits = least(
        ceil(col("n_bytes") / total_bytes * SHARDS_PER_TASK * n_blocks), lit(n_blocks)
    )
    splits = sizes.filter(n_splits > 1).select(
        "doc_id", n_splits.cast("int").alias("n_pieces")
    )
    return broadcast(splits), n_blocks


def _make_best_lines_selector():
    """Build a per-block function returning lines that may have their document's top rounded gain."""

    def select_best_lines(block: int, lines=None, scores=None, covered=None):
        if lines is None or scores is None:
            return None
        (doc_codes, doc_ids), (term_codes, terms) = factorize(
            scores["doc_id"]
        ), factorize(scores["term"])
        cell_keys = doc_codes.astype(np.int64) * len(terms) + term_codes
        order = np.argsort(cell_keys)
        cell_keys, tfidf = cell_keys[order], scores["tfidf"].to_numpy()[order]

        def lookup_cells(table) -> tuple[np.ndarray, np.ndarray]:
            """Return the row and cell indices of the terms in `table` scored in this block."""
            term_lists = table["terms"].combine_chunks()
            row_idx = pc.list_parent_indices(term_lists).to_numpy()
            term_idx = index_in(term_lists.flatten(), terms)
            lookup_keys = (
                index_in(table["doc_id"], doc_ids).astype(np.int64)[row_idx]
                * len(terms)
                + term_idx
            )
            cell_idx = np.minimum(
                np.searchsorted(cell_keys, lookup_keys), len(cell_keys) - 1
            )
            is_match = (term_idx >= 0) & (cell_keys[cell_idx] == lookup_keys)
            return row_idx[is_match], cell_idx[is_match]

        is_uncovered = np.ones(len(cell_keys), bool)
        if covered is not None:
            is_uncovered[lookup_cells(covered)[1]] = False
        line_idx, cell_idx = lookup_cells(lines)
        line_idx, cell_idx = (
            line_idx[is_uncovered[cell_idx]],
            cell_idx[is_uncovered[cell_idx]],
        )
        eligible = np.flatnonzero(np.bincount(line_idx))
        gains = np.bincount(line_idx, tfidf[cell_idx])[eligible]
        doc_idx = index_in(lines["doc_id"], doc_ids)[eligible]
        max_gains = np.full(len(doc_ids), -np.inf)
        np.maximum.at(max_gains, doc_idx, gains)
        is_near_max = gains >= max_gains[doc_idx] - 2 * 10.0**-RANKING_DECIMALS
        return [
            *lines.select(["doc_id", "text"]).take(eligible[is_near_max]).columns,
            gains[is_near_max],
        ]

    return select_best_lines
