"""Sparse-dense matrix products for iterative models.

The sparse matrix, or its transpose, is multiplied by a dense *factor table*, which has one row per
document or term with a short `factor` array. Neither operand is ever collected to a single node, so
both the corpus and the vocabulary can be arbitrarily large.
"""

import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from termheft.models.block_matrix import (
    BLOCK_SCALE,
    BlockMatrix,
    factors_to_matrix,
    matrix_to_factors,
    pack_for_shards,
)
from termheft.operators.blocks import (
    PAYLOAD_SCHEMA,
    SLOT_BITS,
    BlockedTables,
    choose_block_count,
    pack,
    index_in,
    with_block,
)
from termheft.operators.matrix import TermMatrix
from termheft.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_factor_array(template: str, columns: Iterable[int]) -> Column:
    """Build an array with one SQL expression per factor column, using a single `F.expr` call."""
    return expr(f"array({', '.join(map(template.format, columns))})").cast(
        "array<double>"
    )


@dataclass(frozen=True)
class UnitVectors:
    """L2-normalized non-zero TF-IDF document vectors, with numeric keys that are cheap to shuffle.

    `docs` and `terms` map the keys back to document ids and terms. Products are always accumulated
    in double precision; `precision` (`double` or `float`) is the type used to shuffle the factors.
    """

    entries: BlockMatrix
    docs: DataFrame
    terms: DataFrame

    @classmethod
    def of(cls, matrix: TermMatrix, min_df: int = 1) -> "UnitVectors":
        """Build the vectors. Terms in fewer than `min_df` documents are dropped after normalizing."""
        term_key = when(col("df") >= min_df, monotonically_increasing_id())
        terms = matrix.weights.select("term", "df", "idf", term_key.alias("term_key"))
        terms = materialize(terms, "terms")
        n_blocks = choose_block_count(matrix.cells, BLOCK_SCALE)
        cells = with_block(
            matrix.cells.select("doc_id", "term", "tf").dropna(), n_blocks
        )
        entries = BlockMatrix.of(cells, terms.drop("df"), n_blocks, _l2_normalize)

        def assign_doc_keys(block: int, docs: pa.Table) -> list:
            return [(block << SLOT_BITS) + np.arange(len(docs)), docs["doc_id"]]

        doc_blocks = BlockedTables(
            entries.blocks.parcels.filter(col("name") == "docs"), n_blocks
        )
        schema = cells.select(lit(0).cast("long").alias("doc_key"), "doc_id").schema
        return cls(
            entries,
            materialize(doc_blocks.apply(assign_doc_keys, schema), "documents"),
            terms.select("term_key", "term", "df").dropna(),
        )

    def project(
        self, term_factors: DataFrame, width: int, precision: str = "double"
    ) -> DataFrame:
        """Compute each document's dot products with the `width` columns of a term factor table."""

        def multiply(block: int, cells=None, terms=None, factors=None, **other_tables):
            if cells is None or factors is None:
                return None
            term_idx = index_in(factors["term_key"], terms["term_key"])
            doc_idx, sums = _sparse_matmul(
                cells, terms, "term", "doc", term_idx, factors_to_matrix(factors, width)
            )
            return [(block << SLOT_BITS) + doc_idx, matrix_to_factors(sums)]

        payloads = self.entries.distribute(
            self.entries.sharded(term_factors, precision)
        )
        return self.entries.blocks.apply(
            multiply, f"doc_key long, factor array<{precision}>", payloads
        )

    def gather(
        self,
        doc_factors: DataFrame,
        width: int,
        precision: str = "double",
        plus: DataFrame | None = None,
    ) -> DataFrame:
        """Sum the document vectors, weighted by each of the `width` columns of `doc_factors`.

        `plus` is an optional term factor table to add to the result.
        """
        n_blocks = self.entries.blocks.count

        def multiply(block: int, cells=None, terms=None, factors=None, **other_tables):
            if cells is None or factors is None:
                return None
            doc_idx = factors["doc_key"].to_numpy() - (block << SLOT_BITS)
            factor_matrix = factors_to_matrix(factors, width)
            term_idx, sums = _sparse_matmul(
                cells, terms, "doc", "term", doc_idx, factor_matrix
            )
            term_keys = terms["term_key"].to_numpy()[term_idx]
            return pack_for_shards(
                term_keys, sums.astype(factor_matrix.dtype), n_blocks
            )

        block = shiftright("doc_key", SLOT_BITS).cast("int").alias("block")
        factor = col("factor").cast(f"array<{precision}>")
        payloads = pack(factors=doc_factors.select(block, "doc_key", factor))
        partial_sums = self.entries.blocks.apply(multiply, PAYLOAD_SCHEMA, payloads)
        if plus is not None:
            partial_sums = partial_sums.union(self.entries.sharded(plus, precision))
        return self.entries.add_up(partial_sums)


def _l2_normalize(
    cells: pa.Table, docs: pa.Table, terms: pa.Table
) -> tuple[pa.Table, ...]:
    """Normalize a block's vectors, dropping zero vectors and terms without a key.

    A cell's weight is `scale * idf`. Only `scale` is stored, as it compresses better than the weight.
    """
    doc_idx, term_idx, tf = (cells[name].to_numpy() for name in ("doc", "term", "tf"))
    norms = np.sqrt(np.bincount(doc_idx, (tf * terms["idf"].to_numpy()[term_idx]) ** 2))
    is_nonzero = norms > 0
    has_key = terms["term_key"].is_valid().to_numpy()
    mask = is_nonzero[doc_idx] & has_key[term_idx]
    cells = {
        "doc": np.cumsum(is_nonzero, dtype=np.int32)[doc_idx[mask]] - 1,
        "term": np.cumsum(has_key, dtype=np.int32)[term_idx[mask]] - 1,
        "scale": tf[mask] / norms[doc_idx[mask]],
    }
    return pa.table(cells), docs.filter(is_nonzero), terms.filter(has_key)


def _sparse_matmul(
    cells: pa.Table,
    terms: pa.Table,
    inner: str,
    outer: str,
    inner_idx: np.ndarray,
    factor_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply a sparse block by `factor_matrix`, summing over the `inner` dimension.

    `inner_idx` gives the `inner` index of each factor. Return the `outer` indices that have at
    least one matching cell, and their sums.
    """
    weight = (
        cells["scale"].to_numpy() * terms["idf"].to_numpy()[cells["term"].to_numpy()]
    )
    source = index_in(cells[inner], pa.array(inner_idx, pa.int32())).astype(np.intp)
    matched = source >= 0
    source = source[matched]
    target = cells[outer].to_numpy()[matched].astype(np.intp)
    weight = weight[matched]
    outer_idx = np.flatnonzero(np.bincount(target))
    sums = np.empty((len(factor_matrix), len(outer_idx)))
    for sum_row, factor_row in zip(sums, np.ascontiguousarray(factor_matrix)):
        sum_row[:] = np.bincount(target, weight * factor_row.take(source))[outer_idx]
    return outer_idx, sums
