"""Compute term counts from text.

`docs` has a `text` column; its other columns, including `doc_id`, form the document key. The
counting operators return `cells`: the key columns, `term`, its count `f` and the document's `total`.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    get,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from termheft.functions.scalars import prevent_inlining
from termheft.functions.text import UNFILTERED_TOKENIZER, DEFAULT_TOKENIZER, Tokenizer
from termheft.sizing import get_max_task_bytes, estimate_task_count
from termheft.sources.scratch import materialize
from termheft.sources.tables import create_literal_df

LARGE_DOCUMENT_CONF = "spark.termheft.largeDocumentBytes"
LARGE_DOCUMENT_BYTES = 2 << 20
LINE_OVERHEAD_BYTES = 16
SHARDS_PER_TASK = 4


def mark_tokens(docs: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER) -> DataFrame:
    """Return one row per token, with an `is_stopword` flag."""
    is_stopword = col("term").isin(sorted(tokenizer.stopwords))
    return UNFILTERED_TOKENIZER.explode(docs).withColumn("is_stopword", is_stopword)


def has_terms(text: Column | str, tokenizer: Tokenizer = DEFAULT_TOKENIZER) -> Column:
    """Return whether any token in `text` passes the tokenizer's filters."""
    return exists(tokenizer.tokens(text), tokenizer.keeps)


def count_totals(
    docs: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return `(doc_id, total)` for non-empty documents, without computing per-term counts."""
    totals = docs.groupBy("doc_id").agg(
        F.sum(array_size(tokenizer.terms("text"))).alias("total")
    )
    return totals.filter(col("total") > 0)


def count_whole_documents(
    docs: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Count terms in single-row documents. Needs no shuffle and supports streaming DataFrames.

    Each row's terms are sorted and run-length encoded, so a term's count is the length of its run.
    """
    key_cols = [name for name in docs.columns if name != "text"]
    terms, run_ends = col("terms"), col("ends")

    def is_run_end(position: Column) -> Column:
        return ~get(terms, position).eqNullSafe(get(terms, position - 1))

    def encode_run(end: Column, index: Column) -> Column:
        start = coalesce(get(run_ends, index - 1), lit(0))
        return struct(
            get(terms, start).alias("term"), (end - start).cast("long").alias("f")
        )

    return (
        docs.select(
            *key_cols,
            prevent_inlining(sort_array(tokenizer.terms("text"))).alias("terms")
        )
        .filter(size(terms) > 0)
        .withColumn("ends", F.filter(sequence(lit(1), size(terms)), is_run_end))
        .withColumn("total", size(terms).cast("long"))
        .select(*key_cols, inline(transform(run_ends, encode_run)), "total")
    )


def count_lines(
    docs: DataFrame,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    sizes: DataFrame | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Count terms in documents that span any number of rows, and materialize the cells.

    The text is shuffled once, by document, which moves far fewer bytes than shuffling tokens, and
    both counts and totals are computed in the receiving task. The task count scales with the size
    of the text. To limit skew, large documents are salted into shards that are counted separately.

    Pass `sizes` as `(doc_id, n_bytes)` if it is available without scanning `docs`; it only affects
    load balancing. With `read_once`, the cells are materialized only if a document had to be split.
    """
    key_cols = [name for name in docs.columns if name != "text"]
    n_tasks = estimate_task_count(docs)
    large_docs = []
    if sizes is None:
        n_bytes = coalesce(octet_length("text"), lit(0)) + LINE_OVERHEAD_BYTES
        sizes = docs.withColumn("n_bytes", n_bytes)
    if n_tasks > 1:
        n_tasks, large_docs = _plan_tasks(sizes, key_cols, n_tasks)
    if not large_docs:
        cells = _count_shard_terms(docs.repartition(n_tasks, *key_cols), tokenizer)
        return cells if read_once else materialize(cells, "cells")
    sharded = _with_shard(docs, key_cols, large_docs, n_tasks).repartitionById(
        n_tasks, "shard"
    )
    cells = materialize(_count_shard_terms(sharded, tokenizer), "cells")
    unsplit_cells = cells.filter(col("shard") < 0).drop("shard")
    return unsplit_cells.unionByName(
        _merge_shard_counts(cells.filter(col("shard") >= 0), key_cols)
    )


def _count_shard_terms(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    group_cols = [name for name in lines.columns if name != "text"]
    counts = (
        tokenizer.explode(lines).groupBy(*group_cols, "term").agg(count("*").alias("f"))
    )
    return counts.withColumn("total", F.sum("f").over(Window.partitionBy(*group_cols)))


def _plan_tasks(
    sizes: DataFrame, key_cols: list[str], n_tasks: int
) -> tuple[int, list[tuple]]:
    """Return a task count of at least `n_tasks`, and `(id_hash, n_shards)` for skewed documents.

    Each skewed document exceeds 1 / SHARDS_PER_TASK of a task's bytes, which bounds their number.
    """
    spark = sizes.sparkSession
    min_bytes = int(spark.conf.get(LARGE_DOCUMENT_CONF, str(LARGE_DOCUMENT_BYTES)))
    doc_sizes = sizes.groupBy(xxhash64(*key_cols).alias("id_hash")).agg(
        F.sum("n_bytes").alias("n_bytes")
    )
    corpus_size = doc_sizes.agg(F.sum("n_bytes").alias("n_bytes"))
    task_bytes = least(corpus_size.scalar() / n_tasks, lit(get_max_task_bytes(spark)))
    skewed_docs = doc_sizes.filter(col("n_bytes") > task_bytes / SHARDS_PER_TASK)
    bytes_by_hash = dict(
        skewed_docs.unionByName(corpus_size, allowMissingColumns=True).collect()
    )

    total_bytes = bytes_by_hash.pop(None) or 0
    n_tasks = max(n_tasks, ceil(total_bytes / get_max_task_bytes(spark)))
    large_docs = {
        id_hash: n_bytes
        for id_hash, n_bytes in bytes_by_hash.items()
        if n_bytes > min_bytes
    }
    return n_tasks, [
        (id_hash, min(ceil(SHARDS_PER_TASK * n_tasks * n_bytes / total_bytes), n_tasks))
        for id_hash, n_bytes in large_docs.items()
    ]


def _with_shard(
    docs: DataFrame, key_cols: list[str], large_docs: list, n_tasks: int
) -> DataFrame:
    """Add a `shard` column that assigns each line to a task. It is negative for unsplit documents.

    A document's shards go to consecutive tasks. The salt includes the input partition id so that
    even identical lines are spread out, and it is deterministic across task retries.
    """
    shard_counts = create_literal_df(
        docs.sparkSession, large_docs, "id_hash bigint, n_shards int"
    )
    base_partition = pmod("id_hash", lit(n_tasks))
    salt = pmod(F.hash("text", spark_partition_id()), "n_shards")
    return (
        docs.withColumn("id_hash", xxhash64(*key_cols))
        .join(broadcast(shard_counts), "id_hash", "left")
        .select(
            *key_cols,
            coalesce(base_partition + salt, -1 - base_partition)
            .cast("int")
            .alias("shard"),
            "text"
        )
    )


def _merge_shard_counts(shards: DataFrame, key_cols: list[str]) -> DataFrame:
    """Sum the per-shard counts of each document.

    The totals are safe to broadcast because the number of sharded documents is bounded.
    """
    counts = shards.groupBy(*key_cols, "term").agg(F.sum("f").alias("f"))
    totals = shards.groupBy(*key_cols).agg(F.sum("f").alias("total"))
    return materialize(counts.join(broadcast(totals), key_cols), "large-documents")
