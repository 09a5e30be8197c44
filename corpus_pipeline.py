"""Pipeline that turns raw documents into a mixed, tokenized training set.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's output. Every stage
but the last preserves its input columns, so each intermediate table is itself a valid corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from termheft.llm import language, mixing, secret_scan
from termheft.llm.bpe import build_codec
from termheft.llm.near_duplicates import find_duplicates
from termheft.llm.queries import BYTE_TOKENIZER, SOURCE_WEIGHTS, round_trip_digests
from termheft.llm.token_ids import resolve_tokenizer_path
from termheft.sizing import repartition_small_input
from termheft.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on `lang` and drop documents whose language cannot be identified.

    A document is dropped if its text is null or has no letters, or if no language has a probability
    of at least 50%. A null `lang` alone does not drop a row, and duplicate rows are preserved.
    """
    docs = repartition_small_input(docs)
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` per near-duplicate cluster (80% similarity on 5-word shingles).

    Identical rows are deduplicated. Rows with no words or a null id are never matched.
    """
    return find_duplicates(repartition_small_input(docs)).survivors()


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted_df = secret_scan.redact_secrets(repartition_small_input(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's word count, assigning source weights 5, 2 and 1 round-robin.

    Each row appears zero to three times, in mix order. A null source is treated like any other
    source, and texts with no words are never sampled.
    """
    return mixing.mix_sources(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS)
    ).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE `ids`, with digests of the ids and the decoded text.

    Null text produces no ids.
    """
    docs = repartition_small_input(docs).select("doc_id", "lang", "source", "text")
    codec = build_codec(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    return codec.round_trip(docs).select(
        "doc_id", *round_trip_digests(), "lang", "source", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
