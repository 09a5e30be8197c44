"""Queries that run each operator with production parameters on the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from termheft.llm import language, mixing, quality, top_k_search
from termheft.llm.bpe import build_codec
from termheft.llm.lsh_forest import LshForest
from termheft.llm.near_duplicates import find_duplicates
from termheft.llm.repeated_spans import remove_repeated_spans
from termheft.llm.token_files import read_token_files, write_token_files
from termheft.llm.token_ids import TokenIdPacker, resolve_tokenizer_path
from termheft.sizing import repartition_small_input
from termheft.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    return repartition_small_input(
        spark.read.parquet(f"{data_dir}/{name}.parquet")
    ).select(*columns)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def round_trip_digests() -> list[Column]:
    """Return `n_tokens` and SHA-256 digests of the comma-joined `ids` and the `decoded` text."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of both results."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    codec = build_codec(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    return codec.round_trip(docs).select("doc_id", *round_trip_digests())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document in a mix with round-robin source weights 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return mixing.mix_sources(docs, mixing.round_robin_weights(SOURCE_WEIGHTS)).report()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, quantized in steps of 1/256."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", top_k_search.quantize("embedding", 256).alias("vector")
    )
    return top_k_search.top_k_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, 5
    )


def coded_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document's token ids, terminated by id 1, through Huffman-coded files."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    packer = TokenIdPacker(resolve_tokenizer_path(WORD_TOKENIZER), end_id=1)
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(packer.pack(docs), output_dir, packer.vocabulary_size)
    tokens = read_token_files(spark, output_dir, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with 25% of them held out."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 85%."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return find_duplicates(docs, LshForest(percent=85)).report()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the quality labels and return each document's metrics, score and `kept` flag."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    model = quality.fit_quality_model(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    scored = quality.score_quality(docs, model).drop("text")
    return scored.select(*scored.drop("quality_score").columns, "quality_score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and the output digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_kept = length("kept").cast("long")
    return remove_repeated_spans(docs).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - n_kept).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
