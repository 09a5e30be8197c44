"""Exact statistics on corpus size and on the effect of tokenizer options."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
)

from termheft.functions.text import UNFILTERED_TOKENIZER, DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.counting import count_lines
from termheft.operators.joins import lookup_join
from termheft.operators.ranking import top_k
from termheft.sources.relations import DEFAULT_TOP_N
from termheft.sources.scratch import materialize
from termheft.sources.tables import create_literal_df

ALL_CORPORA_LABEL = "(all)"


def profile_corpora(
    docs: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Compute per-corpus and overall size statistics from `(corpus, doc_id, text)` lines.

    In the overall row, an id that appears in several corpora counts as one document. Only the cells
    of those documents are shuffled to merge them.
    """
    cells = count_lines(docs.select("corpus", "doc_id", "text"), tokenizer)
    size_aggs = F.sum("f").alias("total"), count("*").alias("n_pairs")
    doc_sizes = materialize(
        cells.groupBy("corpus", "doc_id").agg(*size_aggs), "document-parts"
    )
    multi_corpus_ids = materialize(
        doc_sizes.groupBy("doc_id").count().filter("count > 1"), "spanning"
    )
    merged_doc_sizes = (
        lookup_join(cells, multi_corpus_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id", "term")
        .agg(F.sum("f").alias("f"))
        .groupBy("doc_id")
        .agg(*size_aggs)
        .unionByName(
            doc_sizes.drop("corpus").join(multi_corpus_ids, "doc_id", "left_anti")
        )
    )
    corpus_stats = (
        doc_sizes.unionByName(
            merged_doc_sizes.withColumn("corpus", lit(ALL_CORPORA_LABEL))
        )
        .groupBy("corpus")
        .agg(
            count("*").alias("n_docs"),
            F.sum("total").alias("n_tokens"),
            F.sum("n_pairs").alias("n_pairs"),
            F.max("total").alias("max_total"),
        )
    )
    return (
        _count_distinct(docs, "doc_id", "n_ids")
        .join(corpus_stats, "corpus", "left")
        .join(_count_distinct(cells, "term", "n_terms"), "corpus", "left")
        .select(
            "corpus", "n_ids", "n_docs", "n_tokens", "n_terms", "n_pairs", "max_total"
        )
        .fillna(0)
    )


def compare_tokenizers(
    docs: DataFrame,
    tokenizers: Mapping[str, Tokenizer],
    baseline: str,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Report corpus size per word tokenizer and how many top-N lists differ from the baseline's.

    Terms are counted once, unfiltered, and classified by a bitmask of the tokenizers that keep
    them. Only a document's top terms within each class can appear in one of its top-N lists.
    """
    names = list(tokenizers)
    setting_cols = [
        when(tokenizer.keeps(col("term")), name)
        for name, tokenizer in tokenizers.items()
    ]
    cells = count_lines(docs.select("doc_id", "text"), UNFILTERED_TOKENIZER).select(
        "doc_id", "term", "f"
    )

    def explode_settings(df: DataFrame) -> DataFrame:
        return df.withColumn("setting", explode(array(*setting_cols))).dropna(
            subset="setting"
        )

    term_counts = explode_settings(cells.groupBy("term").agg(F.sum("f").alias("cf")))
    corpus_sizes = term_counts.groupBy("setting").agg(
        F.sum("cf").alias("n_tokens"), count("*").alias("n_terms")
    )

    setting_bitmask = sum(
        setting.isNotNull().cast("long") * 2**i
        for i, setting in enumerate(setting_cols)
    )
    classified_cells = cells.withColumn("class", setting_bitmask)
    candidates = top_k(
        classified_cells, top_n, ["doc_id", "class"], [desc("f"), "term"]
    )
    sort_key = struct((-col("f")).alias("rarity"), "term")
    top_lists = [
        F.slice(sort_array(collect_list(when(setting.isNotNull(), sort_key))), 1, top_n)
        for setting in setting_cols
    ]
    change_counts = (
        candidates.groupBy("doc_id")
        .agg(map_from_arrays(lit(names), array(*top_lists)).alias("lists"))
        .select(
            col("lists")[baseline].alias("usual"),
            explode("lists").alias("setting", "top"),
        )
        .groupBy("setting")
        .agg(
            count_if(size("top") > 0).alias("n_docs"),
            count_if(col("top") != col("usual")).alias("n_changed"),
        )
    )
    return (
        create_literal_df(
            docs.sparkSession, [[name] for name in names], "setting string"
        )
        .join(corpus_sizes, "setting", "left")
        .join(change_counts, "setting", "left")
        .select("setting", "n_docs", "n_tokens", "n_terms", "n_changed")
        .fillna(0)
    )


def _count_distinct(df: DataFrame, column: str, output_col: str) -> DataFrame:
    distinct_values = df.select("corpus", column).distinct()
    overall_count = distinct_values.select(
        lit(ALL_CORPORA_LABEL), count_distinct(column)
    )
    return (
        distinct_values.groupBy("corpus")
        .agg(count("*").alias(output_col))
        .union(overall_count)
    )
