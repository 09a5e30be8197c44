"""Language identification by multinomial logistic regression on tf-idf character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from termheft.llm.arrays import to_code_points
from termheft.llm.batches import iter_slices, with_computed_columns
from termheft.llm.cluster import ship_library
from termheft.llm.columns import sanitize_text
from termheft.llm.logistic import (
    FtrlOptimizer,
    LinearModel,
    by_temperature,
    fit_calibrated,
)
from termheft.llm.ngrams import N_FEATURES, SparseRows, count_ngrams, iter_ngram_keys
from termheft.sources.tables import create_literal_df

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
NGRAM_SIZES = (1, 2, 3)
SAMPLE_ROWS = 4096
MAX_LANGUAGES = 512
SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Its size is bounded by hashed feature count times language count."""

    languages: list[str]
    idf: np.ndarray
    classifier: LinearModel

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        probabilities = self.classifier.probabilities(_tfidf(texts, self.idf))
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(self.languages)
        labels = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(self.languages)
        )
        names = pa.array([*self.languages, UNDETERMINED])
        return names.take(labels), probabilities.max(axis=1) * is_classifiable


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train a model on `(text, lang)` rows, ignoring those with a null language or no letters.

    Document frequencies are counted over all valid rows. The regression and its temperature are
    fitted on at most `sample_rows` distinct, untruncated texts, sampled evenly across languages.
    """
    spark = labelled.sparkSession
    valid_docs = labelled.select(sanitize_text().alias("text"), "lang")
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    lang_counts = valid_docs.groupBy("lang").agg(
        approx_count_distinct("text").alias("n_texts")
    )
    lang_counts = lang_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the lang column holds more than {MAX_LANGUAGES} languages")
    idf = _compute_idf(valid_docs)

    sample_rates = [
        (row.lang, label, sample_rows / len(lang_counts) / row.n_texts)
        for label, row in enumerate(lang_counts)
    ]
    sample_rates = create_literal_df(
        spark, sample_rates, "lang string, label int, rate double"
    )
    sample_key = (
        pmod(xxhash64("text"), lit(SAMPLING_BUCKETS)) / SAMPLING_BUCKETS / col("rate")
    )
    candidates = valid_docs.join(broadcast(sample_rates), "lang").select(
        "text", "label", sample_key.alias("lot")
    )
    sample = (
        candidates.filter(col("lot") < 1)
        .distinct()
        .orderBy("lot", "label")
        .limit(sample_rows)
    )
    classifier = fit_calibrated(
        sample,
        max(len(lang_counts), 1),
        partial(_tfidf, idf=idf),
        optimizer,
        by_temperature,
    )
    return LanguageModel([row.lang for row in lang_counts], idf, classifier)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`, using only the full `text` as input.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model had no
    training data. Ties go to the language that sorts first. Rows are scored independently, so
    duplicates are preserved. Other columns are kept unless their names collide with the new ones.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs,
        sanitize_text(),
        schema,
        lambda texts: broadcast_model.value.predict(texts),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least `min_score`.

    A model with no languages cannot score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    scored = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored.filter(is_confident).select("row.*")


def _count_char_ngrams(texts: pa.Array) -> SparseRows:
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    return count_ngrams(
        iter_ngram_keys(*to_code_points(padded), NGRAM_SIZES), len(texts)
    )


def _tfidf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_char_ngrams(texts)
    return counts.at_unit_length(
        (1 + np.log(counts.values)) * idf.take(counts.features)
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed idf per feature. An extra sentinel feature holds the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for texts in iter_slices(batch["text"]):
                np.add.at(doc_freqs, _count_char_ngrams(texts).features, 1)
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": seen, "n_docs": doc_freqs[seen]})

    ship_library(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, n_docs long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    doc_freqs = np.zeros(N_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["n_docs"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)
