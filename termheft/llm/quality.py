"""Quality filtering with rule-based checks and a calibrated classifier on hashed n-grams."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from termheft.llm.arrays import (
    EncodedWords,
    to_code_points,
    flatten_bytes,
    row_sums,
    offsets_to_row_ids,
    split_words,
)
from termheft.llm.batches import with_computed_columns
from termheft.llm.columns import sanitize_text
from termheft.llm.logistic import FtrlOptimizer, LinearModel, by_sigmoid, fit_calibrated
from termheft.llm.ngrams import SparseRows, count_ngrams, iter_ngram_keys
from termheft.sources.tables import create_literal_df

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 5
CHAR_NGRAM_SIZES = (1, 2, 3)
WORD_NGRAM_SIZES = (1, 2)
SAMPLE_ROWS = 4096

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "quality_score double"
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LinearModel | None:
    """Train on up to `sample_rows` full texts, labeled 0 or 1 by `(doc_id, quality)` rows.

    Null labels and labels with no matching document are ignored. Duplicate labels count once, and
    conflicting labels each become a training example. Returns None unless both classes are
    present, in which case documents are filtered by the rules alone.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality") > 0).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.orderBy(xxhash64("doc_id"), "label").limit(sample_rows).collect()
    )
    if len({row.label for row in sampled_labels}) < 2:
        return None
    sampled_labels = broadcast(
        create_literal_df(docs.sparkSession, sampled_labels, "doc_id long, label int")
    )
    labeled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    sample = labeled_docs.select(sanitize_text().alias("text"), "label").distinct()
    sample = sample.orderBy(xxhash64("text"), "label").limit(sample_rows)
    return fit_calibrated(
        sample,
        2,
        lambda texts: _extract_features(texts, split_words(texts)),
        optimizer,
        by_sigmoid,
    )


def score_quality(
    docs: DataFrame,
    model: LinearModel | None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics, a `quality_score` and a `kept` flag, computed on each full `text`.

    Words are delimited by spaces and U+0009 to U+000D. The metrics are `n_words`, `word_chars`
    (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    line) and `n_repeat_words` (words covered by a 5-gram that occurs more than once in the text).
    `base_failed` flags texts that are too short or too repetitive, regardless of score.

    A null text is treated as empty, and so is too short. Rows are scored independently, so
    duplicates are retained. Other columns are preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_computed_columns(
        docs,
        sanitize_text(),
        _METRICS_SCHEMA,
        lambda x: _compute_metrics(x, broadcast_model.value),
    )
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    fails_rules = (n_words < thresholds.min_words) | is_repetitive
    passes_filter = ~fails_rules & (col("quality_score") >= thresholds.min_score)
    return scored.withColumns({"base_failed": fails_rules, "kept": passes_filter})


def _compute_metrics(
    texts: pa.Array, model: LinearModel | None
) -> tuple[np.ndarray, ...]:
    words = split_words(texts)
    content, offsets = flatten_bytes(texts)
    return (
        np.diff(words.offsets),
        row_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
        ),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(content)), offsets)),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
        (
            model.probabilities(_extract_features(texts, words))[:, 1]
            if model
            else np.ones(len(texts))
        ),
    )


def _extract_features(texts: pa.Array, words: EncodedWords) -> SparseRows:
    """Return square roots of relative n-gram frequencies, which vary little with text length."""
    keys = chain(
        iter_ngram_keys(*to_code_points(texts), CHAR_NGRAM_SIZES),
        iter_ngram_keys(
            words.hashes().astype(np.uint32), words.offsets, WORD_NGRAM_SIZES
        ),
    )
    counts = count_ngrams(keys, len(texts))
    return counts.at_unit_length(np.sqrt(counts.values))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    row_ids = offsets_to_row_ids(lines_per_text.offsets.to_numpy())[has_word]
    codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    return np.bincount(
        row_ids[pd.Index(row_ids << 32 | codes).duplicated()], minlength=len(texts)
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    N-grams are extended one word at a time, given collision-free ids, and pruned once unique.
    """
    ngram_ids = offsets_to_row_ids(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(ngram_ids)) + REPEAT_NGRAM_SIZE <= words.offsets[1:][ngram_ids]
    )
    ngram_ids = ngram_ids[starts]
    for offset in range(REPEAT_NGRAM_SIZE):
        ngram_ids = pd.factorize(ngram_ids << 32 | words.codes[starts + offset])[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_covered[starts + offset] = True
    return row_sums(is_covered, words.offsets)
