"""Sparse logistic regression and its calibration, fitted on a bounded sample of labelled texts."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termheft.llm.arrays import lengths_to_offsets, offsets_to_row_ids
from termheft.llm.batches import iter_slices
from termheft.llm.cluster import ship_library
from termheft.llm.ngrams import N_FEATURES, SparseRows

CALIBRATION_FOLD = 5
LOG_TEMPERATURES = np.linspace(-3, 3, 121)

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LinearModel:
    """A sparse linear model with one row of class `weights` for each of its nonzero `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        indices = self._slots.take(rows.features)
        active = np.flatnonzero(indices >= 0)
        indices, values, row_ids = (
            indices[active],
            rows.values[active],
            offsets_to_row_ids(rows.offsets)[active],
        )
        sums = [
            np.bincount(row_ids, values * x.take(indices), rows.n_rows)
            for x in self.weights.T
        ]
        return np.stack(sums, axis=1) + self.bias

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return softmax(self.logits(rows))

    def rescaled(self, factor: float, shift: np.ndarray | float = 0.0) -> "LinearModel":
        return replace(
            self, weights=self.weights * factor, bias=self.bias * factor + shift
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        indices = np.full(N_FEATURES, -1, np.int32)
        indices[self.features] = np.arange(len(self.features))
        return indices


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader (FTRL) with elastic-net penalties (McMahan et al., 2013).

    A small sample gets more than `epochs` passes, so that there are at least `min_updates` steps.
    """

    rate: float = 0.5
    smoothing: float = 0.02
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 2
    min_updates: int = 2000

    def fit(
        self, examples: Sequence[Example], labels: np.ndarray, n_classes: int
    ) -> LinearModel:
        """Fit a multinomial model one example at a time, treating the bias as an extra feature."""
        # The z and n accumulators of the paper: sums of adjusted and of squared gradients.
        z_acc = np.zeros((N_FEATURES + 1, n_classes), np.float32)
        n_acc = np.zeros_like(z_acc)
        bias_value = np.float32(0.1)
        rng = np.random.default_rng(0)
        for _ in range(max(self.epochs, -(-self.min_updates // max(len(examples), 1)))):
            for index in rng.permutation(len(examples)):
                features = np.append(examples[index][0], N_FEATURES)
                values = np.append(examples[index][1], bias_value)
                z = z_acc.take(features, axis=0)
                n = n_acc.take(features, axis=0)
                weights = self._leader(z, n)
                error = softmax(values @ weights)
                error[labels[index]] -= 1
                gradient = np.outer(values, error)
                new_n = n + gradient * gradient
                sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.rate
                z_acc[features], n_acc[features] = z + gradient - sigma * weights, new_n
        active = np.flatnonzero((np.abs(z_acc[:-1]) > self.l1).any(axis=1))
        bias = self._leader(z_acc[-1], n_acc[-1]) * bias_value
        weights = np.asfortranarray(self._leader(z_acc[active], n_acc[active]))
        return LinearModel(active, weights, bias)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def by_temperature(
    model: LinearModel, logits: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Calibrate by temperature scaling, minimizing cross-entropy on held-out labels.

    Targets are smoothed with one pseudo-count. Otherwise a sample with no misclassifications would
    drive the temperature to 0.
    """
    n_rows, n_classes = logits.shape
    targets = (n_rows * np.eye(n_classes)[labels] + 1 / n_classes) / (n_rows + 1)

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return model.rescaled(1 / float(min(np.exp(LOG_TEMPERATURES), key=loss)))


def by_sigmoid(
    model: LinearModel, logits: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Calibrate a binary model by Platt scaling on held-out labels (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = len(labels) - n_positive
    if not n_positive or not n_negative:
        return model
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.stack([logits[:, 1] - logits[:, 0], np.ones(len(labels))], axis=1)
    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, design.T @ (probs - targets))
    return model.rescaled(float(coefs[0]), np.array([0.0, coefs[1]]))


def fit_calibrated(
    sample: DataFrame,
    n_classes: int,
    featurize: Callable[[pa.Array], SparseRows],
    optimizer: FtrlOptimizer,
    calibrate: Callable[[LinearModel, np.ndarray, np.ndarray], LinearModel],
) -> LinearModel:
    """Fit a model on `(text, label)` rows in a single task. The caller must bound the row count.

    Every fifth example of each class is held out for calibration. If there are no examples, the
    model predicts a uniform distribution over the classes.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], np.empty(0, np.int64)
        for batch in batches:
            labels = np.append(labels, batch["label"].to_numpy())
            for rows in map(featurize, iter_slices(batch["text"])):
                examples += map(rows.row, range(rows.n_rows))
        is_holdout = np.zeros(len(labels), bool)
        for label in range(n_classes):
            is_holdout[
                np.flatnonzero(labels == label)[
                    CALIBRATION_FOLD - 1 :: CALIBRATION_FOLD
                ]
            ] = True
        train_examples = [examples[index] for index in np.flatnonzero(~is_holdout)]
        model = optimizer.fit(train_examples, labels[~is_holdout], n_classes)
        if is_holdout.any():
            logits = [
                model.logits(_to_sparse_row(*examples[index]))
                for index in np.flatnonzero(is_holdout)
            ]
            model = calibrate(model, np.concatenate(logits), labels[is_holdout])
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    ship_library(sample.sparkSession)
    sorted_sample = (
        sample.select("text", "label")
        .repartition(1)
        .sortWithinPartitions("text", "label")
    )
    model_rows = sorted_sample.mapInArrow(fit_partition, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else optimizer.fit([], np.empty(0), n_classes)
    )


def _to_sparse_row(features: np.ndarray, values: np.ndarray) -> SparseRows:
    return SparseRows(features, values, lengths_to_offsets(np.array([len(features)])))
