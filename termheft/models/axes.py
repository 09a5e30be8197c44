"""Latent semantic analysis (LSA): a truncated SVD of the TF-IDF matrix.

The axes are computed by randomized subspace iteration (Halko, Martinsson and Tropp, "Finding
structure with randomness", 2011). Only square matrices of the subspace dimension are collected to
the driver. The energy of an axis is its squared singular value.
"""

import warnings
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    lit,
    pandas_udf,
    posexplode,
    transform,
)

from termheft.models.sparse import UnitVectors, build_factor_array
from termheft.operators.matrix import TermMatrix
from termheft.session import run_concurrently
from termheft.sources.scratch import materialize
from termheft.sources.tables import publish_table

# Spectral shift, relative to the top energy, that keeps the basis full rank on a low-rank matrix.
MIN_ENERGY_RATIO = 1e-6


@dataclass(frozen=True)
class LatentAxes:
    """LSA results: `loadings` as `(axis, term, loading)` and `coordinates` as `(doc_id, coordinates)`."""

    loadings: DataFrame
    coordinates: DataFrame

    def save(self, base: str) -> "LatentAxes":
        """Publish both tables and return a `LatentAxes` backed by the saved tables."""
        return LatentAxes(
            *run_concurrently(
                self.loadings.sparkSession,
                lambda: publish_table(self.loadings, base, "axes"),
                lambda: publish_table(self.coordinates, base, "coordinates"),
            )
        )


def fit_latent_axes(
    matrix: TermMatrix,
    n_axes: int = 20,
    min_df: int = 5,
    n_oversamples: int = 12,
    tolerance: float = 0.05,
    max_passes: int = 30,
) -> LatentAxes:
    """Fit orthonormal axes over terms in at least `min_df` documents, ranked from 1 by descending energy."""
    vectors = UnitVectors.of(matrix, min_df)
    width = min(n_axes + n_oversamples, vectors.terms.count())
    n_axes = min(n_axes, width)
    zero_vector = array_repeat(lit(0.0), n_axes)
    if n_axes:
        with vectors.entries.resident():
            basis = _fit_dominant_subspace(
                vectors, width, n_axes, tolerance, max_passes
            )
    else:
        basis = vectors.terms.select("term_key", zero_vector.alias("factor"))
    loadings = basis.join(vectors.terms, "term_key").select(
        "term", posexplode("factor").alias("column", "loading")
    )
    projected_docs = vectors.docs.join(
        vectors.project(basis, n_axes), "doc_key", "left"
    )
    return LatentAxes(
        loadings.select((col("column") + 1).alias("axis"), "term", "loading"),
        projected_docs.select(
            "doc_id", coalesce("factor", zero_vector).alias("coordinates")
        ),
    )


def _fit_dominant_subspace(
    vectors: UnitVectors, width: int, n_axes: int, tolerance: float, max_passes: int
) -> DataFrame:
    """Run subspace iteration until the estimated relative energy gain left is within `tolerance`.

    On the flattest spectra the remaining gain decays like 1/p over p passes, so it is p - 1 times
    the last gain. On steeper spectra it is smaller. The initial basis is random noise weighted
    towards frequent terms.

    Each pass corrects the errors of the previous one, so factors can be shuffled in single
    precision. The basis is stored and orthonormalized in double precision.
    """
    noise = build_factor_array(
        "sqrt(df) * xxhash64({}, term) / pow(2, 63)", range(width)
    )
    basis = vectors.terms.select("term_key", noise.alias("factor"))
    captured_energy = 0.0
    precision = vectors.entries.precision
    for iteration in range(1, max_passes + 1):
        basis = materialize(basis, "basis")
        projection = materialize(vectors.project(basis, width, precision), "image")
        energies, rotation = _rayleigh_ritz(basis, projection, width)
        previous_energy = captured_energy
        captured_energy = energies[:n_axes].sum()
        remaining_gain = max(iteration - 1, 1) * (captured_energy - previous_energy)
        if remaining_gain <= tolerance * captured_energy:
            break
        if iteration == max_passes:
            warnings.warn(
                f"the axes have not settled after {max_passes} passes", stacklevel=3
            )
            break
        shift = float(MIN_ENERGY_RATIO * energies[0])
        scaled_basis = basis.withColumn(
            "factor", transform("factor", lambda value: shift * value)
        )
        next_basis = vectors.gather(projection, width, precision, plus=scaled_basis)
        basis = _rotate(next_basis, rotation / (energies + shift))
    return materialize(_rotate(basis, rotation[:, :n_axes]), "axes")


def _rayleigh_ritz(
    basis: DataFrame, projection: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order and the map from `basis` to the unit Ritz vectors."""
    basis_gram, projection_gram = run_concurrently(
        basis.sparkSession,
        lambda: _gram_matrix(basis, width),
        lambda: _gram_matrix(projection, width),
    )
    whitening = np.linalg.inv(np.linalg.cholesky(basis_gram)).T
    eigenvalues, eigenvectors = np.linalg.eigh(
        whitening.T @ projection_gram @ whitening
    )
    return np.maximum(eigenvalues[::-1], 0), whitening @ eigenvectors[:, ::-1]


def _gram_matrix(factors: DataFrame, width: int) -> np.ndarray:
    """Compute the pairwise dot products of a factor table's columns."""

    def compute_partial_grams(batches):
        for batch in batches:
            block = np.stack(batch["factor"])
            yield pd.DataFrame(
                {"cell": range(width * width), "value": (block.T @ block).ravel()}
            )

    partials = factors.select("factor").mapInPandas(
        compute_partial_grams, "cell long, value double"
    )
    gram = np.zeros(width * width)
    for cell, value in partials.groupBy("cell").sum("value").collect():
        gram[cell] = value
    return gram.reshape(width, width)


def _rotate(factors: DataFrame, rotation: np.ndarray) -> DataFrame:
    @pandas_udf("array<double>")
    def apply_rotation(factor: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(factor) @ rotation))

    return factors.withColumn("factor", apply_rotation("factor"))
