import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, xxhash64

from termheft import TermMatrix
from termheft.models import axes, clusters, mixtures
from termheft.sources.tables import create_literal_df
from tests.brute_force import Corpus
from tests.odd_tables import generate_documents
from tests.support import documents, collect_sorted

LINES = generate_documents(150)
SUBJECTS = {doc_id: f"s{i % 3}" for i, (doc_id, _) in enumerate(LINES)}


@pytest.fixture(scope="module")
def matrix(spark):
    return TermMatrix.from_lines(documents(spark, *LINES))


def labels(spark, subjects):
    return create_literal_df(spark, subjects.items(), "doc_id string, topic string")


def cluster_purity(assignments: list[tuple]) -> float:
    """Return the fraction of `(doc_id, cluster)` rows that have their cluster's most common subject."""
    sizes = Counter((cluster, SUBJECTS[doc_id]) for doc_id, cluster in assignments)
    majority_sizes = {
        cluster: size
        for (cluster, _), size in sorted(sizes.items(), key=lambda item: item[1])
    }
    return sum(majority_sizes.values()) / len(assignments)


def test_clusters_match_subjects_and_are_saved(spark, matrix, tmp_path):
    clustering = clusters.cluster_documents(matrix, k=6)
    assert (
        cluster_purity(collect_sorted(clustering.members, "doc_id", "cluster")) > 0.95
    )
    clustering.save(str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "cluster_terms")).count() == 60
    saved_weight_sum = (
        spark.read.parquet(str(tmp_path / "centres")).agg(F.sum("weight")).first()[0]
    )
    assert saved_weight_sum == pytest.approx(sum(Corpus(LINES).vectors.values()).sum())


def test_long_seed_document_does_not_create_dominant_cluster(spark):
    lines = generate_documents(600, n_subjects=8, length=8)
    docs_by_hash = documents(spark, *lines).orderBy(xxhash64("doc_id"))
    lines += [(seed.doc_id, text) for seed in docs_by_hash.take(1) for _, text in lines]
    matrix = TermMatrix.from_lines(documents(spark, *lines))
    members = clusters.cluster_documents(matrix, k=8, restless_share=1).members
    assert (
        max(size for _, size in collect_sorted(members.groupBy("cluster").count()))
        < 200
    )


def test_fitted_topics_match_subjects(matrix):
    model = mixtures.fit_topics(matrix, n_topics=6, terms_per_topic=4)
    dominant_topics = model.mixes.groupBy("doc_id").agg(max_by("topic", "share"))
    assert cluster_purity(collect_sorted(dominant_topics)) > 0.9
    assert collect_sorted(model.terms, "topic", "rank") == [
        (t, r + 1) for t in range(6) for r in range(4)
    ]


def test_rare_term_topic_is_recovered_across_blocks(spark):
    rng = random.Random(0)
    rare_terms = [f"niche{i}" for i in range(900)] * 11
    rng.shuffle(rare_terms)
    planted_docs = [(f"planted{n}", " ".join(rare_terms[n::400])) for n in range(400)]
    matrix = TermMatrix.from_lines(
        documents(spark, *generate_documents(3600), *planted_docs)
    )
    assert matrix.weights.filter(
        "term like 'niche%' and df >= 0.003 * n_docs"
    ).isEmpty()

    model = mixtures.fit_topics(matrix, n_topics=4, block_cells=30_000)
    dominant_topics = collect_sorted(
        model.mixes.groupBy("doc_id").agg(max_by("topic", "share"))
    )
    (topic, size), *_ = Counter(
        t for d, t in dominant_topics if d.startswith("planted")
    ).most_common()
    assert size > 380 and sum(t == topic for _, t in dominant_topics) < 420
    assert all(
        term.startswith("niche")
        for t, _, term, _ in collect_sorted(model.terms)
        if t == topic
    )


def test_latent_axes_are_orthonormal_for_low_rank_matrix(spark):
    lines = [(f"d{n}", LINES[n % 2][1]) for n in range(12)] + [("apart", "unshared")]
    model = axes.fit_latent_axes(
        TermMatrix.from_lines(documents(spark, *lines)), n_axes=5
    )
    corpus = Corpus(lines)
    loadings = np.zeros((5, len(corpus.terms)))
    for axis, term, loading in collect_sorted(model.loadings):
        loadings[axis - 1, corpus.terms.index(term)] = loading
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(5), atol=1e-8)
    coordinates = dict(collect_sorted(model.coordinates))
    for doc_id, vector in corpus.vectors.items():
        np.testing.assert_allclose(coordinates[doc_id], loadings @ vector, atol=1e-9)
    assert np.linalg.norm(coordinates["d0"]) == pytest.approx(1)
