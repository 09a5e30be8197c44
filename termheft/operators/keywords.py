"""Keyword analyses: distinctive terms, diffs, co-occurrence, centrality and document grouping."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log,
    sort_array,
    when,
)

from termheft.operators.graph import connected_components, page_rank
from termheft.operators.joins import lookup_join
from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import top_k_by_score
from termheft.session import run_concurrently
from termheft.sources.relations import DEFAULT_TOP_N
from termheft.sources.scratch import materialize


def distinctive_terms(matrix: TermMatrix, k: int = 20) -> DataFrame:
    """Return the `k` terms that best distinguish each corpus from the whole collection.

    `share` is a term's mean tf in the corpus and `overall` is its mean tf in the collection. The
    score is the term's contribution to the Kullback-Leibler divergence between the two.
    """
    corpus_stats, n_docs = run_concurrently(
        matrix.spark, lambda: matrix.weights, lambda: matrix.n_docs
    )
    global_stats = corpus_stats.groupBy("term").agg(
        (F.sum("mass") / n_docs).alias("overall"), count("*").alias("n_corpora")
    )
    scored = (
        lookup_join(corpus_stats, global_stats, ["term"], uses="n_corpora")
        .withColumn("share", col("mass") / col("n_docs"))
        .withColumn("score", col("share") * log(col("share") / col("overall")))
    )
    ranked = top_k_by_score(scored, k, matrix.per, "score", "term")
    return ranked.select(*matrix.per, "rank", "term", "share", "overall", "score")


def diff_keywords(
    before: TermMatrix, after: TermMatrix, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the keywords `added` or `dropped` per document between two versions of a corpus."""
    old_keywords, new_keywords = run_concurrently(
        before.spark, lambda: before.keywords(top_n), lambda: after.keywords(top_n)
    )
    delta = col("balance")
    return (
        old_keywords.withColumn("balance", lit(-1))
        .unionByName(new_keywords.withColumn("balance", lit(1)))
        .groupBy("doc_id", "term")
        .agg(F.sum(delta).alias("balance"))
        .filter(delta != 0)
        .select(
            "doc_id",
            "term",
            when(delta > 0, "added").otherwise("dropped").alias("change"),
        )
    )


def keyword_cooccurrence(
    matrix: TermMatrix, top_n: int = DEFAULT_TOP_N, min_docs: int = 2
) -> DataFrame:
    """Return keyword pairs that co-occur in at least `min_docs` documents, with their lift."""
    keywords = materialize(matrix.keywords(top_n).select("doc_id", "term"), "keywords")
    pairs = _count_keyword_pairs(keywords, top_n).filter(col("weight") >= min_docs)
    doc_counts = materialize(keywords.groupBy("term").count(), "popularity")
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, doc_counts.toDF(side, f"n_{side}"), [side], uses=f"n_{side}"
        )
    count_product = col("n_a").cast("double") * col("n_b")
    return pairs.select(
        col("a").alias("term_a"),
        col("b").alias("term_b"),
        col("weight").alias("n_docs"),
        (col("weight") * float(matrix.n_docs) / count_product).alias("lift"),
    )


def keyword_centrality(
    matrix: TermMatrix, top_n: int = DEFAULT_TOP_N, steps: int = 20
) -> DataFrame:
    """Return each keyword's PageRank `score` in the keyword co-occurrence graph."""
    edges = _count_keyword_pairs(matrix.keywords(top_n), top_n)
    return page_rank(edges, steps).withColumnRenamed("node", "term")


def group_by_shared_keywords(
    matrix: TermMatrix, top_n: int = DEFAULT_TOP_N, min_shared: int = 3
) -> DataFrame:
    """Group documents into connected components, linking those that share `min_shared` keywords.

    Documents with the same keyword set are linked to the one with the smallest id instead of
    pairwise, so the edge count grows linearly with the corpus however common a set is.
    """
    keyword_sets = materialize(
        _keyword_combinations(matrix.keywords(top_n), top_n, min_shared), "keyword-sets"
    )
    representatives = keyword_sets.groupBy("terms").agg(
        F.min("doc_id").alias("b"), count("*").alias("n_docs")
    )
    edges = lookup_join(
        keyword_sets,
        representatives.filter(col("n_docs") > 1),
        ["terms"],
        uses="n_docs",
    )
    components = connected_components(
        edges.select(col("doc_id").alias("a"), "b").distinct()
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    members = lookup_join(components, groups, ["component"], uses="family_size")
    return matrix.totals.join(members, col("doc_id") == col("node"), "left").select(
        "doc_id",
        coalesce("family_id", "doc_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def _keyword_combinations(keywords: DataFrame, top_n: int, size: int) -> DataFrame:
    """Return `(doc_id, terms)` for each sorted `size`-subset of a document's `top_n` keywords."""
    subsets = [
        array(*[get("terms", position) for position in positions])
        for positions in combinations(range(max(top_n, size)), size)
    ]
    return (
        keywords.groupBy("doc_id")
        .agg(sort_array(collect_list("term")).alias("terms"))
        .select("doc_id", explode(array(*subsets)).alias("terms"))
        .filter(get("terms", size - 1).isNotNull())
    )


def _count_keyword_pairs(keywords: DataFrame, top_n: int) -> DataFrame:
    pairs = _keyword_combinations(keywords, top_n, 2)
    pair_cols = get("terms", 0).alias("a"), get("terms", 1).alias("b")
    return pairs.groupBy(*pair_cols).agg(count("*").alias("weight"))
