"""Connected components over edges between integer ids, each labelled by its smallest id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from termheft.llm.batches import rebatch_by_size
from termheft.llm.cluster import ship_library
from termheft.operators.joins import lookup_join
from termheft.sources.scratch import materialize

EDGES_PER_TASK = 1 << 20


def find_component_roots(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given `(doc_id, other)` edges, return one edge from each id to its component's smallest id.

    The root itself gets no row. Each task holds at most about `edges_per_task` edges and contracts
    them into star graphs. The stars are then merged across tasks, and the process repeats until
    they are disjoint.
    """
    ship_library(links.sparkSession)

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _contract_to_stars,
            rebatch_by_size(batches, "doc_id", 8 * (edges_per_task + 1)),
        )

    def contract(df: DataFrame) -> DataFrame:
        return df.mapInArrow(contract_batches, "doc_id long, other long")

    links = links.select("doc_id", "other")
    while (n_tasks := links.count() // edges_per_task + 1) > 1:
        stars = materialize(
            contract(contract(links).repartition(n_tasks, "doc_id")), "stars"
        )
        parents = stars.groupBy(col("doc_id").alias("other")).agg(
            F.min("other").alias("above")
        )
        parents = materialize(parents, "parents")
        joined = materialize(lookup_join(stars, parents, ["other"], "left"), "stars")
        n_edges, n_updated = joined.agg(count("*"), count("above")).first()
        links = joined.select("doc_id", coalesce("above", "other").alias("other"))
        if not n_updated and n_edges == parents.count():
            return links
        links = links.distinct()
    return materialize(contract(links.repartition(n_tasks)), "stars")


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find with path compression and return an edge from each non-root id to its root."""
    ids, endpoints = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    non_roots = np.flatnonzero(parent != np.arange(len(ids)))
    return pa.record_batch({"doc_id": ids[non_roots], "other": ids[parent[non_roots]]})
