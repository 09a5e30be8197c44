"""Versioned Parquet tables with exactly-once batch commits.

A batch writes only its own rows, as a new `version=N` partition of every table, followed by a
commit marker. Readers only see versions that have a marker, so the tables are always consistent
with each other and partial writes are invisible. A store supports one writer at a time.

Rows are sorted by their key's hash `bucket`, so key lookups can skip data using Parquet statistics.
A *shard* is a range of buckets. Once enough versions accumulate, each batch is followed by the
compaction of one shard, so no batch ever rewrites the entire state.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise
from operator import or_
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod
from pyspark.sql.types import StructType

from termheft.operators.joins import lookup_join
from termheft.session import run_concurrently
from termheft.sizing import SMALL_INPUT_BYTES_PER_CORE, estimate_size_bytes
from termheft.sources.filesystem import SharedPath
from termheft.sources.tables import create_literal_df, create_table_writer

N_BUCKETS = 4096
N_SHARDS = 16
BUCKETS_PER_SHARD = N_BUCKETS // N_SHARDS
MAX_PUSHDOWN_RANGES = 64


@dataclass(frozen=True)
class AggregateTable:
    """A table whose batches are merged by key, using one aggregate function per column."""

    schema: str
    keys: Sequence[str]
    folds: Mapping[str, Callable[[str], Column]]

    def merge(self, df: DataFrame, base_version: Column) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.folds.items()
        ]
        return df.groupBy("bucket", *self.keys).agg(*agg_exprs)


@dataclass(frozen=True)
class UpsertTable:
    """A table in which a batch replaces all existing rows for the keys it contains.

    A row with a null `payload` column is a tombstone and is excluded from reads.
    """

    schema: str
    payload: str
    key: str = "doc_id"

    @property
    def keys(self) -> Sequence[str]:
        return [self.key]

    def merge(self, df: DataFrame, base_version: Column) -> DataFrame:
        updates = df.filter(col("version") > base_version)
        latest_versions = updates.groupBy(self.key).agg(
            F.max("version").alias("latest")
        )
        is_current = col("version") == coalesce("latest", base_version)
        return lookup_join(df, latest_versions, [self.key], "left").filter(is_current)


def with_tombstones(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Build an `UpsertTable` batch that deletes the keys in `keys_df` that have no rows in `df`."""
    return df.unionByName(keys_df, allowMissingColumns=True)


class Commit(NamedTuple):
    """A committed version.

    `kind` is either "batch", with the batch ID as `name`, or "shelf" for a shard compaction, with
    the shard number as `name`.
    """

    version: int
    kind: str
    name: str


class VersionedStore:
    """A group of tables under one root directory that are updated atomically."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, AggregateTable | UpsertTable],
        compact_after: int = 16,
    ):
        self.spark = spark
        self.root = root
        self.tables = tables
        self.compact_after = compact_after
        self._known: list[Commit] = []

    def commit(
        self, batch_id: str, build_batch: Callable[[], Mapping[str, DataFrame]]
    ) -> bool:
        """Write each table's rows from `build_batch`, unless the batch is already committed."""
        if not batch_id:
            raise ValueError("a batch needs a name")
        commits = self._commits()
        if any(commit[1:] == ("batch", batch_id) for commit in commits):
            return False
        self._write(Commit(len(commits), "batch", batch_id), build_batch())
        self._compact_if_due()
        return True

    def read(self, name: str, around: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally pruned to the buckets of the keys in `around`."""
        buckets = range(N_BUCKETS)
        if around is not None:
            buckets_df = around.select(_bucket_id(self.tables[name])).distinct()
            buckets = sorted(row.bucket for row in buckets_df.collect())
        return self._read(name, self._commits(), buckets)

    def snapshot(self, *names: str) -> dict[str, DataFrame]:
        """Read a consistent snapshot of the named tables, or of all tables by default."""
        commits = self._commits()
        return {
            name: self._read(name, commits, range(N_BUCKETS))
            for name in names or self.tables
        }

    def superseded(self) -> list[str]:
        """List the directories made obsolete by compaction, for a retention job to expire."""
        commits = self._commits()
        obsolete_versions = set(range(len(commits))).difference(
            *_get_live_versions(commits)
        )
        return [
            self._folder(name, version)
            for name in self.tables
            for version in sorted(obsolete_versions)
        ]

    def _compact_if_due(self) -> None:
        commits = self._commits()
        version_counts = [len(versions) for versions in _get_live_versions(commits)]
        if max(version_counts) >= self.compact_after:
            shard = version_counts.index(max(version_counts))
            buckets = range(shard * BUCKETS_PER_SHARD, (shard + 1) * BUCKETS_PER_SHARD)
            compacted = {
                name: self._read(name, commits, buckets) for name in self.tables
            }
            self._write(Commit(len(commits), "shelf", str(shard)), compacted)

    def _commits(self) -> list[Commit]:
        """List all commits. After the first listing, only newer markers are fetched."""
        commits = list(self._known)
        while markers := self._marker(
            f"{len(commits):010d}-*" if commits else "*"
        ).matches():
            for marker in markers:
                version, kind, name = marker.split("-", 2)
                commits.append(Commit(int(version), kind, unquote(name)))
        self._known = commits
        return commits

    def _read(
        self, name: str, commits: Sequence[Commit], buckets: Sequence[int]
    ) -> DataFrame:
        table = self.tables[name]
        live_versions = _get_live_versions(commits)
        shards = {bucket // BUCKETS_PER_SHARD for bucket in buckets}
        versions = sorted(
            {version for shard in shards for version in live_versions[shard]}
        )
        if not versions:
            return create_literal_df(self.spark, [], table.schema)
        df = (
            self.spark.read.schema(f"{table.schema}, bucket int, version int")
            .option("basePath", f"{self.root}/{name}")
            .parquet(*[self._folder(name, version) for version in versions])
        )
        base_version = lit([shard_versions[0] for shard_versions in live_versions])[
            expr(f"int(bucket div {BUCKETS_PER_SHARD})")
        ]
        columns = df.columns[:-2]
        df = df.filter(_build_bucket_filter(buckets) & (col("version") >= base_version))
        if len(versions) > 1:
            df = table.merge(df, base_version)
        if isinstance(table, UpsertTable):
            df = df.filter(col(table.payload).isNotNull())
        return df.select(*columns)

    def _write(self, commit: Commit, table_dfs: Mapping[str, DataFrame]) -> None:
        def write_table(name: str) -> None:
            schema = StructType.fromDDL(self.tables[name].schema)
            columns = [col(field.name).cast(field.dataType) for field in schema]
            df = table_dfs[name].select(*columns, _bucket_id(self.tables[name]))
            if estimate_size_bytes(df) > SMALL_INPUT_BYTES_PER_CORE:
                df = df.repartitionByRange("bucket", *schema.names[:2])
            writer = create_table_writer(df.sortWithinPartitions("bucket"))
            writer.mode("overwrite").parquet(self._folder(name, commit.version))

        run_concurrently(
            self.spark, *[partial(write_table, name) for name in self.tables]
        )
        marker = f"{commit.version:010d}-{commit.kind}-{quote(commit.name, safe='')}"
        self._marker(marker).make_marker()

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={version}"

    def _marker(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/commits/{name}")


def _bucket_id(table: AggregateTable | UpsertTable) -> Column:
    """Compute the hash bucket. Keys are hashed as strings, so lookups need not match their type."""
    keys = [col(key).cast("string") for key in table.keys]
    return pmod(F.hash(lit(0), *keys), lit(N_BUCKETS)).alias("bucket")


def _build_bucket_filter(buckets: Sequence[int]) -> Column:
    """Build a predicate that matches the given buckets.

    Parquet pushdown reduces a long IN list to its min and max, so a few range predicates covering
    the list are added to improve data skipping.
    """
    widest_pairs = sorted(pairwise(buckets), key=lambda pair: pair[0] - pair[1])[
        :MAX_PUSHDOWN_RANGES
    ]
    gaps = [(low, high) for low, high in widest_pairs if high > low + 1]
    bounds = [buckets[0], *chain(*sorted(gaps)), buckets[-1]]
    range_filter = reduce(or_, map(col("bucket").between, bounds[::2], bounds[1::2]))
    return (
        range_filter & expr(f"bucket in ({', '.join(map(str, buckets))})")
        if gaps
        else range_filter
    )


def _get_live_versions(commits: Sequence[Commit]) -> list[list[int]]:
    """Return each shard's live versions: its last compaction and all subsequent batches."""
    live_versions: list[list[int]] = [[] for _ in range(N_SHARDS)]
    for version, kind, name in commits:
        if kind == "shelf":
            live_versions[int(name)] = [version]
        else:
            for shard_versions in live_versions:
                shard_versions.append(version)
    return live_versions
