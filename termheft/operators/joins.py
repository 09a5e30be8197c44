"""Skew-resistant joins for keys such as terms, where a few values account for most rows."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    from_json,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from termheft.sizing import (
    get_core_count,
    fits_broadcast,
    get_shuffle_partitions,
    estimate_task_count,
)
from termheft.sources.scratch import materialize, materialize_if_needed

SALTS_PER_TASK = 4
TILE_ROWS = 2000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    uses: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join `facts` to a smaller `lookup` table; `how` is inner, left, left_semi or left_anti.

    The lookup table is broadcast if its measured in-memory size allows. Otherwise both sides are
    shuffled, with the fact rows of hot keys salted and their lookup rows replicated to every salt.

    Each side is computed once. `uses` names a column of `lookup` with the number of fact rows per
    key. Without it the keys are counted from `facts`, which is materialized first if it is
    expensive to recompute.
    """
    keys = list(keys)
    lookup = materialize_if_needed(lookup, "lookup-table")
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    if uses:
        return salted_join(facts, lookup, keys, lookup, how, uses, spread_by)
    facts = materialize_if_needed(facts, "facts")
    return salted_join(facts, lookup, keys, facts, how, spread_by=spread_by)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_usage: DataFrame,
    how: str = "inner",
    uses: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Shuffle and join both sides, salting hot keys to spread their fact rows over several tasks.

    Hot keys are detected from `key_usage`, so that neither side needs a second pass. It holds the
    `keys` either once per fact row or with their fact row count in the column `uses`. The salt is
    derived from a row's partition id, and also from the column `spread_by` if given.
    """
    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    hot_keys = broadcast(
        find_hot_keys(
            key_usage.select(key_hash, uses or lit(1)).toDF("key_hash", "uses")
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            hot_keys, key_hash == col("key_hash"), "left"
        ).fillna(1, "key_salts")
        return with_salt_counts.withColumn("key_salt", salt).drop(
            "key_hash", "key_salts"
        )

    # A row stays in the same partition when its task is retried, so its salt is deterministic.
    salt_source = spark_partition_id() + (
        F.hash(spread_by).cast("long") if spread_by else 0
    )
    facts = with_salt(facts, pmod(salt_source, "key_salts"))
    lookup = with_salt(lookup, explode(sequence(lit(0), col("key_salts") - 1)))
    return facts.join(lookup.hint("merge"), [*keys, "key_salt"], how).drop("key_salt")


def find_hot_keys(key_usage: DataFrame) -> DataFrame:
    """Return `(key_hash, key_salts)` for keys whose `uses` would fill a large share of one task.

    Each hot key exceeds 1 / (SALTS_PER_TASK * shuffle partitions) of all uses, which bounds their
    number. A key's salt count is capped at its uses, so a large lookup row is never replicated more
    often than it appears in the join output.
    """
    n_slots = SALTS_PER_TASK * get_shuffle_partitions(key_usage.sparkSession)
    key_counts = key_usage.groupBy("key_hash").agg(F.sum("uses").alias("uses"))
    n_slots_needed = ceil(
        n_slots * try_divide("uses", key_usage.agg(F.sum("uses")).scalar())
    )
    n_salts = least(n_slots_needed, ceil("uses"))
    hot_keys = (
        key_counts.filter(n_salts > 1)
        .select("key_hash", n_salts.alias("key_salts"))
        .collect()
    )
    hot_keys_json = lit(json.dumps([row.asDict() for row in hot_keys]))
    entries = from_json(hot_keys_json, "array<struct<key_hash bigint, key_salts int>>")
    return key_usage.sparkSession.range(1, numPartitions=1).select(inline(entries))


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join that spreads the matches of hot keys over multiple tasks.

    For each key, both sides are hashed into buckets of about `tile_rows` rows. Each pair of a left
    and a right bucket forms a tile, and the tiles are distributed across the cluster.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).unionByName(
        right.select(key, lit(False).alias("is_left"))
    )
    bucket_counts = tagged_keys.groupBy(key).agg(
        ceil(count_if("is_left") / tile_rows).alias("down"),
        ceil(count_if(~col("is_left")) / tile_rows).alias("across"),
        count("*").alias("n_rows"),
    )
    bucket_counts = materialize(
        bucket_counts.filter(least("down", "across") > 0), "strips"
    )
    n_tasks = max(
        estimate_task_count(left),
        estimate_task_count(right),
        get_core_count(left.sparkSession),
    )

    def assign_tiles(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        return (
            lookup_join(df, bucket_counts, [key], uses="n_rows")
            .withColumn(bucket_col, pmod(xxhash64(*df.columns), bucket_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .drop("n_rows")
            .repartition(n_tasks, key, "down", "across")
        )

    joined = assign_tiles(left, "down", "across").join(
        assign_tiles(right, "across", "down").hint("merge"), [key, "down", "across"]
    )
    return joined.drop("down", "across")
