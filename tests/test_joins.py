import pytest
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    greatest,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
)

from termheft import TermMatrix
from termheft.operators.joins import (
    SALTS_PER_TASK,
    find_hot_keys,
    lookup_join,
    salted_join,
    tiled_join,
)
from termheft.operators.keywords import keyword_cooccurrence
from termheft.plans import products, stages
from termheft.sizing import (
    estimate_size_bytes,
    measure_size_bytes,
    get_shuffle_partitions,
)
from termheft.sources.scratch import materialize
from tests.odd_tables import generate_documents
from tests.support import (
    assert_tables_equal,
    documents,
    get_physical_plan,
    collect_sorted,
    settings,
)

BROADCAST_THRESHOLD_BYTES = 1000


@pytest.fixture
def small_budget(spark):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_THRESHOLD_BYTES)}
    ):
        yield


def skewed_join_key():
    """Return a join key that is 0 for a third of the rows and unmatched (-1) for another third."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, -1).otherwise(col("id"))
    return nullif(key, lit(2)).alias("key")


def with_reading_counter(table):
    """Return an equivalent DataFrame and an accumulator that counts rows as they are computed."""
    rows_read = table.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return table.mapInArrow(count_rows, table.schema), rows_read


@pytest.fixture
def facts(spark):
    return spark.range(3000).select(skewed_join_key(), "id")


@pytest.fixture
def table(spark):
    return spark.range(2500).select(
        (col("id") % 2000).alias("key"), col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    small_budget, facts, table, how
):
    joined = lookup_join(facts, table, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert_tables_equal(joined, facts.join(table, "key", how))


def test_lookup_join_below_broadcast_threshold_avoids_shuffle(facts, table):
    assert "hashpartitioning" not in get_physical_plan(
        lookup_join(facts, table, ["key"])
    )


def test_table_small_only_on_disk_is_not_broadcast(spark, facts):
    names = spark.range(5000).selectExpr("id AS key", "lpad(id, 1000, 'x') AS name")
    names = materialize(names, "names")
    assert estimate_size_bytes(names) < 1 << 20 < measure_size_bytes(names)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined = lookup_join(facts, names, ["key"])
        joined.collect()
    assert "SortMergeJoin" in get_physical_plan(joined).split("== Initial Plan ==")[0]


def test_measured_size_includes_nested_values(spark):
    text = lit("x" * 1000)
    nested = spark.range(1).select(array(*[struct(text)] * 2), create_map(text, text))
    assert 4000 < measure_size_bytes(nested.toDF("list", "map")) < 4200


def test_hot_keys_are_salted_even_if_unmatched(spark, small_budget, table):
    facts = spark.range(3000, numPartitions=32).select(skewed_join_key(), "id")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, no_aqe_conf):
        joined = lookup_join(facts, table, ["key"], "left")
        row_counts = collect_sorted(
            joined.groupBy("key", spark_partition_id()).count(), "count"
        )
    assert max(row_counts) < (250,)


def test_hot_key_count_is_bounded_by_task_count(spark):
    zipf = spark.range(1, 50_000).select("id", 1e6 / col("id")).toDF("key_hash", "uses")
    assert (
        0 < find_hot_keys(zipf).count() < SALTS_PER_TASK * get_shuffle_partitions(spark)
    )


def test_hot_key_in_single_partition_is_salted_by_another_column(
    spark, small_budget, table
):
    facts = spark.range(3000, numPartitions=1).select(skewed_join_key(), "id")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, no_aqe_conf):
        joined = lookup_join(facts, table, ["key"], "left", spread_by="id")
        row_counts = collect_sorted(
            joined.groupBy("key", spark_partition_id()).count(), "count"
        )
        assert_tables_equal(joined, facts.join(table, "key", "left"))
    assert max(row_counts) < (400,)


def test_salt_count_is_capped_by_key_frequency(spark):
    key_counts = spark.sql("VALUES (10L, 1), (20L, 3) AS load(key_hash, uses)")
    assert collect_sorted(find_hot_keys(key_counts)) == [(20, 3)]
    assert find_hot_keys(key_counts.filter("uses = 1")).isEmpty()


def test_salted_join_reads_each_side_once(facts, table):
    (left, n_left), (right, n_right) = map(with_reading_counter, (facts, table))
    assert_tables_equal(
        salted_join(left, right, ["key"], facts), facts.join(table, "key")
    )
    assert (n_left.value, n_right.value) == (facts.count(), table.count())


@pytest.mark.parametrize("uses", [None, "value"])
def test_chained_lookup_joins_compute_facts_once(small_budget, facts, table, uses):
    tracked_df, rows_read = with_reading_counter(facts)
    joined = lookup_join(tracked_df, table, ["key"], uses=uses).drop("value")
    lookup_join(joined, table, ["key"], uses=uses).collect()
    assert rows_read.value == facts.count()


def test_scoring_with_saved_weights_above_broadcast_threshold_tokenizes_once(
    spark, small_budget, tmp_path
):
    docs = documents(spark, *generate_documents(20))
    products.save_weights(TermMatrix.from_lines(docs), str(tmp_path))
    tracked_df, rows_read = with_reading_counter(docs)
    scores = products.score_with_saved_weights(tracked_df, str(tmp_path))
    assert scores.collect() and "SortMergeJoin" in get_physical_plan(scores)
    assert rows_read.value == docs.count()


def test_stages_above_broadcast_threshold_parse_each_relation_once(
    spark, small_budget, tmp_path
):
    def make_lines_df(file_name: str, line_format: str):
        return spark.range(100).selectExpr(
            f"'{file_name}' file_name", f"printf('{line_format}', id) line"
        )

    tf, rows_read = with_reading_counter(make_lines_df("part-0", "t%d\td\t0.5"))
    stages.tfidf_stage(spark, tf, make_lines_df("part-0", "t%d\t2"), str(tmp_path))
    assert rows_read.value == 100
    counts, rows_read = with_reading_counter(make_lines_df("tfraw-0", "t\td%d\t1"))
    stages.tf_stage(
        spark, counts.union(make_lines_df("doctotal-0", "d%d\t2")), str(tmp_path)
    )
    # The unioned lines are scanned once for counts and once for totals.
    assert rows_read.value == 200


def test_keyword_pairs_are_counted_once(spark, small_budget):
    plan = get_physical_plan(
        keyword_cooccurrence(
            TermMatrix.from_lines(documents(spark, *generate_documents(20)))
        )
    )
    assert plan.count("SortMergeJoin") == 2 and plan.count("FileScan") == 3


def test_tiled_join_distributes_hot_key_across_partitions(spark, small_budget):
    def make_skewed_df(value_col):
        return (
            spark.range(300)
            .select(greatest("id", lit(290)).alias("key"), "id")
            .toDF("key", value_col)
        )

    joined = tiled_join(make_skewed_df("a"), make_skewed_df("b"), "key", tile_rows=30)
    assert_tables_equal(joined, make_skewed_df("a").join(make_skewed_df("b"), "key"))
    partition_sizes = [
        n for _, n in collect_sorted(joined.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
