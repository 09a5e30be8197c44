from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, randn

from termheft.functions.scalars import round_for_ranking, round_significant, utc_day
from termheft.sources.tables import create_literal_df
from tests.support import collect_sorted, settings


def test_round_for_ranking_matches_decimal_rounding(spark):
    midpoints = (col("id") * 7919 + 0.5) / 1e9
    random_values = randn(1) * F.pow(10.0, col("id") % 40 - 20)
    df = spark.range(20_000).select(
        explode(array(midpoints, -midpoints, random_values)).alias("x")
    )
    assert df.filter(round_for_ranking("x") != F.round("x", 9)).isEmpty()


def test_round_significant_is_correct_across_magnitudes(spark):
    values = [1.23456789012e-7, 0.1 + 0.2, 999.9999999999, 1000.0, 98765432109876.0]
    df = create_literal_df(spark, [[value] for value in values], "x double")
    assert collect_sorted(df.select(round_significant("x"))) == [
        (float(f"{value:.8e}"),) for value in values
    ]


def test_utc_day_ignores_session_time_zone(spark):
    datetime_parts = [
        (1969, 12, 31, 23, 59),
        (2025, 3, 1, 23, 59, 59, 999999),
        (2025, 3, 2),
    ]
    timestamps = [[datetime(*parts, tzinfo=timezone.utc)] for parts in datetime_parts]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        days = collect_sorted(
            create_literal_df(spark, timestamps, "at timestamp").select(utc_day("at"))
        )
    assert days == [(date(*parts[:3]),) for parts in datetime_parts]
