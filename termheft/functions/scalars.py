"""Numeric and date expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    date_from_unix_date,
    explode,
    floor,
    lit,
    log10,
    pmod,
    rint,
    unix_micros,
    when,
)

RANKING_DECIMALS = 9
MICROS_PER_DAY = 86_400_000_000


def round_for_ranking(col_name: str) -> Column:
    """Round a float column to nine decimals (half up) so summation order cannot affect ranks.

    Spark's `round` converts through strings and is slow, so it is used only for values that are
    very large or close to a rounding tie. Plain arithmetic gives the same result for the rest.
    """
    scale = 10.0**RANKING_DECIMALS
    scaled = col(col_name) * scale
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.49) & (F.abs(scaled) < 1e12)
    return when(use_fast_path, nearest / scale).otherwise(
        F.round(col_name, RANKING_DECIMALS)
    )


def round_significant(col_name: str, digits: int = RANKING_DECIMALS) -> Column:
    """Round a positive float column of any magnitude to `digits` significant digits."""
    exponent = floor(log10(col_name)) - (digits - 1)
    mantissa = floor(col(col_name) * F.pow(10.0, -exponent) + 0.5)
    return concat_ws("E", mantissa, exponent).cast("double")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(rint(midnight_micros / MICROS_PER_DAY).cast("int"))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse it instead of re-evaluating it."""
    return explode(array(expr))
