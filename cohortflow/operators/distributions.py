"""Exact quantiles and histograms for a column of day counts.

Rows are pre-aggregated into a frequency table. The date range bounds its cardinality, so
downstream steps stay small regardless of input size.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.rates import count_rows, total

MEDIAN_AND_P90 = {"median_days": 0.5, "p90_days": 0.9}


def _count_values(df: DataFrame, column: str, weight: str | None) -> DataFrame:
    values = df.withColumn("value", F.col(column).cast("long")).filter(
        "value IS NOT NULL"
    )
    return values.groupBy("value").agg(count_rows(weight).alias("frequency"))


def compute_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float] = MEDIAN_AND_P90,
    weight: str | None = None,
) -> DataFrame:
    """Return one row with the count of non-null values and their linearly interpolated quantiles."""
    aggs = (
        F.percentile("value", quantile, F.col("frequency")).alias(name)
        for name, quantile in quantiles.items()
    )
    return _count_values(df, column, weight).agg(
        total("frequency").alias("mortgage_count"), *aggs
    )


def compute_histogram(
    df: DataFrame, column: str, bins: int = 40, weight: str | None = None
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum. The last bin includes its upper edge.

    If all values are equal, the range is padded by 0.5 on each side. Values are doubled so that binning
    uses integer arithmetic, which avoids floating-point errors at bin edges.
    """
    min_value, max_value = (
        agg_func("value").over(Window.partitionBy()) for agg_func in (F.min, F.max)
    )
    padding = (min_value == max_value).cast("long")
    frequencies = _count_values(df, column, weight).withColumns(
        {
            "start": 2 * min_value - padding,
            "span": 2 * (max_value - min_value + padding),
        }
    )
    assigned_bin = F.least(
        F.expr(f"(2 * value - start) * {bins} div span"), F.lit(bins - 1)
    )
    bin_number = F.col("bin_number")
    lower, upper = (
        (F.col("start") * bins + F.col("span") * edge) / (2 * bins)
        for edge in (bin_number, bin_number + 1)
    )
    return (
        frequencies.withColumn(
            "bin_number", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
        )
        .groupBy(bin_number, lower.alias("lower_edge"), upper.alias("upper_edge"))
        .agg(
            total(F.when(assigned_bin == bin_number, F.col("frequency"))).alias(
                "mortgage_count"
            )
        )
    )
