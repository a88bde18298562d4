"""DataFrame reshaping helpers shared by the reports."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.skew import force_sort_merge_join


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(
            right, allowMissingColumns=allow_missing_columns
        ),
        dfs,
    )


def stack(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per spec. Each spec maps output column names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def _one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    agg_func: Callable[[Column, str], Column],
    order_col: str,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), order_col).alias("_picked")
    )
    return deduplicated.selectExpr(
        *(
            f"`{name}`" if name in key_cols else f"_picked.`{name}`"
            for name in df.columns
        )
    )


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(df, key_cols, F.min_by, order_col)


def last_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` per key."""
    return _one_per_key(df, key_cols, F.max_by, order_col)


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    right_keys = force_sort_merge_join(
        right.select(*(F.col(name).alias(f"_other_{name}") for name in join_keys))
    )
    return left.join(
        right_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in join_keys],
        how,
    )


def with_total_row(counts: DataFrame, key_col: str, label: str | None) -> DataFrame:
    """Add an ``is_total`` flag and a grand total row summing all columns except ``key_col``, even for empty input."""
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts.columns
        if name != key_col
    ]
    grand_total = counts.agg(
        F.lit(label).cast("string").alias(key_col), F.lit(True).alias("is_total"), *sums
    )
    return grand_total.unionByName(counts.withColumn("is_total", F.lit(False)))


def fill_missing_periods(
    counts: DataFrame, period_col: str, series_col: str, count_col: str
) -> DataFrame:
    """Return a row for every series in each period that has any positive count, filling missing counts with 0.

    Only the periods are collected into a single array, whose size is bounded by the date range.
    The number of series is unbounded.
    """
    periods = (
        counts.filter(F.col(count_col) > 0).agg(F.collect_set(period_col)).scalar()
    )
    counts_by_series = counts.groupBy(series_col).agg(
        F.map_from_entries(F.collect_list(F.struct(period_col, count_col))).alias(
            "line"
        )
    )
    return (
        counts_by_series.withColumn("periods", periods)
        .select(F.explode("periods").alias(period_col), series_col, "line")
        .select(
            period_col,
            series_col,
            F.coalesce(F.try_element_at("line", period_col), F.lit(0)).alias(count_col),
        )
    )
