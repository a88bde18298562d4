"""Skew-resistant ordered operations per key: running aggregates, row numbers and as-of joins.

A plain window sorts all rows of a key in one task. Here a hot key is range-partitioned into blocks,
using boundaries sampled from its own rows. The window runs within each block, and its result is
merged with an aggregate of the preceding blocks. Boundaries follow the data distribution, so a burst
at a single timestamp is split as effectively as evenly spread rows.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortflow.functions.dates import descending_time_key
from cohortflow.operators.skew import sample_rows, max_sample_rows
from cohortflow.sources.scratch import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate function paired with a function that merges two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[str, str], Column]


MAX = MergeableAggregate(F.max, F.greatest)
MIN = MergeableAggregate(F.min, F.least)
SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(F.col(left) + F.col(right), left, right)
)


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _deduplicate_by_sort(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate rows by reusing the sort that a window over ``order_cols`` needs, avoiding a hash aggregate."""
    other_cols = [
        name for name in df.columns if name not in (*partition_cols, *order_cols)
    ]
    dedup_window = Window.partitionBy(*partition_cols).orderBy(*order_cols, *other_cols)
    is_first = F.row_number().over(dedup_window) == F.rank().over(dedup_window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def assign_range_blocks(
    df: DataFrame, key: str, order_cols: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Add a ``_heavy`` hot key flag and a ``_block`` index that increases with ``order_cols`` (0 for other keys)."""
    sort_key = F.struct(*order_cols)
    sample_df = sample_rows(df.select(key, *order_cols), partitions)
    boundaries = sample_df.groupBy(key).agg(
        F.sort_array(F.collect_list(sort_key)).alias("_cuts")
    )
    is_hot_key = F.col("_cuts").isNotNull()
    # The sample size limits the number of boundaries, and therefore the number of blocks.
    blocks_df = df.join(F.broadcast(boundaries), key, "left").withColumns(
        {
            "_heavy": is_hot_key,
            "_position": F.when(is_hot_key, sort_key),
            "_block": F.lit(0),
        }
    )
    # Binary search for the number of boundaries at or before the row, one step per projection.
    for power in reversed(
        range(max_sample_rows(df.sparkSession, partitions).bit_length())
    ):
        step = 1 << power
        increment_sql = f"if(get(_cuts, _block + {step - 1}) <= _position, {step}, 0)"
        blocks_df = blocks_df.withColumn("_block", F.expr(f"_block + {increment_sql}"))
    # Exploding a single-element array stops Catalyst from inlining the search into joins and filters
    # on the block, which would double the expression size with every step.
    return blocks_df.select(
        *df.columns, "_heavy", F.explode(F.array("_block")).alias("_block")
    )


def aggregate_preceding_rows(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    aggregates: Mapping[str, tuple[MergeableAggregate, Column]],
    distinct: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add a column for each entry in ``aggregates``, computed over the preceding rows with the same key.

    The result is null for a key's first row. Rows are sorted ascending by ``order_cols`` and, with
    ``distinct``, deduplicated first. A null key is not split; wrap the key in a struct if null can be hot.
    The sort runs in ``partitions`` tasks, or in a number chosen by the session if omitted.
    """
    block_keys = [key, "_block"]
    blocks_df = assign_range_blocks(df, key, order_cols, partitions)
    repartitioned_df = (
        blocks_df.repartition(partitions, *block_keys)
        if partitions
        else blocks_df.repartition(*block_keys)
    )
    # Filter to hot keys before the block aggregates, since aggregating a struct sorts the input. Catalyst would
    # push a plain filter down to the scan, preventing those aggregates from reusing the deduplication shuffle.
    hot_df = (
        (repartitioned_df if distinct else blocks_df)
        .withColumn("_summarised", F.explode(F.array("_heavy")))
        .filter("_summarised")
    )
    window_input_df, hot_df = (
        (
            _deduplicate_by_sort(branch_df, block_keys, order_cols)
            if distinct
            else branch_df
        )
        for branch_df in (repartitioned_df, hot_df)
    )
    agg_exprs = (
        agg.aggregate(value).alias(name) for name, (agg, value) in aggregates.items()
    )
    block_aggs_df = hot_df.groupBy(*block_keys).agg(*agg_exprs)
    within_block_window = _preceding_rows_window(block_keys, order_cols)
    preceding_blocks_window = _preceding_rows_window([key], ["_block"])
    prefix_aggs_df = block_aggs_df.select(
        key,
        "_block",
        *(
            agg.aggregate(name)
            .over(preceding_blocks_window)
            .alias(f"_inherited_{name}")
            for name, (agg, _) in aggregates.items()
        ),
    )
    combined_exprs = [
        agg.combine(name, f"_inherited_{name}").alias(name)
        for name, (agg, _) in aggregates.items()
    ]
    return (
        window_input_df.withColumns(
            {
                name: agg.aggregate(value).over(within_block_window)
                for name, (agg, value) in aggregates.items()
            }
        )
        .join(F.broadcast(prefix_aggs_df), block_keys, "left")
        .select(*df.columns, *combined_exprs)
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1. Nulls form a group; with no ``group_cols``, numbering is global."""
    materialized_df = materialize(
        df.withColumn("_group", F.struct(F.lit(0).alias("_all"), *group_cols))
    )
    running_counts = aggregate_preceding_rows(
        materialized_df, "_group", order_cols, {"_earlier": (SUM, F.lit(1))}
    )
    return running_counts.select(
        *df.columns, (F.coalesce("_earlier", F.lit(0)) + 1).alias(output_col)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    forward: bool = False,
) -> DataFrame:
    """Join each distinct left row to the latest right row with the same key at or before its timestamp.

    With ``forward``, match the earliest right row at or after it instead. Ties are broken by the remaining
    right columns, taking the last in sort order, or the first with ``forward``. Unmatched rows get nulls.
    Both timestamps must be timezone-naive, and ``key`` must be the only column name the sides share.

    The two sides are unioned into one timeline per key, so the cost is linear in their sizes.
    """
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (key, right_time)),
    ]

    def select_with_sort_keys(
        df: DataFrame, time_col: str, is_left: bool, *columns: Column | str
    ) -> DataFrame:
        return df.select(
            *columns,
            (
                descending_time_key(F.col(time_col)) if forward else F.col(time_col)
            ).alias("_moment"),
            F.lit(is_left).alias("_is_left"),
            F.hash(*df.columns).alias("_tie"),
        )

    valid_right = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    timeline = select_with_sort_keys(left, left_time, True, *left.columns).unionByName(
        select_with_sort_keys(
            valid_right, right_time, False, key, F.struct(*right_cols).alias("_offer")
        ),
        allowMissingColumns=True,
    )
    aggregates = {"_match": (MIN if forward else MAX, F.col("_offer"))}
    matched_df = aggregate_preceding_rows(
        timeline, key, ["_moment", "_is_left", "_tie"], aggregates, distinct=True
    )
    return matched_df.filter("_is_left").select(*left.columns, "_match.*")
