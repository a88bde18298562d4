"""Approximate dashboard metrics using fixed-size, mergeable sketches to avoid shuffling raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.attribution import get_complete_links
from cohortflow.operators.staging import filter_consumer_actions
from cohortflow.rules import ENGAGEMENT
from cohortflow.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Number of groups used to parallelize the first-level merge of frequent-item sketches.
_MERGE_GROUPS = 256


def estimate_active_consumers(events: DataFrame) -> DataFrame:
    """Estimate daily, rolling 28-day and cumulative distinct counts of engaged consumers.

    The window aggregations merge one sketch per calendar day.
    """
    daily_sketches = (
        filter_consumer_actions(events, *ENGAGEMENT)
        .groupBy("event_date")
        .agg(F.hll_sketch_agg("consumer_id", _REGISTER_BITS).alias("sketch"))
    )
    date_window = Window.orderBy(F.unix_date("event_date"))
    merged_sketch = F.hll_union_agg("sketch")
    return daily_sketches.select(
        "event_date",
        F.hll_sketch_estimate("sketch").alias("consumers_day"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-27, Window.currentRow))
        ).alias("consumers_28_days"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias(
            "consumers_to_date"
        ),
    )


def milestone_quantiles(cohort: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of days to intent and days to close for each lender."""
    quantiles = F.percentile_approx("days", [0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        cohort.selectExpr(
            "lender", "days_to_intent AS intent", "days_to_close AS close"
        )
        .unpivot("lender", ["intent", "close"], "milestone", "days")
        .filter("days IS NOT NULL")
        .groupBy("lender", "milestone")
        .agg(
            F.count("*").alias("mortgage_count"),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
        )
    )


def find_heavy_hitter_consumers(
    events: DataFrame, applicants: DataFrame, share: float = 0.001
) -> DataFrame:
    """Return every consumer with at least ``share`` of the event rows, and none with less than half that share.

    The sketch tracks ``20 / share`` consumers, which keeps its error below ``share / 6``. The filter
    threshold is midway between the two bounds.
    """
    max_items_tracked = int(20 / share)
    top_k = int(2 / share)
    partial_sketches = (
        events.filter("consumer_id IS NOT NULL")
        .withColumn("merge_group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(consumer_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("events"),
        )
    )
    # Estimates depend on the sketch merge order, so materialize them to keep both uses below consistent.
    # Grouping by a constant returns no rows, rather than an undefined sketch, when there are no events.
    heavy_hitters = materialize(
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("events").alias("events"),
        )
        .selectExpr(
            "events",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (consumer_id, estimated_events)",
        )
        .filter(F.col("estimated_events") >= 0.75 * share * F.col("events"))
        .drop("events")
    )
    # The sketch returns at most ``top_k`` consumers, which bounds the broadcast size.
    heavy_hitter_links = get_complete_links(applicants).join(
        F.broadcast(heavy_hitters), "consumer_id"
    )
    return (
        heavy_hitter_links.unionByName(heavy_hitters, allowMissingColumns=True)
        .groupBy("consumer_id", "estimated_events")
        .agg(F.count_distinct("mortgage_id").alias("linked_mortgages"))
    )
