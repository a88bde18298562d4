"""Mortgage funnel counts and conversion metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.aliases import stage_label, stage_number
from cohortflow.functions.dates import (
    in_reporting_window,
    relative_month_number,
    month_start,
    window_months,
)
from cohortflow.functions.rates import count_rows, percent, total, apply_weight
from cohortflow.operators.attribution import get_complete_links, join_holders
from cohortflow.operators.cohorts import get_mortgage_emails
from cohortflow.operators.engagement import STAGE_FLAG_COLUMNS
from cohortflow.operators.ordering import as_of_join
from cohortflow.operators.reshape import stack, union_all
from cohortflow.operators.skew import salted_join
from cohortflow.operators.staging import Book, filter_consumer_actions
from cohortflow.rules import ENGAGEMENT, STAGE_CODES, STAGES
from cohortflow.sources.scratch import materialize


def sum_flags(
    df: DataFrame, flags: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the rows that have each 0/1 flag set."""
    totals = df.agg(*(total(apply_weight(name, weight)).alias(name) for name in flags))
    return totals.unpivot([], list(flags), "flag", "total")


def universe_waterfall(base: DataFrame, events: DataFrame) -> DataFrame:
    """Count the mortgages that meet each of six conditions, applied independently rather than cumulatively."""
    flag_sums = (
        F.sum(name).alias(name) for name in ("in_cohort", "had_intent", "is_switched")
    )
    # Pre-aggregate by consumer so that all mortgages with a null consumer_id collapse into one row.
    by_consumer = base.groupBy("consumer_id").agg(
        F.count("*").alias("held"), *flag_sums
    )
    active_consumers = (
        events.select("consumer_id").distinct().withColumn("active", F.lit(True))
    )
    mortgage_count = F.col("held")
    universes = {
        "All mortgages": mortgage_count,
        "Has a consumer (in applicants)": F.when(
            F.col("consumer_id").isNotNull(), mortgage_count
        ),
        "Has at least one event (via consumer)": F.when(
            F.col("active"), mortgage_count
        ),
        "Has first email_sent (cohort)": "in_cohort",
        "Showed intent": "had_intent",
        "Switched": "is_switched",
    }
    sizes = by_consumer.join(active_consumers, "consumer_id", "left").agg(
        F.array(*map(total, universes.values())).alias("sizes")
    )
    rows = (
        {
            "sort_position": position + 1,
            "universe": universe,
            "mortgage_count": F.col("sizes")[position],
        }
        for position, universe in enumerate(universes)
    )
    pct_of_total = F.bround(percent("mortgage_count", F.col("sizes")[0]), 1)
    return (
        stack(sizes, rows, keep=["sizes"])
        .withColumn("pct_of_total", pct_of_total)
        .drop("sizes")
    )


def _count_by_stage(
    cohort: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and stage, with the stage's count and a ``counts`` array of all six stages."""
    stage_totals = (total(apply_weight(name, weight)) for name in STAGE_FLAG_COLUMNS)
    counts = cohort.groupBy(*keys).agg(F.array(*stage_totals).alias("counts"))
    stage_num = F.col("pos") + 1
    return counts.select(
        "*", F.posexplode("counts").alias("pos", "mortgage_count")
    ).withColumns(
        {"stage_number": stage_num, "stage": stage_label(stage_num, STAGE_CODES)}
    )


def funnel_conversion(cohort: DataFrame, weight: str | None = None) -> DataFrame:
    """Count emailed mortgages at each stage and compute the percentage change from the previous stage.

    Stages can be skipped, so a later stage may have a higher count and a negative ``drop_pct``.
    """
    previous_count = F.get("counts", F.col("pos") - 1)
    pct_change = percent(F.col("mortgage_count") - previous_count, previous_count)
    return _count_by_stage(cohort, weight=weight).select(
        "stage_number",
        "stage",
        stage_label(F.col("stage_number")).alias("stage_label"),
        "mortgage_count",
        percent("mortgage_count", F.col("counts")[0]).alias("pct_of_total"),
        pct_change.alias("stage_to_stage"),
        F.when(previous_count == 0, 0.0).otherwise(0.0 - pct_change).alias("drop_pct"),
    )


def compute_funnel_by_lender(cohort: DataFrame, weight: str | None = None) -> DataFrame:
    """Count emailed mortgages per non-null lender and stage, with their percentage of the lender's cohort."""
    pct_of_lender = percent("mortgage_count", F.col("counts")[0]).alias("pct_of_lender")
    counts = _count_by_stage(
        cohort.filter("lender IS NOT NULL"), "lender", weight=weight
    )
    return counts.select(
        "lender", "stage_number", "stage", "mortgage_count", pct_of_lender
    )


def compute_outcome_by_stage(base: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the distribution of mortgage states by highest stage reached, including zero counts."""
    stage = F.col("funnel_stage_reached")
    stage_counts = F.array(
        *(
            count_rows(weight, stage == stage_num)
            for stage_num in range(len(STAGE_CODES))
        )
    )
    return (
        base.filter("mortgage_state IS NOT NULL")
        .groupBy("mortgage_state")
        .agg(stage_counts.alias("by_stage"))
        .select(
            "mortgage_state",
            F.posexplode("by_stage").alias("funnel_stage_reached", "mortgage_count"),
        )
        .withColumn(
            "stage_size", F.sum("mortgage_count").over(Window.partitionBy(stage))
        )
        .filter("stage_size > 0")
        .select(
            stage,
            stage_label(stage).alias("funnel_stage_label"),
            "mortgage_state",
            "mortgage_count",
            percent("mortgage_count", "stage_size").alias("pct_of_stage"),
        )
    )


def filter_actions_in_windows(events: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the time and ``stage`` of engagement events in months 1 to 3 of any ``first_email_time`` of their consumer."""
    month = F.explode(window_months("first_email_time")).alias("event_month")
    consumer_months = holdings.select("consumer_id", month).distinct()
    actions = filter_consumer_actions(events, *ENGAGEMENT).select(
        "consumer_id", "event_time", stage_number().alias("stage")
    )
    actions_with_month = actions.withColumn("event_month", month_start("event_time"))
    actions_in_window = salted_join(
        actions_with_month,
        consumer_months,
        "consumer_id",
        "left_semi",
        like=actions,
        also=["event_month"],
    )
    return actions_in_window.drop("event_month")


def ordered_funnel(book: Book) -> DataFrame:
    """Return the highest stage each emailed mortgage reaches in months 1 to 3 when stages must occur in order.

    Each step uses an as-of join to find the next event of that stage for every holder of a mortgage
    still in the funnel. Events are never fanned out to mortgages, so the cost stays linear even for a
    consumer with many of both. Events outside all of their consumer's windows are filtered out first.
    """
    first_emails = (
        get_mortgage_emails(book.events)
        .groupBy("mortgage_id")
        .agg(F.min("event_time").alias("first_email_time"))
    )
    emailed_mortgages = materialize(
        book.mortgages.select("mortgage_id").join(first_emails, "mortgage_id")
    )
    is_in_window = in_reporting_window(
        relative_month_number("first_email_time", "event_time")
    )

    stage_df = emailed_mortgages.withColumns(
        {"ordered_stage": F.lit(1), "reached_at": F.col("first_email_time")}
    )
    stage_dfs = [stage_df]
    remaining_holders = materialize(
        join_holders(stage_df, get_complete_links(book.applicants))
    )
    actions = materialize(
        filter_actions_in_windows(book.events, remaining_holders), partition_by="stage"
    )
    for stage in range(2, len(STAGES) + 1):
        if stage > 2:
            remaining_holders = materialize(
                join_holders(
                    stage_df, remaining_holders.select("mortgage_id", "consumer_id")
                )
            )
            stage_dfs.append(remaining_holders.drop("consumer_id"))
        stage_actions = actions.filter(F.col("stage") == stage).drop("stage")
        stage_df = (
            as_of_join(
                remaining_holders,
                stage_actions,
                "consumer_id",
                "reached_at",
                "event_time",
                forward=True,
            )
            .filter(is_in_window)
            .groupBy("mortgage_id", "first_email_time")
            .agg(
                F.lit(stage).alias("ordered_stage"),
                F.min("event_time").alias("reached_at"),
            )
        )

    max_aggs = (F.max(name).alias(name) for name in ("ordered_stage", "reached_at"))
    return (
        union_all([*stage_dfs, stage_df])
        .groupBy("mortgage_id", "first_email_time")
        .agg(*max_aggs)
    )
