"""Streaming jobs that maintain mortgage-level and lender-level tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.aliases import has_any_kind, kinds_to_bitmask
from cohortflow.functions.dates import relative_month_number
from cohortflow.operators import engagement
from cohortflow.operators.attribution import get_complete_links, fan_out_facts
from cohortflow.operators.cohorts import first_emails
from cohortflow.operators.follow_up import build_intent_alerts, get_open_mortgage_links
from cohortflow.operators.lookup import bloom_prefilter
from cohortflow.operators.marts import lender_book
from cohortflow.operators.staging import (
    filter_consumer_actions,
    stage_events,
    stage_mortgages,
)
from cohortflow.plans.current_marts import get_rows_to_upsert, open_current_table
from cohortflow.plans.inputs import read_applicants, read_mortgages
from cohortflow.rules import EMAIL, ENGAGEMENT, INTENT
from cohortflow.sources.extracts import read_table
from cohortflow.sources.scratch import materialize, temporary_tables
from cohortflow.sources.tables import Warehouse
from cohortflow.sources.totals import update_totals
from cohortflow.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    drop_already_stored_events,
    read_stream,
    run_stream,
)

_PROGRESS_METRICS = (*engagement.MONTH_FLAG_COLUMNS, "funnel_stage_reached")
_PROGRESS_SCHEMA = "mortgage_id long, cohort_month date, " + ", ".join(
    f"{name} int" for name in _PROGRESS_METRICS
)


def _merge_monthly_masks(left: DataFrame, right: DataFrame) -> DataFrame:
    grouped = left.unionByName(right, allowMissingColumns=True).groupBy(
        "mortgage_id", "event_month"
    )
    return grouped.agg(F.bit_or("kinds").alias("kinds"))


def _build_monthly_masks(events: DataFrame, links: DataFrame) -> DataFrame:
    """Build a bitmask per mortgage and calendar month from its holders' engagement and its first email."""
    consumer_months = engagement.aggregate_consumer_months(events, ENGAGEMENT)
    engagement_masks = fan_out_facts(
        consumer_months, bloom_prefilter(links, consumer_months, "consumer_id")
    )
    email_masks = first_emails(events).withColumns(
        {"event_month": F.col("cohort_month"), "kinds": F.lit(kinds_to_bitmask(EMAIL))}
    )
    return _merge_monthly_masks(engagement_masks, email_masks)


def _compute_funnel_progress(months: DataFrame) -> DataFrame:
    """Compute each emailed mortgage's cohort, monthly flags and highest funnel stage from its full monthly history."""
    email_month = F.when(has_any_kind(F.col("kinds"), EMAIL), F.col("event_month"))
    mortgage_masks = (
        months.withColumn(
            "cohort_month", F.min(email_month).over(Window.partitionBy("mortgage_id"))
        )
        .filter("cohort_month IS NOT NULL")
        .withColumn(
            "month_number", relative_month_number("cohort_month", "event_month")
        )
        .groupBy("mortgage_id", "cohort_month")
        .agg(*engagement.monthly_bitmask_aggs())
    )
    stage_flags = {
        "reached_email_sent": F.lit(1),
        **engagement.reached_stage_flags(ENGAGEMENT),
    }
    flagged = mortgage_masks.withColumns(
        {**engagement.monthly_engagement_flags(ENGAGEMENT), **stage_flags}
    )
    return engagement.with_highest_stage(flagged).select(
        "mortgage_id", "cohort_month", *_PROGRESS_METRICS
    )


def stream_funnel_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the monthly engagement flags and highest funnel stage of every emailed mortgage.

    Engagement may arrive before its email, and a late email can shift the cohort window, so state lives
    in a table of activity bitmasks per calendar month. Merging bitmasks is idempotent, which makes
    micro-batch replays safe. Only new or changed bitmasks and progress rows are written.
    """
    warehouse = Warehouse(spark, output)
    activity_table = warehouse.table(
        "monthly_activity", "mortgage_id long, event_month date, kinds int"
    )
    progress_table = warehouse.table("funnel_progress", _PROGRESS_SCHEMA)
    mortgage_ids = read_mortgages(spark, data_dir).select("mortgage_id")
    links = get_complete_links(read_applicants(spark, data_dir))

    def process_batch(events: DataFrame, _: int) -> None:
        with temporary_tables() as materialize_temp:
            incoming = materialize_temp(
                _build_monthly_masks(stage_events(events), links)
            )
            merged_masks = _merge_monthly_masks(
                activity_table.lookup(incoming, "mortgage_id"), incoming
            )
            activity = materialize_temp(
                merged_masks.join(
                    bloom_prefilter(mortgage_ids, incoming, "mortgage_id"),
                    "mortgage_id",
                )
            )
            progress_table.upsert_changed(
                materialize_temp(_compute_funnel_progress(activity)), "mortgage_id"
            )
            activity_table.upsert_changed(activity, "mortgage_id", "event_month")

    events = read_stream(spark, data_dir, "consumer_events", pace)
    run_stream(
        events.writeStream.foreachBatch(process_batch),
        warehouse,
        "funnel_progress",
        pace,
    )
    return progress_table.read()


def stream_intent_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Emit one alert per open mortgage for each intent event from one of its holders."""
    links = materialize(
        get_open_mortgage_links(
            read_mortgages(spark, data_dir), read_applicants(spark, data_dir)
        )
    )
    warehouse = Warehouse(spark, output)
    alerts_table = warehouse.table(
        "intent_alerts",
        "event_id long, mortgage_id long, consumer_id long, lender string, "
        "intent_time timestamp_ntz, days_to_expiry int",
        dated_by="intent_time",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables() as materialize_temp:
            new_intents = materialize_temp(
                drop_already_stored_events(
                    materialize_temp(batch_df.distinct()), "event_time", alerts_table
                )
            )
            alerts_table.append(
                build_intent_alerts(
                    new_intents, bloom_prefilter(links, new_intents, "consumer_id")
                ),
                batch_id,
            )

    events = stage_events(read_stream(spark, data_dir, "consumer_events", pace))
    intents = filter_consumer_actions(events, INTENT).select(
        "event_id", "consumer_id", "event_time"
    )
    run_stream(
        intents.writeStream.foreachBatch(process_batch),
        warehouse,
        "intent_alerts",
        pace,
    )
    return alerts_table.read()


def stream_lender_book(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each lender's mortgage counts by state from updates that may arrive out of order.

    Each micro-batch is upserted into the mortgage table. The upserted rows are then added to the counts and the
    rows they replaced are subtracted, so a mortgage that changes lender or state is removed from its old count.
    """
    warehouse = Warehouse(spark, output)
    mortgages_table = open_current_table(
        warehouse, "current_mortgages", read_table(spark, data_dir, "mortgages")
    )
    counts_table = warehouse.table("lender_book")

    def update_counts() -> None:
        update_totals(
            counts_table,
            mortgages_table,
            lambda df: lender_book(stage_mortgages(df)),
            ["lender"],
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        mortgages_table.upsert(
            get_rows_to_upsert(mortgages_table, batch_df), "mortgage_id"
        )
        update_counts()

    if not counts_table.exists():
        update_counts()
    updates = read_stream(spark, data_dir, "mortgage_updates", pace)
    run_stream(
        updates.writeStream.foreachBatch(process_batch), warehouse, "lender_book", pace
    )
    return counts_table.read()
