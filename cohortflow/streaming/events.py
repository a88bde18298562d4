"""Streaming jobs whose only source is the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.aliases import event_category
from cohortflow.functions.dates import month_start
from cohortflow.operators.cohorts import first_emails
from cohortflow.operators.journeys import (
    RESPONSE_WINDOW_HOURS,
    get_click_times,
    match_email_responses,
    get_sent_emails,
)
from cohortflow.operators.skew import salted_join
from cohortflow.operators.staging import (
    filter_consumer_actions,
    format_published_events,
    stage_events,
)
from cohortflow.rules import CLICK, EMAIL
from cohortflow.sources.scratch import temporary_table, temporary_tables
from cohortflow.sources.tables import Table, Warehouse, collect_distinct_months
from cohortflow.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    drop_already_stored_events,
    read_stream,
    run_stream,
)

_RESPONSE_SCHEMA = (
    "email_event_id long, consumer_id long, mortgage_id long, sent_time timestamp_ntz, "
    "first_click_time timestamp_ntz, seconds_to_click long"
)


def stream_stage_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Stream the event log into a deduplicated staging table partitioned by month."""
    warehouse = Warehouse(spark, output)
    staged = format_published_events(
        stage_events(read_stream(spark, data_dir, "consumer_events", pace))
    )
    staged_table = warehouse.table(
        "staged_events", staged.schema.toDDL(), dated_by="event_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(batch_df.distinct()) as deduplicated:
            staged_table.append(
                drop_already_stored_events(deduplicated, "event_date", staged_table),
                batch_id,
            )

    run_stream(
        staged.writeStream.foreachBatch(process_batch), warehouse, "staged_events", pace
    )
    return staged_table.read()


def stream_daily_event_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain daily counts of events and data quality issues per category."""
    counts = (
        stage_events(read_stream(spark, data_dir, "consumer_events", pace))
        .groupBy("event_date", event_category().alias("event_category"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("raw_alias").contains("-")).alias("hyphenated"),
            F.count_if(F.isnull("consumer_id")).alias("no_consumer"),
            F.count_if(F.isnull("mortgage_id")).alias("no_mortgage"),
        )
    )
    warehouse = Warehouse(spark, output)
    monitor_table = warehouse.table("daily_event_monitor", counts.schema.toDDL())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        monitor_table.replace(batch_df)

    # At three rows per day, the result is small enough to rewrite in full on every micro-batch.
    run_stream(
        counts.writeStream.outputMode("complete").foreachBatch(process_batch),
        warehouse,
        "daily_event_monitor",
        pace,
    )
    return monitor_table.read()


def stream_first_email(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each mortgage's first email date and cohort, updating both if an earlier email arrives late."""
    warehouse = Warehouse(spark, output)
    cohorts_table = warehouse.table(
        "first_emails", "mortgage_id long, first_email_date date, cohort_month date"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_table(first_emails(stage_events(batch_df))) as incoming:
            existing = cohorts_table.lookup(incoming, "mortgage_id").selectExpr(
                "mortgage_id", "first_email_date AS held"
            )
            upserts = incoming.join(existing, "mortgage_id", "left").filter(
                "held IS NULL OR first_email_date < held"
            )
            cohorts_table.upsert(upserts.drop("held"), "mortgage_id")

    events = read_stream(spark, data_dir, "consumer_events", pace)
    run_stream(
        events.writeStream.foreachBatch(process_batch), warehouse, "first_emails", pace
    )
    return cohorts_table.read()


def read_rows_in_response_window(
    table: Table, incoming: DataFrame, time_column: str
) -> DataFrame:
    """Read a partitioned table's rows within each consumer's ``incoming`` time range, padded by the response window."""
    window = F.make_dt_interval(hours=F.lit(RESPONSE_WINDOW_HOURS))
    time = F.col(time_column)
    months = F.sequence(
        month_start(time - window),
        month_start(time + window),
        F.make_ym_interval(months=F.lit(1)),
    )
    time_ranges = incoming.groupBy("consumer_id").agg(
        (F.min(time) - window).alias("earliest"), (F.max(time) + window).alias("latest")
    )
    candidates = table.lookup(
        time_ranges,
        "consumer_id",
        collect_distinct_months(incoming.select(F.explode(months).alias("day")), "day"),
    )
    in_range = F.col(table.dated_by).between(F.col("earliest"), F.col("latest"))
    return (
        salted_join(candidates, time_ranges, "consumer_id")
        .filter(in_range)
        .select(*candidates.columns)
    )


def stream_email_response(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Match each email to its recipient's next click within four weeks, regardless of arrival order.

    State lives in the clicks and responses tables. Each micro-batch matches its new emails and rematches
    any stored emails that its clicks could affect. A stream-stream join would instead hold a consumer's
    entire history in one task and pair every email with every click.
    """
    warehouse = Warehouse(spark, output)
    responses_table = warehouse.table(
        "email_responses", _RESPONSE_SCHEMA, dated_by="sent_time"
    )
    clicks_table = warehouse.table(
        "email_clicks",
        "consumer_id long, click_time timestamp_ntz",
        dated_by="click_time",
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_tables() as materialize_temp:
            incoming = materialize_temp(
                filter_consumer_actions(stage_events(batch_df), EMAIL, CLICK)
            )
            new_emails = get_sent_emails(incoming)
            new_clicks = get_click_times(incoming).distinct()
            clicks_table.upsert_changed(
                new_clicks,
                *new_clicks.columns,
                months=collect_distinct_months(incoming, "event_time")
            )
            emails_to_match = materialize_temp(
                read_rows_in_response_window(responses_table, new_clicks, "click_time")
                .select(*new_emails.columns)
                .union(new_emails)
            )
            responses = materialize_temp(
                match_email_responses(
                    emails_to_match,
                    materialize_temp(
                        read_rows_in_response_window(
                            clicks_table, emails_to_match, "sent_time"
                        )
                    ),
                )
            )
            responses_table.upsert_changed(
                responses,
                "consumer_id",
                "email_event_id",
                months=collect_distinct_months(emails_to_match, "sent_time"),
            )

    events = read_stream(spark, data_dir, "consumer_events", pace)
    run_stream(
        events.writeStream.foreachBatch(process_batch),
        warehouse,
        "email_responses",
        pace,
    )
    return responses_table.read()
