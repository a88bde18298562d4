"""Jobs that incrementally update stored tables from the weekly extracts.

Each job initialises its tables from the full extract if they don't exist in ``output``. After that it
shuffles only the rows affected by the extracts and writes only those that change. All jobs can be
interrupted at any point and safely rerun.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import changes, restatements
from cohortflow.operators.checks import find_multi_cohort_mortgages
from cohortflow.operators.cohorts import first_emails, mortgage_cohorts
from cohortflow.operators.engagement import MONTH_FLAG_COLUMNS
from cohortflow.operators.lookup import bloom_semi_join
from cohortflow.operators.marts import LENDER_COHORT_KEYS, cohort_totals
from cohortflow.operators.reshape import union_all
from cohortflow.operators.staging import stage_events
from cohortflow.plans.current_marts import (
    DETAIL,
    ENGAGEMENT,
    CurrentMarts,
    IncrementalExtract,
    open_incremental_events_table,
    get_rows_to_upsert,
    open_current_table,
    unseen_since,
)
from cohortflow.plans.inputs import read_events, read_mortgages
from cohortflow.sources.extracts import read_sources, read_table
from cohortflow.sources.scratch import temporary_table
from cohortflow.sources.tables import Warehouse

_STATE_HISTORY_COLUMNS = ("mortgage_id", "extract_date", "mortgage_state")
_UPDATE_TABLES = ("mortgage_updates", "applicant_updates", "event_updates")
_CONTROL_TOTALS = (
    "total_mortgages",
    "mortgages_clicked",
    "mortgages_intent",
    "total_switched",
)


def upsert_mortgages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each mortgage's latest extract record into the stored mortgage table."""
    table = open_current_table(
        Warehouse(spark, output),
        "current_mortgages",
        read_table(spark, data_dir, "mortgages"),
    )
    table.upsert(
        get_rows_to_upsert(table, read_table(spark, data_dir, "mortgage_updates")),
        "mortgage_id",
    )
    return table.read()


def _with_days_late(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "days_late", F.datediff("extract_date", "event_created_date")
    )


def append_new_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate overlapping extracts and append them to the event log, keeping each event's first version."""
    event_log = Warehouse(spark, output).table("event_log")
    if not event_log.exists():
        event_log.replace(
            _with_days_late(
                changes.mark_as_initial_extract(
                    read_table(spark, data_dir, "consumer_events").distinct()
                )
            )
        )
    event_log.append(
        _with_days_late(
            changes.get_new_events(
                event_log.read(), read_table(spark, data_dir, "event_updates")
            )
        )
    )
    return event_log.read()


def refresh_mortgage_cohorts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update stored cohorts from incremental events and return the mortgages whose first email has changed.

    The table keeps each mortgage's first email date from the full extract as the report's baseline,
    so a rerun returns the same changes. Events are recorded as processed only after they have been
    applied.
    """
    warehouse = Warehouse(spark, output)
    cohorts = warehouse.table("mortgage_cohorts")
    incremental_events = open_incremental_events_table(warehouse)
    if not cohorts.exists():
        initial_cohorts = mortgage_cohorts(
            read_mortgages(spark, data_dir), read_events(spark, data_dir)
        )
        cohorts.replace(
            initial_cohorts.withColumn(
                "initial_first_email_date", F.col("first_email_date")
            )
        )

    event_sources = (
        read_table(spark, data_dir, "consumer_events"),
        incremental_events,
        read_table(spark, data_dir, "event_updates"),
    )
    with temporary_table(unseen_since(*event_sources)) as new_events:
        emails = first_emails(stage_events(new_events))
        cohorts.upsert(
            changes.find_backdated_assignments(
                cohorts.lookup(emails, "mortgage_id"), emails
            ),
            "mortgage_id",
        )
        if not find_multi_cohort_mortgages(
            cohorts.lookup(emails, "mortgage_id")
        ).isEmpty():
            raise RuntimeError(
                f"{cohorts.path} assigns a mortgage to more than one cohort"
            )
        incremental_events.append(new_events)
    return changes.detect_cohort_changes(
        cohorts.read(), old="initial_first_email_date", new="first_email_date"
    )


def refresh_cohort_engagement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Apply mortgage and event updates to the marts, restating any affected historical cohorts.

    The result equals a full rebuild, and the marts stay queryable by name, in the session or in ``database``.
    """
    mortgages, events = (
        read_table(spark, data_dir, name)
        for name in ("mortgage_updates", "event_updates")
    )
    marts = CurrentMarts(
        Warehouse(spark, output), read_sources(spark, data_dir), database
    )
    mart = marts.apply(IncrementalExtract(mortgages=mortgages, events=events))[
        ENGAGEMENT
    ]
    return mart.select(
        *LENDER_COHORT_KEYS,
        "total_mortgages",
        "engagement_rate_m1_to_m3",
        "intent_rate",
        "switch_rate",
    )


def refresh_applicant_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Apply applicant inserts, updates and deletes to the marts and return the detail mart's flags.

    A deleted applicant stays in the bridge table as a tombstone, so an older extract can't reinsert it.
    """
    marts = CurrentMarts(
        Warehouse(spark, output), read_sources(spark, data_dir), database
    )
    detail = marts.apply(
        IncrementalExtract(applicants=read_table(spark, data_dir, "applicant_updates"))
    )[DETAIL]
    flag_cols = (*MONTH_FLAG_COLUMNS, "engaged_m1_to_m3", "had_intent")
    return detail.select(
        "mortgage_id",
        "cohort_month",
        *flag_cols,
        "funnel_stage_reached",
        "days_to_intent",
    )


def _control_totals(
    published_marts: dict[str, DataFrame], extract_date: date | None
) -> DataFrame:
    """Compute, per mart and cohort month, the row count and four mortgage counts that must reconcile across marts."""

    def aggregate_mart(name: str, mart: DataFrame) -> DataFrame:
        totals, row_count = (
            (cohort_totals(mart), F.sum("total_mortgages"))
            if name == DETAIL
            else (mart, F.count("*"))
        )
        labels = (
            F.lit(extract_date).cast("date").alias("extract_date"),
            F.lit(name).alias("relation_name"),
        )
        sums = (F.sum(count_col).alias(count_col) for count_col in _CONTROL_TOTALS)
        return (
            totals.groupBy("cohort_month")
            .agg(row_count.alias("row_count"), *sums)
            .select(*labels, "*")
        )

    return union_all(
        aggregate_mart(name, mart) for name, mart in published_marts.items()
    )


def keep_marts_current(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the weekly refresh: apply each extract in date order and publish all three marts by name.

    Returns the control totals of every publication, computed from the registered marts at publish time.
    They are stored in the ``publications`` table; duplicate or out-of-order extracts add no rows to it.
    """
    warehouse = Warehouse(spark, output)
    marts = CurrentMarts(warehouse, read_sources(spark, data_dir), database)
    publications = warehouse.table("publications")
    publications.append(_control_totals(marts.publish(), None), batch=0)
    updates = [read_table(spark, data_dir, name) for name in _UPDATE_TABLES]
    extract_dates = sorted(
        day
        for (day,) in union_all(df.select("extract_date") for df in updates)
        .distinct()
        .collect()
    )
    last_published_batch = publications.version().last_batch
    pending_dates = [
        day for day in extract_dates if day.toordinal() > last_published_batch
    ] or extract_dates[-1:]
    resent_ids = (
        marts.possibly_resent(IncrementalExtract(*updates).events)
        if len(pending_dates) > 1
        else None
    )
    for index, day in enumerate(pending_dates):
        # Reprocess already published extracts with the first pending one to pick up late-arriving rows.
        in_batch = (
            F.col("extract_date") == day if index else F.col("extract_date") <= day
        )
        published_marts = marts.apply(
            IncrementalExtract(*(df.filter(in_batch) for df in updates)), resent_ids
        )
        publications.append(
            _control_totals(published_marts, day), batch=day.toordinal()
        )
    return publications.read()


def explain_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute changes in each lender's cohort metrics to mortgage updates, holder changes or new events."""
    updates = (read_table(spark, data_dir, name) for name in _UPDATE_TABLES)
    return restatements.explain(read_sources(spark, data_dir), *updates)


def mortgage_state_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of mortgage states so that past reports can be reproduced.

    The observed states are also stored and used to rebuild the history of every mortgage in the new
    extracts, so duplicate or out-of-order extracts are safe to apply.
    """
    warehouse = Warehouse(spark, output)
    history = warehouse.table("mortgage_state_history")
    observed_states = warehouse.table(
        "observed_states", "mortgage_id long, extract_date date, mortgage_state string"
    )
    initial_states = changes.mark_as_initial_extract(
        read_table(spark, data_dir, "mortgages")
    ).select(*_STATE_HISTORY_COLUMNS)
    if not history.exists():
        history.replace(changes.build_state_history(initial_states))

    updates = (
        read_table(spark, data_dir, "mortgage_updates")
        .select(*_STATE_HISTORY_COLUMNS)
        .distinct()
    )
    observed_states.upsert_changed(updates, "mortgage_id", "extract_date")
    observations = bloom_semi_join(initial_states, updates, "mortgage_id").unionByName(
        observed_states.lookup(updates, "mortgage_id")
    )
    # Adding an observation never reduces a mortgage's version count, so no deletes are needed.
    with temporary_table(changes.build_state_history(observations)) as versions:
        history.upsert_changed(versions, "mortgage_id", "version_number")
    return history.read()
