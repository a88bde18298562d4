"""Launch cohort assignment. A mortgage's cohort is the calendar month of the first email that references it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.aliases import is_kind
from cohortflow.functions.dates import month_start
from cohortflow.functions.rates import flag
from cohortflow.operators.skew import force_sort_merge_join
from cohortflow.rules import EMAIL, SWITCHED


def in_state(state: str) -> Column:
    """Return whether ``mortgage_state`` exactly matches ``state``."""
    return F.col("mortgage_state") == state


def is_switched() -> Column:
    """Return a 0/1 flag for switched mortgages, the outcome variable in the analyses."""
    return flag(in_state(SWITCHED))


def get_mortgage_emails(events: DataFrame) -> DataFrame:
    """Return email events with a non-null mortgage id and timestamp, regardless of recipient."""
    return events.filter(
        F.expr("mortgage_id IS NOT NULL AND event_time IS NOT NULL") & is_kind(EMAIL)
    )


def first_emails(events: DataFrame) -> DataFrame:
    """Return ``first_email_date`` and ``cohort_month`` per emailed mortgage id, including orphan ids."""
    first_date = F.min("event_time").cast("date")
    aggs = (
        first_date.alias("first_email_date"),
        month_start(first_date).alias("cohort_month"),
    )
    # The final filter drops no rows. It stops the optimizer pruning the min aggregate in joins that
    # need only the ids, so every use has the same subplan and shares one scan of the event log.
    return (
        get_mortgage_emails(events)
        .groupBy("mortgage_id")
        .agg(*aggs)
        .filter("first_email_date IS NOT NULL")
    )


def merge_first_emails(emails: DataFrame, other_emails: DataFrame) -> DataFrame:
    """Merge two ``first_emails`` results, keeping the earliest dates per mortgage."""
    min_aggs = (
        F.min(name).alias(name) for name in ("first_email_date", "cohort_month")
    )
    return emails.unionByName(other_emails).groupBy("mortgage_id").agg(*min_aggs)


def assign_cohorts(
    mortgages: DataFrame, emails: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``first_emails`` to staged mortgages. An ``inner`` join keeps only emailed mortgages."""
    return mortgages.drop("dq_open_with_closed_date").join(
        force_sort_merge_join(emails), "mortgage_id", how
    )


def mortgage_cohorts(mortgages: DataFrame, events: DataFrame) -> DataFrame:
    """Return every mortgage with its cohort, which is null if it was never emailed."""
    return assign_cohorts(mortgages, first_emails(events))


def get_emailed_mortgages(mortgages: DataFrame, events: DataFrame) -> DataFrame:
    """Return only emailed mortgages, with their cohorts."""
    return assign_cohorts(mortgages, first_emails(events), "inner")
