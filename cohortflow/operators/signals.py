"""Mortgage-level features for the behavioural study.

Three definitions differ from the marts: intent counts regardless of when it occurred, monthly
engagement excludes intent, and every emailed mortgage counts as reaching the first funnel stage.

``signal_base`` builds the full feature set. ``funnel_signals`` and ``intent_signals`` compute subsets
of its columns more cheaply, so an analysis can use any of the three that has the columns it needs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.rates import flag
from cohortflow.operators.attribution import (
    get_first_intent_dates,
    get_primary_consumers,
)
from cohortflow.operators.cohorts import in_state, is_switched, mortgage_cohorts
from cohortflow.operators.engagement import (
    STAGE_FLAG_COLUMNS,
    monthly_engagement_flags,
    mortgage_activity,
    reached_stage_flags,
    window_activity,
    with_highest_stage,
    with_milestones,
)
from cohortflow.operators.staging import Book
from cohortflow.rules import (
    AS_OF,
    ENGAGEMENT,
    OPEN,
    SIGNALS,
    STAGE_LABELS,
    WINDOW_MONTHS,
)

ENGAGEMENT_FLAGS = STAGE_FLAG_COLUMNS[1:]
TIMING_FLAGS = tuple(f"engaged_m{month}" for month in WINDOW_MONTHS)


def _status_flags() -> dict[str, Column]:
    return {
        "had_intent": flag(F.col("first_intent_date").isNotNull()),
        "is_switched": is_switched(),
        "in_cohort": flag(F.col("first_email_date").isNotNull()),
    }


def filter_emailed(signals: DataFrame) -> DataFrame:
    """Filter to mortgages that have a first email date."""
    return signals.filter("first_email_date IS NOT NULL")


def intent_signals(book: Book) -> DataFrame:
    """Return every mortgage with its cohort, intent, outcome and milestones. Reads only email and intent events."""
    intents = get_first_intent_dates(book.events, book.applicants)
    mortgages = mortgage_cohorts(book.mortgages, book.events).join(
        intents, "mortgage_id", "left"
    )
    return with_milestones(mortgages.withColumns(_status_flags()))


def funnel_signals(book: Book, emailed_only: bool = True) -> DataFrame:
    """Return mortgages with their cohort, intent, outcome, stage flags and timing flags."""
    status_flags = _status_flags()
    flags = {
        **status_flags,
        "reached_email_sent": status_flags["in_cohort"],
        **reached_stage_flags(ENGAGEMENT),
        **monthly_engagement_flags(SIGNALS.engagement, TIMING_FLAGS),
    }
    return with_highest_stage(
        mortgage_activity(book, ENGAGEMENT, emailed_only).withColumns(flags),
        STAGE_LABELS,
    )


def timing_flags(book: Book) -> DataFrame:
    """Flag engagement, excluding intent, in each of months 1 to 3 for every emailed mortgage."""
    flags = monthly_engagement_flags(SIGNALS.engagement, TIMING_FLAGS)
    return (
        window_activity(book, SIGNALS.engagement)
        .withColumns(flags)
        .select("mortgage_id", *flags)
    )


def with_primary_consumer(mortgages: DataFrame, applicants: DataFrame) -> DataFrame:
    """Add the ``consumer_id`` of the first recorded mortgage holder, or null if there is none."""
    return mortgages.join(get_primary_consumers(applicants), "mortgage_id", "left")


def signal_base(
    book: Book, as_of: date = AS_OF, with_timing: bool = False
) -> DataFrame:
    """Build one row of features per mortgage, emailed or not; ``with_timing`` adds the timing flags."""
    mortgages = with_primary_consumer(
        funnel_signals(book, emailed_only=False), book.applicants
    )
    mortgage_cols = (
        "mortgage_id",
        "lender",
        "mortgage_type",
        "mortgage_state",
        "expiry_date",
        "closed_date",
    )
    first_seen_cols = ("consumer_id", "first_email_date", "first_intent_date")
    flag_cols = (
        *ENGAGEMENT_FLAGS,
        "had_intent",
        "is_switched",
        "in_cohort",
        "reached_email_sent",
    )
    funnel_cols = (
        "funnel_stage_reached",
        "funnel_stage_label",
        "days_to_intent",
        "days_to_close",
    )
    is_expired = F.col("expiry_date") <= as_of
    return with_milestones(mortgages).select(
        *mortgage_cols,
        F.year("expiry_date").alias("expiry_year"),
        *first_seen_cols,
        *flag_cols,
        *funnel_cols,
        flag(in_state(OPEN) & is_expired).alias("open_post_expiry"),
        flag(in_state(OPEN) & ~is_expired).alias("open_pre_expiry"),
        *(TIMING_FLAGS if with_timing else ()),
    )
