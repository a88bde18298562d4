"""Holder engagement during each mortgage's three-month cohort window.

``join_activity`` performs the library's one expensive join. Monthly engagement, funnel stages
and milestones are all projections of its result. Reports that only need the three-month window
use ``join_window_activity``, whose output doesn't grow as the event log accumulates history.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.aliases import (
    highest_stage,
    has_any_kind,
    is_kind,
    event_kind_bitmask,
    stage_label,
)
from cohortflow.functions.dates import relative_month_number, month_start, window_months
from cohortflow.functions.rates import flag
from cohortflow.operators.attribution import (
    get_complete_links,
    join_holders,
    fan_out_facts,
)
from cohortflow.operators.cohorts import assign_cohorts, first_emails
from cohortflow.operators.skew import salted_join
from cohortflow.operators.staging import Book, filter_consumer_actions
from cohortflow.rules import INTENT, STAGE_CODES, STAGES, WINDOW_MONTHS, RuleSet

MONTH_MASK_COLUMNS = tuple(f"kinds_month_{month}" for month in WINDOW_MONTHS)
MONTH_FLAG_COLUMNS = tuple(f"engaged_month_{month}" for month in WINDOW_MONTHS)
STAGE_FLAG_COLUMNS = tuple(f"reached_{stage}" for stage in STAGES)

_COHORT_COLUMNS = ("mortgage_id", "lender", "cohort_month", "mortgage_state")


def aggregate_consumer_months(events: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Aggregate events of the given ``kinds`` into a bitmask and first intent date per consumer and month.

    The result has one row per consumer and ``event_month``, regardless of event volume.
    """
    return (
        filter_consumer_actions(events, *kinds)
        .groupBy("consumer_id", month_start("event_date").alias("event_month"))
        .agg(
            F.bit_or(event_kind_bitmask()).alias("kinds"),
            F.min(F.when(is_kind(INTENT), F.col("event_date"))).alias(
                "first_intent_date"
            ),
        )
    )


def monthly_bitmask_aggs() -> list[Column]:
    """Return a bitwise OR aggregate of ``kinds`` for each ``month_number`` in the window."""
    month_number = F.col("month_number")
    kinds = F.col("kinds")
    return [
        F.bit_or(F.when(month_number == month, kinds)).alias(name)
        for month, name in zip(WINDOW_MONTHS, MONTH_MASK_COLUMNS)
    ]


def _window_bitmask() -> Column:
    return reduce(
        lambda left, right: left.bitwiseOR(right), map(F.zeroifnull, MONTH_MASK_COLUMNS)
    )


def join_activity(
    mortgages: DataFrame,
    applicants: DataFrame,
    emails: DataFrame,
    consumer_months: DataFrame,
    emailed_only: bool = True,
) -> DataFrame:
    """Return mortgages with their cohort, one bitmask per window month, and ``first_intent_date``.

    Uses the outputs of ``first_emails`` and ``aggregate_consumer_months`` instead of the raw event log.
    A bitmask is null for a month with no activity.
    """
    how = "inner" if emailed_only else "left"
    activity = (
        fan_out_facts(consumer_months, get_complete_links(applicants), emails, how)
        .withColumn(
            "month_number", relative_month_number("first_email_date", "event_month")
        )
        .groupBy("mortgage_id")
        .agg(
            *monthly_bitmask_aggs(),
            F.min("first_intent_date").alias("first_intent_date"),
        )
    )
    return assign_cohorts(mortgages, emails, how).join(activity, "mortgage_id", "left")


def join_window_activity(
    mortgages: DataFrame,
    applicants: DataFrame,
    emails: DataFrame,
    consumer_months: DataFrame,
) -> DataFrame:
    """Like ``join_activity``, but omit ``first_intent_date`` and join each link only to the months in its window."""
    links = get_complete_links(applicants)
    link_months = join_holders(emails, links).withColumn(
        "event_month", F.explode(window_months("first_email_date"))
    )
    activity = (
        salted_join(
            link_months,
            consumer_months,
            "consumer_id",
            like=links,
            also=["event_month"],
        )
        .withColumn(
            "month_number", relative_month_number("first_email_date", "event_month")
        )
        .groupBy("mortgage_id")
        .agg(*monthly_bitmask_aggs())
    )
    return assign_cohorts(mortgages, emails, "inner").join(
        activity, "mortgage_id", "left"
    )


def window_activity(book: Book, kinds: Sequence[str]) -> DataFrame:
    """Apply ``join_window_activity`` to a book, limiting activity to the given event ``kinds``."""
    emails = first_emails(book.events)
    consumer_months = aggregate_consumer_months(book.events, kinds)
    return join_window_activity(
        book.mortgages, book.applicants, emails, consumer_months
    )


def mortgage_activity(
    book: Book, kinds: Sequence[str], emailed_only: bool = True
) -> DataFrame:
    """Apply ``join_activity`` to a book, limiting activity to the given event ``kinds``."""
    emails = first_emails(book.events)
    consumer_months = aggregate_consumer_months(book.events, kinds)
    return join_activity(
        book.mortgages, book.applicants, emails, consumer_months, emailed_only
    )


def monthly_engagement_flags(
    kinds: Sequence[str], flag_names: Sequence[str] = MONTH_FLAG_COLUMNS
) -> dict[str, Column]:
    """Return a 0/1 flag per window month, set if any of ``kinds`` occurred in that month."""
    return {
        name: flag(has_any_kind(F.col(mask), *kinds))
        for name, mask in zip(flag_names, MONTH_MASK_COLUMNS)
    }


def with_engagement(activity: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the monthly flags, ``engaged_m1_to_m3`` and ``had_intent`` as defined by ``rules``."""
    window_mask = _window_bitmask()
    had_intent = (
        F.col("first_intent_date").isNotNull()
        if rules.intent_any_time
        else has_any_kind(window_mask, INTENT)
    )
    return activity.withColumns(
        {
            **monthly_engagement_flags(rules.engagement),
            "had_intent": flag(had_intent),
            "engaged_m1_to_m3": flag(has_any_kind(window_mask, *rules.engagement)),
        }
    )


def reached_stage_flags(stages: Sequence[str] = STAGES) -> dict[str, Column]:
    """Return a 0/1 flag per stage, set if it occurred in the window. Flags are independent and ignore event order."""
    window_mask = _window_bitmask()
    return {
        f"reached_{stage}": flag(has_any_kind(window_mask, stage)) for stage in stages
    }


def with_highest_stage(df: DataFrame, labels: Sequence[str] = STAGE_CODES) -> DataFrame:
    """Add the number and label of the highest stage whose ``reached_`` flag is set."""
    with_stage = df.withColumn(
        "funnel_stage_reached", highest_stage(STAGE_FLAG_COLUMNS)
    )
    return with_stage.withColumn(
        "funnel_stage_label", stage_label(F.col("funnel_stage_reached"), labels)
    )


def with_milestones(mortgages: DataFrame) -> DataFrame:
    """Add the days from first email to intent and to closing, and a flag for intent on or before closing."""
    return mortgages.withColumns(
        {
            "days_to_intent": F.datediff("first_intent_date", "first_email_date"),
            "days_to_close": F.datediff("closed_date", "first_email_date"),
            "intent_before_close": flag(
                F.col("first_intent_date") <= F.col("closed_date")
            ),
        }
    )


def build_engagement_cohort(book: Book, extra_kinds: Sequence[str] = ()) -> DataFrame:
    """Return emailed mortgages with engagement flags per the book's rules. Bitmasks also cover ``extra_kinds``."""
    build_activity = (
        mortgage_activity if book.rules.intent_any_time else window_activity
    )
    return with_engagement(
        build_activity(book, (*book.rules.engagement, INTENT, *extra_kinds)), book.rules
    )


def build_funnel_cohort(book: Book) -> DataFrame:
    """Extend ``build_engagement_cohort`` with funnel stages. Unlike ``build_mortgage_facts``, this omits milestones."""
    return with_highest_stage(
        build_engagement_cohort(book, STAGES).withColumns(reached_stage_flags())
    )


def with_facts(activity: DataFrame, rules: RuleSet) -> DataFrame:
    """Replace the bitmasks with engagement flags, funnel stages and milestones. ``activity`` must cover all stages."""
    flagged = with_engagement(activity, rules).withColumns(reached_stage_flags())
    return with_milestones(with_highest_stage(flagged)).drop(*MONTH_MASK_COLUMNS)


def build_mortgage_facts(book: Book) -> DataFrame:
    """Build the fact table of cohort, engagement, funnel and milestone columns for each emailed mortgage."""
    return with_facts(
        mortgage_activity(book, (*STAGES, *book.rules.engagement)), book.rules
    )


def select_engagement_spine(facts: DataFrame) -> DataFrame:
    """Select the monthly engagement columns from ``build_mortgage_facts`` or ``build_engagement_cohort`` output."""
    return facts.select(
        *_COHORT_COLUMNS,
        "first_email_date",
        *MONTH_FLAG_COLUMNS,
        "had_intent",
        "engaged_m1_to_m3",
    )


def select_engagement_funnel(facts: DataFrame) -> DataFrame:
    """Select the funnel columns from ``build_mortgage_facts`` or ``build_funnel_cohort`` output.

    ``reached_email_sent`` is attributed through applicant links like any other stage, so it is 0
    for an emailed mortgage that has no applicant.
    """
    return facts.select(
        *_COHORT_COLUMNS,
        *STAGE_FLAG_COLUMNS,
        "funnel_stage_reached",
        "funnel_stage_label",
    )


def select_mortgage_detail(facts: DataFrame) -> DataFrame:
    """Select the analyst-facing columns from ``build_mortgage_facts`` output.

    ``had_intent`` covers months 1 to 3 while ``days_to_intent`` uses the first intent at any time,
    so ``days_to_intent`` can be non-null when ``had_intent`` is 0.
    """
    date_columns = ("expiry_date", "closed_date", "first_email_date")
    engagement_columns = (*MONTH_FLAG_COLUMNS, "engaged_m1_to_m3", "had_intent")
    funnel_columns = (
        *STAGE_FLAG_COLUMNS[1:],
        "funnel_stage_label",
        "funnel_stage_reached",
    )
    milestone_columns = ("days_to_intent", "days_to_close", "intent_before_close")
    return facts.select(
        *_COHORT_COLUMNS,
        *date_columns,
        *engagement_columns,
        *funnel_columns,
        *milestone_columns,
    )
