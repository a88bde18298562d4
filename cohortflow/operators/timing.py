"""Engagement timing and its relationship to intent and switch rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import (
    in_reporting_window,
    relative_month_number,
    month_start,
    calendar_months_between,
)
from cohortflow.functions.rates import (
    count_rows,
    percent,
    percent_flagged,
    rounded_percent,
)
from cohortflow.operators.attribution import get_complete_links, fan_out_facts
from cohortflow.operators.cohorts import (
    assign_cohorts,
    first_emails,
    is_switched,
    get_mortgage_emails,
)
from cohortflow.operators.engagement import (
    aggregate_consumer_months,
    join_activity,
    with_engagement,
)
from cohortflow.operators.outcomes import outcome_rates
from cohortflow.operators.reshape import stack
from cohortflow.operators.signals import TIMING_FLAGS
from cohortflow.operators.staging import Book
from cohortflow.rules import AS_OF, INTENT, WINDOW_MONTHS
from cohortflow.sources.scratch import materialize

# Labels for timing flag values 0 and 1.
ENGAGED_LABELS = ("Not engaged", "Engaged")


def _summarise_groups(
    cohort: DataFrame,
    groups: list[tuple[dict[str, object], Column]],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the mortgage count and outcome rates for each ``(labels, condition)`` group, including empty ones."""
    had_intent = F.col("had_intent") == 1
    switched = F.col("is_switched") == 1

    def count_outcomes(condition: Column) -> Column:
        return F.array(
            *(
                count_rows(weight_col, predicate)
                for predicate in (
                    condition,
                    condition & had_intent,
                    condition & switched,
                )
            )
        )

    counts = cohort.agg(
        *(
            count_outcomes(condition).alias(f"group_{n}")
            for n, (_, condition) in enumerate(groups)
        )
    )
    group_counts = stack(
        counts,
        (
            {**labels, "counts": F.col(f"group_{n}")}
            for n, (labels, _) in enumerate(groups)
        ),
    )
    total, intent_count, switch_count = (
        F.col("counts")[position] for position in range(3)
    )
    metrics = {
        "mortgage_count": total,
        "intent_rate": percent(intent_count, total),
        "switch_rate": percent(switch_count, total),
    }
    return group_counts.withColumns(metrics).drop("counts")


def timing_outcomes(cohort: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute intent and switch rates for mortgages that did and didn't engage in each of months 1 to 3."""
    groups = [
        ({"month_label": f"Month {month}", "engaged": label}, F.col(flag_col) == value)
        for month, flag_col in zip(WINDOW_MONTHS, TIMING_FLAGS)
        for value, label in enumerate(ENGAGED_LABELS)
    ]
    return _summarise_groups(cohort, groups, weight_col)


def timing_matrix(outcomes: DataFrame) -> DataFrame:
    """Pivot ``timing_outcomes`` to one row per metric and month, with a column for each engagement status."""
    return (
        outcomes.unpivot(
            ["month_label", "engaged"], ["intent_rate", "switch_rate"], "metric", "rate"
        )
        .groupBy("metric", "month_label")
        .pivot("engaged", list(ENGAGED_LABELS))
        .agg(F.max("rate"))
        .toDF("metric", "month_label", "not_engaged", "engaged")
    )


def first_engagement_outcomes(cohort: DataFrame) -> DataFrame:
    """Compute intent and switch rates by first engaged month, where 0 means no engagement in months 1 to 3."""
    first_month = F.array_position(F.array(*TIMING_FLAGS), 1)
    groups = [
        ({"first_engaged_month": month}, first_month == month)
        for month in (0, *WINDOW_MONTHS)
    ]
    return _summarise_groups(cohort, groups)


def _response_rates_by(engagement: DataFrame, group_col: str) -> DataFrame:
    return (
        engagement.withColumn("is_switched", is_switched())
        .groupBy(group_col)
        .agg(
            percent_flagged("engaged_m1_to_m3").alias("engagement_rate"),
            *outcome_rates(),
        )
        .select(
            group_col, "mortgage_count", "engagement_rate", "intent_rate", "switch_rate"
        )
    )


def response_by_months_to_expiry(engagement: DataFrame) -> DataFrame:
    """Compute engagement, intent and switch rates by calendar months from the first email to expiry."""
    months_to_expiry = calendar_months_between("cohort_month", "expiry_date")
    return _response_rates_by(
        engagement.withColumn("months_to_expiry", months_to_expiry), "months_to_expiry"
    )


def _count_email_days(events: DataFrame) -> DataFrame:
    """Return each emailed mortgage id's ``first_email_date`` and count of distinct email days in months 1 to 3."""
    # A day-of-month bitmask counts distinct days while aggregating to one row per mortgage and month.
    distinct_days = F.expr("bit_count(bit_or(shiftleft(1L, day(event_date))))")
    return (
        get_mortgage_emails(events)
        .groupBy("mortgage_id", month_start("event_date").alias("email_month"))
        .agg(F.min("event_date").alias("earliest"), distinct_days.alias("days"))
        .withColumn(
            "first_email_date",
            F.min("earliest").over(Window.partitionBy("mortgage_id")),
        )
        .filter(
            in_reporting_window(
                relative_month_number("first_email_date", "email_month")
            )
        )
        .groupBy("mortgage_id", "first_email_date")
        .agg(F.sum("days").cast("int").alias("email_days"))
    )


def response_by_email_days(book: Book) -> DataFrame:
    """Compute engagement, intent and switch rates by the number of distinct email days in months 1 to 3."""
    email_days = materialize(_count_email_days(book.events))
    consumer_months = aggregate_consumer_months(
        book.events, (*book.rules.engagement, INTENT)
    )
    activity = join_activity(
        book.mortgages, book.applicants, email_days, consumer_months
    )
    return _response_rates_by(with_engagement(activity, book.rules), "email_days")


def retention_matrix(book: Book, as_of: date = AS_OF) -> DataFrame:
    """Compute monthly and cumulative counts of engaged mortgages per cohort and month number, up to ``as_of``."""
    emails = first_emails(book.events)
    active_months = (
        fan_out_facts(
            aggregate_consumer_months(book.events, book.rules.engagement),
            get_complete_links(book.applicants),
            emails,
        )
        .select(
            "mortgage_id",
            relative_month_number("first_email_date", "event_month").alias(
                "month_number"
            ),
        )
        .filter("month_number >= 1")
        .distinct()
    )
    # Every mortgage has exactly one first row; mortgages that never engaged are counted in month 0.
    is_first = (
        F.row_number().over(Window.partitionBy("mortgage_id").orderBy("month_number"))
        == 1
    )
    monthly_counts = (
        assign_cohorts(book.mortgages, emails, "inner")
        .join(active_months, "mortgage_id", "left")
        .withColumn("is_first", is_first)
        .groupBy("cohort_month", F.zeroifnull("month_number").alias("month_number"))
        .agg(
            F.struct(
                F.count("*").alias("engaged"), F.count_if("is_first").alias("new")
            ).alias("counts")
        )
    )
    cohorts = monthly_counts.groupBy("cohort_month").agg(
        F.sum("counts.new").alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("month_number", "counts"))).alias(
            "months"
        ),
    )
    cohort_age = relative_month_number("cohort_month", F.lit(as_of))
    counts = F.try_element_at("months", "month_number")
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_number")
    return (
        cohorts.filter(cohort_age >= 1)
        .withColumn("month_number", F.explode(F.sequence(F.lit(1), cohort_age)))
        .select(
            "cohort_month",
            "month_number",
            "cohort_size",
            F.zeroifnull(counts["engaged"]).alias("engaged"),
            F.sum(F.zeroifnull(counts["new"]))
            .over(cumulative_window)
            .alias("engaged_so_far"),
        )
        .withColumn("engagement_rate", rounded_percent("engaged", "cohort_size"))
    )
