"""Sensitivity analysis of engagement metrics under alternative definitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.aliases import has_any_kind, event_kind_bitmask
from cohortflow.functions.dates import (
    in_reporting_window,
    relative_month_number,
    month_start,
)
from cohortflow.functions.rates import percent, rounded_percent
from cohortflow.operators.attribution import (
    get_complete_links,
    get_consumer_holdings,
    fan_out_facts,
)
from cohortflow.operators.cohorts import assign_cohorts, first_emails
from cohortflow.operators.engagement import aggregate_consumer_months
from cohortflow.operators.reshape import stack
from cohortflow.operators.staging import Book, classify_aliases, filter_consumer_actions
from cohortflow.rules import EMAIL, INTENT, RULE_SETS, RuleSet

FOUR_WEEKS_IN_DAYS = 28


def compare_rule_sets(
    book: Book, rule_sets: Sequence[RuleSet] = RULE_SETS
) -> DataFrame:
    """Count total mortgages, engaged mortgages and mortgages with intent per rule set and cohort month.

    Each rule set adds its own columns to one shared join, so comparing several needs no more scans or
    shuffles than evaluating one.
    """
    events = book.events.filter("event_time IS NOT NULL AND raw_alias IS NOT NULL")
    events = events.withColumn("event_month", month_start("event_date"))

    cohort_aggs = []
    bitmask_aggs = []
    flag_aggs = []
    row_specs = []
    for i, rules in enumerate(rule_sets):
        events = classify_aliases(events, rules).withColumn(
            f"kinds_{i}", event_kind_bitmask()
        )
        kind_mask = F.col(f"kinds_{i}")
        cohort_aggs.append(
            F.min(F.when(has_any_kind(kind_mask, EMAIL), F.col("event_month"))).alias(
                f"cohort_{i}"
            )
        )
        bitmask_aggs.append(F.bit_or(kind_mask).alias(f"kinds_{i}"))
        in_window = in_reporting_window(
            relative_month_number(f"cohort_{i}", "event_month")
        )
        flag_aggs.append(
            F.bool_or(has_any_kind(kind_mask, *rules.engagement) & in_window).alias(
                f"engaged_{i}"
            )
        )
        flag_aggs.append(
            F.bool_or(
                has_any_kind(kind_mask, INTENT) & (in_window | rules.intent_any_time)
            ).alias(f"intent_{i}")
        )
        row_specs.append(
            {
                "rule_set": rules.name,
                "cohort_month": F.col(f"cohort_{i}"),
                "engaged": F.col(f"engaged_{i}"),
                "with_intent": F.col(f"intent_{i}"),
            }
        )

    emails = (
        events.filter("mortgage_id IS NOT NULL")
        .groupBy("mortgage_id")
        .agg(*cohort_aggs)
    )
    consumer_months = (
        events.filter("consumer_id IS NOT NULL")
        .groupBy("consumer_id", "event_month")
        .agg(*bitmask_aggs)
    )
    activity = (
        fan_out_facts(consumer_months, get_complete_links(book.applicants), emails)
        .groupBy("mortgage_id")
        .agg(*flag_aggs)
    )
    mortgages = book.mortgages.join(emails, "mortgage_id").join(
        activity, "mortgage_id", "left"
    )
    return (
        stack(mortgages, row_specs)
        .filter("cohort_month IS NOT NULL")
        .groupBy("rule_set", "cohort_month")
        .agg(
            F.count("*").alias("total_mortgages"),
            F.count_if("engaged").alias("engaged"),
            F.count_if("with_intent").alias("with_intent"),
        )
    )


def engagement_rate_bounds(book: Book) -> DataFrame:
    """Compute each lender's engagement rate with and without ambiguously attributed events.

    ``rate_high`` attributes an event to all of its consumer's mortgages, as the marts do. ``rate_low``
    counts only consumers with exactly one mortgage.
    """
    emails = first_emails(book.events)
    consumer_months = aggregate_consumer_months(
        book.events, book.rules.engagement
    ).join(get_consumer_holdings(book.applicants), "consumer_id")
    engaged = (
        fan_out_facts(consumer_months, get_complete_links(book.applicants), emails)
        .filter(
            in_reporting_window(
                relative_month_number("first_email_date", "event_month")
            )
        )
        .groupBy("mortgage_id")
        .agg(F.bool_or(~F.col("several")).alias("certain"))
    )
    return (
        assign_cohorts(book.mortgages, emails, "inner")
        .join(engaged, "mortgage_id", "left")
        .groupBy("lender")
        .agg(
            F.count("*").alias("total_mortgages"),
            F.count("certain").alias("engaged_any"),
            F.count_if("certain").alias("engaged_certain"),
        )
        .withColumn("rate_high", percent("engaged_any", "total_mortgages"))
        .withColumn("rate_low", percent("engaged_certain", "total_mortgages"))
    )


def four_week_engagement(book: Book) -> DataFrame:
    """Compute engagement rates per lender and cohort for three four-week windows from the first email date.

    Events are pre-aggregated to each consumer's first and last active day in fixed 28-day periods. The
    result is still exact: a 28-day window covers the end of one period and the start of the next, so it
    contains an event if and only if it contains one of those days.
    """
    emails = first_emails(book.events)
    consumer_periods = (
        filter_consumer_actions(book.events, *book.rules.engagement)
        .groupBy(
            "consumer_id",
            F.floor(F.unix_date("event_date") / FOUR_WEEKS_IN_DAYS).alias("period"),
        )
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
        )
    )
    first_window, last_window = (
        F.floor(F.datediff(day, "first_email_date") / FOUR_WEEKS_IN_DAYS) + 1
        for day in ("first_day", "last_day")
    )
    window_flags = {
        f"window_{number}": (first_window == number) | (last_window == number)
        for number in (1, 2, 3)
    }
    engaged = (
        fan_out_facts(consumer_periods, get_complete_links(book.applicants), emails)
        .groupBy("mortgage_id")
        .agg(
            *(
                F.bool_or(is_active).alias(name)
                for name, is_active in window_flags.items()
            )
        )
        .withColumn("any_window", F.greatest(*window_flags))
    )
    cohort_size = F.count("*")
    rates = (
        rounded_percent(F.count_if(name), cohort_size).alias(f"rate_{name}")
        for name in (*window_flags, "any_window")
    )
    return (
        assign_cohorts(book.mortgages, emails, "inner")
        .join(engaged, "mortgage_id", "left")
        .groupBy("lender", "cohort_month")
        .agg(cohort_size.alias("total_mortgages"), *rates)
    )
