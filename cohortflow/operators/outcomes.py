"""Switching outcomes and their association with declared intent."""

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import month_start
from cohortflow.functions.rates import (
    count_rows,
    odds_ratio,
    percent,
    percent_flagged,
    total,
)
from cohortflow.functions.solvers import bootstrap_odds_ratio_interval
from cohortflow.operators.cohorts import in_state
from cohortflow.operators.reshape import stack
from cohortflow.rules import AS_OF, OPEN, SWITCHED

# Labels for the two expiry statuses of open mortgages and the two intent groups.
POST_EXPIRY = "post-expiry (SVR rollover)"
PRE_EXPIRY = "pre-expiry (outcome pending)"
INTENT_LABELS = ("No intent signal", "Showed intent")

# Minimum mortgages per contingency table cell. Below this, resampled odds are too unstable for a confidence interval.
MIN_BOOTSTRAP_CELL = 20


def outcome_rates(weight: str | None = None) -> list[Column]:
    """Return aggregates for the mortgage count and the unrounded intent and switch percentages."""
    return [
        count_rows(weight).alias("mortgage_count"),
        percent_flagged("had_intent", weight).alias("intent_rate"),
        percent_flagged("is_switched", weight).alias("switch_rate"),
    ]


def open_expiry_status(
    mortgages: DataFrame, as_of: date = AS_OF, weight: str | None = None
) -> DataFrame:
    """Count open mortgages by whether their fixed term has expired. A null expiry date counts as not expired."""
    counts = mortgages.where(in_state(OPEN)).agg(
        count_rows(weight).alias("open"),
        count_rows(weight, F.col("expiry_date") <= as_of).alias("expired"),
    )
    statuses = [
        {"expiry_status": POST_EXPIRY, "mortgage_count": F.col("expired")},
        {
            "expiry_status": PRE_EXPIRY,
            "mortgage_count": F.col("open") - F.col("expired"),
        },
    ]
    return (
        stack(counts, statuses, keep=["open"])
        .where("mortgage_count > 0")
        .select(
            "expiry_status",
            "mortgage_count",
            percent("mortgage_count", "open").alias("pct_of_open"),
        )
    )


def contingency_counts(
    exposure: str = "had_intent",
    outcome: str = "is_switched",
    weight: str | None = None,
) -> list[Column]:
    """Return aggregates for the 2x2 contingency table of two 0/1 flags.

    ``a`` and ``b`` count exposed rows with and without the outcome; ``c`` and ``d`` do the same for unexposed rows.
    """
    cells = {"a": (1, 1), "b": (1, 0), "c": (0, 1), "d": (0, 0)}
    exposure_flag = F.col(exposure)
    outcome_flag = F.col(outcome)
    return [
        count_rows(weight, (exposure_flag == x) & (outcome_flag == y)).alias(cell)
        for cell, (x, y) in cells.items()
    ]


def signal_odds_ratios(
    base: DataFrame, signals: Sequence[str], outcome: str = "is_switched"
) -> DataFrame:
    """Compute each 0/1 signal's count of flagged mortgages and its unadjusted odds ratio for the outcome."""
    contingency_tables = base.agg(
        *(
            F.struct(*contingency_counts(signal, outcome)).alias(signal)
            for signal in signals
        )
    )
    cells = contingency_tables.unpivot([], list(signals), "signal", "cells").select(
        "signal", "cells.*"
    )
    return cells.select(
        "signal",
        (F.col("a") + F.col("b")).alias("mortgage_count"),
        odds_ratio(*"abcd").alias("odds_ratio"),
    )


def switch_rate_by_intent(base: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute switch rates with and without intent, and the odds ratio between the two groups."""
    a, b, c, d = map(F.col, "abcd")
    intent_odds_ratio = F.try_divide(F.try_divide(a, b), F.try_divide(c, d))
    groups = (
        {
            "had_intent": had_intent,
            "intent_label": INTENT_LABELS[had_intent],
            "switched": switched,
            "mortgage_count": switched + not_switched,
            "switch_rate": percent(switched, switched + not_switched),
            "odds_ratio": intent_odds_ratio,
        }
        for had_intent, (switched, not_switched) in enumerate([(c, d), (a, b)])
    )
    return stack(base.agg(*contingency_counts(weight=weight)), groups).where(
        "mortgage_count > 0"
    )


def stratified_intent_odds(cohort: DataFrame) -> DataFrame:
    """Compute the odds ratio of switching given intent, both crude and adjusted for lender and cohort (Mantel-Haenszel)."""
    strata = cohort.groupBy("lender", month_start("first_email_date")).agg(
        *contingency_counts()
    )
    a, b, c, d = map(F.col, "abcd")
    stratum_size = a + b + c + d
    return strata.agg(
        F.count("*").alias("strata"),
        total(stratum_size).alias("mortgage_count"),
        odds_ratio(*map(F.sum, "abcd")).alias("crude_odds_ratio"),
        F.try_divide(F.sum(a / stratum_size * d), F.sum(b / stratum_size * c)).alias(
            "adjusted_odds_ratio"
        ),
    )


def bootstrap_intent_odds(
    base: DataFrame, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute the odds ratio of switching given intent, with a 95% percentile bootstrap confidence interval.

    The ratio depends only on four counts, so one pass over the mortgages is enough for all resamples.
    """

    def compute_confidence_interval(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = pdf[list("abcd")].to_numpy()[0]
        low, high = (
            bootstrap_odds_ratio_interval(counts, resamples, seed)
            if counts.min() >= MIN_BOOTSTRAP_CELL
            else (None, None)
        )
        return pdf[["odds_ratio"]].assign(ci_low=low, ci_high=high)

    contingency_table = base.agg(*contingency_counts()).withColumn(
        "odds_ratio", odds_ratio(*"abcd")
    )
    return contingency_table.groupBy(*"abcd").applyInPandas(
        compute_confidence_interval, "odds_ratio double, ci_low double, ci_high double"
    )


def cohort_stability(
    cohort: DataFrame, min_size: int = 10, weight: str | None = None
) -> DataFrame:
    """Compute intent, switch and click rates for each cohort with at least ``min_size`` mortgages."""
    return (
        cohort.groupBy(month_start("first_email_date").alias("cohort_month"))
        .agg(
            *outcome_rates(weight),
            percent_flagged("reached_email_clicked", weight).alias("click_rate")
        )
        .where(F.col("mortgage_count") >= min_size)
        .withColumn("cohort_label", F.date_format("cohort_month", "MMM yyyy"))
        .select(
            "cohort_month",
            "cohort_label",
            "mortgage_count",
            "intent_rate",
            "switch_rate",
            "click_rate",
        )
    )


def mix_adjusted_switching(emailed_mortgages: DataFrame) -> DataFrame:
    """Compare each lender's observed switches with the number expected from its product and cohort mix."""
    segment_cols = ("mortgage_type", "cohort_month")
    lender_segment_counts = emailed_mortgages.groupBy("lender", *segment_cols).agg(
        F.count("*").alias("mortgages"),
        F.count_if(in_state(SWITCHED)).alias("switched"),
    )
    segment_window = Window.partitionBy(*segment_cols)
    segment_switch_rate = F.sum("switched").over(segment_window) / F.sum(
        "mortgages"
    ).over(segment_window)
    return (
        lender_segment_counts.withColumn(
            "expected", F.col("mortgages") * segment_switch_rate
        )
        .groupBy("lender")
        .agg(
            F.sum("mortgages").alias("total_mortgages"),
            F.sum("switched").alias("observed_switches"),
            F.sum("expected").alias("expected_switches"),
        )
        .withColumn(
            "observed_to_expected",
            F.try_divide("observed_switches", "expected_switches"),
        )
    )
