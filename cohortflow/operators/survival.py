"""Survival analysis of the time from first email to switch, accounting for right-censored mortgages."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.aliases import is_kind
from cohortflow.functions.rates import flag
from cohortflow.functions.solvers import fit_cox
from cohortflow.operators.attribution import get_complete_links, fan_out_facts
from cohortflow.operators.cohorts import get_emailed_mortgages, in_state, is_switched
from cohortflow.operators.reshape import stack
from cohortflow.operators.staging import Book, filter_consumer_actions
from cohortflow.rules import AS_OF, ENGAGEMENT, OPEN


def with_follow_up_days(emailed_mortgages: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add a switch flag and the follow-up days from first email to ``as_of`` if open, or else to the closed date.

    Mortgages whose end date is missing or precedes the first email have no valid follow-up and are dropped.
    """
    end_date = F.when(in_state(OPEN), F.lit(as_of)).otherwise(F.col("closed_date"))
    follow_up_cols = {
        "follow_up_days": F.datediff(end_date, "first_email_date"),
        "is_switched": is_switched(),
    }
    return emailed_mortgages.withColumns(follow_up_cols).where("follow_up_days >= 0")


def survival_curve(follow_ups: DataFrame) -> DataFrame:
    """Compute each lender's Kaplan-Meier curve for time to switch.

    The data is aggregated to one row per lender and day before the window functions run.
    """
    daily_counts = follow_ups.groupBy("lender", "follow_up_days").agg(
        F.count("*").alias("ended"), F.sum("is_switched").alias("switched")
    )
    lender_window = Window.partitionBy("lender")
    conditional_survival = 1 - F.col("switched") / F.col("at_risk")
    return daily_counts.withColumn(
        "at_risk", F.sum("ended").over(lender_window.orderBy(F.desc("follow_up_days")))
    ).select(
        "lender",
        "follow_up_days",
        "at_risk",
        "switched",
        (F.col("ended") - F.col("switched")).alias("censored"),
        F.product(conditional_survival)
        .over(lender_window.orderBy("follow_up_days"))
        .alias("survival"),
    )


def _split_signal_intervals(book: Book, as_of: date) -> DataFrame:
    """Split each follow-up period into ``[start, stop)`` day intervals with a constant signal ``pattern``.

    The pattern is a bitmask with one bit per engagement alias, set from the day after its first event.
    """
    first_dates_by_consumer = (
        filter_consumer_actions(book.events, *ENGAGEMENT)
        .groupBy("consumer_id")
        .agg(
            *(
                F.min(F.when(is_kind(name), F.col("event_date"))).alias(name)
                for name in ENGAGEMENT
            )
        )
    )
    attributed_dates = fan_out_facts(
        first_dates_by_consumer, get_complete_links(book.applicants)
    )
    first_dates_by_mortgage = attributed_dates.groupBy("mortgage_id").agg(
        *(F.min(name).alias(name) for name in ENGAGEMENT)
    )

    onsets = [
        F.when(
            F.col(name).isNotNull(),
            F.greatest(F.datediff(name, "first_email_date") + 1, F.lit(0)),
        )
        for name in ENGAGEMENT
    ]
    start = F.col("start")
    follow_up_end = F.col("follow_up_days") + 1
    stop = F.least(follow_up_end, *(F.when(onset > start, onset) for onset in onsets))
    return (
        with_follow_up_days(get_emailed_mortgages(book.mortgages, book.events), as_of)
        .join(first_dates_by_mortgage, "mortgage_id", "left")
        .withColumn("start", F.explode(F.array_distinct(F.array(F.lit(0), *onsets))))
        .where(start < follow_up_end)
        .select(
            sum(
                flag(onset <= start) * (1 << bit) for bit, onset in enumerate(onsets)
            ).alias("pattern"),
            start,
            stop.alias("stop"),
            (flag(stop == follow_up_end) * F.col("is_switched")).alias("switched"),
        )
    )


def switch_hazards(book: Book, as_of: date = AS_OF) -> DataFrame:
    """Estimate each engagement alias's hazard ratio for switching, using a Cox model with time-varying covariates.

    The likelihood depends only on how many mortgages enter and leave each of the 32 patterns per
    day. Spark aggregates to those counts first, so the model's input size is bounded by the number of days.
    """

    def fit_hazard_ratios(deltas_pdf: pd.DataFrame) -> pd.DataFrame:
        patterns = (
            np.arange(2 ** len(ENGAGEMENT))[:, None] >> np.arange(len(ENGAGEMENT))
        ) & 1
        days, day_index = np.unique(deltas_pdf["day"], return_inverse=True)
        net_entries, switches = np.zeros((2, len(days), len(patterns)))
        net_entries[day_index, deltas_pdf["pattern"]] = deltas_pdf["entered"]
        switches[day_index, deltas_pdf["pattern"]] = deltas_pdf["switches"]
        # A switch is recorded on its interval's stop day, so use the previous day's risk set.
        at_risk = net_entries.cumsum(axis=0) - net_entries
        has_switches = switches.any(axis=1)
        coefficients = fit_cox(patterns, at_risk[has_switches], switches[has_switches])
        return pd.DataFrame(
            {"event_alias": ENGAGEMENT, "hazard_ratio": np.exp(coefficients)}
        )

    interval_endpoints = [
        {"day": F.col("start"), "entered": 1, "switches": 0},
        {"day": F.col("stop"), "entered": -1, "switches": F.col("switched")},
    ]
    deltas = stack(
        _split_signal_intervals(book, as_of), interval_endpoints, keep=["pattern"]
    )
    # A row of zeros leaves the sums unchanged but ensures the fit runs on empty input, giving ratios of 1.
    zero_row = deltas.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in deltas.columns)
    )
    sums = (F.sum(name).alias(name) for name in ("entered", "switches"))
    daily_deltas = deltas.unionByName(zero_row).groupBy("day", "pattern").agg(*sums)
    return daily_deltas.groupBy().applyInPandas(
        fit_hazard_ratios, "event_alias string, hazard_ratio double"
    )
