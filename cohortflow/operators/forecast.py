"""Run-off forecast for open mortgages, based on historical closure rates relative to fixed-term expiry.

Mortgages are pre-aggregated by lender, state, expiry month and closing month. Downstream steps use
those counts, so the mortgage table is scanned once and its rows are never exploded by month.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import month_start, calendar_months_between
from cohortflow.operators.cohorts import in_state
from cohortflow.rules import OPEN, REDEEMED, STATES, SWITCHED
from cohortflow.sources.scratch import materialize


def _estimate_hazard_rates(
    segment_counts: DataFrame, lookback_months: int
) -> DataFrame:
    """Estimate switch and redemption rates among at-risk mortgages for each ``offset`` in months since expiry."""
    month = F.col("month")
    closing_month = F.col("closing")
    segment_months = segment_counts.withColumn(
        "month", F.explode(F.sequence(F.lit(-lookback_months), F.lit(-1)))
    )
    rate_aggs = (
        (
            F.sum(
                F.when(
                    in_state(state) & (closing_month == month), F.col("count")
                ).otherwise(0)
            )
            / F.sum("count")
        ).alias(state)
        for state in (SWITCHED, REDEEMED)
    )
    at_risk = segment_months.filter(closing_month.isNull() | (month <= closing_month))
    return at_risk.groupBy((month - F.col("expiry")).alias("offset")).agg(*rate_aggs)


def forecast_run_off(
    mortgages: DataFrame,
    as_of: date,
    lookback_months: int = 25,
    horizon_months: int = 24,
) -> DataFrame:
    """Forecast monthly switches, redemptions and remaining open mortgages for each lender.

    Hazard rates are pooled across lenders and estimated from the ``lookback_months`` full months before
    the ``as_of`` month. The forecast starts the month after ``as_of``. Closed mortgages with no closed
    date are assumed to have closed at expiry. Mortgages with no expiry date are excluded.
    """
    as_of_date = F.lit(as_of)
    expiry_month = calendar_months_between(as_of_date, "expiry_date")
    closing_month = F.when(
        ~in_state(OPEN),
        calendar_months_between(as_of_date, F.coalesce("closed_date", "expiry_date")),
    )
    segment_counts = materialize(
        mortgages.filter(
            F.col("expiry_date").isNotNull() & F.col("mortgage_state").isin(*STATES)
        )
        .groupBy(
            "lender",
            "mortgage_state",
            expiry_month.alias("expiry"),
            closing_month.alias("closing"),
        )
        .count()
    )
    forecast_grid = (
        segment_counts.filter(in_state(OPEN))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(horizon_months))))
        .withColumn("offset", F.col("month") - F.col("expiry"))
        .join(_estimate_hazard_rates(segment_counts, lookback_months), "offset", "left")
        .fillna(0.0, [SWITCHED, REDEEMED])
    )
    survival_rate = 1 - F.col(SWITCHED) - F.col(REDEEMED)
    prior_months = (
        Window.partitionBy("lender", "expiry")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_count = F.col("entering")
    return (
        forecast_grid.withColumn(
            "entering",
            F.col("count")
            * F.coalesce(F.product(survival_rate).over(prior_months), F.lit(1.0)),
        )
        .groupBy(
            "lender",
            F.add_months(month_start(as_of_date), "month").alias("forecast_month"),
        )
        .agg(
            F.sum(opening_count * F.col(SWITCHED)).alias("expected_switches"),
            F.sum(opening_count * F.col(REDEEMED)).alias("expected_redemptions"),
            F.sum(opening_count * survival_rate).alias("expected_open"),
        )
    )
