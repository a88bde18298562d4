"""Cohort-level aggregates. Their input has one row per mortgage, so a row count is a mortgage count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.rates import rounded_percent
from cohortflow.operators.cohorts import in_state
from cohortflow.operators.reshape import with_total_row
from cohortflow.rules import STATES

# Map each output metric to its source flag or count column.
_ENGAGEMENT_RATES = {
    "engagement_rate_m1": "engaged_month_1",
    "engagement_rate_m2": "engaged_month_2",
    "engagement_rate_m3": "engaged_month_3",
    "engagement_rate_m1_to_m3": "engaged_m1_to_m3",
}
_FLAG_RATES = {**_ENGAGEMENT_RATES, "intent_rate": "had_intent"}
_OUTCOME_RATES = {"switch_rate": "total_switched", "redemption_rate": "total_redeemed"}
_STAGE_COUNTS = {
    "mortgages_clicked": "reached_email_clicked",
    "mortgages_logged_in": "reached_logged_in",
    "mortgages_subtopic_read": "reached_subtopic_read",
    "mortgages_start_review": "reached_start_review",
    "mortgages_intent": "reached_intent",
}

COHORT_KEYS = ("cohort_month",)
LENDER_COHORT_KEYS = ("lender", *COHORT_KEYS)


def outcome_count_aggs() -> list[Column]:
    """Return aggregates for ``total_mortgages`` and each state in ``STATES``. Other states count only in the total."""
    state_counts = (
        F.count_if(in_state(state)).alias(f"total_{state}") for state in STATES
    )
    return [F.count("*").alias("total_mortgages"), *state_counts]


def _with_rates(counts: DataFrame, rates: dict[str, str]) -> DataFrame:
    denominator = F.col("total_mortgages")
    return counts.withColumns(
        {
            rate_col: rounded_percent(count_col, denominator)
            for rate_col, count_col in rates.items()
        }
    )


def _aggregate_counts(
    mortgages: DataFrame, keys: tuple[str, ...], *extra_aggs: Column
) -> DataFrame:
    flag_sums = (F.sum(name).alias(name) for name in _FLAG_RATES.values())
    return mortgages.groupBy(*keys).agg(*outcome_count_aggs(), *flag_sums, *extra_aggs)


def cohort_totals(
    detail: DataFrame, keys: tuple[str, ...] = LENDER_COHORT_KEYS
) -> DataFrame:
    """Compute the underlying counts of a cohort mart. Unlike rates, these are additive measures."""
    return _aggregate_counts(
        detail,
        keys,
        *(F.sum(flag_col).alias(name) for name, flag_col in _STAGE_COUNTS.items()),
    )


def _format_mart(totals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    outcome_cols = ("total_switched", "total_redeemed", "total_open", *_OUTCOME_RATES)
    columns = (
        *keys,
        "total_mortgages",
        *_ENGAGEMENT_RATES,
        *_STAGE_COUNTS,
        "intent_rate",
        *outcome_cols,
    )
    return (
        _with_rates(totals, _FLAG_RATES | _OUTCOME_RATES)
        .select(*columns)
        .orderBy(*map(F.asc_nulls_last, keys))
    )


def build_mart_from_totals(totals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Build a cohort mart by rolling up ``cohort_totals`` from lender and cohort month to ``keys``."""
    sums = (
        F.sum(name).alias(name)
        for name in totals.columns
        if name not in LENDER_COHORT_KEYS
    )
    return _format_mart(totals.groupBy(*keys).agg(*sums), keys)


def cohort_engagement(detail: DataFrame) -> DataFrame:
    """Compute engagement rates, funnel counts and outcomes per lender and cohort month."""
    return _format_mart(cohort_totals(detail), LENDER_COHORT_KEYS)


def cohort_summary(detail: DataFrame) -> DataFrame:
    """Compute the ``cohort_engagement`` metrics per cohort month, pooled over mortgages rather than averaged over lenders."""
    return _format_mart(cohort_totals(detail, COHORT_KEYS), COHORT_KEYS)


def cohort_report(engagement_df: DataFrame) -> DataFrame:
    """Compute engagement rates and outcomes, without funnel counts, sorted by lender and cohort month."""
    state_total_cols = (f"total_{state}" for state in STATES)
    columns = (
        *LENDER_COHORT_KEYS,
        "total_mortgages",
        *_FLAG_RATES,
        *state_total_cols,
        *_OUTCOME_RATES,
    )
    metrics = _with_rates(
        _aggregate_counts(engagement_df, LENDER_COHORT_KEYS),
        _FLAG_RATES | _OUTCOME_RATES,
    )
    return metrics.select(*columns).orderBy(*map(F.asc_nulls_last, LENDER_COHORT_KEYS))


def lender_book(mortgages: DataFrame) -> DataFrame:
    """Count each lender's mortgages by state."""
    return mortgages.groupBy("lender").agg(*outcome_count_aggs())


def lender_outcomes(mortgages: DataFrame) -> DataFrame:
    """Compute outcome counts and rates per lender, plus a ``Total`` row for all lenders."""
    counts = with_total_row(lender_book(mortgages), "lender", "Total")
    return _with_rates(counts, {"open_rate": "total_open", **_OUTCOME_RATES})


def segment_cube(engagement_df: DataFrame) -> DataFrame:
    """Build a cube of counts over lender, product type and cohort month.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which
    distinguishes subtotals from groups with null values. The input is pre-aggregated to the finest
    grain, so the cube's eightfold expansion applies to aggregated rows rather than to mortgages.
    """
    dimensions = ("lender", "mortgage_type", "cohort_month")
    segment_counts = engagement_df.groupBy(*dimensions).agg(
        *outcome_count_aggs(),
        F.sum("engaged_m1_to_m3").alias("engaged"),
        F.sum("had_intent").alias("with_intent"),
    )
    measures = (
        "total_mortgages",
        "engaged",
        "with_intent",
        "total_switched",
        "total_redeemed",
    )
    return (
        segment_counts.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("rollup_level", *dimensions, *measures)
    )
