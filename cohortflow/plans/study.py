"""The behavioural study of whether consumer activity after a first email predicts switching."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import month_start
from cohortflow.operators import (
    audit,
    distributions,
    funnel,
    outcomes,
    profiling,
    regression,
    signals,
    timing,
)
from cohortflow.operators.sketches import milestone_quantiles
from cohortflow.operators.staging import Book, stage
from cohortflow.plans.inputs import read_book, read_mortgages
from cohortflow.rules import AS_OF
from cohortflow.sources.extracts import Sources, read_sources
from cohortflow.sources.scratch import materialize
from cohortflow.sources.tables import Builders, Warehouse

_TOTALLED_FLAGS = (*signals.ENGAGEMENT_FLAGS, *signals.TIMING_FLAGS)
# Frequency weight column: the number of original rows that a pre-aggregated row represents.
_WEIGHT = "row_weight"


def _preaggregate_mortgages(raw: DataFrame) -> DataFrame:
    return materialize(
        profiling.collapse_to_weighted_rows(raw, _WEIGHT, profiling.PORTFOLIO_COLUMNS)
    )


def _preaggregate_events(raw: DataFrame) -> DataFrame:
    month = month_start(F.col("event_created_date").cast("date"))
    return materialize(
        profiling.collapse_to_weighted_rows(raw, _WEIGHT, ["event_alias"], month)
    )


def _preaggregate_signals(base: DataFrame) -> list[DataFrame]:
    """Count ``base`` by three grouping sets in one scan: lender, cohort month and flags; expiry; days to intent."""
    flags = (*_TOTALLED_FLAGS, "reached_email_sent", "had_intent", "is_switched")
    groupings = [
        [
            "lender",
            "mortgage_state",
            "first_email_date",
            "funnel_stage_reached",
            *flags,
        ],
        ["expiry_date", "mortgage_state"],
        ["days_to_intent"],
    ]
    columns = dict.fromkeys(name for grouping in groupings for name in grouping)
    set_index = (
        F.when(F.grouping("lender") == 0, 0)
        .when(F.grouping("expiry_date") == 0, 1)
        .otherwise(2)
    )
    grouped = base.withColumn(
        "first_email_date", month_start("first_email_date")
    ).groupingSets(groupings, *columns)
    counts = materialize(
        grouped.agg(F.count("*").alias(_WEIGHT), set_index.alias("summary")),
        partition_by="summary",
    )
    return [
        counts.filter(F.col("summary") == i).select(*grouping, _WEIGHT)
        for i, grouping in enumerate(groupings)
    ]


def _profile_builders(
    sources: Sources,
    weighted: Sources,
    book: Book,
    tally: DataFrame,
    profile: DataFrame,
) -> Builders:
    candidates = sources._replace(
        consumer_events=profiling.filter_preview_candidates(
            sources.consumer_events, tally
        )
    )
    return {
        "null_profile": lambda: profiling.null_profile(profile),
        "table_preview": lambda: profiling.table_preview(candidates.by_name()),
        "portfolio_value_counts": lambda: profiling.portfolio_value_counts(
            weighted.mortgages, _WEIGHT
        ),
        "event_volume": lambda: profiling.event_volume(tally),
        "monthly_event_volume": lambda: profiling.monthly_event_volume(tally),
        "null_rate_by_alias": lambda: profiling.null_rate_by_alias(tally),
        "bridge_cardinality": lambda: profiling.bridge_cardinality(book.applicants),
        "source_quality_audit": lambda: audit.audit_sources(book, tally),
        "dq_engagement_no_mortgage": lambda: audit.count_engagement_without_mortgage(
            tally
        ),
        "dq_hyphenated_aliases": lambda: audit.count_hyphenated_aliases(tally),
    }


def _analysis_builders(base: DataFrame, events: DataFrame, as_of: date) -> Builders:
    by_flags, by_expiry, by_days = _preaggregate_signals(base)
    cohort = signals.filter_emailed(by_flags)
    return {
        "switch_drivers": lambda: regression.switch_drivers(cohort, _WEIGHT),
        "flag_totals": lambda: funnel.sum_flags(by_flags, _TOTALLED_FLAGS, _WEIGHT),
        "universe_waterfall": lambda: funnel.universe_waterfall(base, events),
        "funnel_conversion": lambda: funnel.funnel_conversion(cohort, _WEIGHT),
        "funnel_by_lender": lambda: funnel.compute_funnel_by_lender(cohort, _WEIGHT),
        "expiry_year_by_state": lambda: profiling.expiry_year_by_state(
            by_expiry, _WEIGHT
        ),
        "open_expiry_status": lambda: outcomes.open_expiry_status(
            by_expiry, as_of, _WEIGHT
        ),
        "outcome_by_stage": lambda: funnel.compute_outcome_by_stage(by_flags, _WEIGHT),
        "switch_rate_by_intent": lambda: outcomes.switch_rate_by_intent(
            by_flags, _WEIGHT
        ),
        "days_to_intent_histogram": lambda: distributions.compute_histogram(
            by_days, "days_to_intent", weight=_WEIGHT
        ),
        "days_to_intent_quantiles": lambda: distributions.compute_quantiles(
            by_days, "days_to_intent", weight=_WEIGHT
        ),
        "cohort_stability": lambda: outcomes.cohort_stability(cohort, weight=_WEIGHT),
        "timing_outcomes": lambda: timing.timing_outcomes(cohort, _WEIGHT),
    }


def _select_headline_metrics(results: dict[str, DataFrame]) -> DataFrame:
    def get_metric(table_name: str, condition: str, column: str) -> Column:
        # Use conditional aggregation instead of a filter, so metrics from the same table share a scan.
        return (
            results[table_name]
            .agg(F.max(F.when(F.expr(condition), F.col(column))))
            .scalar()
        )

    return results["days_to_intent_quantiles"].select(
        get_metric("universe_waterfall", "sort_position = 1", "mortgage_count").alias(
            "total_mortgages"
        ),
        get_metric("universe_waterfall", "sort_position = 4", "mortgage_count").alias(
            "emailed_mortgages"
        ),
        get_metric("universe_waterfall", "sort_position = 5", "mortgage_count").alias(
            "intent_mortgages"
        ),
        get_metric("universe_waterfall", "sort_position = 6", "mortgage_count").alias(
            "switched_mortgages"
        ),
        get_metric("switch_rate_by_intent", "had_intent = 1", "switch_rate").alias(
            "switch_rate_intent"
        ),
        get_metric("switch_rate_by_intent", "had_intent = 0", "switch_rate").alias(
            "switch_rate_no_intent"
        ),
        F.col("median_days").alias("median_days_to_intent"),
    )


def publish_study(
    sources: Sources, warehouse: Warehouse, as_of: date = AS_OF
) -> DataFrame:
    """Publish all study tables, and return the headline metrics read back from them.

    The signal base is written first. The base, mortgages and event log are each pre-aggregated once
    by the few columns the reports group on, and nearly all other tables are rolled up from those counts.
    """
    book = stage(sources)
    base, mortgages, events = warehouse.side_by_side(
        {
            "base": lambda: warehouse.publish(
                "signal_base", signals.signal_base(book, as_of, with_timing=True)
            ),
            "mortgages": lambda: _preaggregate_mortgages(sources.mortgages),
            "events": lambda: _preaggregate_events(sources.consumer_events),
        }
    ).values()
    weighted = sources._replace(mortgages=mortgages, consumer_events=events)
    event_counts, profile = warehouse.publish_all(
        {
            "event_tally": lambda: profiling.count_events_by_alias(
                events, by_month=True, weight=_WEIGHT
            ),
            "table_profile": lambda: profiling.table_profile(
                weighted.by_name(), _WEIGHT
            ),
        }
    ).values()
    profile_builders = _profile_builders(sources, weighted, book, event_counts, profile)
    results = warehouse.publish_all(
        _analysis_builders(base, book.events, as_of) | profile_builders
    )
    warehouse.publish(
        "timing_outcome_matrix", timing.timing_matrix(results["timing_outcomes"])
    )
    return _select_headline_metrics(results)


def signal_study_run(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run the whole study, from profiling to regression; publish its tables and return the headline metrics."""
    return publish_study(
        read_sources(spark, data_dir, exact_types=True), Warehouse(spark, output), as_of
    )


def _read_funnel_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.funnel_signals(read_book(spark, data_dir))


def _read_intent_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.intent_signals(read_book(spark, data_dir))


def signal_base(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Build the study's feature table, with one row per mortgage whether it was emailed or not."""
    return signals.signal_base(read_book(spark, data_dir), as_of)


def timing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag engagement other than intent in each of months 1 to 3, per emailed mortgage."""
    return signals.timing_flags(read_book(spark, data_dir))


def flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mortgages that have each stage flag and each timing flag set."""
    return funnel.sum_flags(_read_funnel_signals(spark, data_dir), _TOTALLED_FLAGS)


def universe_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mortgages that have a consumer, any event, an email, an intent and a switch, as a waterfall."""
    book = read_book(spark, data_dir)
    base = signals.with_primary_consumer(signals.intent_signals(book), book.applicants)
    return funnel.universe_waterfall(base, book.events)


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emailed mortgages at each funnel stage, with stage-to-stage conversion."""
    return funnel.funnel_conversion(_read_funnel_signals(spark, data_dir))


def funnel_by_lender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics per lender."""
    return funnel.compute_funnel_by_lender(_read_funnel_signals(spark, data_dir))


def open_expiry_status(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group open mortgages by whether they are past their expiry date."""
    return outcomes.open_expiry_status(read_mortgages(spark, data_dir), as_of)


def outcome_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome distribution by highest funnel stage reached, across all mortgages."""
    return funnel.compute_outcome_by_stage(
        signals.funnel_signals(read_book(spark, data_dir), emailed_only=False)
    )


def switch_rate_by_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the study's headline result: switch rates with and without intent, and their odds ratio."""
    return outcomes.switch_rate_by_intent(_read_intent_signals(spark, data_dir))


def signal_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's unadjusted odds ratio of switching among emailed mortgages."""
    return outcomes.signal_odds_ratios(
        _read_funnel_signals(spark, data_dir), regression.FEATURES
    )


def stratified_intent_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether intent still predicts switching after stratifying by lender and cohort."""
    return outcomes.stratified_intent_odds(
        signals.filter_emailed(_read_intent_signals(spark, data_dir))
    )


def bootstrap_intent_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the odds ratio of switching by intent, with a 95% bootstrap confidence interval."""
    return outcomes.bootstrap_intent_odds(_read_intent_signals(spark, data_dir))


def days_to_intent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of days from first email to first intent, with 40 equal-width bins."""
    return distributions.compute_histogram(
        _read_intent_signals(spark, data_dir), "days_to_intent"
    )


def days_to_intent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile of days from first email to first intent."""
    return distributions.compute_quantiles(
        _read_intent_signals(spark, data_dir), "days_to_intent"
    )


def approx_milestone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lender's median and 90th percentile of days to intent and days to closing."""
    return milestone_quantiles(
        signals.filter_emailed(_read_intent_signals(spark, data_dir))
    )


def cohort_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intent, switch and click rates per cohort of at least ten mortgages, to assess their stability."""
    return outcomes.cohort_stability(_read_funnel_signals(spark, data_dir))


def timing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare intent and switch rates of mortgages with and without engagement in each of months 1 to 3."""
    return timing.timing_outcomes(_read_funnel_signals(spark, data_dir))


def timing_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the timing outcomes into engaged and not-engaged columns, per rate and month."""
    return timing.timing_matrix(timing_outcomes(spark, data_dir))


def first_engagement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intent and switch rates by month of first engagement, if any."""
    return timing.first_engagement_outcomes(_read_funnel_signals(spark, data_dir))
