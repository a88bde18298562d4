"""Exploratory profiling of the source tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import audit, profiling, sketches
from cohortflow.plans.inputs import (
    read_applicants,
    read_event_counts,
    read_events,
    read_mortgages,
)
from cohortflow.sources.extracts import read_sources, read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, row count and missing values of every source column."""
    return profiling.table_profile(read_sources(spark, data_dir).by_name())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source columns that contain nulls, ordered by descending null percentage."""
    return profiling.null_profile(table_profile(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows with the lowest keys from each source, in long format."""
    return profiling.table_preview(read_sources(spark, data_dir).by_name())


def portfolio_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked mortgage counts by state, by product type and by lender."""
    return profiling.portfolio_value_counts(read_table(spark, data_dir, "mortgages"))


def expiry_year_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mortgages by expiry year and state, to show when renewals are due."""
    return profiling.expiry_year_by_state(read_mortgages(spark, data_dir))


def alias_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw alias with its count and its normalised forms in the layers and the cohort report."""
    return profiling.alias_spellings(read_event_counts(spark, data_dir))


def event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per alias, listing the funnel stages first."""
    return profiling.event_volume(read_event_counts(spark, data_dir))


def monthly_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly time series of event counts for each alias."""
    return profiling.monthly_event_volume(
        read_event_counts(spark, data_dir, by_month=True)
    )


def null_rate_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of events with a null mortgage ID, per alias."""
    return profiling.null_rate_by_alias(read_event_counts(spark, data_dir))


def bridge_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bridge table's cardinality: mortgages per consumer and consumers per mortgage."""
    return profiling.bridge_cardinality(read_applicants(spark, data_dir))


def multi_mortgage_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumers with multiple mortgages, whose events are therefore counted more than once."""
    return audit.count_multi_mortgage_consumers(read_applicants(spark, data_dir)).drop(
        "issue"
    )


def approx_active_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing four-week and cumulative counts of distinct engaged consumers."""
    return sketches.estimate_active_consumers(read_events(spark, data_dir))


def approx_heavy_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter consumers with at least 0.1% of all events, such as shared logins and landlords."""
    return sketches.find_heavy_hitter_consumers(
        read_events(spark, data_dir), read_applicants(spark, data_dir)
    )
