"""Event-level and mortgage-level tables for tracing report metrics back to their underlying rows."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import attribution, funnel, journeys, signals
from cohortflow.operators.cohorts import first_emails
from cohortflow.operators.households import assign_households
from cohortflow.plans.inputs import read_applicants, read_book, read_events


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first email and cohort for each emailed mortgage id, including ids not in the mortgages table."""
    return first_emails(read_events(spark, data_dir))


def first_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest intent date across all holders of each linked mortgage id."""
    return attribution.get_first_intent_dates(
        read_events(spark, data_dir), read_applicants(spark, data_dir)
    )


def primary_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first recorded holder of each linked mortgage id."""
    return attribution.get_primary_consumers(read_applicants(spark, data_dir))


def milestone_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each emailed mortgage's days to intent, days to close and whether intent was declared by closing."""
    cohort = signals.filter_emailed(signals.intent_signals(read_book(spark, data_dir)))
    return cohort.select(
        "mortgage_id", "days_to_intent", "days_to_close", "intent_before_close"
    )


def attribute_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each event to one row per link between its consumer and a mortgage."""
    return attribution.attribute_events(
        read_events(spark, data_dir), read_applicants(spark, data_dir)
    )


def relative_month_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed events from each emailed mortgage's first three months, with relative month numbers."""
    return attribution.get_relative_month_events(read_book(spark, data_dir))


def last_email_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each engagement event only to the mortgage its consumer was last emailed about."""
    return journeys.attribute_to_last_email(read_events(spark, data_dir))


def household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consumers into households connected by shared mortgages. Attribution never crosses households."""
    return assign_households(read_applicants(spark, data_dir))


def consumer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each consumer's events at inactivity gaps of over 30 minutes and summarise each session."""
    return journeys.sessionise_events(read_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each emailed mortgage's funnel progress, requiring the stages to occur strictly in order."""
    return funnel.ordered_funnel(read_book(spark, data_dir))


def review_to_intent_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review-to-intent conversion and compare switch rates with consumers who skip the review."""
    return journeys.summarise_review_to_intent(read_book(spark, data_dir))


def intent_path_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each funnel action leads to intent, both as the next step and eventually."""
    return journeys.compute_intent_path_probabilities(read_events(spark, data_dir))
