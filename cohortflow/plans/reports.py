"""Cohort reports and sensitivity analyses of their metric definitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import marts, outcomes, reach, sensitivity, timing
from cohortflow.operators.cohorts import get_emailed_mortgages
from cohortflow.operators.engagement import build_engagement_cohort
from cohortflow.plans.inputs import read_book, read_events, read_mortgages
from cohortflow.rules import AS_OF, REPORT


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement in months 1 to 3 and later outcomes, sorted by lender and cohort month.

    Unlike the marts, this matches aliases case-insensitively and counts any event except an email as engagement.
    """
    return marts.cohort_report(
        build_engagement_cohort(read_book(spark, data_dir, REPORT))
    )


def lender_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome distribution of the cohort report's mortgages per lender, with a grand total."""
    emailed = get_emailed_mortgages(
        read_mortgages(spark, data_dir), read_events(spark, data_dir, REPORT)
    )
    return marts.lender_outcomes(emailed)


def lender_mix_adjusted_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lender's observed switches with those expected from its product mix and cohort age."""
    emailed = get_emailed_mortgages(
        read_mortgages(spark, data_dir), read_events(spark, data_dir)
    )
    return outcomes.mix_adjusted_switching(emailed)


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard counts over lender, product type and cohort month."""
    return marts.segment_cube(build_engagement_cohort(read_book(spark, data_dir)))


def cohort_retention_matrix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each cohort's monthly engagement, continuing past month 3 up to the as-of date."""
    return timing.retention_matrix(read_book(spark, data_dir), as_of)


def engagement_by_months_to_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise response to the first email by how many months before expiry it was sent."""
    return timing.response_by_months_to_expiry(
        build_engagement_cohort(read_book(spark, data_dir))
    )


def email_frequency_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise engagement, intent and switching by the number of days with an email in months 1 to 3."""
    return timing.response_by_email_days(read_book(spark, data_dir))


def unreached_book_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile never-emailed mortgages by lender, product type and expiry year."""
    return reach.unreached_profile(read_book(spark, data_dir))


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cohort size, engagement and intent across the four rule sets."""
    return sensitivity.compare_rule_sets(read_book(spark, data_dir))


def engagement_rate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much attributing an event to all of a consumer's mortgages may inflate each lender's rate."""
    return sensitivity.engagement_rate_bounds(read_book(spark, data_dir))


def four_week_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement in equal four-week windows, which don't penalise emails sent late in a month."""
    return sensitivity.four_week_engagement(read_book(spark, data_dir))
