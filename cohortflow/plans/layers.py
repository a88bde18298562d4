"""Recurring jobs that build the staging, intermediate and mart relations, individually or together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.cohorts import assign_cohorts, mortgage_cohorts
from cohortflow.operators.engagement import (
    build_engagement_cohort,
    select_engagement_funnel,
    select_engagement_spine,
    build_funnel_cohort,
    select_mortgage_detail,
    build_mortgage_facts,
)
from cohortflow.operators.marts import cohort_engagement, cohort_summary
from cohortflow.operators.reshape import union_all
from cohortflow.operators.staging import Book, format_published_events, stage
from cohortflow.plans.inputs import (
    read_applicants,
    read_book,
    read_events,
    read_mortgages,
)
from cohortflow.sources.extracts import read_sources
from cohortflow.sources.scratch import materialize
from cohortflow.sources.tables import Builders, Warehouse

# Maps a relation's name prefix to its layer.
LAYERS = {"stg": "staging", "int": "intermediate", "mart": "marts"}


def layer_builders(book: Book, facts: DataFrame) -> Builders:
    """Return builders for the nine relations, given a book and its ``build_mortgage_facts`` output."""
    first_emails = facts.select("mortgage_id", "first_email_date", "cohort_month")
    return {
        "stg_mortgages": lambda: book.mortgages,
        "stg_applicants": lambda: book.applicants,
        "stg_events": lambda: format_published_events(book.events),
        "int_mortgage_cohorts": lambda: assign_cohorts(book.mortgages, first_emails),
        "int_engagement_spine": lambda: select_engagement_spine(facts),
        "int_engagement_funnel": lambda: select_engagement_funnel(facts),
        "mart_mortgage_detail": lambda: select_mortgage_detail(facts),
        "mart_cohort_engagement": lambda: cohort_engagement(facts),
        "mart_cohort_summary": lambda: cohort_summary(facts),
    }


def publish_layers(
    book: Book, warehouse: Warehouse, database: str | None = None
) -> dict[str, DataFrame]:
    """Write all nine relations and register each by name, in the session or in ``database``."""
    published = warehouse.publish_all(
        layer_builders(book, materialize(build_mortgage_facts(book)))
    )
    for name in published:
        warehouse.register(name, database)
    return published


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the nine relations of the three layers, and return each one's stored row count.

    Nothing is written unless the sources match their declared schemas. Each relation is
    replaced atomically, so an interrupted job is safe to rerun.
    """
    book = stage(read_sources(spark, data_dir, exact_types=True))
    return union_all(
        df.agg(
            F.lit(name).alias("relation_name"),
            F.lit(LAYERS[name.partition("_")[0]]).alias("layer"),
            F.count("*").alias("row_count"),
        )
        for name, df in publish_layers(book, Warehouse(spark, output), database).items()
    )


def stg_mortgages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mortgages with reporting column names, flagging open ones that have a closed date."""
    return read_mortgages(spark, data_dir)


def stg_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mortgage-consumer bridge table with reporting column names."""
    return read_applicants(spark, data_dir)


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with normalised aliases, a category, and a flag for actions without a mortgage ID."""
    return format_published_events(read_events(spark, data_dir))


def int_mortgage_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mortgage with the date and month of its first email, if any."""
    return mortgage_cohorts(
        read_mortgages(spark, data_dir), read_events(spark, data_dir)
    )


def int_engagement_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement flags for each of months 1 to 3 and an intent flag, per emailed mortgage."""
    return select_engagement_spine(build_engagement_cohort(read_book(spark, data_dir)))


def int_engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel stages reached in months 1 to 3 and the highest stage, per emailed mortgage."""
    return select_engagement_funnel(build_funnel_cohort(read_book(spark, data_dir)))


def mart_mortgage_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one wide row per emailed mortgage: cohort, engagement, funnel and days to each milestone."""
    detail = select_mortgage_detail(build_mortgage_facts(read_book(spark, data_dir)))
    return Warehouse(spark, output).publish("mart_mortgage_detail", detail)


def mart_cohort_engagement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish engagement, funnel and outcome metrics per lender and cohort month."""
    mart = cohort_engagement(build_funnel_cohort(read_book(spark, data_dir)))
    return Warehouse(spark, output).publish("mart_cohort_engagement", mart)


def mart_cohort_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish engagement, funnel and outcome metrics per cohort month across all lenders, for trend analysis."""
    mart = cohort_summary(build_funnel_cohort(read_book(spark, data_dir)))
    return Warehouse(spark, output).publish("mart_cohort_summary", mart)
