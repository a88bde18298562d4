"""Readers for the staged inputs shared by most plans."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators.profiling import count_events_by_alias
from cohortflow.operators.staging import (
    Book,
    stage,
    stage_applicants,
    stage_events,
    stage_mortgages,
)
from cohortflow.rules import MODELS, RuleSet
from cohortflow.sources.extracts import read_sources, read_table


def read_book(spark: SparkSession, data_dir: str, rules: RuleSet = MODELS) -> Book:
    """Read and stage the three tables of the full extract."""
    return stage(read_sources(spark, data_dir), rules)


def read_mortgages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the mortgages table."""
    return stage_mortgages(read_table(spark, data_dir, "mortgages"))


def read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the bridge table between mortgages and consumers."""
    return stage_applicants(read_table(spark, data_dir, "applicants"))


def read_events(
    spark: SparkSession, data_dir: str, rules: RuleSet = MODELS
) -> DataFrame:
    """Read and stage the event log."""
    return stage_events(read_table(spark, data_dir, "consumer_events"), rules)


def read_event_counts(
    spark: SparkSession, data_dir: str, by_month: bool = False
) -> DataFrame:
    """Read the event log and count events per raw alias."""
    return count_events_by_alias(
        read_table(spark, data_dir, "consumer_events"), by_month
    )
