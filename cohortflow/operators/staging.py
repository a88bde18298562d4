"""Staging layer: rename columns for reporting, clean aliases and add data quality flags. No rows are dropped."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.aliases import (
    clean_alias,
    event_category,
    is_kind,
    build_stage_conditions,
)
from cohortflow.functions.rates import is_true
from cohortflow.rules import EMAIL, MODELS, OPEN, RuleSet
from cohortflow.sources.extracts import Sources


class Book(NamedTuple):
    """The three staged tables and the rules used to classify their events."""

    mortgages: DataFrame
    applicants: DataFrame
    events: DataFrame
    rules: RuleSet = MODELS


def stage_mortgages(raw_df: DataFrame) -> DataFrame:
    """Rename the columns and flag open mortgages that have a closed date."""
    return raw_df.selectExpr(
        "mortgage_id",
        "firm_alias AS lender",
        "mortgage_type",
        "mortgage_state",
        "date(mortgage_expiry_date) AS expiry_date",
        "date(mortgage_closed_date) AS closed_date",
        f"mortgage_state <=> '{OPEN}' AND mortgage_closed_date IS NOT NULL AS dq_open_with_closed_date",
    )


def stage_applicants(raw_df: DataFrame) -> DataFrame:
    """Rename the bridge table's two foreign keys, keeping null keys, orphans and duplicate pairs."""
    return raw_df.selectExpr(
        "applicant_id",
        "applicant_mortgage_id AS mortgage_id",
        "applicant_consumer_id AS consumer_id",
    )


def classify_aliases(df: DataFrame, rules: RuleSet = MODELS) -> DataFrame:
    """Derive ``event_alias`` and one ``is_<stage>`` flag per funnel stage from ``raw_alias``."""
    return df.withColumn(
        "event_alias", clean_alias(F.col("raw_alias"), rules)
    ).withColumns(build_stage_conditions(rules))


def stage_events(raw_df: DataFrame, rules: RuleSet = MODELS) -> DataFrame:
    """Prepare events for all operators: rename the columns, derive the event date and classify aliases."""
    renamed = raw_df.selectExpr(
        "event_id",
        "event_consumer_id AS consumer_id",
        "event_mortgage_id AS mortgage_id",
        "CAST(event_created_date AS timestamp_ntz) AS event_time",
        "date(event_created_date) AS event_date",
        "event_alias AS raw_alias",
    )
    return classify_aliases(renamed, rules)


def format_published_events(events: DataFrame) -> DataFrame:
    """Format staged events for analysts, adding a category and flagging non-email events with no mortgage id."""
    is_missing_mortgage = is_true(~is_kind(EMAIL) & F.isnull("mortgage_id"))
    return events.select(
        "event_id",
        "consumer_id",
        "mortgage_id",
        "event_date",
        "event_alias",
        event_category().alias("event_category"),
        is_missing_mortgage.alias("dq_engagement_no_mortgage"),
    )


def stage(sources: Sources, rules: RuleSet = MODELS) -> Book:
    """Stage a full extract."""
    return Book(
        stage_mortgages(sources.mortgages),
        stage_applicants(sources.applicants),
        stage_events(sources.consumer_events, rules),
        rules,
    )


def filter_consumer_actions(events: DataFrame, *kinds: str) -> DataFrame:
    """Return staged events of the given kinds that have both a consumer id and a timestamp."""
    return events.filter(
        F.expr("consumer_id IS NOT NULL AND event_time IS NOT NULL") & is_kind(*kinds)
    )
