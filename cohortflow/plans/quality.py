"""Data quality tests and audits. Failures are reported and never abort a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import audit, checks
from cohortflow.operators.checks import AcceptedValues, NotNull, Relationship, Unique
from cohortflow.operators.cohorts import first_emails
from cohortflow.operators.engagement import build_mortgage_facts
from cohortflow.operators.reshape import union_all
from cohortflow.operators.staging import Book, stage_events
from cohortflow.plans.inputs import (
    read_applicants,
    read_book,
    read_event_counts,
    read_mortgages,
)
from cohortflow.plans.layers import layer_builders
from cohortflow.rules import STATES
from cohortflow.sources.extracts import read_sources, read_table
from cohortflow.sources.scratch import materialize
from cohortflow.sources.tables import Warehouse

# Data quality constraints on the staging and mart relations.
DECLARED_TESTS = (
    Unique("stg_mortgages", "mortgage_id"),
    NotNull("stg_mortgages", "mortgage_id"),
    AcceptedValues("stg_mortgages", "mortgage_state", STATES),
    Unique("stg_applicants", "applicant_id"),
    NotNull("stg_applicants", "applicant_id"),
    NotNull("stg_applicants", "mortgage_id"),
    Relationship("stg_applicants", "mortgage_id", "stg_mortgages", "mortgage_id"),
    NotNull("stg_applicants", "consumer_id"),
    Unique("stg_events", "event_id"),
    NotNull("stg_events", "event_id"),
    NotNull("stg_events", "event_alias"),
    NotNull("mart_cohort_engagement", "lender"),
    NotNull("mart_cohort_engagement", "cohort_month"),
    NotNull("mart_cohort_engagement", "total_mortgages"),
    Unique("mart_cohort_summary", "cohort_month"),
    NotNull("mart_cohort_summary", "cohort_month"),
    NotNull("mart_cohort_summary", "total_mortgages"),
    Unique("mart_mortgage_detail", "mortgage_id"),
    NotNull("mart_mortgage_detail", "mortgage_id"),
    NotNull("mart_mortgage_detail", "lender"),
    NotNull("mart_mortgage_detail", "cohort_month"),
    AcceptedValues("mart_mortgage_detail", "mortgage_state", STATES),
)

# Raw columns that must be non-null, and foreign keys that must reference an existing mortgage.
REQUIRED_COLUMNS = {
    "mortgages": ("mortgage_id",),
    "applicants": ("applicant_id", "applicant_mortgage_id", "applicant_consumer_id"),
    "consumer_events": ("event_id", "event_alias"),
}
MORTGAGE_LINKS = {
    "applicants": "applicant_mortgage_id",
    "consumer_events": "event_mortgage_id",
}


def build_tested_relations(book: Book) -> dict[str, DataFrame]:
    """Build the relations with declared tests as views. Only the marts' tested columns are computed, once."""
    facts = build_mortgage_facts(book)
    tested_columns = {test.column for test in DECLARED_TESTS}
    pruned_facts = materialize(
        facts.select(*(name for name in facts.columns if name in tested_columns))
    )
    builders = layer_builders(book, pruned_facts.to(facts.schema.toNullable()))
    return {name: builders[name]() for name in {test.table for test in DECLARED_TESTS}}


def declared_tests_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the declared tests on the staging and mart relations, and publish each result.

    If ``data_dir`` is the output of ``build_all_models``, the relations published there are tested
    directly. Otherwise they are built as views over the source tables in ``data_dir``.
    """
    published = {
        test.table: Warehouse(spark, data_dir).table(test.table)
        for test in DECLARED_TESTS
    }
    if any(table.exists() for table in published.values()):
        relations = {name: table.read() for name, table in published.items()}
    else:
        relations = build_tested_relations(read_book(spark, data_dir))
    return Warehouse(spark, output).publish(
        "declared_tests_report", checks.run_checks(relations, DECLARED_TESTS)
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in each source table."""

    def find_duplicate_keys(name: str, df: DataFrame) -> DataFrame:
        key = df.columns[0]
        duplicates = checks.find_duplicate_values(df, key).select(
            F.lit(name), F.lit(key), key, "occurrences"
        )
        return duplicates.toDF("table_name", "column_name", "key_value", "occurrences")

    return union_all(
        find_duplicate_keys(name, df)
        for name, df in read_sources(spark, data_dir).by_name().items()
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows with missing required values, reported once per affected column."""
    missing_values = union_all(
        checks.find_missing_values(df, REQUIRED_COLUMNS[name]).select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col(df.columns[0]).alias("row_id"),
        )
        for name, df in read_sources(spark, data_dir).by_name().items()
    )
    return missing_values.groupBy(*missing_values.columns).agg(
        F.count("*").alias("occurrences")
    )


def check_accepted_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unexpected mortgage states, which no outcome metric would count."""
    unexpected = checks.find_unexpected_values(
        read_table(spark, data_dir, "mortgages"), "mortgage_state", STATES
    )
    return unexpected.withColumnRenamed("occurrences", "mortgage_count")


def check_mortgage_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants and events that reference a mortgage missing from the extract."""
    tables = read_sources(spark, data_dir).by_name()
    # Every reference is shuffled and sorted, so tag it with a compact table index; look up names only for orphans.
    references = union_all(
        tables[name]
        .select(tables[name].columns[0], column, F.lit(table_index))
        .toDF("row_id", "mortgage_id", "source")
        for table_index, (name, column) in enumerate(MORTGAGE_LINKS.items())
    )
    orphans = checks.find_orphan_rows(
        references, "mortgage_id", tables["mortgages"], "mortgage_id"
    )
    orphan_counts = orphans.groupBy("source", "row_id", "mortgage_id").agg(
        F.count("*").alias("occurrences")
    )
    table_name = F.lit(list(MORTGAGE_LINKS))[F.col("source")]
    return orphan_counts.select(
        table_name.alias("table_name"), "row_id", "mortgage_id", "occurrences"
    )


def check_no_early_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find engagement dated before the mortgage's first email, which cannot be a response to it."""
    return checks.find_engagement_before_email(read_book(spark, data_dir))


def check_single_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mortgages that the full extract and the incremental extracts would assign to different cohorts.

    A refresh that appends each run's assignments, rather than merging them, counts these twice.
    """
    extracts = (
        stage_events(read_table(spark, data_dir, name))
        for name in ("consumer_events", "event_updates")
    )
    conflicts = checks.find_multi_cohort_mortgages(
        union_all(map(first_emails, extracts))
    )
    return conflicts.join(
        read_mortgages(spark, data_dir).select("mortgage_id"), "mortgage_id"
    )


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report six known source data issues, each with the share of its table's rows affected."""
    return audit.audit_sources(
        read_book(spark, data_dir), read_event_counts(spark, data_dir)
    )


def _mortgage_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.flag_mortgage_issues(
        read_mortgages(spark, data_dir), read_applicants(spark, data_dir)
    )


def dq_flagged_mortgages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mortgages that have any audited issue, with their issue flags, for lenders to correct or explain."""
    return audit.filter_any_issue(_mortgage_issues(spark, data_dir))


def dq_open_with_closed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open mortgages that have a closed date."""
    return audit.filter_by_issue(
        _mortgage_issues(spark, data_dir), "open_with_closed_date"
    )


def dq_mortgages_no_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mortgages missing from the bridge table, to which no engagement can be attributed."""
    return audit.filter_by_issue(_mortgage_issues(spark, data_dir), "no_applicant")


def dq_closed_before_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mortgages that closed before their fixed term ended."""
    return audit.filter_by_issue(
        _mortgage_issues(spark, data_dir), "closed_before_expiry"
    )


def dq_engagement_no_mortgage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per alias, the engagement events that can be joined to a mortgage only through their consumer."""
    return audit.count_engagement_without_mortgage(read_event_counts(spark, data_dir))


def dq_hyphenated_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a total for hyphenated raw aliases, which a query would miss without normalisation."""
    return audit.count_hyphenated_aliases(read_event_counts(spark, data_dir))


def dq_orphan_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references to missing mortgages and the engagement lost as a result."""
    return audit.summarise_orphan_impact(read_book(spark, data_dir))


def reconcile_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each missing mortgage, its orphaned engagement, and whether it arrived in a later extract."""
    return audit.find_missing_mortgages(
        read_book(spark, data_dir), read_table(spark, data_dir, "mortgage_updates")
    )
