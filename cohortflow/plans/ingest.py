"""Ingestion jobs for untrusted CSV input: an ``extract_lines`` table, or each source's CSV files."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.rates import total
from cohortflow.operators.checks import Relationship, run_checks
from cohortflow.operators.reshape import first_per_key, union_all
from cohortflow.operators.staging import stage
from cohortflow.plans.layers import build_all_models, publish_layers
from cohortflow.plans.quality import DECLARED_TESTS, declared_tests_report
from cohortflow.plans.study import signal_study_run
from cohortflow.rules import AS_OF
from cohortflow.sources.csv_lines import (
    LINE_COLUMNS,
    LOADED,
    parse_lines,
    read_delivery,
)
from cohortflow.sources.extracts import Sources
from cohortflow.sources.schemas import SOURCE_SCHEMAS
from cohortflow.sources.scratch import materialize
from cohortflow.sources.tables import Warehouse

SUPERSEDED = "superseded"


def _select_source_records(parsed: DataFrame, source: str) -> DataFrame:
    source_records = parsed.filter(
        (F.col("status") == LOADED) & (F.col("source_name") == source)
    )
    return source_records.select(*SOURCE_SCHEMAS[source].names, "line_id")


def _deduplicate_records(parsed: DataFrame, source: str) -> DataFrame:
    return first_per_key(
        _select_source_records(parsed, source),
        SOURCE_SCHEMAS[source].names[:1],
        "line_id",
    )


def load_csv_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV lines into one typed table per source and a quarantine table; return each line's load status.

    Duplicate lines and keys are all loaded. A rerun overwrites the four tables.
    """
    parsed = materialize(parse_lines(read_delivery(spark, data_dir)))
    builders = {
        source: partial(_select_source_records, parsed, source)
        for source in SOURCE_SCHEMAS
    }
    rejected = parsed.filter(F.col("status") != LOADED)
    Warehouse(spark, output).publish_all(
        {**builders, "quarantine": lambda: rejected.select(*LINE_COLUMNS)}
    )
    return parsed.drop("line_text")


def load_first_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV lines, deduplicated by key, and return line counts by source and load status.

    The first line delivered for each key is kept; later duplicates are quarantined with the rejected lines.
    ``output`` can be used as the data directory of any batch query. A rerun overwrites the four tables.
    """
    warehouse = Warehouse(spark, output)
    parsed = materialize(parse_lines(read_delivery(spark, data_dir)))
    tables = warehouse.publish_all(
        {
            source: partial(_deduplicate_records, parsed, source)
            for source in SOURCE_SCHEMAS
        }
    )

    loaded = union_all(
        table.select("line_id", F.lit(source).alias("source_name"))
        for source, table in tables.items()
    )
    excluded = parsed.select(*LINE_COLUMNS).join(loaded, "line_id", "left_anti")
    quarantine = warehouse.publish(
        "quarantine", excluded.replace(LOADED, SUPERSEDED, "status")
    )
    line_statuses = quarantine.drop("line_text").unionByName(
        loaded.withColumn("status", F.lit(LOADED))
    )
    return line_statuses.groupBy("source_name", "status").agg(
        F.count("*").alias("line_count")
    )


def csv_to_marts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the recurring pipeline (load, build the layers, test) and return the lender mart's counts.

    The first line delivered for each key is kept; later duplicates are quarantined with the rejected lines.
    Failed tests are recorded in ``declared_tests_report`` and don't stop the run.
    """
    warehouse = Warehouse(spark, output)
    load_first_records(spark, data_dir, warehouse.root)
    relations = publish_layers(
        stage(Sources(*map(warehouse.read, SOURCE_SCHEMAS))), warehouse, database
    )
    warehouse.publish("declared_tests_report", run_checks(relations, DECLARED_TESTS))
    count_columns = (
        "total_mortgages",
        "total_switched",
        "total_redeemed",
        "total_open",
    )
    return relations["mart_cohort_engagement"].select(
        "lender", "cohort_month", *count_columns
    )


def delivery_to_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the load, build, test and study steps on a raw delivery, and return summary metrics from each.

    Each step is a separate query that reads only what an earlier step persisted. They write to the
    ``loaded``, ``models``, ``tests`` and ``study`` subdirectories of ``output``. Failed tests don't stop the study.
    """
    root = Warehouse(spark, output).root
    subdirs = ("loaded", "models", "tests", "study")
    loaded, models, tests, study = (
        Warehouse(spark, f"{root}/{subdir}") for subdir in subdirs
    )
    status_counts = load_first_records(spark, data_dir, loaded.root)
    build_all_models(spark, loaded.root, models.root, database)
    test_results = declared_tests_report(spark, models.root, tests.root)
    signal_study_run(spark, loaded.root, study.root, as_of)

    def scalar_sum(df: DataFrame, column: Column | str) -> Column:
        return df.agg(total(column)).scalar()

    return study.read("signal_base").agg(
        scalar_sum(status_counts.filter(F.col("status") == LOADED), "line_count").alias(
            "loaded_lines"
        ),
        scalar_sum(status_counts.filter(F.col("status") != LOADED), "line_count").alias(
            "quarantined_lines"
        ),
        scalar_sum(models.read("mart_cohort_summary"), "total_mortgages").alias(
            "emailed_mortgages"
        ),
        scalar_sum(
            test_results.filter(F.col("check_name") == Relationship.name), "failures"
        ).alias("orphan_applicants"),
        F.count("*").alias("total_mortgages"),
        total("is_switched").alias("switched_mortgages"),
        total("had_intent").alias("intent_mortgages"),
        total(F.col("is_switched") * F.col("had_intent")).alias("switched_with_intent"),
    )
