"""Readers for the source tables in a data directory.

Each table is either a file or directory named ``<name>.parquet`` or ``<name>.csv``, or a versioned
table ``<name>`` written by a load job.
"""

import csv
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortflow.operators.reshape import union_all
from cohortflow.sources import files
from cohortflow.sources.schemas import (
    SCHEMAS,
    SOURCE_SCHEMAS,
    SchemaError,
    require_schema,
)
from cohortflow.sources.tables import Table

# Alternative names accepted for a table's CSV files.
_CSV_TABLE_ALIASES = {"consumer_events": "events"}


class Sources(NamedTuple):
    """The tables of a full extract, with their raw column names."""

    mortgages: DataFrame
    applicants: DataFrame
    consumer_events: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the three tables keyed by name."""
        return self._asdict()


def find_csv(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to a table's CSV file or directory of CSV files."""
    stems = dict.fromkeys([name, _CSV_TABLE_ALIASES.get(name, name)])
    for path in (
        f"{data_dir}/{stem}{suffix}" for stem in stems for suffix in (".csv", "")
    ):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def _select_declared_columns(
    df: DataFrame, name: str, exact_types: bool = False
) -> DataFrame:
    require_schema(name, df.schema, exact_types)
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in SCHEMAS[name]
        )
    )


def _read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read well-formed CSV files using each file's own header. Files that share a header are read together."""
    file_path = F.col("_metadata.file_path")
    first_splits = (
        spark.read.text(path)
        .filter(F.col("_metadata.file_block_start") == 0)
        .filter("value != ''")
    )
    indexed_lines = first_splits.select(
        file_path.alias("file"), "value", F.monotonically_increasing_id().alias("place")
    )
    headers = indexed_lines.groupBy("file").agg(
        F.min_by("value", "place").alias("header")
    )

    def read_file_group(header: str, group_paths: list[str]) -> DataFrame:
        schema = StructType(
            [StructField(column, StringType()) for column in next(csv.reader([header]))]
        )
        df = spark.read.csv(path, schema, header=True, escape='"', mode="FAILFAST")
        return _select_declared_columns(df.filter(file_path.isin(group_paths)), name)

    file_groups = headers.groupBy("header").agg(F.collect_list("file")).collect()
    if not file_groups:
        raise SchemaError(f"{name}: {path} has no header")
    return union_all(read_file_group(*group) for group in file_groups)


def read_table(
    spark: SparkSession, data_dir: str, name: str, exact_types: bool = False
) -> DataFrame:
    """Read a table and select its declared columns by name.

    A missing column raises an error, since reading it as null would silently empty every report.
    A Parquet column with a mismatched type is cast, or rejected if ``exact_types`` is set. CSV files need
    a header, and a malformed value fails the job. Use ``csv_lines`` to quarantine such lines instead.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    table = Table(spark, f"{data_dir}/{name}")
    if files.exists(spark, parquet_path):
        return _select_declared_columns(
            spark.read.parquet(parquet_path), name, exact_types
        )
    if table.exists():
        return _select_declared_columns(table.read(), name, exact_types)
    return _read_csv(spark, find_csv(spark, data_dir, name), name)


def read_sources(
    spark: SparkSession, data_dir: str, exact_types: bool = False
) -> Sources:
    """Read the three tables of the full extract."""
    return Sources(
        *(read_table(spark, data_dir, name, exact_types) for name in SOURCE_SCHEMAS)
    )
