"""Strict, line-by-line CSV parsing that reports why a line was rejected.

Spark's CSV reader silently repairs stray quotes and pads short records. This module validates
each line with built-in expressions and assigns the first status that applies:

=================== ===========================================================================
``unknown_source``  the source name does not match a declared table
``blank``           the line is null or empty
``bad_quotes``      a double quote neither encloses a whole field nor is doubled inside one
``bad_header``      the file's header is missing a declared column
``bad_field_count`` the line has more or fewer fields than its header
``header``          the line is a header row
``bad_id``          the primary key is missing, or an id is not 1 to 18 ASCII digits
``bad_date``        a date is not a valid ``yyyy-MM-dd``; a timestamp may add ``HH:mm:ss``
``loaded``          the line was parsed into a typed record
=================== ===========================================================================
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.operators.reshape import union_all
from cohortflow.sources import files
from cohortflow.sources.extracts import find_csv, read_table
from cohortflow.sources.schemas import SOURCE_SCHEMAS
from cohortflow.sources.scratch import materialize

LOADED = "loaded"
LINE_COLUMNS = ("line_id", "source_name", "line_text", "status")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "bigint": r"[0-9]{1,18}",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}


def _strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_record(record: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
        unquote,
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), fields
    )


def _cast_if_valid(text: Column, dtype: str) -> Column:
    return (
        text
        if dtype == "string"
        else F.when(text.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z"), text.try_cast(dtype))
    )


def _line_status(schema: StructType) -> Column:
    """Build one source's status expression from ``fields``, ``header`` and the raw and typed columns."""
    fields = F.col("fields")
    header = F.col("header")
    required_columns = F.lit(schema.names)

    def has_cast_failure(*dtypes: str) -> Column:
        names = (
            field.name for field in schema if field.dataType.simpleString() in dtypes
        )
        return F.expr(
            " OR ".join(
                f"(text_{name} IS NOT NULL AND {name} IS NULL)" for name in names
            )
            or "false"
        )

    return (
        F.when(F.expr("record IS NULL OR record = ''"), "blank")
        .when(fields.isNull(), "bad_quotes")
        .when(
            header.isNull() | (F.size(F.array_except(required_columns, header)) > 0),
            "bad_header",
        )
        .when(F.size(fields) != F.size(header), "bad_field_count")
        .when(fields == header, "header")
        .when(F.isnull(schema.names[0]) | has_cast_failure("bigint"), "bad_id")
        .when(has_cast_failure("date", "timestamp_ntz"), "bad_date")
        .otherwise(LOADED)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines in a single scan, adding a ``status`` and, for loaded lines, their source's typed columns.

    ``lines`` must have ``line_id``, ``source_name`` and ``line_text``. Fields are read in schema order
    unless an optional ``header`` column lists their names.
    """

    def dispatch_by_source(build_expr: Callable[[StructType], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("source_name") == name, build_expr(schema))
                for name, schema in SOURCE_SCHEMAS.items()
            )
        )

    def get_raw_field(source: str, name: str) -> Column:
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return F.when((F.col("source_name") == source) & (field != ""), field)

    fields = (
        (source, field) for source, schema in SOURCE_SCHEMAS.items() for field in schema
    )
    columns = [
        (source, field.name, field.dataType.simpleString()) for source, field in fields
    ]
    if "header" not in lines.columns:
        lines = lines.withColumn(
            "header", dispatch_by_source(lambda schema: F.lit(schema.names))
        )
    return (
        lines.withColumn("record", _strip_carriage_return(F.col("line_text")))
        .withColumn("fields", split_record(F.col("record")))
        .withColumns(
            {f"text_{name}": get_raw_field(source, name) for source, name, _ in columns}
        )
        .withColumns(
            {
                name: _cast_if_valid(F.col(f"text_{name}"), dtype)
                for _, name, dtype in columns
            }
        )
        .withColumn(
            "status",
            F.coalesce(dispatch_by_source(_line_status), F.lit("unknown_source")),
        )
        .selectExpr(
            *LINE_COLUMNS,
            *(
                f"if(status = '{LOADED}', {name}, NULL) AS {name}"
                for _, name, _ in columns
            ),
        )
    )


def read_csv_lines(spark: SparkSession, source_paths: Mapping[str, str]) -> DataFrame:
    """Read each source's CSV files as raw lines for ``parse_lines``.

    Every file must start with a header, and column order may vary between files. ``line_id`` increases
    by file path, then by position in the file. It is derived from one summary row per file split, so
    the lines themselves are never sorted and a single large file is still read in parallel.
    """
    lines = materialize(
        union_all(
            spark.read.text(path, lineSep="\n").select(
                F.lit(source).alias("source_name"),
                F.col("value").alias("line_text"),
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("place"),
            )
            for source, path in source_paths.items()
        )
    )
    splits = lines.groupBy("file", "split").agg(
        F.min("place").alias("first_place"), F.count("*").alias("lines")
    )
    header_positions = splits.filter("split = 0").select(
        "file", F.col("first_place").alias("place")
    )
    headers = lines.filter("split = 0").join(
        header_positions, ["file", "place"], "left_semi"
    )
    preceding_line_count = F.sum("lines").over(Window.orderBy("file", "split")) - F.col(
        "lines"
    )
    split_metadata = materialize(
        splits.select(
            "file",
            "split",
            (preceding_line_count + 1 - F.col("first_place")).alias("shift"),
        ).join(
            headers.select(
                "file",
                split_record(_strip_carriage_return(F.col("line_text"))).alias(
                    "header"
                ),
            ),
            "file",
            "left",
        )
    )
    line_id = (F.col("place") + F.col("shift")).alias("line_id")
    return lines.join(split_metadata, ["file", "split"]).select(
        line_id, "source_name", "line_text", "header"
    )


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV lines from the ``extract_lines`` table, falling back to each source's CSV files."""
    if files.exists(spark, f"{data_dir}/extract_lines.parquet"):
        return read_table(spark, data_dir, "extract_lines")
    return read_csv_lines(
        spark, {source: find_csv(spark, data_dir, source) for source in SOURCE_SCHEMAS}
    )
