"""Data profiling and summary statistics for the raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.aliases import clean_alias, stage_number
from cohortflow.functions.dates import month_start
from cohortflow.functions.rates import count_rows, percent
from cohortflow.operators.ordering import add_row_numbers
from cohortflow.operators.reshape import fill_missing_periods, stack, union_all
from cohortflow.operators.staging import classify_aliases
from cohortflow.rules import REPORT, STAGES

PORTFOLIO_COLUMNS = ("mortgage_state", "mortgage_type", "firm_alias")
PREVIEW_ROWS = 5


def collapse_to_weighted_rows(
    df: DataFrame, weight: str, group_cols: Sequence[str], *group_exprs: Column
) -> DataFrame:
    """Group rows by ``group_cols``, ``group_exprs`` and null pattern, storing each group's row count in ``weight``.

    The remaining columns take their minimum value within the group.
    """
    other_cols = [name for name in df.columns if name not in group_cols]
    grouped = df.groupBy(*group_cols, *group_exprs, *map(F.isnull, other_cols))
    counts = grouped.agg(
        *(F.min(name).alias(name) for name in other_cols), F.count("*").alias(weight)
    )
    return counts.select(*df.columns, weight)


def table_profile(
    tables: Mapping[str, DataFrame], weight: str | None = None
) -> DataFrame:
    """Profile the data type, row count and nulls of every column, scanning each table once.

    Tables without the ``weight`` column are counted unweighted.
    """

    def build_profile(table_name: str, df: DataFrame) -> DataFrame:
        weight_col = weight if weight in df.columns else None
        dtypes = [
            (column, dtype) for column, dtype in df.dtypes if column != weight_col
        ]
        non_null_counts = F.array(
            *(count_rows(weight_col, F.isnotnull(column)) for column, _ in dtypes)
        )
        counts = df.agg(
            F.lit(table_name).alias("table_name"),
            count_rows(weight_col).alias("row_count"),
            non_null_counts.alias("filled"),
        )
        column_stats = (
            {
                "column_name": column,
                "data_type": dtype,
                "non_null_count": F.col("filled")[index],
            }
            for index, (column, dtype) in enumerate(dtypes)
        )
        return stack(counts, column_stats, keep=["table_name", "row_count"])

    null_count = F.col("row_count") - F.col("non_null_count")
    profile_cols = (
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "non_null_count",
    )
    profiles = union_all(
        build_profile(table_name, df) for table_name, df in tables.items()
    )
    return profiles.select(
        *profile_cols,
        null_count.alias("null_count"),
        percent(null_count, "row_count").alias("null_pct")
    )


def null_profile(profile: DataFrame) -> DataFrame:
    """Filter a ``table_profile`` to the columns that contain nulls, sorted by null percentage descending."""
    with_nulls = profile.filter("null_count > 0").select(
        "table_name", "column_name", "null_count", "null_pct"
    )
    return with_nulls.orderBy(F.desc("null_pct"), "table_name", "column_name")


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by the first column, since DataFrames have no inherent order."""
    return df.orderBy(df.columns[0]).limit(num_rows)


def _cast_to_string(column: Column, dtype: str) -> Column:
    text = column.cast("string")
    return F.substring_index(text, ".", 1) if dtype.startswith("timestamp") else text


def table_preview(
    tables: Mapping[str, DataFrame], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each table's ``preview`` in long format, so that tables with different schemas can be unioned."""

    def unpivot_preview(table_name: str, df: DataFrame) -> DataFrame:
        head = preview(df, num_rows).agg(
            F.sort_array(F.collect_list(F.struct(*df.columns))).alias("head")
        )
        numbered = head.select(F.posexplode("head")).select(
            F.lit(table_name).alias("table_name"),
            (F.col("pos") + 1).alias("row_position"),
            "col",
        )
        values = (
            {
                "column_name": column,
                "value_text": _cast_to_string(F.col("col")[column], dtype),
            }
            for column, dtype in df.dtypes
        )
        return stack(numbered, values, keep=["table_name", "row_position"])

    return union_all(
        unpivot_preview(table_name, df) for table_name, df in tables.items()
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    count_col: str = "row_count",
    weight: str | None = None,
) -> DataFrame:
    """Count the non-null values of the given string columns and rank them by frequency; ties share a rank.

    Ranks are computed over the distinct counts, of which there are fewer than sqrt(2n) for n rows,
    so a high-cardinality column is never sorted in a single task.
    """
    counts = (
        df.unpivot(
            [weight] if weight else [], list(columns), "column_name", "column_value"
        )
        .filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(count_rows(weight).alias(count_col))
    )
    cumulative_window = Window.partitionBy("column_name").orderBy(F.desc(count_col))
    rank = F.sum("tied").over(cumulative_window) - F.col("tied") + 1
    ranks = (
        counts.groupBy("column_name", count_col)
        .agg(F.count("*").alias("tied"))
        .withColumn("value_rank", rank)
    )
    return counts.join(ranks, ["column_name", count_col]).select(
        *counts.columns, F.col("value_rank").cast("int")
    )


def portfolio_value_counts(
    raw_mortgages: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count mortgages by each of state, product type and lender."""
    return value_counts(raw_mortgages, PORTFOLIO_COLUMNS, "mortgage_count", weight)


def expiry_year_by_state(mortgages: DataFrame, weight: str | None = None) -> DataFrame:
    """Count staged mortgages by expiry year and state, filling missing combinations with zero."""
    counts = (
        mortgages.filter("expiry_date IS NOT NULL AND mortgage_state IS NOT NULL")
        .groupBy(F.year("expiry_date").alias("expiry_year"), "mortgage_state")
        .agg(count_rows(weight).alias("mortgage_count"))
    )
    return fill_missing_periods(
        counts, "expiry_year", "mortgage_state", "mortgage_count"
    )


def count_events_by_alias(
    raw_events: DataFrame, by_month: bool = False, weight: str | None = None
) -> DataFrame:
    """Count events by raw alias, and optionally by month, in a single scan shared by all event profiles.

    Aliases are cleaned after aggregation, once per spelling rather than once per event.
    """
    month_cols = (
        [month_start(F.col("event_created_date").cast("date")).alias("event_month")]
        if by_month
        else []
    )
    counts = raw_events.groupBy(
        F.col("event_alias").alias("raw_alias"), *month_cols
    ).agg(
        count_rows(weight).alias("event_count"),
        count_rows(weight, F.isnull("event_mortgage_id")).alias("no_mortgage"),
        F.min("event_id").alias("first_event_id"),
    )
    return classify_aliases(counts)


def filter_preview_candidates(
    raw_events: DataFrame, alias_counts: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Filter the event log to a superset of its ``preview`` rows, using a predicate that can be pushed down.

    Each row of ``alias_counts`` refers to a different event, so its n-th lowest id is an upper bound on the log's.
    """
    lowest_id_rows = preview(
        alias_counts.select("first_event_id").dropna(), num_rows
    ).collect()
    if len(lowest_id_rows) < num_rows:
        return raw_events
    return raw_events.filter(
        F.isnull("event_id") | (F.col("event_id") <= lowest_id_rows[-1].first_event_id)
    )


def alias_spellings(alias_counts: DataFrame) -> DataFrame:
    """Count events per raw alias, alongside the cleaned aliases used in the data layers and the cohort report."""
    report_alias = clean_alias(F.col("raw_alias"), REPORT).alias("report_alias")
    spellings = alias_counts.filter("raw_alias IS NOT NULL").groupBy(
        "raw_alias", "event_alias", report_alias
    )
    return spellings.agg(F.sum("event_count").alias("event_count"))


def event_volume(alias_counts: DataFrame) -> DataFrame:
    """Count events per alias. ``sort_position`` puts funnel stages first, then other aliases by first event id."""
    counts = (
        alias_counts.filter("raw_alias IS NOT NULL")
        .groupBy(
            "event_alias",
            F.coalesce(stage_number(), F.lit(len(STAGES) + 1)).alias("stage"),
        )
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min("first_event_id").alias("first_event_id"),
        )
    )
    numbered = add_row_numbers(
        counts, [], ["stage", "first_event_id", "event_alias"], "sort_position"
    )
    return numbered.select(
        "event_alias", "event_count", F.col("sort_position").cast("int")
    )


def monthly_event_volume(monthly_alias_counts: DataFrame) -> DataFrame:
    """Count events by calendar month and alias, filling missing combinations with zero."""
    counts = (
        monthly_alias_counts.filter("raw_alias IS NOT NULL AND event_month IS NOT NULL")
        .groupBy("event_month", "event_alias")
        .agg(F.sum("event_count").alias("event_count"))
    )
    return fill_missing_periods(counts, "event_month", "event_alias", "event_count")


def null_rate_by_alias(alias_counts: DataFrame) -> DataFrame:
    """Count events with a null mortgage id per alias, sorted by null percentage descending."""
    return (
        alias_counts.filter("raw_alias IS NOT NULL")
        .groupBy("event_alias")
        .agg(
            F.sum("no_mortgage").alias("null_count"),
            F.sum("event_count").alias("event_count"),
        )
        .withColumn("null_pct", percent("null_count", "event_count"))
        .orderBy(F.desc("null_pct"), "event_alias")
    )


def bridge_cardinality(applicants: DataFrame) -> DataFrame:
    """Count ids by their number of distinct linked ids, in both directions of the staged bridge table."""
    consumer_id = F.col("consumer_id")
    mortgage_id = F.col("mortgage_id")
    directions = [
        {
            "direction": "mortgages_per_consumer",
            "id": consumer_id,
            "partner": mortgage_id,
        },
        {
            "direction": "consumers_per_mortgage",
            "id": mortgage_id,
            "partner": consumer_id,
        },
    ]
    return (
        stack(applicants.select(consumer_id, mortgage_id).distinct(), directions)
        .filter("id IS NOT NULL")
        .groupBy("direction", "id")
        .agg(F.count("partner").alias("degree"))
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("id_count"))
    )
