"""Data quality checks. Each check returns its violations instead of raising; an empty result is a pass."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.rates import total
from cohortflow.operators.attribution import (
    get_complete_links,
    join_holders,
    fan_out_events,
)
from cohortflow.operators.cohorts import get_emailed_mortgages
from cohortflow.operators.reshape import stack, union_all
from cohortflow.operators.skew import salted_join
from cohortflow.operators.staging import Book, filter_consumer_actions
from cohortflow.sources.scratch import materialize


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their ``occurrences``."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter("occurrences > 1")


def find_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in ``columns``, once per null ``column_name``, using a single scan."""
    rows_with_nulls = df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    return rows_with_nulls.withColumn("column_name", F.explode(null_columns))


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return distinct values not in ``accepted_values`` with their ``occurrences``. Nulls are ignored."""
    return (
        df.filter(~F.col(column).isin(*accepted_values))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )


def find_orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return rows whose non-null foreign key has no match in ``parent``. The first column is the primary key."""
    non_null_rows = child.filter(F.col(column).isNotNull())
    child_keys = non_null_rows.select(*dict.fromkeys([child.columns[0], column]))
    return salted_join(
        non_null_rows,
        parent.select(F.col(parent_column).alias(column)),
        column,
        "left_anti",
        like=child_keys,
    )


def find_engagement_before_email(book: Book) -> DataFrame:
    """Return engagement events dated before the first email of a mortgage linked to their consumer.

    Both sides are deduplicated before the join so duplicates don't multiply rows. Events on or after the
    consumer's latest first email date are also dropped, leaving only those that are early for some mortgage.
    """
    email_dates = get_emailed_mortgages(book.mortgages, book.events).select(
        "mortgage_id", "first_email_date"
    )
    actions = filter_consumer_actions(book.events, *book.rules.engagement)
    links = materialize(
        join_holders(email_dates, get_complete_links(book.applicants)).distinct()
    )
    latest_dates = links.groupBy("consumer_id").agg(
        F.max("first_email_date").alias("latest_start")
    )
    columns = ("event_id", "consumer_id", "event_alias", "event_date")
    early_events = salted_join(
        actions.select(*columns), latest_dates, "consumer_id"
    ).filter("event_date < latest_start")
    events = materialize(early_events.select(*columns).distinct())
    return (
        fan_out_events(events, links)
        .filter("event_date < first_email_date")
        .select("mortgage_id", *events.columns, "first_email_date")
        .withColumn("days_early", F.datediff("first_email_date", "event_date"))
    )


def find_multi_cohort_mortgages(assignments: DataFrame) -> DataFrame:
    """Return mortgages assigned to more than one cohort month."""
    return (
        assignments.filter("cohort_month IS NOT NULL")
        .groupBy("mortgage_id")
        .agg(
            F.count_distinct("cohort_month").alias("cohort_count"),
            F.min("cohort_month").alias("earliest_cohort"),
            F.max("cohort_month").alias("latest_cohort"),
        )
        .filter("cohort_count > 1")
    )


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a declarative data quality check on one column of a named table."""

    name: ClassVar[str]
    table: str
    column: str

    @abstractmethod
    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per violation."""


@dataclass(frozen=True)
class NotNull(Check):
    """Not-null check that reports one violation per row with a null value."""

    name = "not_null"

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return tables[self.table].filter(F.isnull(self.column))


@dataclass(frozen=True)
class Unique(Check):
    """Uniqueness check that reports one violation per duplicated value."""

    name = "unique"

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return find_duplicate_values(tables[self.table], self.column)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Accepted values check that reports one violation per distinct value not in ``values``."""

    name = "accepted_values"
    values: tuple[str, ...]

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return find_unexpected_values(tables[self.table], self.column, self.values)


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity check that reports one violation per row with no match in the parent table."""

    name = "relationships"
    parent: str
    parent_column: str

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return find_orphan_rows(
            tables[self.table], self.column, tables[self.parent], self.parent_column
        )


def _count_failures_in_one_scan(
    df: DataFrame, null_checks: Sequence[Check], unique_checks: Sequence[Check]
) -> DataFrame:
    """Return one row with a ``failures`` array: counts for the not-null checks, then at most one uniqueness check."""
    null_counts = [F.count_if(F.isnull(check.column)) for check in null_checks]
    if not unique_checks:
        return df.agg(F.array(*null_counts).alias("failures"))
    key = unique_checks[0].column
    by_key = df.groupBy(key).agg(F.array(*null_counts, F.count(key)).alias("counts"))
    counts = [F.col("counts")[index] for index in range(len(null_counts) + 1)]
    return by_key.agg(
        F.array(*map(total, counts[:-1]), F.count_if(counts[-1] > 1)).alias("failures")
    )


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return the failure count per check. A table's not-null checks and first uniqueness check share one scan."""

    def build_result(check: Check, failures: Column) -> dict[str, object]:
        return {
            "table_name": check.table,
            "column_name": check.column,
            "check_name": check.name,
            "failures": failures,
        }

    reports, checks_by_table = [], defaultdict(list)
    for check in checks:
        checks_by_table[check.table].append(check)
    for table, table_checks in checks_by_table.items():
        null_checks = [check for check in table_checks if isinstance(check, NotNull)]
        unique_checks = [check for check in table_checks if isinstance(check, Unique)][
            :1
        ]
        if batched_checks := null_checks + unique_checks:
            results = (
                build_result(check, F.col("failures")[index])
                for index, check in enumerate(batched_checks)
            )
            reports.append(
                stack(
                    _count_failures_in_one_scan(
                        tables[table], null_checks, unique_checks
                    ),
                    results,
                )
            )
        for check in (check for check in table_checks if check not in batched_checks):
            reports.append(
                stack(
                    check.violations(tables).groupBy().count(),
                    [build_result(check, F.col("count"))],
                )
            )
    return union_all(reports).withColumn("passed", F.col("failures") == 0)
