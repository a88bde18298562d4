"""Data quality audits that measure how many records each known source issue affects."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.aliases import is_kind
from cohortflow.functions.rates import is_true, percent, total
from cohortflow.operators.attribution import get_consumer_holdings
from cohortflow.operators.checks import find_orphan_rows
from cohortflow.operators.journeys import count_engagement_events
from cohortflow.operators.reshape import first_per_key, stack, union_all, with_total_row
from cohortflow.operators.skew import force_sort_merge_join, salted_join
from cohortflow.operators.staging import Book
from cohortflow.rules import ENGAGEMENT

MORTGAGE_ISSUES = ("open_with_closed_date", "no_applicant", "closed_before_expiry")


def flag_mortgage_issues(mortgages: DataFrame, applicants: DataFrame) -> DataFrame:
    """Return every mortgage with a boolean flag for each issue in ``MORTGAGE_ISSUES``."""
    linked_ids = (
        applicants.select("mortgage_id").distinct().withColumn("named", F.lit(True))
    )
    detail_columns = (
        "mortgage_id",
        "lender",
        "mortgage_state",
        "expiry_date",
        "closed_date",
    )
    return mortgages.join(linked_ids, "mortgage_id", "left").select(
        *detail_columns,
        F.col("dq_open_with_closed_date").alias("open_with_closed_date"),
        F.isnull("named").alias("no_applicant"),
        is_true(F.col("closed_date") < F.col("expiry_date")).alias(
            "closed_before_expiry"
        ),
    )


def filter_any_issue(issues: DataFrame) -> DataFrame:
    """Filter the output of ``flag_mortgage_issues`` to rows with at least one issue."""
    return issues.filter(" OR ".join(MORTGAGE_ISSUES))


def filter_by_issue(issues: DataFrame, issue: str) -> DataFrame:
    """Return the mortgages flagged with ``issue``, one of ``MORTGAGE_ISSUES``."""
    return issues.filter(F.col(issue)).drop(*MORTGAGE_ISSUES)


def _summarise_issues(
    df: DataFrame, population: Column, issue_aggs: Mapping[str, Column]
) -> DataFrame:
    counts = df.agg(
        population.alias("population"),
        *(count.alias(issue) for issue, count in issue_aggs.items()),
    )
    rows = (
        {"issue": issue, "affected": F.col(issue), "population": F.col("population")}
        for issue in issue_aggs
    )
    return stack(counts, rows).withColumn(
        "affected_pct", percent("affected", "population")
    )


def _is_hyphenated() -> Column:
    return F.col("raw_alias").contains("-")


def count_multi_mortgage_consumers(applicants: DataFrame) -> DataFrame:
    """Count consumers with multiple mortgages, whose events are therefore counted more than once."""
    return _summarise_issues(
        get_consumer_holdings(applicants),
        F.count("*"),
        {"multi_mortgage_consumer": F.count_if("several")},
    )


def audit_sources(book: Book, alias_counts: DataFrame) -> DataFrame:
    """Return one row per known issue with the affected and total counts of mortgages, events or consumers."""
    event_issues = {
        "engagement_no_mortgage": total(
            F.when(is_kind(*ENGAGEMENT), F.col("no_mortgage"))
        ),
        "hyphenated_alias": total(F.when(_is_hyphenated(), F.col("event_count"))),
    }
    mortgages = flag_mortgage_issues(book.mortgages, book.applicants)
    return union_all(
        [
            _summarise_issues(
                mortgages,
                F.count("*"),
                {issue: F.count_if(issue) for issue in MORTGAGE_ISSUES},
            ),
            _summarise_issues(alias_counts, total("event_count"), event_issues),
            count_multi_mortgage_consumers(book.applicants),
        ]
    )


def count_engagement_without_mortgage(alias_counts: DataFrame) -> DataFrame:
    """Count events with no mortgage id per engagement alias, with their percentage of all events."""
    unlinked_count = F.col("no_mortgage")
    counts = alias_counts.agg(
        *(
            F.sum(F.when(is_kind(alias), unlinked_count)).alias(alias)
            for alias in ENGAGEMENT
        ),
        F.sum(F.when(is_kind(*ENGAGEMENT), unlinked_count)).alias("total_events"),
        F.sum("event_count").alias("all_events"),
    )
    event_pct = percent("event_count", "all_events").alias("pct_of_all_events")
    return (
        counts.unpivot(
            ["total_events", "all_events"],
            list(ENGAGEMENT),
            "event_alias",
            "event_count",
        )
        .filter("event_count > 0")
        .select("event_alias", "event_count", "total_events", event_pct)
    )


def count_hyphenated_aliases(alias_counts: DataFrame) -> DataFrame:
    """Count events per hyphenated raw alias and append a total row."""
    counts = (
        alias_counts.filter(_is_hyphenated())
        .groupBy("raw_alias")
        .agg(F.sum("event_count").alias("event_count"))
    )
    return with_total_row(counts, "raw_alias", None)


def summarise_orphan_impact(book: Book) -> DataFrame:
    """Count orphan applicant links, and the consumers and engagement events they leave unattributed."""
    mortgage_ids = book.mortgages.select("mortgage_id", F.lit(True).alias("known"))
    link_counts = (
        salted_join(book.applicants, mortgage_ids, "mortgage_id", "left")
        .groupBy("consumer_id")
        .agg(
            F.count("*").alias("links"),
            (F.count("mortgage_id") - F.count("known")).alias("orphans"),
            F.count("known").alias("sound"),
        )
    )
    unattributed_events = F.when(
        F.expr("orphans > 0 AND sound = 0"), F.col("event_count")
    )
    return link_counts.join(
        count_engagement_events(book.events), "consumer_id", "left"
    ).agg(
        total("links").alias("total_applicants"),
        total("orphans").alias("orphan_applicants"),
        percent(F.sum("orphans"), F.sum("links")).alias("orphan_pct"),
        F.count(unattributed_events).alias("lost_consumers"),
        total(unattributed_events).alias("lost_events"),
    )


def find_missing_mortgages(book: Book, mortgage_updates: DataFrame) -> DataFrame:
    """Return mortgage ids found only in the bridge table, with engagement counts and their first update, if any."""
    orphan_links = (
        find_orphan_rows(book.applicants, "mortgage_id", book.mortgages, "mortgage_id")
        .groupBy("mortgage_id", "consumer_id")
        .agg(F.count("*").alias("links"))
    )
    event_counts = count_engagement_events(book.events).select(
        "consumer_id", "event_count"
    )
    missing_mortgages = (
        salted_join(
            orphan_links,
            event_counts,
            "consumer_id",
            "left",
            like=book.applicants.select("mortgage_id", "consumer_id"),
        )
        .groupBy("mortgage_id")
        .agg(
            F.sum("links").alias("applicant_rows"),
            F.count("consumer_id").alias("consumer_count"),
            total("event_count").alias("engagement_events"),
        )
    )
    updates = mortgage_updates.selectExpr(
        "mortgage_id", "extract_date AS supplied_on", "firm_alias AS lender"
    )
    first_updates = first_per_key(updates, ["mortgage_id"], "supplied_on")
    return missing_mortgages.join(
        force_sort_merge_join(first_updates), "mortgage_id", "left"
    )
