"""Test that multi-step jobs reuse intermediate results instead of rescanning large tables."""

import re

import pytest
from cohortflow.operators import profiling
from cohortflow.operators.lookup import bloom_prefilter
from cohortflow.plans import incremental, study
from cohortflow.plans.current_marts import get_rows_to_upsert, open_current_table
from cohortflow.sources.schemas import CONSUMER_EVENTS
from cohortflow.sources.tables import Warehouse
from tests.support.books import (
    EXTRACT_DATES,
    parse_timestamp,
    worked_example,
    write_book,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with AQE disabled, so queries are planned once and plan nodes retain all their metrics."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return Warehouse(session, str(tmp_path))


def count_scanned_rows(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_table_scans(table, plans):
    return sum(
        len(re.findall(rf"Location: .*/{re.escape(table)}\b", plan)) for plan in plans
    )


def test_lookup_by_value_scans_table_once(warehouse):
    spark = warehouse.spark
    table = warehouse.table("links")
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "nullif(id, 9) AS value")
    table.replace(df.unionByName(df.filter("key IN (1, 2)")))
    table.upsert(
        spark.createDataFrame(
            [(None, 500), (1, 500), (3, None), (7, 3), (8, 3)], df.schema
        ),
        "key",
    )
    table.upsert(spark.createDataFrame([(None, 1), (8, 500)], df.schema), "key")
    matched_df = table.lookup(
        spark.createDataFrame([(0,), (1,), (2,), (2,), (3,), (None,)], "value long"),
        "value",
    )
    assert count_scanned_rows(matched_df) == 1002 + 5 + 2
    assert_same_rows(collect_rows(matched_df), [(None, 1), (2, 2), (7, 3)])
    assert table.lookup(df.limit(0), "value").isEmpty()


def test_get_rows_to_upsert_does_not_scan_full_extract(warehouse):
    spark, (date1, date2, _) = warehouse.spark, EXTRACT_DATES
    table = open_current_table(
        warehouse,
        "current",
        spark.range(1000).selectExpr("id AS key", "'old' AS state"),
    )

    def get_upserts(*rows):
        return get_rows_to_upsert(
            table,
            spark.createDataFrame(
                list(rows), "key long, state string, extract_date date"
            ),
        )

    table.upsert(get_upserts((1, "new", date2), (2, "new", date1)), "key")
    upserts_df = get_upserts(
        (1, "late", date1),
        (2, "newer", date2),
        (2, "newer", date2),
        (3, None, date1),
        (None, "", date1),
    )
    assert count_scanned_rows(upserts_df) == 2
    assert_same_rows(
        collect_rows(upserts_df),
        [(2, "newer", date2), (3, None, date1), (None, "", date1)],
    )


@pytest.mark.parametrize("keys", [0, 3, 65_000])
def test_sized_bloom_filter_has_no_false_negatives_and_few_false_positives(keys, spark):
    filtered_df = bloom_prefilter(spark.range(200_000), spark.range(keys), "id", keys)
    true_positives, false_positives = filtered_df.selectExpr(
        f"count_if(id < {keys})", f"count_if(id >= {keys})"
    ).first()
    assert true_positives == keys and false_positives < (200_000 - keys) / 20


def test_multiple_extracts_share_one_event_log_lookup(watched, tmp_path):
    (session, plans), book = watched, worked_example()
    existing_event_id = book["consumer_events"][0][0]
    # Without deduplication, either resent event would move mortgage 4 into a separate cohort.
    book["event_updates"] = [
        (100, None, 4, "email_sent", parse_timestamp("2024-11-30"), EXTRACT_DATES[0]),
        (101, None, None, None, None, EXTRACT_DATES[0]),
        (100, None, 4, "email_sent", parse_timestamp("2023-01-01"), EXTRACT_DATES[1]),
        *[
            (
                existing_event_id,
                None,
                4,
                "email_sent",
                parse_timestamp("2022-01-01"),
                EXTRACT_DATES[1],
            )
        ]
        * 2,
    ]
    data_dir = write_book(tmp_path, **book)
    assert_matches_sql(
        incremental.keep_marts_current(session, data_dir),
        incremental.keep_marts_current,
        data_dir,
    )
    # One scan each for first emails, monthly consumer activity and duplicate event IDs.
    assert count_table_scans("consumer_events.parquet", plans) == 3


def test_signal_study_reports_share_scans(watched, awkward_dir, tmp_path):
    session, plans = watched
    assert_matches_sql(
        study.signal_study_run(session, awkward_dir, str(tmp_path)),
        study.signal_study_run,
        awkward_dir,
    )
    queries_per_table = [
        sum(count_table_scans(table, [plan]) > 0 for plan in plans)
        for table in ("signal_base", "mortgages.parquet", "consumer_events.parquet")
    ]
    assert queries_per_table == [2, 4, 4]


@pytest.mark.parametrize("aliases", [1, 7])
def test_preaggregation_and_prefiltering_preserve_profiles_and_preview(aliases, spark):
    rows = [
        (
            n,
            n % 3 or None,
            n % 2 or None,
            f"kind-{n % aliases}",
            parse_timestamp("2025-01-31"),
        )
        for n in range(40, 0, -1)
    ]
    edge_cases = [
        (None, 1, 1, None, None),
        *[(2, 2, None, f"kind-{2 % aliases}", parse_timestamp("2025-01-31"))] * 2,
    ]
    events_df = spark.createDataFrame(rows + edge_cases, CONSUMER_EVENTS)
    weighted_df = profiling.collapse_to_weighted_rows(events_df, "n", ["event_alias"])
    alias_counts_df = profiling.count_events_by_alias(weighted_df, weight="n")
    for actual_df, expected_df in [
        (alias_counts_df, profiling.count_events_by_alias(events_df)),
        (
            profiling.table_profile({"log": weighted_df}, "n"),
            profiling.table_profile({"log": events_df}),
        ),
        (
            profiling.preview(
                profiling.filter_preview_candidates(events_df, alias_counts_df)
            ),
            profiling.preview(events_df),
        ),
    ]:
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    assert profiling.filter_preview_candidates(events_df, alias_counts_df).count() == (
        43 if aliases == 1 else 8
    )
