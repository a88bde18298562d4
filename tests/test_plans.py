"""Tests for the physical plans that Spark generates for queries on large inputs."""

import re
from datetime import timedelta

import pytest

from cohortflow.operators.changes import get_new_events
from cohortflow.operators.checks import run_checks
from cohortflow.operators.funnel import filter_actions_in_windows
from cohortflow.operators.lookup import bloom_prefilter
from cohortflow.plans import attribution, layers, profiles, quality, reports, study
from cohortflow.plans.inputs import read_book, read_events
from cohortflow.sources.csv_lines import parse_lines, read_delivery
from cohortflow.sources.extracts import read_table
from tests.support.books import parse_timestamp, write_book
from tests.support.compare import assert_matches_sql

LAZY_QUERIES = [
    reports.cohort_report,
    reports.cohort_retention_matrix,
    reports.rule_set_comparison,
    profiles.expiry_year_by_state,
    profiles.monthly_event_volume,
    attribution.relative_month_events,
    attribution.last_email_attribution,
    study.outcome_by_stage,
    study.days_to_intent_histogram,
]


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def count_executed_scans(df, table, capsys):
    df.collect()
    plan = get_query_plan(df, capsys)
    final_plans = " ".join(
        re.findall("== Final Plan ==(.*?)== Initial Plan ==", plan, re.DOTALL)
    )
    scan_ids = re.findall(
        rf"\((\d+)\) Scan parquet \n.*\n.*\nLocation: .*/{table}\.parquet", plan
    )
    return len({scan_id for scan_id in scan_ids if f"({scan_id})" in final_plans})


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(query, strained, awkward_dir, capsys):
    plan = get_query_plan(query(strained, awkward_dir), capsys)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)


def test_alias_filters_are_pushed_down_and_columns_are_pruned(
    strained, awkward_dir, capsys
):
    plan = get_query_plan(study.timing_flags(strained, awkward_dir), capsys)
    assert "In(event_alias, [email-sent,email_sent])" in plan
    assert "In(event_alias, [logged-in,logged_in])" in plan
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("event_id|applicant_id|firm_alias", read_schemas)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (reports.cohort_report, 2),
        (study.timing_flags, 2),
        (reports.lender_outcomes, 1),
        (profiles.monthly_event_volume, 1),
        (attribution.last_email_attribution, 2),
    ],
)
def test_event_log_has_no_redundant_scans(query, scans, strained, awkward_dir, capsys):
    assert (
        count_executed_scans(query(strained, awkward_dir), "consumer_events", capsys)
        == scans
    )


def test_csv_lines_are_parsed_in_one_scan(strained, awkward_dir, capsys):
    assert (
        get_query_plan(
            parse_lines(read_delivery(strained, awkward_dir)), capsys, "simple"
        ).count("FileScan")
        == 1
    )


def test_data_quality_checks_share_scans(strained, awkward_dir, capsys):
    results_df = run_checks(
        quality.build_tested_relations(read_book(strained, awkward_dir)),
        quality.DECLARED_TESTS,
    )
    assert [
        count_executed_scans(results_df, table, capsys)
        for table in ("consumer_events", "mortgages")
    ] == [1, 3]


def test_stored_event_ids_are_filtered_before_any_shuffle(
    strained, awkward_dir, capsys
):
    new_df = get_new_events(
        *(
            read_table(strained, awkward_dir, name)
            for name in ("consumer_events", "event_updates")
        )
    )
    plan = get_query_plan(new_df, capsys, "simple")
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n.*Filter .*\n.*FileScan parquet \[event_id#\d+L\]",
        plan,
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(1_000_000), spark.range(0, 1_000_000, 10), "id"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 100_000 and false_positives < 100


def test_relative_month_events_uses_event_month_as_join_key(
    strained, awkward_dir, capsys
):
    plan = get_query_plan(
        attribution.relative_month_events(strained, awkward_dir), capsys
    )
    assert re.search(r"Left keys \[4\]: \[consumer_id#\d+L, event_month#", plan)


@pytest.mark.parametrize(
    "query", [reports.cohort_report, study.timing_flags, layers.int_engagement_funnel]
)
def test_engagement_queries_use_event_month_as_join_key(
    query, strained, awkward_dir, capsys
):
    plan = get_query_plan(query(strained, awkward_dir), capsys)
    assert re.search(r"Left keys \[3\]: \[consumer_id#\d+L, event_month#", plan)


@pytest.fixture(scope="module")
def landlord_dir(tmp_path_factory):
    """Write skewed data: one consumer with 1,000 days of clicks and 60 mortgages first emailed in January 2025."""
    emails = [
        (1, n, "email_sent", parse_timestamp("2025-01-01") + timedelta(hours=12 * n))
        for n in range(60)
    ]
    clicks = [
        (1, None, "email_clicked", parse_timestamp("2024-12-01") + timedelta(days=n))
        for n in range(1000)
    ]
    return write_book(
        tmp_path_factory.mktemp("landlord"),
        mortgages=[(n, "north", "fixed", "open", None, None) for n in range(60)],
        applicants=[(n, n, 1) for n in range(60)],
        consumer_events=[
            (event_id, *event) for event_id, event in enumerate(emails + clicks)
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        attribution.relative_month_events,
        quality.check_no_early_engagement,
        attribution.ordered_funnel,
    ],
)
def test_query_matches_sql_with_skewed_consumer(
    query, strained, landlord_dir, concurrently
):
    concurrently(
        lambda query: assert_matches_sql(
            query(strained, landlord_dir), query, landlord_dir
        )
    )


def test_ordered_funnel_filters_out_events_outside_window(strained, landlord_dir):
    links_df = strained.range(60).selectExpr(
        "1L AS consumer_id", "timestamp_ntz '2025-01-15' AS first_email_time"
    )
    assert (
        filter_actions_in_windows(read_events(strained, landlord_dir), links_df).count()
        == 31 + 28 + 31
    )
