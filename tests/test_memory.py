"""Tests that unbounded data is never broadcast based on size estimates or needlessly held in task memory."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.changes import get_new_events
from cohortflow.operators.checks import run_checks
from cohortflow.operators.cohorts import get_emailed_mortgages
from cohortflow.operators.skew import MIN_PART_ROWS, SORT_TASK_ROWS
from cohortflow.plans import attribution, quality
from cohortflow.plans.current_marts import get_rows_to_upsert, open_current_table
from cohortflow.plans.inputs import read_book
from cohortflow.sources.extracts import read_table
from cohortflow.sources.tables import Warehouse
from tests.support.books import parse_timestamp, write_book
from tests.support.compare import assert_same_rows, collect_rows
from tests.test_plans import get_query_plan


@pytest.fixture(scope="module")
def guessing(spark):
    """Create a session that plans from size estimates only, with every test table under the broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1p")
    return session


def find_unbounded_broadcasts(df, capsys):
    """Return the columns of each broadcast in the plan, excluding bounded ones (hot-key splits and Bloom filters)."""
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", get_query_plan(df, capsys)
    )
    return [
        columns
        for columns in broadcast_inputs
        if not re.search(r"\b(_parts|_bits)#", columns)
    ]


def test_orphan_impact_does_not_broadcast_mortgages(guessing, awkward_dir, capsys):
    assert "mortgage_id" not in str(
        find_unbounded_broadcasts(
            quality.dq_orphan_impact(guessing, awkward_dir), capsys
        )
    )


def test_fan_out_join_broadcasts_neither_side(guessing, awkward_dir, capsys):
    assert not find_unbounded_broadcasts(
        attribution.attribute_events(guessing, awkward_dir), capsys
    )


def test_reconcile_orphans_does_not_broadcast_mortgages_or_updates(
    guessing, awkward_dir, capsys
):
    assert not find_unbounded_broadcasts(
        quality.reconcile_orphans(guessing, awkward_dir), capsys
    )


def test_review_conversion_does_not_broadcast_mortgages(guessing, awkward_dir, capsys):
    conversion_df = attribution.review_to_intent_conversion(guessing, awkward_dir)
    assert "mortgage_id" not in str(find_unbounded_broadcasts(conversion_df, capsys))


def test_review_conversion_does_not_broadcast_consumers(guessing, awkward_dir, capsys):
    assert not find_unbounded_broadcasts(
        attribution.review_to_intent_conversion(guessing, awkward_dir), capsys
    )


def test_reference_check_does_not_broadcast_mortgages(guessing, awkward_dir, capsys):
    assert not find_unbounded_broadcasts(
        quality.check_mortgage_references(guessing, awkward_dir), capsys
    )


def test_reference_check_does_not_shuffle_table_names(guessing, awkward_dir, capsys):
    violations_df = quality.check_mortgage_references(guessing, awkward_dir)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(violations_df, capsys)
    )
    assert "row_id" in str(shuffle_inputs) and "table_name" not in str(shuffle_inputs)
    assert set(collect_rows(violations_df.select("table_name"))) == {
        ("applicants",),
        ("consumer_events",),
    }


def test_declared_tests_do_not_broadcast_tables(guessing, awkward_dir, capsys):
    book = read_book(guessing, awkward_dir)
    assert not find_unbounded_broadcasts(
        get_emailed_mortgages(book.mortgages, book.events), capsys
    )
    assert not find_unbounded_broadcasts(
        run_checks(quality.build_tested_relations(book), quality.DECLARED_TESTS), capsys
    )


def count_sort_aggregate_rows(df):
    """Run a query planned without AQE and count the input rows of its SortAggregate nodes."""

    def count_rows(node, feeds_sort_aggregate):
        if feeds_sort_aggregate and node.metrics().contains("numOutputRows"):
            node_rows, feeds_sort_aggregate = (
                node.metrics().apply("numOutputRows").value(),
                False,
            )
        else:
            node_rows = 0
        children = (node.children().apply(i) for i in range(node.children().size()))
        return node_rows + sum(
            count_rows(
                child, feeds_sort_aggregate or node.nodeName() == "SortAggregate"
            )
            for child in children
        )

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan(), False)


@pytest.fixture(scope="module")
def light_dir(tmp_path_factory):
    """Write an unskewed dataset of 1,000 consumers with one email and one click each."""
    emails = [
        (2 * n, n, n, "email_sent", parse_timestamp("2025-01-01")) for n in range(1000)
    ]
    clicks = [
        (2 * n + 1, n, None, "email_clicked", parse_timestamp("2025-01-02"))
        for n in range(1000)
    ]
    return write_book(tmp_path_factory.mktemp("light"), consumer_events=emails + clicks)


def test_last_email_attribution_sort_aggregates_only_hot_keys(guessing, light_dir):
    assert (
        count_sort_aggregate_rows(
            attribution.last_email_attribution(guessing, light_dir)
        )
        < 20
    )


def test_intent_paths_sort_aggregate_only_hot_keys(guessing, light_dir):
    assert (
        count_sort_aggregate_rows(
            attribution.intent_path_probabilities(guessing, light_dir)
        )
        < 20
    )


@pytest.mark.parametrize(
    "query", [attribution.intent_path_probabilities, attribution.last_email_attribution]
)
def test_journey_queries_do_not_hash_aggregate_by_event_id(
    query, guessing, light_dir, capsys
):
    assert not re.search(
        r"HashAggregate\(keys=\[[^]]*event_id",
        get_query_plan(query(guessing, light_dir), capsys, "simple"),
    )


@pytest.mark.parametrize("events", [2000, 12_000])
def test_sort_partition_count_scales_with_events_and_size_stays_bounded(
    events, spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(MIN_PART_ROWS, "5")
    session.conf.set(SORT_TASK_ROWS, "500")
    # Consumer 0 is a hot key with half of the clicks.
    clicks = [
        (n, n % 2 * n, None, "email_clicked", parse_timestamp("2025-01-02"))
        for n in range(events)
    ]
    data_dir = write_book(tmp_path, consumer_events=clicks)

    plan = get_query_plan(
        attribution.intent_path_probabilities(session, data_dir), capsys
    )
    assert set(
        re.findall(r"hashpartitioning\(consumer_id#\d+L, _block#\d+, (\d+)\)", plan)
    ) == {str(events // 500)}
    partition_sizes = Counter(
        collect_rows(
            attribution.last_email_attribution(session, data_dir).select(
                F.spark_partition_id()
            )
        )
    )
    assert partition_sizes.total() == events and max(partition_sizes.values()) < 3 * 500


@pytest.fixture(scope="module")
def patched(guessing, tmp_path_factory):
    """Create a table with a null key and keys 1 to 999, then upsert the null key and keys 1 to 9."""
    table = Warehouse(guessing, str(tmp_path_factory.mktemp("patched"))).table(
        "patched"
    )
    table.replace(
        guessing.range(1000).selectExpr("nullif(id, 0) AS key", "'old' AS state")
    )
    table.upsert(
        guessing.range(10).selectExpr("nullif(id, 0) AS key", "'new' AS state"), "key"
    )
    return table


def test_reading_upserted_table_does_not_broadcast_keys(patched, guessing, capsys):
    assert not find_unbounded_broadcasts(patched.read(), capsys)
    assert not find_unbounded_broadcasts(
        patched.lookup(guessing.range(50).toDF("key"), "key"), capsys
    )
    assert_same_rows(
        collect_rows(patched.read()),
        [(key or None, "new" if key < 10 else "old") for key in range(1000)],
    )


def test_change_detection_does_not_broadcast_extract_keys(
    guessing, awkward_dir, tmp_path, capsys
):
    table_names = ("mortgages", "mortgage_updates", "consumer_events", "event_updates")
    mortgages_df, updates_df, *event_dfs = (
        read_table(guessing, awkward_dir, name) for name in table_names
    )
    current_table = open_current_table(
        Warehouse(guessing, str(tmp_path)), "current_mortgages", mortgages_df
    )
    assert not find_unbounded_broadcasts(
        get_rows_to_upsert(current_table, updates_df), capsys
    )
    assert not find_unbounded_broadcasts(get_new_events(*event_dfs), capsys)
