"""Tests that splitting hot keys balances partitions without changing results."""

import random
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.ordering import (
    MAX,
    SUM,
    as_of_join,
    aggregate_preceding_rows,
    assign_range_blocks,
    add_row_numbers,
)
from cohortflow.operators.skew import (
    MIN_PART_ROWS,
    salted_many_to_many_join,
    find_hot_keys,
    sample_rows,
    max_sample_rows,
    salted_join,
)
from tests.support.books import parse_timestamp
from tests.support.compare import assert_same_rows, collect_rows

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def fixed_layout(spark):
    """Create a session fixed at 16 shuffle partitions so that partition sizes can be compared."""
    session = spark.newSession()
    session.conf.set(MIN_PART_ROWS, "5")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def create_skewed_df(spark, num_rows=NUM_ROWS):
    """Create a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    return spark.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def largest_partition_share(df):
    partition_sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_sample_is_bounded_and_independent_of_partitioning(fixed_layout):
    sample = collect_rows(sample_rows(create_skewed_df(fixed_layout)))
    assert len(sample) == max_sample_rows(fixed_layout)
    assert sample == collect_rows(
        sample_rows(create_skewed_df(fixed_layout).repartition(5))
    )


def test_only_hot_key_is_split(fixed_layout):
    assert [
        key
        for key, _ in collect_rows(find_hot_keys(create_skewed_df(fixed_layout), "key"))
    ] == [0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(how, fixed_layout):
    left_df = create_skewed_df(fixed_layout)
    right_df = fixed_layout.range(NUM_ROWS).selectExpr("id div 2 AS key", "id AS value")
    salted_df = salted_join(left_df, right_df, "key", how)
    assert Counter(collect_rows(salted_df)) == Counter(
        collect_rows(left_df.join(right_df, "key", how))
    )
    assert largest_partition_share(salted_df) < 0.15


def test_aqe_skew_join_still_splits_exact_duplicates(spark, capsys):
    session = spark.newSession()
    session.conf.set(MIN_PART_ROWS, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    duplicates_df = session.range(1_000_000, numPartitions=8).selectExpr(
        "least(id, 100) AS key"
    )
    totals_df = session.range(1000).groupBy(F.expr("id div 5 AS key")).count()
    joined_df = salted_join(duplicates_df, totals_df, "key").agg(F.sum("count"))
    assert joined_df.collect() == [(5_000_000,)]
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(create_skewed_df(spark), create_skewed_df(spark), "key", "full")


def test_many_to_many_join_balances_key_skewed_on_both_sides(fixed_layout):
    left_df, right_df = (
        fixed_layout.range(600).selectExpr(
            "if(id < 200, 0, id) AS key", f"id AS {name}"
        )
        for name in "ab"
    )
    joined_df = salted_many_to_many_join(left_df, right_df, "key", left_df, right_df)
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(left_df.join(right_df, "key"))
    )
    assert largest_partition_share(joined_df) < 0.15


def test_range_blocks_are_ordered_and_bounded_in_size(fixed_layout):
    blocks_df = assign_range_blocks(
        create_skewed_df(fixed_layout), "key", ["id"]
    ).filter("key = 0")
    block_ids = [
        block_id
        for _, block_id in sorted(collect_rows(blocks_df.select("id", "_block")))
    ]
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) < NUM_ROWS / 16


def test_block_search_stays_under_jit_limit_with_many_partitions(spark, capsys):
    session = spark.newSession()
    session.conf.set(MIN_PART_ROWS, "5")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "50000")
    result_df = aggregate_preceding_rows(
        create_skewed_df(session, 30 * NUM_ROWS),
        "key",
        ["id"],
        {"previous": (MAX, F.col("id"))},
    )
    session.conf.set("spark.sql.shuffle.partitions", "8")
    result_df.explain("codegen")
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert all(
        0 < int(size) < 8000
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    )
    assert (
        result_df.filter("key = 0 AND previous = id - 3").count() == 10 * NUM_ROWS - 1
    )


def test_distinct_running_sum_counts_duplicates_once(strained):
    df = strained.range(600).selectExpr("id div 3 AS place", "id div 450 AS key")
    result_df = aggregate_preceding_rows(
        df, "key", ["place"], {"before": (SUM, F.lit(1))}, distinct=True
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            (position, position // 150, position % 150 or None)
            for position in range(200)
        ],
    )


def test_distinct_rows_with_tied_sort_keys_are_not_deduplicated(strained):
    df = strained.range(600).selectExpr(
        "nullif(id div 300, 1) AS key", "id div 6 AS place", "nullif(id % 3, 0) AS n"
    )
    result_df = aggregate_preceding_rows(
        df, "key", ["place"], {"before": (SUM, F.lit(1))}, distinct=True
    )
    assert_same_rows(
        collect_rows(result_df.drop("before")), collect_rows(df.distinct())
    )
    expected_counts = [
        (key, count or None) for key in (0, None) for count in range(150)
    ]
    assert_same_rows(collect_rows(result_df.select("key", "before")), expected_counts)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_numbers_are_consecutive_within_each_group(group, strained):
    row_counts = Counter()
    for _, key, row_number in sorted(
        collect_rows(
            add_row_numbers(create_skewed_df(strained), group, ["id"], "number")
        )
    ):
        group_key = key if group else "all"
        row_counts[group_key] += 1
        assert row_number == row_counts[group_key]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_row(forward, strained):
    rng = random.Random(1)
    start = parse_timestamp("2025-03-30")

    def generate_rows(num_rows):
        keys = rng.choices([0, 0, 0, 1, 2, None], k=num_rows)
        return [
            (key, start + timedelta(minutes=rng.randrange(200)), row_id)
            for row_id, key in enumerate(keys)
        ]

    left_rows = generate_rows(500)
    right_rows = generate_rows(60)
    expected = []
    for key, time, row_id in left_rows:
        candidates = [
            row[1:] for row in right_rows if key is not None and row[0] == key
        ]
        later = [row for row in candidates if row[0] >= time]
        earlier = [row for row in candidates if row[0] <= time]
        nearest = (
            min(later, default=(None, None))
            if forward
            else max(earlier, default=(None, None))
        )
        expected.append((key, time, row_id, *nearest))

    left_df = strained.createDataFrame(
        left_rows + left_rows[:50], "key long, asked timestamp_ntz, question long"
    )
    right_df = strained.createDataFrame(
        right_rows, "key long, given timestamp_ntz, answer long"
    )
    assert_same_rows(
        collect_rows(as_of_join(left_df, right_df, "key", "asked", "given", forward)),
        expected,
    )
