from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cohortflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


def assert_balanced_shards(rows, num_shards, tolerance=0.001):
    """Assert that slots are contiguous and shard boundaries are close to an even split.

    A boundary may deviate by the relative tolerance or half the largest document, whichever is greater.
    """
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    target_size = sum(row.size for row in rows) / num_shards
    max_deviation = max(tolerance * target_size, max(row.size for row in rows) / 2)
    for shard_number, cumulative_size in enumerate(
        accumulate(sum(row.size for row in shard_rows) for shard_rows in rows_by_shard),
        start=1,
    ):
        assert abs(cumulative_size - shard_number * target_size) <= max_deviation


@pytest.mark.parametrize(
    ("key", "shards", "tolerance"),
    [
        ("doc_id", 3, 0.0),
        ("if(doc_id % 3 = 0, 7, xxhash64(doc_id))", 8, 0.001),
        ("bigint(NULL)", 20, 0.01),
    ],
)
def test_shards_are_balanced_and_ordered_despite_key_skew(
    key, shards, tolerance, spark, concurrently
):
    def check(key, shards, tolerance):
        docs_df = spark.range(-9_000, 9_000).selectExpr(
            "id * abs(id) AS doc_id", "repeat('é', int(id % 40)) AS text"
        )
        docs_df = docs_df.withColumn("rank", F.expr(key))
        rows = assign_shards(docs_df, shards, F.col("rank"), tolerance).collect()
        assert len({row.doc_id for row in rows}) == len(rows) == 18_000
        assert_balanced_shards(rows, shards, tolerance)
        assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
        assert rows == sorted(rows, key=lambda row: row.rank or 0)

    concurrently(check)


def test_only_oversized_duplicate_groups_are_split_across_shards(spark):
    docs_df = spark.range(18_000).selectExpr(
        "id AS doc_id", "string(1000 + least(id div 70, 170)) AS text"
    )
    group_counts = (
        assign_shards(docs_df, order=F.xxhash64("text"))
        .groupBy("text", "shard")
        .count()
        .collect()
    )
    assert {
        text
        for text, num_shards in Counter(row.text for row in group_counts).items()
        if num_shards > 1
    } == {"1170"}
    assert all(
        abs(sum(row[2] for row in group_counts if row.shard == shard) - 2_250) <= 70
        for shard in range(8)
    )


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path, capsys):
    sharded_df = assign_shards(create_documents_df(spark, EDGE_CASE_ROWS), 4)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((row[:3] for row in rows), key=repr) == sorted(
        EDGE_CASE_ROWS, key=repr
    )
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert_balanced_shards(rows, 4)
