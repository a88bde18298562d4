"""Test that table writes are atomic and durable."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortflow import Table, Warehouse
from cohortflow.sources import files
from cohortflow.sources.scratch import materialize, new_scratch_dir, temporary_table
from cohortflow.sources.totals import update_totals
from tests.support.books import parse_date
from tests.support.compare import assert_same_rows, count_all_parquet_rows, collect_rows


def pairs(spark, values):
    return spark.sql(
        f"SELECT int(key), value FROM VALUES {values} AS pairs (key, value)"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def test_reading_missing_table_raises_unless_schema_is_declared(spark, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert Table(spark, table.path, "key int").read().collect() == []


def test_reader_keeps_snapshot_after_replace(spark, table):
    table.replace(pairs(spark, "(1, 'old')"))
    snapshot_df = table.read()
    table.replace(pairs(spark, "(2, 'new')"))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )


def test_interrupted_write_leaves_table_unchanged(spark, table, stop_before_commit):
    table.replace(pairs(spark, "(1, 'old')"))
    stop_before_commit(table.path)
    with pytest.raises(InterruptedError):
        table.upsert(pairs(spark, "(1, 'new')"), "key")
    assert collect_rows(table.read()) == [(1, "old")]


def test_latest_upsert_wins_across_compaction(spark, table):
    for values in (
        "(1, 'a'), (2, 'a'), (NULL, 'a')",
        "(2, 'b'), (NULL, 'b')",
        "(2, 'c'), (3, 'c')",
    ):
        table.upsert(pairs(spark, values), "key")
    table.compact()
    table.upsert(pairs(spark, "(3, 'd')"), "key")
    assert_same_rows(
        collect_rows(table.read()), [(1, "a"), (None, "b"), (2, "c"), (3, "d")]
    )
    assert len(table.folders()) == 2


def test_append_after_upsert_requires_compaction(spark, table):
    table.replace(pairs(spark, "(1, 'a')"))
    table.upsert(pairs(spark, "(1, 'b')"), "key")
    with pytest.raises(ValueError, match="compact"):
        table.append(pairs(spark, "(1, 'c')"))
    table.compact()
    table.append(pairs(spark, "(1, 'c')"))
    assert_same_rows(collect_rows(table.read()), [(1, "b"), (1, "c")])


def test_repeated_appends_do_not_rewrite_existing_rows(spark, table):
    table.append(pairs(spark, "(0, 'a')"))
    [first_dir] = table.folders()
    for key in range(1, 41):
        table.append(pairs(spark, f"({key}, 'a')"))
    assert table.folders()[0] == first_dir
    assert count_all_parquet_rows(table.path) == table.read().count() == 41


def test_empty_or_unchanged_write_is_noop(spark, table):
    df = table.replace(pairs(spark, "(1, 'a'), (2, NULL)"))
    initial_version = table.version()
    table.append(df.limit(0))
    table.upsert_changed(df, "key")
    assert table.version() == initial_version
    assert len(list(Path(table.path, "data").iterdir())) == 1


def test_lookup_by_key_or_value_returns_only_current_rows(spark, table):
    for values in ("(1, 'a'), (2, 'a'), (3, 'b')", "(1, 'b'), (3, 'a')"):
        table.upsert(pairs(spark, values), "key")
    lookup_df = pairs(spark, "(1, 'a'), (1, 'a'), (NULL, NULL)")
    assert collect_rows(table.lookup(lookup_df, "key")) == [(1, "b")]
    assert_same_rows(
        collect_rows(table.lookup(lookup_df, "value")), [(2, "a"), (3, "a")]
    )


def test_read_prunes_month_partitions(spark, tmp_path, capsys):
    rows = [(parse_date("2025-01-31"),), (parse_date("2025-02-01"),), (None,)]
    Table(spark, str(tmp_path), dated_by="day").append(
        spark.createDataFrame(rows, "day date")
    )
    table = Table(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(table.read({parse_date("2025-02-01"), None})), rows[1:]
    )
    assert collect_rows(table.read(set())) == []
    table.read({parse_date("2025-02-01")}).explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*_month#\d+ = 2025-02-01", capsys.readouterr().out
    )


def test_totals_update_incrementally_after_upserts(spark, table, tmp_path):
    totals = Table(spark, str(tmp_path / "totals"))
    aggregated_keys = []

    def count_by_value(df):
        aggregated_keys.extend(row.key for row in df.collect())
        return df.groupBy("value").count()

    table.replace(pairs(spark, "(1, 'a'), (2, 'a'), (3, 'b')"))
    update_totals(totals, table, count_by_value, ["value"])
    aggregated_keys.clear()
    for values in ("(3, 'c')", "(3, NULL), (4, 'a')"):
        table.upsert(pairs(spark, values), "key")
    for _ in range(2):
        update_totals(totals, table, count_by_value, ["value"])
    assert (dict(collect_rows(totals.read())), sorted(aggregated_keys)) == (
        {"a": 3, None: 1},
        [3, 3, 4],
    )
    table.compact()
    update_totals(totals, table, count_by_value, ["value"])
    assert dict(collect_rows(totals.read())) == {"a": 3, None: 1}


def test_clear_removes_rows_and_preserves_schema(spark, table):
    table.replace(pairs(spark, "(1, 'a')"))
    table.clear()
    assert (table.read().columns, table.read().collect()) == (["key", "value"], [])


def test_append_is_idempotent_for_replayed_batch(spark, table):
    for batch_id in (0, 1, 1):
        table.append(pairs(spark, f"({batch_id}, 'a')"), batch_id)
    assert_same_rows(collect_rows(table.read()), [(0, "a"), (1, "a")])


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(pairs(spark, "(1, 'a')"))
    with pytest.raises(ValueError, match="schema"):
        table.append(pairs(spark, "(1, 2)"))


def test_version_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "1.json")
    files.create_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_catalog_view_is_visible_to_other_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for value in ("old", "new"):
        warehouse.publish("shared_pairs", pairs(spark, f"(1, '{value}')"))
        warehouse.register("shared_pairs", "default")
    assert collect_rows(spark.newSession().table("default.shared_pairs")) == [
        (1, "new")
    ]
    warehouse.table("shared_pairs").upsert(
        pairs(spark, "(1, 'newer'), (2, 'added')"), "key"
    )
    warehouse.register("shared_pairs", "default")
    assert_same_rows(
        collect_rows(spark.newSession().table("default.shared_pairs")),
        [(1, "newer"), (2, "added")],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    input_files = materialize(pairs(spark, "(1, 'a')")).inputFiles()
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert input_files and all(path.startswith(checkpoint_uri) for path in input_files)


def test_temporary_table_deletes_only_its_own_directory(spark):
    materialized_df = materialize(pairs(spark, "(1, 'a')"))
    with temporary_table(materialized_df) as temp_df:
        temp_dir = temp_df.inputFiles()[0].rpartition("/")[0]
        assert files.exists(spark, temp_dir)
    assert not files.exists(spark, temp_dir)
    assert collect_rows(materialized_df) == [(1, "a")]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(mock_spark, "step")
