"""Test every operator and pipeline stage on empty input and on conflicting column names."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortflow.llm.decontamination import find_contamination
from cohortflow.llm.html_text import extract_main_text
from cohortflow.llm.jaccard_join import group_near_duplicates
from cohortflow.llm.line_dedup import remove_boilerplate_lines
from cohortflow.llm.lm_scoring import score_documents
from cohortflow.llm.mixing import assign_schedules_round_robin, schedule_documents
from cohortflow.llm.quality_rules import judge_quality
from cohortflow.llm.sharding import assign_shards
from cohortflow.llm.suffix_dedup import remove_repeated_strings
from cohortflow.llm.token_counts import count_tokens
from cohortflow.llm.unigram import score_by_frequency
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

# The operators' output and intermediate column names, plus some names that need quoting.
CONFLICTING_COLUMNS = """kept rejected_by removed n_tokens n_shingles component_id n_links size shard slot n_removed_lines score
    n_subwords n_known train_tokens base_score source_size target positions position epoch contaminated matches
    id content doc key part bucket spans identity rank outcome words numbers _input_0 a.b c`d""".split()

# Each operator with the columns that it adds or replaces.
OPERATORS = {
    "quality": (judge_quality, "kept rejected_by"),
    "strings": (remove_repeated_strings, "removed kept"),
    "tokens": (count_tokens, "n_tokens"),
    "jaccard": (group_near_duplicates, "n_shingles component_id n_links"),
    "shards": (assign_shards, "size shard slot"),
    "lines": (remove_boilerplate_lines, "n_removed_lines"),
    "attention": (
        lambda docs_df: score_documents(docs_df, F.col("doc_id") > 0),
        "score n_subwords",
    ),
    "frequency": (
        lambda docs_df: score_by_frequency(docs_df, docs_df),
        "n_tokens n_known train_tokens base_score",
    ),
    "mix": (
        lambda docs_df: schedule_documents(
            docs_df, assign_schedules_round_robin(docs_df, [[1, 2]])
        ),
        "size source_size target positions",
    ),
    "html": (
        lambda docs_df: extract_main_text(docs_df.withColumnRenamed("source", "html")),
        "",
    ),
    "leaks": (
        lambda docs_df: find_contamination(
            docs_df, docs_df.selectExpr("doc_id item_id", "text")
        ),
        "contaminated matches",
    ),
}

# IDs of the edge-case rows that each stage retains, for stages that don't depend on sampling.
EXPECTED_RETAINED_IDS = {
    "quality_rules": [9005, None, -(2**63), 2**63 - 2, 9010, 9010, 9012, 9012],
    "near_duplicates": [row[0] for row in EDGE_CASE_ROWS[:-1]],
    "decontamination": [row[0] for row in EDGE_CASE_ROWS[:-2]],
    "sharding": [row[0] for row in EDGE_CASE_ROWS],
}


def create_docs_with_conflicting_columns(spark, rows):
    return create_documents_df(spark, rows).select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_input_columns_preserved(result_df, replaced_columns):
    table = result_df.toArrow()
    assert table.column_names[3:] == CONFLICTING_COLUMNS
    for name in CONFLICTING_COLUMNS if len(table) else ():
        assert (table[name].to_pylist() == ["own"] * len(table)) == (
            name not in replaced_columns
        ), name
    return table


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_replaces_only_output_columns(
    name, rows, spark, concurrently
):
    def check(name, rows):
        operator, output_columns = OPERATORS[name]
        assert len(
            assert_input_columns_preserved(
                operator(create_docs_with_conflicting_columns(spark, rows)),
                output_columns.split(),
            )
        ) == len(rows)

    concurrently(check)


@pytest.fixture(scope="module")
def benchmark_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("benchmark")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [generate_text(9012, 20), None]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_input_columns(
    name, stage, rows, spark, benchmark_dir, concurrently
):
    def check(name, stage, rows):
        replaced_columns = ["size", "shard", "slot"] if name == "sharding" else []
        retained_ids = assert_input_columns_preserved(
            stage(
                spark, create_docs_with_conflicting_columns(spark, rows), benchmark_dir
            ),
            replaced_columns,
        )["doc_id"].to_pylist()
        if not rows or name in EXPECTED_RETAINED_IDS:
            assert sorted(retained_ids, key=str) == sorted(
                EXPECTED_RETAINED_IDS[name] if rows else [], key=str
            )
        else:
            assert retained_ids and not {9001, 9002, 9003} & set(retained_ids)

    concurrently(check)
