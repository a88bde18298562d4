"""Tests that incremental loads match a full refresh regardless of extract arrival order or interruptions."""

from pathlib import Path
from tempfile import mkdtemp

import pytest

from cohortflow.plans import incremental
from tests.support.books import (
    EXTRACT_DATES,
    generate_edge_case_book,
    worked_example,
    write_book,
)
from tests.support.compare import assert_matches_sql, count_all_parquet_rows

UPDATE_TABLES = ("mortgage_updates", "applicant_updates", "event_updates")


def write_book_with_extract(book, parent_dir, extract_index):
    """Write a data directory containing the full extract and a single incremental extract."""
    updates = {
        name: [row for row in book[name] if row[-1] == EXTRACT_DATES[extract_index]]
        for name in UPDATE_TABLES
    }
    return write_book(Path(mkdtemp(dir=parent_dir)), **{**book, **updates})


@pytest.mark.parametrize(
    ("job", "table", "arrivals"),
    [
        (incremental.upsert_mortgages, "current_mortgages", (1, 2, 0, 1)),
        (incremental.mortgage_state_history, "mortgage_state_history", (2, 0, 1, 2)),
        (incremental.append_new_events, "event_log", (0, 1, 2, 1)),
        (incremental.refresh_mortgage_cohorts, "mortgage_cohorts", (0, 1, 2, 1)),
        (incremental.refresh_cohort_engagement, "mart_mortgage_detail", (0, 1, 2)),
        (incremental.refresh_applicant_links, "cohort_totals", (2, 0, 1)),
        (incremental.keep_marts_current, "current_applicants", (0, 1, 2)),
    ],
)
def test_incremental_load_recovers_from_interruption_and_is_idempotent(
    job, table, arrivals, spark, awkward_dir, tmp_path, stop_before_commit, concurrently
):
    def run_scenario(job, table, arrivals):
        book = generate_edge_case_book()
        output_dir = mkdtemp(dir=tmp_path)
        for step, extract_index in enumerate(arrivals):
            data_dir = write_book_with_extract(book, tmp_path, extract_index)
            if step == 1:
                stop_before_commit(f"{output_dir}/{table}")
                with pytest.raises(InterruptedError):
                    job(spark, data_dir, output_dir)
            result_df = job(spark, data_dir, output_dir)
        assert_matches_sql(result_df, job, awkward_dir)

        rows_written = count_all_parquet_rows(output_dir)
        assert_matches_sql(job(spark, data_dir, output_dir), job, awkward_dir)
        assert count_all_parquet_rows(output_dir) == rows_written

    concurrently(run_scenario)
