"""Tests for the side effects of the publishing jobs."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortflow import Warehouse
from cohortflow.catalog import discover_queries
from cohortflow.cli import main
from cohortflow.operators.signals import TIMING_FLAGS
from cohortflow.plans import layers, modelling
from cohortflow.sources.schemas import SchemaError
from tests.support.books import write_book
from tests.support.compare import collect_rows

QUERIES = discover_queries()


def test_invalid_source_schema_writes_no_output(spark, tmp_path):
    data_dir = write_book(tmp_path / "data")
    pq.write_table(
        pa.table({"applicant_id": ["1"]}),
        Path(data_dir) / "applicants.parquet" / "part-0.parquet",
    )
    with pytest.raises(
        SchemaError, match="applicant_id should be bigint but is string.*is missing"
    ):
        layers.build_all_models(spark, data_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize("name", ["lender_outcomes", "stream_first_email"])
def test_missing_column_raises_schema_error(name, spark, tmp_path):
    data_dir = write_book(tmp_path)
    events_path = tmp_path / "consumer_events.parquet" / "part-0.parquet"
    pq.write_table(pq.read_table(events_path).drop_columns("event_alias"), events_path)
    with pytest.raises(
        SchemaError, match="event_alias should be string but is missing"
    ):
        QUERIES[name](spark, data_dir)


def test_saved_model_scores_new_data_without_refitting(
    spark, awkward_dir, example_dir, tmp_path
):
    modelling.switch_propensity_scores(spark, awkward_dir, str(tmp_path))
    model_table = Warehouse(spark, str(tmp_path)).table("switch_model")
    original_folders = model_table.folders()
    scores_df = modelling.switch_propensity_scores(
        spark, example_dir, str(tmp_path), refit=False
    )
    # Only mortgage 4 is pending. It has no signals, so its score depends only on the intercept.
    assert collect_rows(scores_df) == collect_rows(
        model_table.read().selectExpr("4", "1 / (1 + exp(-intercept))")
    )
    assert model_table.folders() == original_folders


def test_cli_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_cli_passes_options_and_saves_result(spark, example_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "open_expiry_status",
            example_dir,
            "--as-of",
            "2020-01-01",
            "--save",
            output_dir,
            "--format",
            "csv",
        ]
    )
    assert collect_rows(spark.read.csv(output_dir, header=True)) == [
        ("pre-expiry (outcome pending)", "3", "100.0")
    ]
