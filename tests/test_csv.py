"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

from itertools import product

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F

from cohortflow import Warehouse, read_sources
from cohortflow.plans import ingest, layers, quality, reports, study
from cohortflow.sources.csv_lines import read_csv_lines, split_record
from cohortflow.sources.schemas import SOURCE_SCHEMAS
from tests.support.books import format_csv_line, worked_example
from tests.support.brute_force import split_fields
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows


def write_csv(path, lines, line_ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())


@pytest.fixture
def delivery(tmp_path):
    """Write the worked example as one CSV directory per source, with the columns in reverse order."""
    for name, rows in worked_example().items():
        lines = [
            format_csv_line(row[::-1]) for row in [SOURCE_SCHEMAS[name].names, *rows]
        ]
        write_csv(tmp_path / "delivery" / name / "1.csv", lines, "\r\n")
    return tmp_path / "delivery"


def test_split_record_matches_reference_parser_on_all_short_records(spark):
    records = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    df = spark.createDataFrame([(record,) for record in records], "record string")
    assert dict(collect_rows(df.select("record", split_record(F.col("record"))))) == {
        r: split_fields(r) for r in records
    }


def test_trusted_files_are_read_by_column_name(spark, delivery):
    sources = read_sources(spark, str(delivery))
    for name, rows in worked_example().items():
        assert_same_rows(collect_rows(sources.by_name()[name]), rows)


def test_trusted_files_allow_different_column_orders(spark, delivery):
    header = "\ufeff" + ",".join(SOURCE_SCHEMAS["applicants"].names)
    write_csv(delivery / "applicants" / "week 2.csv", [header, "10,20,30"])
    applicants_df = read_sources(spark, str(delivery)).applicants
    assert_same_rows(
        collect_rows(applicants_df), [*worked_example()["applicants"], (10, 20, 30)]
    )


def test_report_runs_directly_from_csv_files(spark, delivery, example_dir, tmp_path):
    for source, filename in zip(
        SOURCE_SCHEMAS, ("mortgages.csv", "applicants.csv", "events.csv")
    ):
        (tmp_path / filename).write_bytes((delivery / source / "1.csv").read_bytes())
    assert_matches_sql(
        reports.cohort_report(spark, str(tmp_path)), reports.cohort_report, example_dir
    )


def test_invalid_date_in_trusted_file_raises(spark, delivery):
    write_csv(
        delivery / "mortgages.csv",
        [",".join(SOURCE_SCHEMAS["mortgages"].names), "1,a,b,c,2025-02-30,"],
    )
    with pytest.raises(DateTimeException):
        read_sources(spark, str(delivery)).mortgages.collect()


def test_each_file_is_parsed_with_its_own_header(spark, delivery, tmp_path):
    header_with_extra_column = (
        "\ufeffapplicant_consumer_id,note,applicant_id,applicant_mortgage_id"
    )
    write_csv(
        delivery / "applicants" / "2.csv",
        [header_with_extra_column, '30,"a, b",10,20', "30,10,20", ""],
    )
    write_csv(delivery / "applicants" / "3.csv", ["applicant_id,mortgage", "11,21"])
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        ingest.load_csv_extracts(spark, str(delivery), output_dir)

    warehouse = Warehouse(spark, output_dir)
    loaded_rows = collect_rows(warehouse.read("applicants").drop("line_id"))
    assert_same_rows(loaded_rows, [*worked_example()["applicants"], (10, 20, 30)])
    rejected_df = (
        warehouse.read("quarantine")
        .filter("status != 'header'")
        .select("line_text", "status")
    )
    assert dict(collect_rows(rejected_df)) == {
        "30,10,20": "bad_field_count",
        "": "blank",
        "applicant_id,mortgage": "bad_header",
        "11,21": "bad_header",
    }


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = [f"line {i}" for i in range(900)]
    write_csv(tmp_path / "a.csv", lines[:300])
    write_csv(tmp_path / "b.csv", lines[300:])
    lines_df = read_csv_lines(session, {"applicants": str(tmp_path)}).select(
        "line_id", "line_text", "header"
    )
    headers = [[lines[0]]] * 300 + [[lines[300]]] * 600
    assert sorted(collect_rows(lines_df)) == list(zip(range(1, 901), lines, headers))


def test_csv_to_marts_recovers_from_interruption(
    spark, delivery, example_dir, tmp_path, stop_before_commit
):
    late_duplicate = "1,west,fixed,open,,"
    write_csv(
        delivery / "mortgages" / "2.csv",
        [",".join(SOURCE_SCHEMAS["mortgages"].names), late_duplicate, "x,,,,,"],
    )
    output_dir = str(tmp_path / "output")
    stop_before_commit(f"{output_dir}/mart_mortgage_detail")
    with pytest.raises(InterruptedError):
        ingest.csv_to_marts(spark, str(delivery), output_dir)
    ingest.csv_to_marts(spark, str(delivery), output_dir)

    warehouse = Warehouse(spark, output_dir)
    assert_matches_sql(
        warehouse.read("mart_mortgage_detail"), layers.mart_mortgage_detail, example_dir
    )
    rejected_df = (
        warehouse.read("quarantine")
        .filter("status != 'header'")
        .select("line_text", "status")
    )
    assert dict(collect_rows(rejected_df)) == {
        late_duplicate: "superseded",
        "x,,,,,": "bad_id",
    }
    results = collect_rows(warehouse.read("declared_tests_report"))
    assert len(results) == 22
    assert [row for row in results if not row[-1]] == [
        ("stg_applicants", "mortgage_id", "relationships", 1, False)
    ]


def test_pipeline_stages_run_independently_from_stored_tables(
    spark, delivery, example_dir, tmp_path
):
    write_csv(
        delivery / "mortgages" / "2.csv",
        [",".join(SOURCE_SCHEMAS["mortgages"].names), "x,,,,,", '8,"open'],
    )
    loaded_dir = str(tmp_path / "loaded")
    models_dir = str(tmp_path / "models")
    ingest.load_csv_extracts(spark, str(delivery), loaded_dir)
    assert_matches_sql(
        layers.build_all_models(spark, loaded_dir, models_dir),
        layers.build_all_models,
        example_dir,
    )
    assert_matches_sql(
        study.signal_study_run(spark, loaded_dir), study.signal_study_run, example_dir
    )

    # Add a duplicate to the published mart only, to verify that the data tests read it instead of rebuilding it.
    summary_table = Warehouse(spark, models_dir).table("mart_cohort_summary")
    summary_table.append(summary_table.read().limit(1))
    results = collect_rows(quality.declared_tests_report(spark, models_dir))
    assert len(results) == 22
    failures = {row[:4] for row in results if not row[-1]}
    assert failures == {
        ("stg_applicants", "mortgage_id", "relationships", 1),
        ("mart_cohort_summary", "cohort_month", "unique", 1),
    }
