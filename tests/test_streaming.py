"""Test that streaming results match batch results regardless of arrival order, batch size or restarts."""

from pathlib import Path
from tempfile import mkdtemp

import pytest

from cohortflow.sources.schemas import CONSUMER_EVENTS
from cohortflow.streaming import events, mortgages
from cohortflow.streaming.runner import TriggerConfig
from tests.support.books import generate_edge_case_book, write_book

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to force a replay, simulating a crash just after the batch was written."""
    [commits_dir] = Path(output_dir).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", [events.stream_stage_events, events.stream_first_email])
def test_stream_starts_with_empty_source_directory(job, spark, tmp_path):
    (tmp_path / "consumer_events.parquet").mkdir()
    assert job(spark, str(tmp_path)).collect() == []


def test_stream_rejects_csv_source_directory(spark, tmp_path):
    (tmp_path / "events.csv").write_text(
        ",".join(CONSUMER_EVENTS.names) + "\n1,1,1,email_sent,2025-01-01\n"
    )
    with pytest.raises(FileNotFoundError, match="streams read Parquet"):
        events.stream_first_email(spark, str(tmp_path))


def test_stream_preserves_session_config(spark, example_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    events.stream_first_email(session, example_dir)
    assert session.conf.getAll == original_conf
