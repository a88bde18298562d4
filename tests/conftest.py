import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cohortflow.operators.skew import MIN_PART_ROWS
from cohortflow.session import build_session
from cohortflow.sources import files
from tests.support import books

# The suite runs thousands of short-lived plans, so skip the optimising JIT compiler and favour cheap allocation.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Xms3g -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run one case of each ``concurrently`` test first and the rest last, so their work overlaps with other tests."""
    seen_functions = set()

    def sort_key(item: pytest.Item) -> int:
        if "concurrently" not in item.fixturenames:
            return 1
        is_first = item.function not in seen_functions
        seen_functions.add(item.function)
        return 0 if is_first else 2

    items.sort(key=sort_key)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths on small data, in a time zone with daylight saving."""
    session = spark.newSession()
    session.conf.set(MIN_PART_ROWS, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Europe/London")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return books.write_book(
        tmp_path_factory.mktemp("awkward"), **books.generate_edge_case_book()
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return books.write_book(
        tmp_path_factory.mktemp("example"), **books.worked_example()
    )


@pytest.fixture(scope="session")
def background(
    spark: SparkSession,
) -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request: pytest.FixtureRequest, background: tuple) -> Callable:
    """Run all selected cases of a parametrised test concurrently and wait for the current case's result.

    Small Spark jobs are dominated by single-threaded query planning, so this speeds up the suite severalfold.
    """
    pool, futures = background

    def run(case_fn: Callable) -> object:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(case_fn, **item.callspec.params)
        future = futures[request.node.nodeid]
        return (
            case_fn(**request.node.callspec.params)
            if future.cancel()
            else future.result()
        )

    return run


@pytest.fixture
def watched(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> tuple[SparkSession, list[str]]:
    """Return a new session and a list that captures the physical plan of each of its Parquet writes."""
    session = spark.newSession()
    plans = []
    original_parquet = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def record_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        if writer._df.sparkSession is session:
            plans.append(
                session._jvm.PythonSQLUtils.explainString(
                    writer._df._jdf.queryExecution(), "formatted"
                )
            )
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return session, plans


@pytest.fixture(scope="session")
def stop_before_commit() -> Iterator[Callable[[str], None]]:
    """Yield a function that makes the next write to a table path fail after writing data but before committing."""
    tables_to_fail = set()
    original_create_text = files.create_text

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        table_path = path.rpartition("/versions/")[0]
        if table_path in tables_to_fail:
            tables_to_fail.remove(table_path)
            raise InterruptedError("stopped by the test")
        original_create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_text", create_text_or_fail)
        yield tables_to_fail.add
