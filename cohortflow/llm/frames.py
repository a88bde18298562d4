"""Column expressions and DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.scratch import temporary_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Materialises a DataFrame and returns the stored result.
Materialiser = Callable[[DataFrame], DataFrame]


class Carried:
    """An input DataFrame with its columns aliased to avoid name collisions with an operator's own columns."""

    def __init__(self, df: DataFrame) -> None:
        self._names = {f"_input_{index}": name for index, name in enumerate(df.columns)}
        self.rows = df.toDF(*self._names)

    def __getitem__(self, name: str) -> Column:
        for alias, original_name in self._names.items():
            if original_name == name:
                return F.col(alias)
        raise ValueError(f"no column {name!r} among {list(self._names.values())}")

    def text(self, name: str = "text") -> Column:
        """Return a text column with nulls replaced by empty strings."""
        return null_to_empty(self[name])

    def showing(self, *names: str) -> DataFrame:
        """Restore the given columns' original names, for an operator whose output columns are later dropped."""
        return self.rows.withColumnsRenamed(
            {alias: name for alias, name in self._names.items() if name in names}
        )

    def as_given(self, rows: DataFrame) -> DataFrame:
        """Select exactly the original input columns from a DataFrame derived from ``showing``."""
        available_cols = set(rows.columns)
        return rows.select(
            *(
                F.col(alias if alias in available_cols else name).alias(name)
                for alias, name in self._names.items()
            )
        )

    def keyed(self) -> DataFrame:
        """Add the hash columns ``id`` and ``content``, a non-null join key shared only by duplicate documents."""
        return self.rows.withColumns(
            {"id": F.xxhash64(self["doc_id"]), "content": F.xxhash64(self.text())}
        )

    def restore(self, rows: DataFrame, **output_cols: Column | str) -> DataFrame:
        """Select the input columns still in ``rows`` under their original names, and add ``output_cols``.

        An output column replaces an input column of the same name (case-insensitively), or else is appended.
        """
        pending_cols = {
            name: F.col(value) if isinstance(value, str) else value
            for name, value in output_cols.items()
        }
        available_cols = set(rows.columns)
        select_cols = []
        for alias, name in self._names.items():
            if name.lower() in pending_cols:
                select_cols.append(pending_cols.pop(name.lower()).alias(name.lower()))
            elif alias in available_cols and name.lower() not in output_cols:
                select_cols.append(F.col(alias).alias(name))
        return rows.select(
            *select_cols, *(value.alias(name) for name, value in pending_cols.items())
        )


def null_to_empty(text: Column) -> Column:
    """Cast to string and replace null with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(WORD_PATTERN)


def text_digest(text: Column) -> Column:
    """Return the text's 32-byte SHA-256 digest, for use as a join or grouping key."""
    return F.unhex(F.sha2(text, 256))


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 4 MB unless already configured; the arrays built from them are far larger."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that checkpoints a DataFrame to the shared directory. Its tables are deleted on exit.

    Within the block, Spark deletes a step's shuffle files as soon as the step is materialised, so
    executor disks hold only one step's shuffle data at a time.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_tables() as checkpoint:
            yield checkpoint
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
