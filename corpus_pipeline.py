"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
materialized in the shared checkpoint directory and read back by the next stage. Every stage except
the last preserves its input columns, regardless of their names. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.decontamination import decontaminate
from cohortflow.llm.jaccard_join import drop_near_duplicates
from cohortflow.llm.mixing import mix_documents, assign_schedules_round_robin
from cohortflow.llm.quality_rules import filter_by_quality
from cohortflow.llm.queries import CURRICULUM, read_corpus_table
from cohortflow.llm.sharding import assign_shards, write_shards
from cohortflow.session import build_session
from cohortflow.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item from ``sf_dir`` at any position. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document use, in training order. Null counts as a source; texts with no words are dropped."""
    return mix_documents(docs, assign_schedules_round_robin(docs, CURRICULUM))


def _file_row_position(docs: DataFrame) -> Column | None:
    """Return each row's position across Spark-written Parquet files, or None if ``docs`` is not file-backed."""
    try:
        metadata = docs.metadataColumn("_metadata")
        docs.select(metadata["row_index"])
    except AnalysisException:
        return None
    part_number = F.regexp_extract(
        metadata["file_name"], r"^part-(\d{1,7})\D", 1
    ).try_cast("long")
    return F.shiftleft(F.coalesce(part_number, F.lit(0)), 36) + metadata["row_index"]


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows into eight shards of similar byte size, adding or replacing ``size``, ``shard`` and ``slot``.

    No rows are dropped. File-backed rows keep their order, so reading the shards sequentially follows
    the curriculum; other rows are ordered by id.
    """
    return assign_shards(docs, order=_file_row_position(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_quotes),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The caller writes the result, e.g. with ``write_shards``."""
    docs = read_corpus_table(spark, sf_dir)
    for stage_idx, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_idx else docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
