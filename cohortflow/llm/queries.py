"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.decontamination import find_contamination
from cohortflow.llm.frames import Carried, null_to_empty
from cohortflow.llm.html_text import extract_main_text
from cohortflow.llm.jaccard_join import group_near_duplicates
from cohortflow.llm.line_dedup import remove_boilerplate_lines
from cohortflow.llm.lm_scoring import score_documents
from cohortflow.llm.mixing import (
    assign_schedules_round_robin,
    schedule_documents,
    build_training_order,
)
from cohortflow.llm.quality_rules import REPETITIVE, TOO_SHORT, judge_quality
from cohortflow.llm.sharding import assign_shards
from cohortflow.llm.suffix_dedup import remove_repeated_strings
from cohortflow.llm.token_counts import count_tokens
from cohortflow.llm.unigram import score_by_frequency

CONTEXT_TOKENS = 1024
# Weights at the start, middle and end of training: decreasing, increasing and constant schedules averaging 3, 1 and 2.
CURRICULUM = ((4.0, 3.0, 2.0), (0.5, 0.75, 2.0), (2.0, 2.0, 2.0))


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def equivalent_sql(query: Callable) -> str | None:
    """Return a query's equivalent DuckDB SQL over the data directory's tables, or None if there is none."""
    sql_file = resources.files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = judge_quality(read_corpus_table(spark, data_dir), report=metric_names)
    base_failed = TOO_SHORT.rejects(evaluated) | REPETITIVE.rejects(evaluated)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings; return per-document removal counts and a digest of the rest."""
    n_bytes = F.octet_length(null_to_empty(F.col("text"))).cast("long")
    return remove_repeated_strings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    return count_tokens(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.octet_length(null_to_empty(F.col("text"))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 80% Jaccard similarity of five-word shingles."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, with a checksum of each text after sharding.

    Ordering by text hash randomises the corpus and co-locates duplicates, except for very large groups.
    """
    return assign_shards(
        read_corpus_table(spark, data_dir),
        order=F.xxhash64(null_to_empty(F.col("text"))),
    ).select(
        "doc_id",
        "size",
        F.crc32(null_to_empty(F.col("text")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and count the lines removed from each document."""
    return remove_boilerplate_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "text", "n_removed_lines"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and attention models, with 20% held out of both."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(
        1
    )
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out")
    )
    is_train = ~F.col("held_out")
    # Run the scorers separately and join by key. Chaining them would shuffle the text along with the scores.
    aliased = Carried(docs)
    keyed = aliased.restore(aliased.keyed(), id="id", content="content")
    attention_scores = (
        score_documents(keyed, is_train)
        .drop("text")
        .distinct()
        .drop("doc_id", "held_out")
    )
    scored = score_by_frequency(keyed, docs.filter(is_train)).join(
        attention_scores, ["id", "content"]
    )
    unigram_columns = ("n_tokens", "n_known", "train_tokens", "base_score")
    return scored.select("doc_id", "held_out", *unigram_columns, "score", "n_subwords")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used per document with a training budget of 150% of the corpus, ordered by first use."""
    docs = read_corpus_table(spark, data_dir)
    ordered = build_training_order(
        schedule_documents(docs, assign_schedules_round_robin(docs, CURRICULUM)),
        keep_unused=True,
    )
    words_used = F.col("size") * F.size("positions")
    first_uses = ordered.filter(F.coalesce("epoch", F.lit(0)) == 0)
    return first_uses.select(
        "doc_id", "size", "source_size", "target", words_used.alias("taken"), "position"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, and list the matched items with their edit counts."""
    flagged = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        "matches",
    )
