"""Unigram scores, used as the baseline for language model scores.

The vocabulary grows with the corpus, so it is never collected. Words above a fixed relative frequency
in the training text are bounded in number and would be hot join keys, so they are sent to every task.
The remaining words are joined to their counts.
"""

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.arrays import tokenize_lowercase, segment_sums
from cohortflow.llm.frames import (
    Carried,
    null_to_empty,
    configure_arrow_batch_size,
    working_tables,
)
from cohortflow.sources.scratch import materialize

# Limits on the number and byte length of words in the frequent-word lookup table.
MAX_FREQUENT_WORDS = 2**20
_MAX_FREQUENT_BYTES = 32


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the texts, lowercasing ASCII letters only."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = tokenize_lowercase(batch.column(0))
            yield pa.record_batch(
                {"word": tokens.distinct, "count": np.bincount(tokens.indexes)}
            )

    partial_counts = docs.select(null_to_empty(F.col("text")).alias("text")).mapInArrow(
        count_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _score_frequent_words(text: Column, frequent_words: pa.Table) -> Column:
    """Score a text's frequent words using the lookup table.

    Returns a struct of ``words`` (the total word count), ``logs`` (the sum of the frequent words' log10
    smoothed counts) and ``rest`` (the remaining words).
    """

    @F.arrow_udf("struct<words: long, logs: double, rest: array<string>>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        log_counts = np.append(np.log10(frequent_words["count"].to_numpy() + 0.5), 0)
        for texts in batches:
            tokens = tokenize_lowercase(texts)
            lookup_indices = (
                pc.index_in(tokens.distinct, frequent_words["word"])
                .fill_null(-1)
                .to_numpy()[tokens.indexes]
            )
            is_rare = lookup_indices < 0
            offsets = np.append(
                0, np.cumsum(segment_sums(is_rare, tokens.per_text))
            ).astype(np.int32)
            rare_words = pa.ListArray.from_arrays(
                offsets, tokens.distinct.take(tokens.indexes[is_rare])
            )
            columns = [
                pa.array(tokens.per_text),
                pa.array(segment_sums(log_counts[lookup_indices], tokens.per_text)),
                rare_words,
            ]
            yield pa.StructArray.from_arrays(columns, ["words", "logs", "rest"])

    return score_batches(text)


def score_by_frequency(
    docs: DataFrame, training: DataFrame, max_frequent: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Score each full text in ``docs`` (doc_id, text) with a unigram model fitted on ``training`` (text).

    A text's tokens are its words plus an end-of-text token. A token seen c times among N training tokens
    with vocabulary size V has probability (c + 0.5) / (N + 0.5 (V + 1)). Adds ``n_tokens``, ``n_known``
    (tokens with c > 0), ``train_tokens`` (N) and ``base_score`` (the text's log10 probability).

    A null or wordless text has only the end-of-text token. If ``training`` is empty, every score is 0.
    Duplicate rows are all counted and preserved; ids may be duplicated or null. ``max_frequent`` does
    not affect the results.
    """
    aliased = Carried(docs)
    configure_arrow_batch_size(docs.sparkSession)
    with working_tables(docs.sparkSession) as checkpoint:
        counts = checkpoint(compute_word_counts(training))
        num_train_docs = training.count()
        vocab_size, total_tokens = counts.agg(
            F.count("*") + int(num_train_docs > 0),
            F.coalesce(F.sum("count"), F.lit(0)) + num_train_docs,
        ).first()
        is_frequent = (F.col("count") > total_tokens / max_frequent) & (
            F.octet_length("word") <= _MAX_FREQUENT_BYTES
        )
        frequent_score = _score_frequent_words(
            aliased.text(), counts.filter(is_frequent).toArrow()
        )
        # Shuffle rare words with a row id, which is much smaller than the key and is stable once materialised.
        partial_scores = aliased.keyed().withColumns(
            {"row": F.monotonically_increasing_id(), "tally": frequent_score}
        )
        partial_scores = checkpoint(
            partial_scores.select(
                "row", "id", "content", "tally.*", F.size("tally.rest").alias("rare")
            )
        )
        rare_scores = (
            partial_scores.select("row", F.explode("rest").alias("word"))
            .join(counts.filter(~is_frequent), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("known_rare"),
                F.sum(F.log10(F.col("count") + 0.5)).alias("rare_logs"),
            )
        )
        scores = materialize(
            partial_scores.join(rare_scores, "row", "left")
            .drop("row", "rest")
            .fillna(0)
        )

    n_tokens = F.col("words") + 1
    n_unknown = F.col("rare") - F.col("known_rare")
    log_count_sum = (
        F.col("logs")
        + F.col("rare_logs")
        + n_unknown * log10(0.5)
        + log10(num_train_docs + 0.5)
    )
    return aliased.restore(
        aliased.keyed().join(
            scores.dropDuplicates(["id", "content"]), ["id", "content"]
        ),
        n_tokens=n_tokens,
        n_known=F.col("words") - n_unknown + int(num_train_docs > 0),
        train_tokens=F.lit(total_tokens).cast("long"),
        base_score=log_count_sum
        - n_tokens * log10(total_tokens + 0.5 * (vocab_size + 1)),
    )
