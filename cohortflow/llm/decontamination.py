"""Benchmark contamination detection, using fuzzy matching that tolerates case, punctuation and small edits.

The benchmark is the query set. It is sent to tasks in blocks of bounded size, and ``qgram_search``
scans the corpus once per block. Only the matches are shuffled.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.frames import Carried, configure_arrow_batch_size, working_tables
from cohortflow.llm.qgram_search import TextNormaliser, QGramIndex, edit_budget
from cohortflow.operators.reshape import union_all
from cohortflow.sources.scratch import materialize

_MATCH_SCHEMA = "id long, content long, item_id long, edits int"


class SearchConfig(NamedTuple):
    """Fuzzy matching settings. Lengths are in characters after normalisation.

    Attributes:
        edit_percent: Edits allowed per hundred characters of the matched span.
        q: The q-gram length. Must be less than ``100 / edit_percent``.
        quote_chars: Minimum length of a matched span, which may start and end anywhere in an item.
            Shorter items must match in full.
        min_chars: Minimum item length. Shorter items are skipped because they would match by chance.
        block_passages: Maximum number of passages searched per corpus scan. Does not affect results.
    """

    edit_percent: int = 10
    q: int = 8
    quote_chars: int = 80
    min_chars: int = 24
    block_passages: int = 10_000


def _split_benchmark_passages(
    benchmark: DataFrame, config: SearchConfig
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Split items into passages of bounded size, overlapping so that every searched span fits within one."""
    normaliser = TextNormaliser()
    stride = 3 * config.quote_chars
    overlap = 2 * config.quote_chars
    for item_id, text in benchmark.select(
        F.col("item_id").cast("long"), "text"
    ).toLocalIterator():
        char_codes = normaliser.trimmed(text or "")
        if len(char_codes) >= config.min_chars:
            starts = range(0, max(len(char_codes) - overlap, 1), stride)
            yield from (
                (item_id, char_codes[start : start + stride + overlap])
                for start in starts
            )


def _scan_for_matches(
    texts_df: DataFrame,
    block: list[tuple[int | None, np.ndarray]],
    config: SearchConfig,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, passages = zip(*block)
        index = QGramIndex(passages, config.edit_percent, config.q, config.quote_chars)
        item_id_array = pa.array(item_ids, pa.int64())
        for batch in batches:
            if matches := list(
                index.search(
                    [
                        text.decode(errors="replace")
                        for text in batch["text"].to_pylist()
                    ]
                )
            ):
                text_idx, passage_idx, edits = map(np.concatenate, zip(*matches))
                matched = (
                    batch.drop_columns("text")
                    .take(text_idx)
                    .append_column("item_id", item_id_array.take(passage_idx))
                )
                yield matched.append_column("edits", pa.array(edits, pa.int32()))

    return texts_df.mapInArrow(search_partition, _MATCH_SCHEMA)


def _join_matches(
    aliased: Carried, benchmark: DataFrame, config: SearchConfig, how: str
) -> DataFrame:
    if not 0 <= config.edit_percent * config.q < 100:
        raise ValueError(
            "with edit_percent * q of 100 or more, a quotation need share no q-gram"
        )
    if not 2 <= config.q <= config.min_chars <= config.quote_chars:
        raise ValueError("need 2 <= q <= min_chars <= quote_chars")
    lengths = np.arange(config.quote_chars, 2 * config.quote_chars)
    if (
        edit_budget(lengths, config.edit_percent, config.q)
        < lengths * config.edit_percent // 100
    ).any():
        raise ValueError(
            "with this edit_percent and q, a quotation of about quote_chars need share no q-gram"
        )
    spark = aliased.rows.sparkSession
    keyed_df = aliased.keyed()
    configure_arrow_batch_size(spark)
    texts_df = keyed_df.select(
        "id", "content", aliased.text().cast("binary").alias("text")
    )
    with working_tables(spark) as checkpoint:
        passages = _split_benchmark_passages(benchmark, config)
        match_dfs = []
        while block := list(islice(passages, config.block_passages)):
            match_dfs.append(checkpoint(_scan_for_matches(texts_df, block, config)))
        matches_df = materialize(
            union_all(match_dfs or [spark.createDataFrame([], _MATCH_SCHEMA)])
            .groupBy("id", "content", "item_id")
            .agg(F.min("edits").alias("edits"))
            .groupBy("id", "content")
            .agg(
                F.sort_array(F.collect_list(F.struct("item_id", "edits"))).alias(
                    "matches"
                )
            )
        )
    return keyed_df.join(matches_df, ["id", "content"], how)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Search the full text of ``docs`` (doc_id, text) for the items in ``benchmark`` (item_id, text).

    Adds ``contaminated`` and ``matches``. Each matched item is listed once, with the edit distance of its
    best span as chosen by ``QGramIndex``, or the minimum across passages if the item has several.
    Null or empty documents and items never match, and an empty benchmark flags no documents.
    Ids on either side may be duplicated or null. Duplicate documents are all retained and get the
    same result; items that share an id are treated as one.
    """
    aliased = Carried(docs)
    matches = F.coalesce(
        "matches", F.array().cast("array<struct<item_id: long, edits: int>>")
    )
    joined_df = _join_matches(aliased, benchmark, config, "left")
    return aliased.restore(
        joined_df, contaminated=F.isnotnull("matches"), matches=matches
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` would not flag, unchanged."""
    aliased = Carried(docs)
    return aliased.restore(_join_matches(aliased, benchmark, config, "left_anti"))
