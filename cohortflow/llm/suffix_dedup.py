"""Exact substring deduplication (Lee et al., 2022): keep only the first occurrence of each long substring.

Suffixes are ranked by prefix doubling in ``suffix_ranks``. Most of a corpus is unique, so it is
filtered out first to keep it out of the largest sort. Winnowing (Schleimer et al., 2003) selects
one fingerprint from every substring of the target length, based only on its content. A substring
whose fingerprint is selected nowhere else cannot be a duplicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.arrays import byte_view, find_run_starts, substring_hashes
from cohortflow.llm.frames import (
    Carried,
    Materialiser,
    eval_once,
    configure_arrow_batch_size,
    working_tables,
)
from cohortflow.llm.suffix_ranks import (
    MAX_PASSAGE_BYTES,
    assign_block_offsets,
    find_repeated_positions,
    shifts_by_offset,
)
from cohortflow.sources.scratch import materialize

# Positions per chunk when fingerprinting texts and splitting long spans into passages.
_STRIDE = 2**16
_NULL_ID_SENTINEL = 2**63 - 1
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def _make_span(start: Column, stop: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), stop.cast("long").alias("stop"))


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent (start, stop) intervals into a sorted ``spans`` array per key."""

    def merge(starts: Column, stops: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(F.get(stops, i - 1) < start, F.lit(True)),
        )
        merged_stops = F.filter(
            stops, lambda stop, i: F.coalesce(stop < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_stops, _make_span)

    grouped = spans.groupBy(*keys).agg(
        F.collect_set(F.struct("start", "stop")).alias("all")
    )
    starts = F.sort_array("all.start")
    stops = F.sort_array("all.stop")
    return grouped.select(
        *keys,
        eval_once(
            starts, lambda low: eval_once(stops, lambda high: merge(low, high))
        ).alias("spans"),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _compute_fingerprints(texts: DataFrame, length: int) -> DataFrame:
    """Return one row per run of consecutive windows with the same fingerprint, with the byte span they cover.

    A run that selects the fingerprint at multiple positions, as periodic text does, emits only two rows.
    """
    ngram_length = max(2 * length // 5, 1)
    index_mask = np.uint64(2 ** (_STRIDE + length).bit_length() - 1)

    def winnow(
        data: np.ndarray, offsets: np.ndarray, chunk_start: int
    ) -> tuple[np.ndarray, ...]:
        hashes = substring_hashes(
            data[chunk_start : chunk_start + _STRIDE + length - 1], ngram_length
        )
        indexed_hashes = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(indexed_hashes, length - ngram_length + 1)
        fingerprints = hashes[minima & index_mask]
        text_starts = offsets[
            (offsets > chunk_start) & (offsets < chunk_start + len(minima))
        ]
        starts = np.union1d(find_run_starts(fingerprints) + chunk_start, text_starts)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], chunk_start + len(minima)) + length - 1,
            offsets[text_indices + 1],
        )
        runs = np.flatnonzero(stops - starts >= length)
        runs = np.repeat(
            runs,
            1
            + (
                minima[starts[runs] - chunk_start]
                != minima[stops[runs] - length - chunk_start]
            ),
        )
        return (
            fingerprints[starts[runs] - chunk_start].view(np.int64),
            text_indices[runs],
            starts[runs],
            stops[runs],
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch["content"])
            if chunks := [
                winnow(data, offsets, start)
                for start in range(0, len(data) - length + 1, _STRIDE)
            ]:
                fingerprints, text_indices, starts, stops = map(
                    np.concatenate, zip(*chunks)
                )
                relative_bounds = [
                    (bound - offsets[text_indices]).astype(np.int32)
                    for bound in (starts, stops)
                ]
                columns = [
                    fingerprints,
                    batch["doc"].take(text_indices),
                    *relative_bounds,
                ]
                yield pa.record_batch(columns, ["fingerprint", "doc", "start", "stop"])

    return texts.select("doc", "content").mapInArrow(
        fingerprint_batches, "fingerprint long, doc long, start int, stop int"
    )


def _find_candidate_passages(
    texts: DataFrame, length: int, checkpoint: Materialiser
) -> DataFrame:
    """Return passages that together contain every occurrence of every duplicated substring."""
    fingerprints = _compute_fingerprints(texts, length)
    duplicates = checkpoint(
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    candidates = checkpoint(
        _merge_spans(fingerprints.join(duplicates, "fingerprint", "left_semi"), "doc")
    )
    span_stop = F.least("span.stop", F.length("content"))
    passage_stop = F.least(F.col("start") + _STRIDE + length - 1, span_stop)
    return (
        texts.join(candidates, "doc")
        .select("id", "doc", "content", F.explode("spans").alias("span"))
        .filter(span_stop - F.col("span.start") >= length)
        .withColumn(
            "start",
            F.explode(F.sequence("span.start", span_stop - length, F.lit(_STRIDE))),
        )
        .withColumns(
            {
                "stop": passage_stop,
                "bytes": _slice_bytes(F.col("content"), F.col("start"), passage_stop),
            }
        )
        .select("id", "doc", "start", "stop", "bytes")
    )


def _slice_bytes(content: Column, start: Column, stop: Column) -> Column:
    return content.substr((start + 1).cast("int"), (stop - start).cast("int"))


def _find_covered_spans(
    passages: DataFrame, ranks: DataFrame, length: int
) -> DataFrame:
    """Return the document byte spans covered by the substrings starting at the ranked positions."""

    def locate_spans(block: pa.Table, block_ranks: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        offsets = block["place"].to_numpy()
        run_bounds = np.flatnonzero(
            np.diff(shifts_by_offset(block_ranks) > 0, prepend=False, append=False)
        )
        passage_indices = np.searchsorted(offsets, run_bounds[::2], "right") - 1
        block_to_text = (block["start"].to_numpy() - offsets)[passage_indices]
        doc_keys = block.select(["id", "doc"]).take(passage_indices)
        starts = run_bounds[::2] + block_to_text
        stops = run_bounds[1::2] + block_to_text + length - 1
        return doc_keys.append_column("start", pa.array(starts)).append_column(
            "stop", pa.array(stops)
        )

    blocks = passages.drop("bytes").groupBy("block")
    return blocks.cogroup(ranks.groupBy("block")).applyInArrow(
        locate_spans, "id long, doc long, start long, stop long"
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["stop"])

    def slice_between_spans(text: Column) -> Column:
        stops = F.concat(spans["start"], F.array(F.length(text).cast("long")))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: _slice_bytes(text, start, stop).cast("string"),
        )

    return F.array_join(eval_once(content, slice_between_spans), "").cast("binary")


def remove_repeated_strings(
    docs: DataFrame, min_length: int = 100, first_length: int | None = None
) -> DataFrame:
    """Remove every ``min_length``-byte substring of ``docs`` (doc_id, text) that has an earlier occurrence.

    Texts are UTF-8 and substrings never cross documents. Occurrences are ordered by document id, then
    by byte offset. Overlapping occurrences count, and all matches use the original input. Adds
    ``removed``, the merged (start, stop) spans of removed bytes, and ``kept``, the remaining
    bytes. ``kept`` is binary because a span may end inside a multi-byte character.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Null ids sort
    last. Rows with the same id and text count as one document and get the same result; different texts
    with the same id are ordered by hash. Prefix doubling starts at ``first_length`` bytes, which
    defaults to a quarter of ``min_length``.
    """
    first_length = first_length or -(-min_length // 4)
    if not 1 <= first_length <= min_length <= MAX_PASSAGE_BYTES - _STRIDE:
        raise ValueError(
            f"need 1 <= first_length <= min_length <= {MAX_PASSAGE_BYTES - _STRIDE}"
        )
    configure_arrow_batch_size(docs.sparkSession)
    aliased = Carried(docs)
    texts = aliased.rows.withColumn(
        "id", F.coalesce(aliased["doc_id"].cast("long"), F.lit(_NULL_ID_SENTINEL))
    )
    content = aliased.text().cast("binary")
    texts = texts.withColumn("doc", F.xxhash64("id", content))

    with working_tables(docs.sparkSession) as checkpoint:
        sort_columns = ["id", "doc", "start"]
        candidates = checkpoint(
            _find_candidate_passages(
                texts.select("id", "doc", content.alias("content")),
                min_length,
                checkpoint,
            )
        )
        # Identical passages have identical ranks, so rank only the first and remove its duplicates entirely.
        deduplicated = (
            candidates.groupBy("bytes")
            .agg(F.min(F.struct(*sort_columns)).alias("first"))
            .select("first.*", "bytes")
        )
        passages = checkpoint(assign_block_offsets(deduplicated, sort_columns))
        duplicate_passages = candidates.drop("bytes").join(
            passages, sort_columns, "left_anti"
        )
        ranks = find_repeated_positions(passages, min_length, first_length, checkpoint)
        duplicate_spans = checkpoint(_find_covered_spans(passages, ranks, min_length))
        removed = materialize(
            _merge_spans(duplicate_spans.unionByName(duplicate_passages), "id", "doc")
        )

    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return aliased.restore(
        texts.join(removed, ["id", "doc"], "left"),
        removed=spans,
        kept=_remove_spans(content, spans),
    )
