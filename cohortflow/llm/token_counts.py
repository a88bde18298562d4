"""Exact token counts for a byte-level BPE tokenizer, without tokenizing most of the text.

BPE never merges across pre-tokens, so a text's count is the sum over its pre-tokens. Before the job
starts, each vocabulary string is encoded on its own; those that encode to a single token always
count as 1 when they appear as a pre-token. BPE runs only on the other pre-tokens, with a per-task cache.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm.arrays import byte_view, pack_binary, segment_sums
from cohortflow.llm.frames import Carried, configure_arrow_batch_size
from cohortflow.llm.vocabularies import read_vocabulary

# Limits for the per-task cache of chunk token counts.
_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_BYTES = 64
# UTF-8 lead bytes that can start a control or whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def _require_plain_byte_bpe(definition: dict) -> None:
    """Raise ValueError unless the tokenizer's count for a text equals the sum of its chunk counts."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    has_standard_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_plain_special_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"\s", token["content"])
        for token in definition["added_tokens"]
    )
    has_unsupported_options = (
        definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or model.get("dropout")
    )
    if (
        model.get("type") != "BPE"
        or not has_standard_split
        or not has_plain_special_tokens
        or has_unsupported_options
    ):
        raise ValueError(
            "only byte-level BPE with the standard split and no normalisation can be counted this way"
        )


@lru_cache(maxsize=2)
def whole_tokens(definition: str) -> dict[str, str]:
    """Map vocabulary tokens to their decoded text, keeping those that encode back to the same single token."""
    tokenizer = _load_tokenizer(definition)
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    texts = {
        token: tokenizer.decode([token_id]) for token, token_id in vocabulary.items()
    }
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {
        token: text
        for (token, text), encoding in zip(texts.items(), encodings)
        if encoding.ids == [vocabulary[token]]
    }


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _TokenCounter:
    """Counts tokens in text batches by splitting at pre-token boundaries into chunks, usually a space and a word."""

    def __init__(self, definition: str, single_tokens: dict[str, str]) -> None:
        tokenizer = _load_tokenizer(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = single_tokens
        self._whole_texts = pa.array(single_tokens.values(), pa.string()).cast(
            pa.binary()
        )
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        # A space starts a pre-token unless it is followed by more whitespace or a special token.
        self._opens_chunk = np.ones(256, bool)
        self._opens_chunk[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
        ] = False
        self._remembered: dict[bytes, int] = {}

    def _count_chunk(self, chunk: bytes) -> int:
        segments = self._special.split(chunk.decode(errors="replace"))
        count = len(segments) - 1
        for text in segments:
            for pre_token, _ in self._split(text):
                count += 1 if pre_token in self._whole else len(self._merge(pre_token))
        if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            if len(self._remembered) >= _MAX_CACHED_CHUNKS:
                self._remembered.clear()
            self._remembered[chunk] = count
        return count

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = byte_view(texts)
        is_chunk_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_chunk_start[spaces] = self._opens_chunk[data[spaces + 1]]
        is_chunk_start[offsets] = True
        starts = np.flatnonzero(is_chunk_start[:-1])

        chunks = pack_binary(data, starts).dictionary_encode()
        needs_bpe = pc.invert(pc.is_in(chunks.dictionary, self._whole_texts))
        counts = np.ones(len(needs_bpe), np.int64)
        get_cached = self._remembered.get
        bpe_counts = [
            get_cached(chunk) or self._count_chunk(chunk)
            for chunk in chunks.dictionary.filter(needs_bpe).to_numpy(False)
        ]
        counts[needs_bpe.to_numpy(zero_copy_only=False)] = bpe_counts
        return segment_sums(
            counts[chunks.indices.to_numpy()], np.diff(np.searchsorted(starts, offsets))
        )


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the ``tokenizers`` count for each ``text`` without padding, truncation or inserted tokens.

    ``tokenizer_path`` defaults to byte_bpe_50k.json in TOKENIZER_DIR. A special token within a text
    counts as one token. Null or empty texts count as 0. Rows are processed independently without a
    shuffle, so duplicate rows are preserved and other columns can be of any type.
    """
    definition = read_vocabulary(tokenizer_path, "byte_bpe_50k.json")
    _require_plain_byte_bpe(json.loads(definition))
    single_tokens = whole_tokens(definition)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(definition, single_tokens)
        return (pa.array(counter.count(texts)) for texts in batches)

    configure_arrow_batch_size(docs.sparkSession)
    aliased = Carried(docs)
    return aliased.restore(aliased.rows, n_tokens=count_tokens_udf(aliased.text()))
