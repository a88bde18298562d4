"""Approximate substring search for passages in a batch of texts (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage substring of length m and a text substring within k edits of it share
at least m - q + 1 - kq q-grams, which lie on k + 1 adjacent diagonals. Shared q-grams are counted in
bands of 2k diagonals that overlap by half, so one band contains them all. In bands that reach the
threshold, each run of shared q-grams is an anchor, extended in both directions by banded alignment, so
a match may start and end anywhere. The filter has no false negatives and the alignment no false positives.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cohortflow.llm.arrays import concat_ranges, find_run_starts

_SPACE = ord(" ")
# Text is searched in slices of _SLICE_CHARS characters, halved recursively while their hits exceed _SLICE_HITS.
_SLICE_CHARS = 2**17
_SLICE_HITS = 2**21
_ANCHORS_PER_ALIGNMENT = 2**13


class TextNormaliser:
    """Case-folds text and collapses each run of non-alphanumeric characters into a single space."""

    def __init__(self) -> None:
        codes = np.arange(0x110000, dtype=np.uint32)
        self._table = np.where(
            np.char.isalnum(codes.view("U1")), codes, np.uint32(_SPACE)
        )

    def join(self, texts: Sequence[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points with ``gap`` zeros around each text, and the start offset of each gap."""
        casefolded = ["", *(text.casefold() for text in texts), ""]
        codes = self._table.take(
            np.frombuffer((" " * gap).join(casefolded).encode("utf-32-le"), "<u4")
        )
        gap_starts = np.cumsum([len(text) + gap for text in casefolded[:-1]]) - gap
        codes[concat_ranges(gap_starts, np.full(len(gap_starts), gap))] = 0
        is_space = codes == _SPACE
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
        return np.delete(codes, extra_spaces), gap_starts - np.searchsorted(
            extra_spaces, gap_starts
        )

    def trimmed(self, text: str) -> np.ndarray:
        """Return the normalised code points of one text, without leading or trailing spaces."""
        return self.join([f" {text} "], 0)[0][1:-1]


class Matches(NamedTuple):
    """Parallel arrays of ``text`` index, ``passage`` index and the number of ``edits`` in their best match."""

    text: np.ndarray
    passage: np.ndarray
    edits: np.ndarray


def edit_budget(length: np.ndarray | int, edit_percent: int, q: int) -> np.ndarray:
    """Return the edits allowed in a match: ``edit_percent`` of its length, capped so at least one q-gram stays intact."""
    return np.minimum(length * edit_percent // 100, length // q - 1)


class QGramIndex:
    """Hash index of the q-grams in normalised passages of at least ``q`` characters. Collisions only add candidates.

    A match is a passage substring of at least ``quote_chars`` characters but fewer than twice that.
    Longer substrings need no search: if one is within its edit budget, so is one of its halves.
    Shorter passages, or all passages if ``quote_chars`` is unset, must match in full.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        edit_percent: int,
        q: int,
        quote_chars: int | None = None,
    ) -> None:
        self._q = q
        self._percent = edit_percent
        self._normaliser = TextNormaliser()
        self._lengths = np.array([len(passage) for passage in passages])
        self._shortest = np.minimum(self._lengths, quote_chars or self._lengths)
        self._longest = int(np.minimum(self._lengths, 2 * self._shortest - 1).max())
        self._most_edits = int(edit_budget(self._longest, edit_percent, q))
        match_lengths = np.arange(self._longest + 1)
        min_shared = (
            match_lengths - q + 1 - q * edit_budget(match_lengths, edit_percent, q)
        )
        self._needed = np.array(
            [
                min_shared[low : high + 1].min()
                for low, high in zip(self._shortest, self._lengths)
            ]
        )
        self._half_band = max(self._most_edits, 1)
        # Upper bound on the length of a band.
        self._reach = int(self._lengths.max()) + 2 * self._half_band
        self._codes, self._starts = (
            np.concatenate(passages),
            np.cumsum(self._lengths) - self._lengths,
        )

        qgram_counts = self._lengths - q + 1
        self._hash_bits = min(int(qgram_counts.sum()).bit_length() + 4, 23)
        hashes = np.concatenate([self._hashes(passage) for passage in passages])
        order = np.argsort(hashes)
        self._passage = np.repeat(np.arange(len(passages)), qgram_counts)[order]
        self._offset = concat_ranges(np.zeros_like(qgram_counts), qgram_counts)[order]
        counts = np.bincount(hashes, minlength=2**self._hash_bits)
        self._occurs = counts > 0
        self._bounds = np.append(0, np.cumsum(counts)).astype(np.int32)

    def _hashes(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self._q + 1, 0), np.uint32)
        for step in range(self._q):
            hashes += codes[step : step + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> np.uint32(32 - self._hash_bits)

    def _anchors(
        self, codes: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index entries and text positions of the anchors for matches that start in a slice."""
        hashes = self._hashes(codes[start : stop + self._reach])
        places = np.flatnonzero(self._occurs.take(hashes))
        hashes = hashes[places]
        bucket_starts = self._bounds.take(hashes)
        counts = self._bounds[1:].take(hashes) - bucket_starts
        if counts.sum() > _SLICE_HITS and stop - start > self._reach:
            yield from self._anchors(codes, start, (start + stop) // 2)
            yield from self._anchors(codes, (start + stop) // 2, stop)
            return
        hits = concat_ranges(bucket_starts, counts)
        places = np.repeat(places, counts)
        passage_stride = (stop - start + 2 * self._reach) // self._half_band + 2
        half_bands = (
            self._passage[hits] * passage_stride
            + (places + self._reach - self._offset[hits]) // self._half_band
        )
        # Pack each hit's index into the low bits of the sort key, which is faster than an argsort.
        index_bits = len(hits).bit_length()
        packed = np.sort(half_bands << index_bits | np.arange(len(hits)))
        run_starts = find_run_starts(packed >> index_bits)
        run_lengths = np.diff(run_starts, append=len(hits))
        half_bands = packed[run_starts] >> index_bits
        has_next = np.diff(half_bands) == 1
        band_counts = run_lengths.copy()
        band_counts[:-1] += run_lengths[1:] * has_next
        is_candidate = band_counts >= self._needed[half_bands // passage_stride]
        is_candidate[1:] |= is_candidate[:-1] & has_next
        candidates = packed[
            concat_ranges(run_starts[is_candidate], run_lengths[is_candidate])
        ] & (2**index_bits - 1)
        yield self._first_of_runs(codes, hits[candidates], places[candidates] + start)

    def _first_of_runs(
        self, codes: np.ndarray, hits: np.ndarray, places: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the first hit of each run, dropping hash collisions. A match starting mid-run can shift to the run's start."""
        passage_pos = self._starts[self._passage[hits]] + self._offset[hits]
        candidates = np.flatnonzero(
            (self._offset[hits] == 0)
            | (codes[places - 1] != self._codes[passage_pos - 1])
        )
        for step in range(self._q):
            candidates = candidates[
                codes[places[candidates] + step]
                == self._codes[passage_pos[candidates] + step]
            ]
        return hits[candidates], places[candidates]

    def _extend(
        self,
        codes: np.ndarray,
        text_pos: np.ndarray,
        passage_pos: np.ndarray,
        max_chars: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """For each edit count, return how many characters from ``passage_pos`` match at ``text_pos``, up to ``max_chars``.

        Extends forwards if ``direction`` is 1 and backwards if it is -1.
        """
        max_edits = self._most_edits
        shifts = np.arange(-max_edits, max_edits + 1)[:, None]
        anchors = np.arange(len(text_pos))
        costs = (
            np.where(shifts < 0, max_edits + 1, shifts)
            .astype(np.int16)
            .repeat(len(text_pos), axis=1)
        )
        window = codes.take(text_pos + direction * (shifts - 1), mode="clip")
        match_lengths = np.zeros((max_edits + 1, len(text_pos)), np.int32)
        for row in range(self._longest):
            window = np.vstack(
                [
                    window[1:],
                    codes.take(
                        text_pos[anchors] + direction * (row + max_edits), mode="clip"
                    ),
                ]
            )
            prev_costs = costs
            costs = prev_costs + (
                window
                != self._codes.take(passage_pos[anchors] + direction * row, mode="clip")
            )
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for power in range((2 * max_edits).bit_length()):
                np.minimum(
                    costs[2**power :],
                    costs[: -(2**power)] + 2**power,
                    out=costs[2**power :],
                )
            min_costs = costs.min(axis=0)
            active = np.flatnonzero(
                (min_costs <= max_edits) & (row < max_chars[anchors])
            )
            if not len(active):
                break
            match_lengths[min_costs[active], anchors[active]] = row + 1
            if 4 * len(active) < 3 * len(anchors):
                anchors = anchors[active]
                costs = costs.take(active, axis=1)
                window = window.take(active, axis=1)
        return np.maximum.accumulate(match_lengths, axis=0)

    def _align(
        self, codes: np.ndarray, hits: np.ndarray, text_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the passage, text position, edit count and unused edit budget of each anchor's best match, if any."""
        passage = self._passage[hits]
        offset = self._offset[hits]
        passage_pos = self._starts[passage] + offset
        backward = self._extend(codes, text_pos - 1, passage_pos - 1, offset, -1)
        forward = self._extend(
            codes, text_pos, passage_pos, self._lengths[passage] - offset, 1
        )
        lengths = np.array(
            [
                (backward[: n_edits + 1] + forward[n_edits::-1]).max(axis=0)
                for n_edits in range(len(forward))
            ]
        )
        lengths = np.minimum(lengths, self._longest)
        edits = np.arange(len(forward))[:, None]
        is_match = (lengths >= self._shortest[passage]) & (
            edits <= edit_budget(lengths, self._percent, self._q)
        )
        has_match = is_match.any(axis=0)
        slack = np.where(
            is_match[:, has_match],
            lengths[:, has_match] * self._percent - 100 * edits,
            -1,
        )
        return (
            passage[has_match],
            text_pos[has_match],
            slack.argmax(axis=0),
            slack.max(axis=0),
        )

    def search(self, texts: Sequence[str]) -> Iterator[Matches]:
        """Yield the best match for each matching (text, passage) pair. Padding stops matches from spanning texts.

        The best match has the most unused edit budget, with ties broken by fewest edits.
        """
        codes, gap_starts = self._normaliser.join(texts, self._most_edits + 1)
        slice_starts = range(0, len(codes), _SLICE_CHARS)
        anchors = [
            batch
            for start in slice_starts
            for batch in self._anchors(codes, start, start + _SLICE_CHARS)
        ]
        hits, places = map(np.concatenate, zip(*anchors))
        split_indices = range(_ANCHORS_PER_ALIGNMENT, len(hits), _ANCHORS_PER_ALIGNMENT)
        aligned = [
            self._align(codes, *batch)
            for batch in zip(
                np.split(hits, split_indices), np.split(places, split_indices)
            )
        ]
        passage, text_pos, edits, slack = map(np.concatenate, zip(*aligned))
        if len(passage):
            text = np.searchsorted(gap_starts, text_pos) - 1
            order = np.lexsort((edits, -slack, passage, text))
            best = order[find_run_starts((text << 32 | passage)[order])]
            yield Matches(text[best], passage[best], edits[best])
