"""Subword classes and bigram tables for a language model, derived from corpus counts.

A full-vocabulary softmax costs more than the rest of a small model. The model therefore predicts only
the class of the next subword, and bigram counts give the probability of each subword within that
class (Goodman, 2001). The product is a normalised distribution over the full vocabulary.

The most frequent subwords each get a dedicated symbol; the remaining members of a class share one.
Bigrams are counted over symbols, so table sizes are bounded regardless of corpus size.
"""

from typing import NamedTuple

import numpy as np

END_SYMBOL = 0
# Absolute discount: subtracted from each observed bigram count and redistributed over all bigrams.
_DISCOUNT = 0.8


class Vocabulary(NamedTuple):
    """Maps each subword id to its ``symbol``, ``group`` (class) and ``log_share``, ln P(subword | symbol).

    The last id is the end-of-text token, which is also the context for a text's first subword.
    """

    symbol: np.ndarray
    group: np.ndarray
    log_share: np.ndarray

    @property
    def symbols(self) -> int:
        return int(self.symbol.max()) + 1

    def pairs_in(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the id of the symbol bigram ending at each subword. The first uses end-of-text as its context."""
        symbols = self.symbol.take(token_ids)
        return np.insert(symbols[:-1], 0, END_SYMBOL) * self.symbols + symbols


class BigramTable(NamedTuple):
    """Maps each bigram to its second symbol's embedding ``row`` and within-class log probability (``log_share``).

    Also maps each embedding row to the ``symbol`` it represents and that symbol's ``group``.
    """

    row: np.ndarray
    log_share: np.ndarray
    symbol: np.ndarray
    group: np.ndarray


def build_vocabulary(
    counts: np.ndarray, starts_word: np.ndarray, classes: int, own_symbols: int
) -> Vocabulary:
    """Assign subwords to classes by frequency and whether they start a word. End-of-text gets its own class."""
    smoothed = counts + 0.5
    class_ids = np.full(len(counts), END_SYMBOL)
    by_frequency = np.argsort(-counts[:-1], kind="stable")
    num_bins = (classes - 1) // 2
    for is_word_start in (False, True):
        members = by_frequency[starts_word[by_frequency] == is_word_start]
        cumulative = np.append(0, np.cumsum(smoothed[members]))
        start = 0
        for remaining_bins in range(num_bins, 0, -1):
            # Each class takes an equal share of the remaining frequency mass.
            class_ids[members[start:]] = remaining_bins + is_word_start * num_bins
            cutoff = (
                cumulative[start]
                + (cumulative[-1] - cumulative[start]) / remaining_bins
            )
            start = min(int(np.searchsorted(cumulative, cutoff)), len(members))
    symbol_ids = class_ids.copy()
    top_subwords = by_frequency[:own_symbols]
    symbol_ids[top_subwords] = classes + np.arange(len(top_subwords))
    log_probs = np.log(smoothed / np.bincount(symbol_ids, smoothed)[symbol_ids])
    return Vocabulary(
        symbol_ids.astype(np.int32),
        class_ids.astype(np.int32),
        log_probs.astype(np.float32),
    )


def build_bigram_table(
    bigram_counts: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary, own_rows: int
) -> BigramTable:
    """Build a bigram table with absolute discounting and dedicated embeddings for the top ``own_rows`` bigrams."""
    num_symbols = vocabulary.symbols
    count_matrix = bigram_counts.reshape(num_symbols, num_symbols)
    next_symbols = np.tile(np.arange(num_symbols), num_symbols)
    # End-of-text also starts the next text, so its embedding must not leak context from the previous one.
    candidates = np.flatnonzero((bigram_counts > 1) & (next_symbols != END_SYMBOL))
    top_bigrams = candidates[
        np.argsort(-bigram_counts[candidates], kind="stable")[:own_rows]
    ]
    embedding_rows = next_symbols.astype(
        np.min_scalar_type(num_symbols + len(top_bigrams))
    )
    embedding_rows[top_bigrams] = num_symbols + np.arange(len(top_bigrams))

    # Add an epsilon because a class's shared symbol may have no subwords mapped to it.
    mass = np.bincount(vocabulary.symbol, counts + 0.5) + 1e-12
    backoff_mass = _DISCOUNT * np.count_nonzero(count_matrix, axis=1, keepdims=True) + 1
    smoothed = (
        np.maximum(count_matrix - _DISCOUNT, 0) + backoff_mass * mass / mass.sum()
    )
    class_ids = np.arange(num_symbols)
    class_ids[vocabulary.symbol] = vocabulary.group
    class_totals = (smoothed @ np.eye(class_ids.max() + 1)[class_ids])[:, class_ids]
    row_symbols = np.append(np.arange(num_symbols), next_symbols[top_bigrams])
    return BigramTable(
        embedding_rows,
        np.log(smoothed / class_totals).astype(np.float32).ravel(),
        row_symbols,
        class_ids[row_symbols],
    )
