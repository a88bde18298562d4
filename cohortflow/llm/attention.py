"""A small causal self-attention language model in NumPy, run within a task on one batch of texts at a time.

A single attention layer with a residual connection reads a window of subword tokens and predicts the
next token's class; ``subword_classes`` distributes that probability over the class's members. A token
that completes a frequent bigram uses the bigram's embedding (Roy et al., 2022), which frees the single
attention head to attend to earlier context.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from cohortflow.llm.arrays import segment_sums, concat_ranges, lengths_to_offsets
from cohortflow.llm.subword_classes import BigramTable, Vocabulary

Weights = dict[str, np.ndarray]

# Sized so that a mini-batch's arrays fit in one core's CPU cache.
_SUBWORDS_PER_STEP = 4096
# Softmax logits are clipped to this magnitude, which is cheaper than subtracting each row's maximum.
_MAX_EXPONENT = 30
# After this many steps in a task, the learning rate follows inverse square root decay.
_CONSTANT_LR_STEPS = 128


class ModelConfig(NamedTuple):
    """Model hyperparameters. The defaults keep training cheap enough to cover the whole corpus.

    Attributes:
        width: Embedding dimension.
        context: Context window length in tokens.
        overlap: Number of tokens a scoring window shares with the previous one, used as context only.
        classes: Number of softmax output classes.
        embeddings: Number of most frequent tokens with their own embedding; the rest share one per class.
        pair_embeddings: Number of most frequent bigrams with their own embedding.
    """

    width: int = 16
    context: int = 16
    overlap: int = 4
    classes: int = 32
    embeddings: int = 1024
    pair_embeddings: int = 3072


def init_weights(
    counts: np.ndarray,
    vocabulary: Vocabulary,
    bigrams: BigramTable,
    config: ModelConfig,
    seed: int,
) -> Weights:
    """Initialise random weights such that the model predicts the unigram frequencies regardless of context."""
    rng = np.random.default_rng(seed)
    width = config.width
    class_counts = np.bincount(vocabulary.group, counts + 0.5, config.classes)
    weights = {
        "embedding": rng.normal(0, 0.3, (vocabulary.symbols, width))[bigrams.symbol],
        "position": rng.normal(0, 0.3, (config.context, width)),
        # With a single head, the query and key projections can be fused into one matrix.
        "query_key": rng.normal(0, 1 / width, (width, width)),
        "value": rng.normal(0, width**-0.5, (width, width)),
        "output": np.zeros((config.classes, width)),
        "bias": np.log(class_counts / class_counts.sum() + 1e-12)[:, None],
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    return np.exp(
        np.clip(values, -_MAX_EXPONENT, _MAX_EXPONENT, out=values), out=values
    )


@cache
def _flat_indices(rows: int, width: int) -> np.ndarray:
    return np.arange(rows * width).reshape(rows, width)


@cache
def _causal_mask(context: int, first: int) -> np.ndarray:
    return np.tri(context, dtype=np.float32)[first:]


class ForwardPass:
    """A forward pass over windows of embedding indices. ``odds / total`` gives probabilities by class and position.

    Positions before ``first`` are context only. Computing gradients requires all positions (``first=0``).
    """

    def __init__(self, weights: Weights, rows: np.ndarray, first: int = 0) -> None:
        self._weights, self._rows = weights, rows
        context, width = weights["position"].shape
        self._inputs = inputs = weights["embedding"].take(rows, axis=0)
        inputs += weights["position"]
        query_inputs = inputs[:, first:].reshape(-1, width)
        self._ones = np.ones((context, context), inputs.dtype)
        self._keys = np.ascontiguousarray(inputs.swapaxes(1, 2))
        self._queries = (query_inputs @ weights["query_key"]).reshape(
            len(rows), -1, width
        )
        self._attention = attention = _clipped_exp(self._queries @ self._keys)
        attention *= _causal_mask(context, first)
        attention /= self._row_sums(attention)
        self._attended = (attention @ inputs).reshape(-1, width)
        self._hidden = self._attended @ weights["value"]
        self._hidden += query_inputs
        self.odds = weights["output"] @ self._hidden.T
        self.odds += weights["bias"]
        self.total = _clipped_exp(self.odds).sum(axis=0)

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        """Return row sums in the input's shape. For rows this short, matmul is faster than sum and broadcast."""
        return (values.reshape(-1, len(self._ones)) @ self._ones).reshape(values.shape)

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return targets.ravel() * len(self.total) + np.arange(len(self.total))

    def log_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of the target class at each position."""
        return np.log(self.odds.take(self._cells(targets)) / self.total).reshape(
            targets.shape
        )

    def gradients(self, targets: np.ndarray, loss_mask: np.ndarray) -> Weights:
        """Return gradients of the mean cross-entropy over the positions in ``loss_mask``. Overwrites ``odds``."""
        weights = self._weights
        inputs = self._inputs
        attention = self._attention
        width = inputs.shape[2]
        loss_weights = (loss_mask.ravel() / loss_mask.sum()).astype(inputs.dtype)
        d_logits = np.multiply(self.odds, loss_weights / self.total, out=self.odds)
        d_logits.ravel()[self._cells(targets)] -= loss_weights
        d_hidden = d_logits.T @ weights["output"]
        d_attended = (d_hidden @ weights["value"].T.copy()).reshape(inputs.shape)
        d_scores = d_attended @ self._keys
        d_scores -= self._row_sums(d_scores * attention)
        d_scores *= attention
        d_queries = (d_scores @ inputs).reshape(-1, width)
        d_inputs = (d_queries @ weights["query_key"].T.copy() + d_hidden).reshape(
            inputs.shape
        )
        d_inputs += attention.swapaxes(1, 2) @ d_attended
        d_inputs += d_scores.swapaxes(1, 2) @ self._queries

        d_embedding = np.zeros_like(weights["embedding"])
        scatter_indices = _flat_indices(*d_embedding.shape).take(self._rows, axis=0)
        np.add.at(d_embedding.ravel(), scatter_indices.ravel(), d_inputs.ravel())
        return {
            "embedding": d_embedding,
            "position": d_inputs.sum(axis=0),
            "query_key": inputs.reshape(-1, width).T @ d_queries,
            "value": self._attended.T @ d_hidden,
            "output": d_logits @ self._hidden,
            "bias": d_logits @ np.ones((len(loss_weights), 1), inputs.dtype),
        }


class Model(NamedTuple):
    """The state needed for scoring. Its size depends on ``shape`` and the tokenizer, not on the corpus."""

    shape: ModelConfig
    vocabulary: Vocabulary
    pairs: BigramTable
    weights: Weights


def add_eos_tokens(
    token_ids: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
    num_trailing: int = 1,
) -> np.ndarray:
    """Insert an EOS token before each text in ``token_ids`` and append ``num_trailing`` more after the last."""
    eos_id = len(vocabulary.symbol) - 1
    return np.append(
        np.insert(token_ids.astype(np.int32), lengths_to_offsets(lengths), eos_id),
        np.full(num_trailing, eos_id, np.int32),
    )


class _MiniBatch(NamedTuple):
    """A mini-batch of context windows.

    Attributes:
        text: Index of each window's source text.
        rows: Embedding indices of each window's inputs.
        first: First position to predict from; earlier positions are context only.
        groups: Next-token target classes, from position ``first`` onwards.
        counted: Loss mask over the targets.
    """

    text: np.ndarray
    rows: np.ndarray
    first: int
    groups: np.ndarray
    counted: np.ndarray


def _steps(
    model: Model,
    bigram_ids: np.ndarray,
    lengths: np.ndarray,
    overlap: int,
    rng: np.random.Generator | None = None,
) -> Iterator[_MiniBatch]:
    """Yield mini-batches of sliding windows that score each token, and each text's EOS, exactly once.

    ``bigram_ids`` must come from a token stream padded with a full window of trailing EOS tokens. A text's
    last window may extend into the next text; the causal mask stops this from affecting its predictions.
    """
    context = model.shape.context
    stride = context - overlap
    num_targets = lengths + 1
    windows_per_text = np.maximum(-(-(num_targets - overlap) // stride), 1)
    text_idx = np.repeat(np.arange(len(lengths)), windows_per_text)
    offsets = concat_ranges(np.zeros_like(windows_per_text), windows_per_text) * stride
    starts = lengths_to_offsets(num_targets)[text_idx] + offsets
    remaining = num_targets[text_idx] - offsets

    windows = np.lib.stride_tricks.sliding_window_view(
        model.pairs.row.take(bigram_ids), context + 1
    )
    # Row n is true in its first n positions.
    prefix_masks = np.tri(context + 1, context, -1, bool)
    batch_size = max(_SUBWORDS_PER_STEP // context, 1)
    for first in sorted({0, overlap}):
        window_idx = np.flatnonzero((offsets > 0) * overlap == first)
        if rng:
            rng.shuffle(window_idx)
        for batch_start in range(0, len(window_idx), batch_size):
            batch_idx = window_idx[batch_start : batch_start + batch_size]
            rows = windows[starts[batch_idx]]
            mask = prefix_masks.take(remaining[batch_idx], 0, mode="clip")[:, first:]
            yield _MiniBatch(
                text_idx[batch_idx],
                rows[:, :-1],
                first,
                model.pairs.group.take(rows[:, first + 1 :]),
                mask,
            )


def log10_probabilities(
    model: Model, token_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each text, including its EOS token, from the concatenated token ids."""
    stream = add_eos_tokens(token_ids, lengths, model.vocabulary, model.shape.context)
    bigram_ids = model.vocabulary.pairs_in(stream)
    target_slice = slice(1, len(token_ids) + len(lengths) + 1)
    in_class_log_probs = model.pairs.log_share.take(
        bigram_ids[target_slice]
    ) + model.vocabulary.log_share.take(stream[target_slice])
    text_log_probs = segment_sums(in_class_log_probs, lengths + 1)
    for batch in _steps(model, bigram_ids, lengths, model.shape.overlap):
        class_log_probs = ForwardPass(
            model.weights, batch.rows, batch.first
        ).log_probabilities(batch.groups)
        np.add.at(
            text_log_probs,
            batch.text,
            (class_log_probs * batch.counted).sum(axis=1, dtype=text_log_probs.dtype),
        )
    return text_log_probs / np.log(10)


class RMSPropTrainer:
    """Trains a copy of a model's weights with RMSProp, in one shuffled pass over each batch of texts."""

    def __init__(self, model: Model, learning_rate: float, seed: int) -> None:
        self.weights = {name: values.copy() for name, values in model.weights.items()}
        self._model = model
        self._rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        self._steps = 0

    def learn(self, token_ids: np.ndarray, lengths: np.ndarray) -> None:
        model = self._model
        bigram_ids = model.vocabulary.pairs_in(
            add_eos_tokens(token_ids, lengths, model.vocabulary, model.shape.context)
        )
        for batch in _steps(model, bigram_ids, lengths, 0, self._random):
            gradients = ForwardPass(self.weights, batch.rows).gradients(
                batch.groups, batch.counted
            )
            self._steps += 1
            ema_alpha = max(1 / self._steps, 0.01)
            lr = self._rate * min(_CONSTANT_LR_STEPS / self._steps, 1) ** 0.5
            for name, gradient in gradients.items():
                square_avg = self._squares[name]
                buffer = np.square(gradient)
                # Epsilon stops the moving averages of unused rows from decaying into slow subnormal floats.
                buffer += 1e-12
                buffer *= ema_alpha
                square_avg *= 1 - ema_alpha
                square_avg += buffer
                gradient *= lr
                gradient /= np.sqrt(square_avg, out=buffer)
                self.weights[name] -= gradient
