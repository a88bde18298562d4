"""Score documents with a self-attention language model trained on the corpus itself.

Texts are encoded to subword ids once. Training then runs for a single epoch, split into a few rounds
of local updates: each task updates the current weights on its partition of the round's documents,
and Spark averages the tasks' weights (McDonald, Hall and Mann, 2010). Only subword counts, symbol bigram
counts and averaged weights are collected to the driver; their size is bounded by the model config.
"""

import base64
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.arrays import (
    byte_view,
    tokenize_lowercase,
    pack_binary,
    segment_sums,
    concat_ranges,
    lengths_to_offsets,
    unpack_binary,
)
from cohortflow.llm.attention import (
    RMSPropTrainer,
    Model,
    ModelConfig,
    init_weights,
    log10_probabilities,
    add_eos_tokens,
)
from cohortflow.llm.frames import Carried, configure_arrow_batch_size, working_tables
from cohortflow.llm.subword_classes import (
    Vocabulary,
    build_bigram_table,
    build_vocabulary,
)
from cohortflow.llm.vocabularies import read_vocabulary
from cohortflow.sources.scratch import materialize

# (number of buckets out of 32, learning rate) for each round. The first rounds are short because
# weights that have diverged from a random initialisation average poorly.
_TRAINING_ROUNDS = ((1, 0.03), (3, 0.03), (12, 0.02), (16, 0.008))
_NUM_TRAINING_BUCKETS = sum(n_buckets for n_buckets, _ in _TRAINING_ROUNDS)
# Vectors are shuffled in slices of this many values, one slice per row.
_SLICE_SIZE = 512
_SLICE_SCHEMA = "start long, values binary"


class SubwordTokenizer:
    """Byte-level BPE tokenizer loaded from a ranks file, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""

    def __init__(self, path: str | None = None) -> None:
        lines = map(
            str.split, read_vocabulary(path, "byte_bpe_50k.tiktoken").splitlines()
        )
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.starts_word = np.zeros(max(self.ranks.values()) + 1, bool)
        self.starts_word[
            [rank for token, rank in self.ranks.items() if token.startswith(b" ")]
        ] = True
        self.dtype = np.min_scalar_type(len(self.starts_word))

    def encode(self, text: Column) -> Column:
        """Encode text as packed subword ids, with each word ASCII-lowercased and prefixed with one space."""

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # BPE merging is quadratic in chunk length, so split very long words into bounded chunks.
            bpe = tiktoken.Encoding(
                "words",
                pat_str=" ?[^ ]{1,64}",
                mergeable_ranks=self.ranks,
                special_tokens={},
            )
            for texts in batches:
                tokens = tokenize_lowercase(texts)
                prefixed_words = byte_view(
                    pc.binary_replace_slice(tokens.distinct, 0, 0, " ")
                )[0]
                ids = bpe.encode_to_numpy(
                    prefixed_words.tobytes().decode(errors="replace"),
                    disallowed_special=(),
                )
                word_starts = np.flatnonzero(self.starts_word[ids])
                lengths = np.diff(word_starts, append=len(ids))[tokens.indexes]
                subwords = ids.astype(self.dtype)[
                    concat_ranges(word_starts[tokens.indexes], lengths)
                ]
                yield pack_binary(
                    subwords, lengths_to_offsets(segment_sums(lengths, tokens.per_text))
                )

        return encode(text)


def _sum_vectors(
    encoded: DataFrame, partition_fn: Callable[[Iterator], np.ndarray], length: int
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's text batches and sum the resulting vectors of size ``length``."""

    def to_slices(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.arange(0, length, _SLICE_SIZE)
        is_nonzero = np.logical_or.reduceat(vector != 0, starts)
        yield pa.record_batch(
            {"start": starts, "values": pack_binary(vector, starts)}
        ).filter(is_nonzero)

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(length)
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(),
                batch["values"].to_numpy(zero_copy_only=False),
            ):
                total[start : start + _SLICE_SIZE] += np.frombuffer(values)
        return total

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_slices(partition_fn(batch["subwords"] for batch in batches))

    slices = (
        encoded.select("subwords")
        .mapInArrow(map_partition, _SLICE_SCHEMA)
        .repartition("start")
    )
    return sum_slices(
        slices.mapInArrow(lambda batches: to_slices(sum_slices(batches)), _SLICE_SCHEMA)
        .toArrow()
        .to_batches()
    )


def _count_subwords(
    encoded: DataFrame, vocabulary_size: int, dtype: np.dtype
) -> np.ndarray:
    """Count occurrences of each of ``vocabulary_size`` ids; the last is the end-of-sequence (EOS) token."""

    def count_partition(batches: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(vocabulary_size)
        for texts in batches:
            counts += np.bincount(
                unpack_binary(texts, dtype)[0], minlength=vocabulary_size
            )
            counts[-1] += len(texts)
        return counts

    return _sum_vectors(encoded, count_partition, vocabulary_size)


def _count_pairs(
    encoded: DataFrame, vocabulary: Vocabulary, dtype: np.dtype
) -> np.ndarray:
    """Count symbol bigrams within texts, including their start and end boundaries."""
    size = vocabulary.symbols**2

    def count_partition(batches: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(size)
        for texts in batches:
            stream = add_eos_tokens(*unpack_binary(texts, dtype), vocabulary)
            counts += np.bincount(vocabulary.pairs_in(stream)[1:], minlength=size)
        return counts

    return _sum_vectors(encoded, count_partition, size)


def _train_round(
    model: Model, encoded: DataFrame, dtype: np.dtype, learning_rate: float, seed: int
) -> Model:
    """Train on each partition independently and average the resulting models, weighted by token count."""

    def train_partition(batches: Iterator[pa.Array]) -> np.ndarray:
        trainer = RMSPropTrainer(model, learning_rate, seed)
        n_tokens = 0
        for texts in batches:
            subwords, lengths = unpack_binary(texts, dtype)
            trainer.learn(subwords, lengths)
            n_tokens += len(subwords) + len(lengths)
        return n_tokens * np.concatenate(
            [*(values.ravel() for values in trainer.weights.values()), [1.0]]
        )

    end_offsets = np.cumsum([values.size for values in model.weights.values()])
    *weighted_sums, (total_tokens,) = np.split(
        _sum_vectors(encoded, train_partition, end_offsets[-1] + 1), end_offsets
    )
    if not total_tokens:
        return model
    means = (
        (total / total_tokens).astype(np.float32).reshape(old.shape)
        for total, old in zip(weighted_sums, model.weights.values())
    )
    return model._replace(weights=dict(zip(model.weights, means)))


def train_model(
    encoded: DataFrame,
    tokenizer: SubwordTokenizer,
    config: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> Model:
    """Train on every row of a materialised DataFrame whose ``subwords`` column comes from ``tokenizer.encode``.

    With empty input, the model assigns uniform probability to all subwords.
    """
    if not 0 <= config.overlap < config.context or config.classes < 3:
        raise ValueError(
            "need an overlap shorter than the context, and at least three classes"
        )
    counts = _count_subwords(encoded, len(tokenizer.starts_word) + 1, tokenizer.dtype)
    vocabulary = build_vocabulary(
        counts, tokenizer.starts_word, config.classes, config.embeddings
    )
    bigrams = build_bigram_table(
        _count_pairs(encoded, vocabulary, tokenizer.dtype),
        counts,
        vocabulary,
        config.pair_embeddings,
    )
    model = Model(
        config,
        vocabulary,
        bigrams,
        init_weights(counts, vocabulary, bigrams, config, seed),
    )
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), *encoded.columns), F.lit(_NUM_TRAINING_BUCKETS)
    )
    start_bucket = 0
    for n_buckets, learning_rate in _TRAINING_ROUNDS:
        model = _train_round(
            model,
            encoded.filter(bucket.between(start_bucket, start_bucket + n_buckets - 1)),
            tokenizer.dtype,
            learning_rate,
            seed,
        )
        start_bucket += n_buckets
    return model


def log10_probability(
    model: Model, encoded: Column, tokenizer: SubwordTokenizer
) -> Column:
    """Return the model's log10 probability for each encoded text, including its EOS token."""
    dtype = tokenizer.dtype

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(log10_probabilities(model, *unpack_binary(texts, dtype)))
            for texts in batches
        )

    return score(encoded)


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    vocabulary_path: str | None = None,
    config: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) matching ``train_filter``, then score every text in full.

    Adds ``score``, the log10 probability of the text, and ``n_subwords``, the number of predicted tokens
    (one per subword plus EOS). Null texts and texts without words are scored on the EOS token alone.
    Duplicate rows are preserved, all count in training and get the same score; ids may be duplicated or null.
    Scores vary slightly with partitioning, since tasks train independently in parallel.
    """
    aliased = Carried(docs.select("*", train_filter))
    tokenizer = SubwordTokenizer(vocabulary_path)
    train_flag_column = aliased.rows.columns[-1]
    keyed = aliased.keyed()
    configure_arrow_batch_size(docs.sparkSession)
    with working_tables(docs.sparkSession) as store:
        encoded = store(
            keyed.select(
                "id",
                "content",
                train_flag_column,
                tokenizer.encode(aliased.text()).alias("subwords"),
            )
        )
        model = train_model(
            encoded.filter(F.col(train_flag_column)), tokenizer, config, seed
        )
        n_subwords = (F.length("subwords") / tokenizer.dtype.itemsize + 1).cast("long")
        scored = encoded.withColumn(
            "score", log10_probability(model, F.col("subwords"), tokenizer)
        )
        scores = materialize(
            scored.groupBy("id", "content").agg(
                F.max("score").alias("score"), F.max(n_subwords).alias("n_subwords")
            )
        )
    return aliased.restore(
        keyed.drop(train_flag_column).join(scores, ["id", "content"]),
        score="score",
        n_subwords="n_subwords",
    )
