import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cohortflow.llm import attention
from cohortflow.llm.lm_scoring import SubwordTokenizer, score_documents
from cohortflow.llm.queries import language_model_scores, read_corpus_table
from cohortflow.llm.subword_classes import build_bigram_table, build_vocabulary
from cohortflow.llm.unigram import score_by_frequency
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows

SMALL_MODEL_SHAPE = attention.ModelConfig(
    width=4, context=6, overlap=2, classes=5, embeddings=3, pair_embeddings=12
)
END_TOKEN_ID = 9


def reference_frequency_scores(texts, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*words(text, fold=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*words(text, fold=True), None]]
        yield len(freqs), sum(map(bool, freqs)), counts.total(), sum(
            log10((count + 0.5) / smoothed_total) for count in freqs
        )


@pytest.fixture
def model():
    """Return a model with random double-precision weights."""
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 50, END_TOKEN_ID + 1).astype(float)
    vocabulary = build_vocabulary(
        counts,
        np.arange(END_TOKEN_ID) % 2 == 0,
        SMALL_MODEL_SHAPE.classes,
        SMALL_MODEL_SHAPE.embeddings,
    )
    token_ids = rng.integers(0, END_TOKEN_ID + 1, 200)
    bigram_counts = np.bincount(
        vocabulary.pairs_in(token_ids), minlength=vocabulary.symbols**2
    )
    bigrams = build_bigram_table(
        bigram_counts, counts, vocabulary, SMALL_MODEL_SHAPE.pair_embeddings
    )
    initial_weights = attention.init_weights(
        counts, vocabulary, bigrams, SMALL_MODEL_SHAPE, 0
    )
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in initial_weights.items()
    }
    return attention.Model(SMALL_MODEL_SHAPE, vocabulary, bigrams, weights)


def reference_next_subword_probs(model, prefix, window_start):
    weights, (symbol, class_ids, log_share) = model.weights, model.vocabulary
    bigram_rows, bigram_log_share = (
        table.reshape(model.vocabulary.symbols, -1)
        for table in (model.pairs.row, model.pairs.log_share)
    )
    context = bigram_rows[symbol[[END_TOKEN_ID, *prefix[:-1]]], symbol[prefix]][
        window_start:
    ]
    log_share = log_share + bigram_log_share[symbol[prefix[-1]], symbol]
    inputs = weights["embedding"][context] + weights["position"][: len(context)]
    attn_weights = np.exp(inputs @ (inputs[-1] @ weights["query_key"]))
    hidden = (
        inputs[-1] + (attn_weights / attn_weights.sum()) @ inputs @ weights["value"]
    )
    exp_logits = np.exp(weights["output"] @ hidden + weights["bias"][:, 0])
    return (exp_logits / exp_logits.sum())[class_ids] * np.exp(log_share)


def test_windows_score_each_subword_once_using_only_its_document_prefix(model):
    rng = np.random.default_rng(1)
    texts = [
        rng.integers(0, END_TOKEN_ID, length).tolist()
        for length in (0, 0, 1, 5, 6, 9, 10, 0, 3_000)
    ]
    expected = []
    for text in texts:
        inputs, total = [END_TOKEN_ID, *text], 0.0
        for position, target in enumerate([*text, END_TOKEN_ID]):
            probs = reference_next_subword_probs(
                model, inputs[: position + 1], max(position - 2, 0) // 4 * 4
            )
            assert probs.sum() == pytest.approx(1)
            total += log10(probs[target])
        expected.append(total)
    scores = attention.log10_probabilities(
        model, np.array(sum(texts, [])), np.array([len(text) for text in texts])
    )
    assert scores == pytest.approx(expected)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(2)
    input_ids = rng.integers(0, 8, (3, 6))
    targets = rng.integers(0, 5, (3, 6))
    loss_mask = rng.random((3, 6)) < 0.7

    def loss(name, delta):
        weights = {**model.weights, name: model.weights[name] + delta}
        return (
            -attention.ForwardPass(weights, input_ids)
            .log_probabilities(targets)[loss_mask]
            .mean()
        )

    for name, gradient in (
        attention.ForwardPass(model.weights, input_ids)
        .gradients(targets, loss_mask)
        .items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_within_class_probabilities_depend_on_previous_subword():
    counts = np.full(END_TOKEN_ID + 1, 100.0)
    vocabulary = build_vocabulary(
        counts, np.ones(END_TOKEN_ID, bool), classes=3, own_symbols=END_TOKEN_ID
    )
    seen, unseen = (
        vocabulary.pairs_in(np.array(bigram))[1] for bigram in ([1, 2], [1, 3])
    )
    bigram_counts = np.bincount([seen] * 100, minlength=vocabulary.symbols**2)
    bigrams = build_bigram_table(bigram_counts, counts, vocabulary, own_rows=5)
    # The smoothing mass (discount + 1 = 1.8) is spread evenly over the class's nine subwords and the end token.
    assert np.exp(bigrams.log_share[[seen, unseen]]) == pytest.approx(
        [99.38 / 100.82, 0.18 / 100.82]
    )
    assert bigrams.row[[seen, unseen]].tolist() == [
        vocabulary.symbols,
        vocabulary.symbol[3],
    ]


def test_subwords_decode_to_case_folded_words(spark):
    tokenizer = SubwordTokenizer()
    decoder = tiktoken.Encoding(
        "plain", pat_str=".", mergeable_ranks=tokenizer.ranks, special_tokens={}
    )
    docs = create_documents_df(
        spark, make_document_rows([" The  END\n"]) + EDGE_CASE_ROWS
    ).fillna("")
    for text, token_bytes in docs.select(
        "text", tokenizer.encode(F.col("text"))
    ).collect():
        decoded = decoder.decode(np.frombuffer(token_bytes, tokenizer.dtype).tolist())
        assert decoded == "".join(" " + word for word in words(text, fold=True))


def test_model_learns_dependency_that_requires_attention(spark):
    """The last word of each synthetic sentence is determined by the first word, three positions earlier."""
    verb_by_subject = {"cats": "purr", "dogs": "bark", "birds": "sing", "fish": "swim"}
    rng = random.Random(3)

    def generate_sentences(match_subject):
        subjects = rng.choices(list(verb_by_subject), k=400)
        return " ".join(
            f"{subject} like to {verb_by_subject[subject if match_subject else rng.choice(list(verb_by_subject))]}"
            for subject in subjects
        )

    docs = create_documents_df(
        spark,
        make_document_rows(
            [generate_sentences(doc_id >= 10) for doc_id in range(2_000)]
        ),
    )
    held_out = (
        score_documents(docs, F.col("doc_id") >= 20)
        .filter("doc_id < 20")
        .orderBy("doc_id")
        .collect()
    )
    per_sentence_scores = [row.score / 400 for row in held_out]
    # The first word alone has a log loss of log10(4) = 0.60. Without attention, the last word would add another 0.60.
    assert min(per_sentence_scores[10:]) > -0.8
    assert max(per_sentence_scores[:10]) < -1.2


@pytest.mark.parametrize(("max_frequent", "learnt"), [(2**20, 30), (2_000, 40), (1, 0)])
def test_frequency_scores_match_reference(max_frequent, learnt, spark, concurrently):
    def check(max_frequent, learnt):
        rows = (
            make_document_rows(
                [
                    f"The the THE É é {generate_text(seed % 20, 20)}"
                    for seed in range(30)
                ]
            )
            + EDGE_CASE_ROWS
        )
        scored = score_by_frequency(
            create_documents_df(spark, rows),
            create_documents_df(spark, rows[:learnt]),
            max_frequent,
        )
        expected = reference_frequency_scores(
            [row[1] for row in rows], [row[1] for row in rows[:learnt]]
        )
        assert_same_rows(
            collect_rows(scored),
            [(*row, *scores) for row, scores in zip(rows, expected)],
        )

    concurrently(check)


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (None, None, "a"), (None, "", "a")]],
    ids=["empty", "odd"],
)
def test_computes_both_scores_per_row_without_shuffling_text_or_word_arrays(
    rows, watched, tmp_path
):
    session, plans = watched
    create_documents_df(session, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    language_model_scores(session, str(tmp_path)).write.parquet(
        str(tmp_path / "scores")
    )
    shuffled_cols = " ".join(
        re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    )
    # Operators alias the text column as _input_1. Only aggregating word arrays would require a SortAggregate.
    assert "word#" in shuffled_cols and not re.search(
        r"\b(text|_input_1|rest)#", shuffled_cols
    )
    assert "SortAggregate" not in "".join(plans)

    held_out = "crc32(binary(string(doc_id))) % 5 <=> 1 AS held_out"
    docs = read_corpus_table(session, str(tmp_path)).selectExpr(
        "doc_id", "text", held_out
    )
    is_training = ~F.col("held_out")
    expected = score_by_frequency(
        score_documents(docs, is_training), docs.filter(is_training)
    )
    scores = session.read.parquet(str(tmp_path / "scores"))
    assert scores.count() == len(rows)
    assert_same_rows(
        collect_rows(scores), collect_rows(expected.select(*scores.columns))
    )
