"""Tests for benchmark decontamination. All benchmark items and their perturbed quotations are synthetic."""

import random

import numpy as np
import pytest

from cohortflow.llm import qgram_search
from cohortflow.llm.decontamination import SearchConfig, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
)


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from the passage to any substring of the text, using the full DP table."""
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (text != character), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.choice([0, len(chars) - 1, *rng.choices(range(len(chars)), k=6)])
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "z"])
    return "".join(chars)


@pytest.mark.parametrize(("percent", "q"), [(10, 8), (15, 4), (0, 8)])
def test_qgram_filter_and_banded_alignment_match_brute_force(percent, q, monkeypatch):
    monkeypatch.setattr(qgram_search, "_SLICE_CHARS", 2_000)
    monkeypatch.setattr(qgram_search, "_SLICE_HITS", 300)
    rng = random.Random(q)
    normaliser = qgram_search.TextNormaliser()
    items = [generate_text(seed, rng.randint(4, 24)) for seed in range(6)] + [
        "ab " * 12
    ]
    passages = [normaliser.trimmed(item) for item in items]
    quotes = [
        apply_random_edits(item, rng.randrange(len(item) // 4), rng)
        for item in items * 25
    ]
    texts = [
        generate_text(100 + n, rng.choice([0, 9])) + quote + generate_text(n, n % 3)
        for n, quote in enumerate(quotes)
    ]

    actual = {}
    for matches in qgram_search.QGramIndex(passages, percent, q).search(texts):
        for text_idx, passage_idx, edits in zip(*matches):
            actual[text_idx, passage_idx] = min(
                edits, actual.get((text_idx, passage_idx), edits)
            )
    expected = {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (
            edits := min_substring_edit_distance(passage, normaliser.join([text], 0)[0])
        )
        <= qgram_search.edit_budget(len(passage), percent, q)
    }
    assert actual == expected and 0 < len(actual) < len(texts)


@pytest.mark.parametrize("block_passages", [10_000, 4])
def test_detects_quotations_regardless_of_position_and_formatting(
    block_passages, spark
):
    question = generate_text(1, 20)
    essay = generate_text(2, 150)
    items = [
        (1, question),
        (1, question),
        (2, essay),
        (3, "yes"),
        (4, None),
        (5, " ?! "),
        (None, generate_text(3, 12)),
    ]
    cases = [
        (f"{generate_text(9, 30_000)} {question}", [(1, 0)]),
        (question.upper().replace(" ", ",\n "), [(1, 0)]),
        (question[:30] + "77" + question[30:60] + question[61:], [(1, 3)]),
        (f"{essay[300:700]} yes {generate_text(3, 12)}", [(None, 0), (2, 0)]),
        (question[:70], []),
        (question[70:], []),
    ]
    rows = make_document_rows([text for text, _ in cases]) + EDGE_CASE_ROWS
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    actual = find_contamination(
        create_documents_df(spark, rows),
        benchmark,
        SearchConfig(block_passages=block_passages),
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.matches == dict(cases).get(
            row.text, []
        ) and row.contaminated == bool(row.matches)


def test_detects_partial_quotations_at_any_offset(spark):
    items = [
        generate_text(seed, length).casefold().replace(" ", "")
        for seed, length in [(1, 25), (2, 55), (3, 160)]
    ]
    cases = []
    for item_id, item in enumerate(items):
        cases.append((item[len(item) // 10 : len(item) * 65 // 100], [(item_id, 0)]))
        cases.append((item[: len(item) * 3 // 4], [(item_id, 0)]))
        for start in range(len(item) - 79):
            cases += [
                (item[start : start + 80], [(item_id, 0)]),
                (item[start : start + 71], []),
            ]
        # The edits are in the middle, so this substring is within the edit budget but no 80-character window of it is.
        for start in range(0, len(item) - 129, 7):
            cases.append(
                (
                    item[start : start + 58]
                    + "7" * 13
                    + item[start + 71 : start + 130],
                    [(item_id, 13)],
                )
            )
    rows = make_document_rows(
        [f"{generate_text(9, 5)} {'0' * 20}{text}{'0' * 20}" for text, _ in cases]
    )
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    actual = find_contamination(create_documents_df(spark, rows), benchmark).collect()
    assert {row.doc_id: row.matches for row in actual} == {
        n: matches for n, (_, matches) in enumerate(cases)
    }


def substrings_within_edit_budget(passage, text, percent, min_length):
    """Yield (length, minimum edits) for matching passage substrings of at least ``min_length``, by brute force."""
    positions = np.arange(len(text) + 1)
    costs = np.zeros((len(passage) + 1, len(text) + 1), int)
    for length in range(1, len(passage) + 1):
        prev_costs = costs[:-1]
        mismatches = text != passage[length - 1 :, None]
        costs = np.hstack(
            [
                prev_costs[:, :1] + 1,
                np.minimum(prev_costs[:, :-1] + mismatches, prev_costs[:, 1:] + 1),
            ]
        )
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        if length >= min_length and 100 * costs.min() <= length * percent:
            yield length, costs.min()


@pytest.mark.parametrize(
    ("percent", "q", "shortest"), [(10, 8, 80), (15, 4, 30), (0, 8, 40)]
)
def test_substring_search_matches_brute_force_alignment(
    percent, q, shortest, monkeypatch
):
    monkeypatch.setattr(qgram_search, "_SLICE_CHARS", 2_000)
    monkeypatch.setattr(qgram_search, "_SLICE_HITS", 300)
    monkeypatch.setattr(qgram_search, "_ANCHORS_PER_ALIGNMENT", 100)
    rng = random.Random(q)
    normaliser = qgram_search.TextNormaliser()
    items = [
        generate_text(1, 14),
        generate_text(2, 22),
        generate_text(3, 34),
        "ab " * 40,
    ]
    passages = [normaliser.trimmed(item) for item in items]
    excerpts = [
        item[rng.randrange(len(item) // 3) :][: rng.randint(shortest - 9, 3 * shortest)]
        for item in items * 20
    ]
    quotes = [
        apply_random_edits(excerpt, rng.randrange(len(excerpt) // 4), rng)
        for excerpt in excerpts
    ]
    texts = [
        generate_text(100 + n, rng.choice([0, 4])) + quote + generate_text(n, n % 3)
        for n, quote in enumerate(quotes)
    ]

    index = qgram_search.QGramIndex(passages, percent, q, shortest)
    actual = [match for matches in index.search(texts) for match in zip(*matches)]
    expected = []
    for text_idx, text in enumerate(texts):
        for passage_idx, passage in enumerate(passages):
            if alignments := list(
                substrings_within_edit_budget(
                    passage, normaliser.join([text], 0)[0], percent, shortest
                )
            ):
                ranked = [
                    (100 * edits - size * percent, edits)
                    for size, edits in alignments
                    if size < 2 * shortest
                ]
                expected.append((text_idx, passage_idx, min(ranked)[1]))
    assert actual == expected and 0 < len(actual) < len(texts)
