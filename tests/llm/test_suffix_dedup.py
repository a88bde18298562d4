import random
import re

import pytest

from cohortflow.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
)


def reference_removals(rows, min_length):
    """Return the removed spans and retained bytes for each (doc_id, text) pair."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    ):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if (substring := content[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(substring)
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id, text] = (
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            retained_bytes,
        )
    return results


def patchwork():
    """Build documents from random slices of earlier texts to produce nested and overlapping duplicates."""
    rng = random.Random(2)
    texts = [generate_text(seed, 80) for seed in range(6)]
    for _ in range(150):
        slice_starts = [
            (text, rng.randrange(len(text))) for text in rng.choices(texts, k=3)
        ]
        texts.append(
            "".join(
                text[start : start + rng.randint(20, 260)]
                for text, start in slice_starts
            )
        )
    rng.shuffle(texts)
    return make_document_rows(texts)


def edge_cases():
    digits = "".join(map(str, range(1000, 1100)))
    texts = [
        digits,
        f"a{digits[7:106]}a",
        f"b{digits[7:107]}b",
        "z" * 100,
        "z" * 101,
        "ab" * 300,
    ]
    # The first pair reaches the minimum duplicate length only if concatenated across the document boundary.
    # In the second pair, the removed span ends inside a multi-byte character.
    texts += [digits[200:260], digits[260:320], digits[::-1] + "é", digits[::-1] + "è"]
    return (
        make_document_rows(texts + [generate_text(1, 40)] * 30)
        + EDGE_CASE_ROWS
        + [(9900, "x" + generate_text(9005, 30_000)[5:], None)]
    )


def two_letters():
    rng = random.Random(3)
    return make_document_rows(
        ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    )


def several_blocks():
    text = generate_text(4, 180_000)
    edited_text = "!".join(
        text[start : start + 4_999] for start in range(0, len(text), 5_000)
    )
    return make_document_rows(
        [edited_text, text, text[100_000:900_000], "no " * 400_000]
    )


@pytest.mark.parametrize(
    ("corpus", "length", "first_length"),
    [
        (patchwork, 100, None),
        (edge_cases, 100, None),
        (two_letters, 13, 2),
        (several_blocks, 100, None),
    ],
)
def test_substring_deduplication_matches_brute_force(
    corpus, length, first_length, spark, concurrently
):
    def check(corpus, length, first_length):
        rows = corpus()
        expected = reference_removals(rows, length)
        result_rows = remove_repeated_strings(
            create_documents_df(spark, rows), length, first_length
        ).collect()
        assert len(result_rows) == len(rows)
        for row in result_rows:
            assert (row.removed, row.kept) == expected[row.doc_id, row.text], row.doc_id

    concurrently(check)
