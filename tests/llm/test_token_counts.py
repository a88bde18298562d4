import json
import os
import random

import pytest
from tokenizers import Tokenizer

from cohortflow.llm.token_counts import count_tokens, whole_tokens
from cohortflow.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    make_document_rows,
)

EDGE_CASE_CHARS = [*" " * 6, *"\n\t\r\x0b\x1c\x85  　 ​<|>'.!1²é中ж\U0001f600́\x00"]
EDGE_CASE_CHARS += [
    "the",
    "'s",
    "'LL",
    "2024",
    "unbelievably",
    "<|endoftext|>",
    "<|endoftext",
]


def make_reference_token_counter():
    tokenizer = Tokenizer.from_str(read_vocabulary(None, "byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_reference_tokenizer_on_whitespace_unicode_and_special_tokens(
    spark,
):
    rng = random.Random(1)
    count_reference_tokens = make_reference_token_counter()
    rows = (
        make_document_rows(
            [
                "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(14)))
                for _ in range(8_000)
            ]
        )
        + EDGE_CASE_ROWS
    )
    counts_df = count_tokens(create_documents_df(spark, rows)).select(
        "doc_id", "n_tokens"
    )
    assert_rows(
        counts_df, [(doc_id, count_reference_tokens(text)) for doc_id, text, _ in rows]
    )


def test_fast_path_excludes_tokens_unreachable_by_bpe_merges(spark, tmp_path):
    tokenizer_config = json.loads(read_vocabulary(None, "byte_bpe_50k.json"))
    tokenizer_config["added_tokens"] = []
    tokenizer_config["model"]["vocab"] = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer_config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    assert set(whole_tokens(path.read_text())) == {"a", "b", "c", "bc", "ab"}
    assert_rows(
        count_tokens(
            create_documents_df(spark, make_document_rows(["abc"])), str(path)
        ).select("n_tokens"),
        [(2,)],
    )


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
