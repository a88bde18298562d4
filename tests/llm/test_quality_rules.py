import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cohortflow.llm import quality_rules
from cohortflow.llm.quality_rules import (
    RULES,
    RuleEstimate,
    Rule,
    apply_cascade,
    order_rules_by_efficiency,
    profile_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    make_document_rows,
    generate_text,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "x\n\nx\n \n \nx\r\nx",
        "#1 <b>$|%&*",
        "a\x0bb\x0cc",
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    counts_df = apply_cascade(
        create_documents_df(spark, rows), [], COUNT_COLUMNS
    ).select("doc_id", *COUNT_COLUMNS)
    assert_rows(
        counts_df, [(doc_id, *reference_counts(text)) for doc_id, text, _ in rows]
    )


def test_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    # Leave only two hash bits, so nearly all trigrams collide.
    monkeypatch.setattr(quality_rules, "_START_BITS", 62)
    rng = random.Random(0)
    rows = make_document_rows(
        [
            " ".join(rng.choices(["a", "b", "ab", "ba", "é"], k=length))
            for length in range(60)
        ]
    )
    counts_df = apply_cascade(
        create_documents_df(spark, rows), [], ["n_repeat_words"]
    ).select("doc_id", "n_repeat_words")
    assert_rows(
        counts_df, [(doc_id, reference_counts(text)[-1]) for doc_id, text, _ in rows]
    )


def test_each_rule_rejects_matching_documents_regardless_of_order(spark):
    clean_text = generate_text(1, 100)
    # The low-quality and abusive samples are synthetic test data.
    texts_by_rule = {
        None: clean_text + " stupid",
        "too_short": generate_text(1, 49),
        "repetitive": " ".join([generate_text(1, 30)] * 2),
        "symbols": clean_text.replace(" ", "# "),
        "repeated_lines": clean_text + "\nmenu" * 5,
        "shouting": clean_text.upper(),
        "word_length": clean_text.replace(" ", "lengthened "),
        "few_letters": clean_text + " " + " ".join(map(str, range(1000, 1040))),
        "abusive": "Idiot! " + clean_text + " stupid.",
    }
    docs_df = create_documents_df(
        spark, make_document_rows(list(texts_by_rule.values()))
    )
    for rules in (RULES, RULES[::-1]):
        result_df = apply_cascade(docs_df, rules).select(
            "doc_id", "rejected_by", "kept"
        )
        assert_rows(
            result_df,
            [
                (doc_id, rule_name, rule_name is None)
                for doc_id, rule_name in enumerate(texts_by_rule)
            ],
        )


def test_cascade_short_circuits_after_rejection(spark):
    failing_rule = Rule("fails", lambda doc: F.raise_error(doc.text).isNull())
    assert_rows(
        apply_cascade(
            create_documents_df(spark, make_document_rows(["short"])),
            [RULES[0], failing_rule],
        ).select("kept"),
        [(False,)],
    )


def test_rules_are_ordered_by_rejections_per_second():
    stats_by_rule = {
        "dear": (90, 9.0),
        "idle": (0, 2.0),
        "cheap": (20, 1.0),
        "cheap_and_idle": (0, 1.0),
    }
    ordered_rules = order_rules_by_efficiency(
        [
            RuleEstimate(Rule(name, None), *stats)
            for name, stats in stats_by_rule.items()
        ]
    )
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "dear",
        "cheap_and_idle",
        "idle",
    ]


def test_selectivity_is_estimated_on_a_bounded_sample(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('word ', if(id % 4 = 0, 5, 50)) AS text"
    )
    too_short_estimate, repetitive_estimate = profile_rules(
        docs_df, RULES[:2], sample_rows=400
    )
    assert (
        70 < too_short_estimate.rejected < 130
        and 340 < repetitive_estimate.rejected < 460
    )
    assert too_short_estimate.seconds > 0


def test_cascade_plan_has_no_python_udf_or_shuffle(spark, capsys):
    apply_cascade(
        spark.range(1).selectExpr("string(id) AS text"), RULES, COUNT_COLUMNS
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
