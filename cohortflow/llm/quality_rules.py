"""Heuristic quality rules, run as a cascade that tries first whatever rejects most for least work.

A document stops at the first rule that rejects it, so the order of the rules decides the cost but
never the verdict. For independent rules the cheapest order is by rejections per second, and both
are measured on a sample. Everything here is a built-in expression; the corpus is never shuffled.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.frames import Carried, has_word, eval_once, null_to_empty, words
from cohortflow.sources.scratch import temporary_table

SAMPLE_ROWS = 2_000
# A window is sorted as one number: part of its hash, and below that this many bits for its start.
_START_BITS = 31

# Common English insults.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "dumbass",
    "fool",
    "idiot",
    "idiotic",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), has_word)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. They must sort by key first, which makes twins neighbours."""

    def twins(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return (key(item) == key(F.get(ordered, at - 1))) | (
                key(item) == key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return eval_once(F.sort_array(items), twins)


def _words_in_repeated_ngrams(all_words: Column, width: int = 3) -> Column:
    """The words covered by a window that occurs again.

    Numbers sort far faster than phrases, so only the windows whose hash occurs again are spelt out and compared.
    """

    def window(start: Column) -> list[Column]:
        return [all_words[start + step] for step in range(width)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), _START_BITS).bitwiseOR(start)

    def spelt(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("phrase"), start.alias("start")
        )

    entries = F.transform(F.sequence(F.lit(0), F.size(all_words) - width), hashed)
    suspects = _filter_duplicate_items(
        entries, lambda entry: F.shiftright(entry, _START_BITS)
    )
    repeated = _filter_duplicate_items(
        F.transform(suspects, spelt), lambda item: item.phrase
    )
    places = F.transform(
        repeated, lambda item: F.sequence(item.start, item.start + width - 1)
    )
    return F.when(
        F.size(all_words) > width, F.size(F.array_distinct(F.flatten(places)))
    ).otherwise(0)


# Counts that rules compare, each as a function of the text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, found: F.size(found),
    "word_chars": lambda text, found: F.length(F.array_join(found, "")),
    "n_symbols": lambda text, found: _count_matches(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, found: _count_matches(text, r"\p{Lu}"),
    "n_letterless_words": lambda text, found: F.size(
        F.filter(found, lambda word: ~word.rlike(r"\p{L}"))
    ),
    "n_insults": lambda text, found: F.size(
        F.filter(
            found, lambda word: F.lower(F.btrim(word, F.lit(".,;:!?"))).isin(*INSULTS)
        )
    ),
    "n_lines": lambda text, found: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, found: eval_once(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ),
    "n_repeat_words": lambda text, found: _words_in_repeated_ngrams(found),
}


class Document:
    """What a rule sees: the ``text``, its ``words``, and by name any of ``MEASURES``, worked out on demand."""

    def __init__(
        self, text: Column, found: Column, known: Mapping[str, Column]
    ) -> None:
        self.text = text
        self.words = found
        self._known = known

    def __getitem__(self, measure: str) -> Column:
        if measure in self._known:
            return self._known[measure]
        return METRICS[measure](self.text, self.words).cast("long")


class Rule(NamedTuple):
    """A named reason to reject a document. A condition that is null doesn't reject."""

    name: str
    rejects: Callable[[Document], Column]


TOO_SHORT = Rule("too_short", lambda doc: doc["n_words"] < 50)
REPETITIVE = Rule(
    "repetitive", lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"]
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda doc: 100 * doc["n_symbols"] > 10 * doc["n_words"]),
    Rule(
        "repeated_lines",
        lambda doc: (doc["n_dup_lines"] > 2)
        & (100 * doc["n_dup_lines"] > 40 * doc["n_lines"]),
    ),
    Rule("shouting", lambda doc: 100 * doc["n_capitals"] > 30 * doc["word_chars"]),
    Rule(
        "word_length",
        lambda doc: ~doc["word_chars"].between(3 * doc["n_words"], 10 * doc["n_words"]),
    ),
    Rule(
        "few_letters", lambda doc: 100 * doc["n_letterless_words"] > 20 * doc["n_words"]
    ),
    Rule(
        "abusive",
        lambda doc: 200 * doc["n_insults"] > F.greatest(doc["n_words"], F.lit(200)),
    ),
)


class RuleEstimate(NamedTuple):
    """How many sampled documents a rule rejects, and the seconds it takes over them."""

    rule: Rule
    rejected: int
    seconds: float


def _build_metric_columns(
    text: Column, found: Column, measures: Sequence[str]
) -> list[Column]:
    document = Document(text, found, {})
    return [document[name].alias(name) for name in measures]


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    known: Sequence[str] = (),
) -> list[RuleEstimate]:
    """Run each rule alone over about ``sample_rows`` documents, drawn by hash from the whole table.

    The time of a job without any rule is taken off. The measures named in ``known`` are computed
    beforehand, since a rule gets those for nothing.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    drawn = docs.filter(
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) < share * 2**53
    )
    texts = drawn.select(
        "doc_id", null_to_empty(F.col("text")).alias("text")
    ).distinct()
    text, found = F.col("text"), F.col("words")
    prepared = texts.withColumn("words", words(text)).select(
        text, found, *_build_metric_columns(text, found, known)
    )
    document = Document(text, found, {name: F.col(name) for name in known})

    with temporary_table(prepared) as sample:

        def timed(condition: Column) -> tuple[int, float]:
            # Every job reads the text and its words, so that only the rule's own work differs.
            job = sample.agg(
                F.count_if(condition), F.max(F.octet_length(text) + F.size(found))
            )
            started = time.perf_counter()
            return job.collect()[0][0], time.perf_counter() - started

        idle = min(timed(F.lit(False))[1] for _ in range(2))
        runs = [(rule, *timed(rule.rejects(document))) for rule in rules]
    # Differences under a tenth of an idle job are noise.
    return [
        RuleEstimate(rule, rejected, max(seconds - idle, idle / 10))
        for rule, rejected, seconds in runs
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """The rules by falling rejections per second; the cheaper first among those that reject nothing."""
    return [
        one.rule
        for one in sorted(
            estimates, key=lambda one: (-one.rejected / one.seconds, one.seconds)
        )
    ]


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add the measures in ``report``, ``kept``, and ``rejected_by``: the first of ``rules`` to reject, or null."""
    carried = Carried(docs)
    text = carried.text()

    def judge(found: Column, measures: Column) -> Column:
        document = Document(text, found, {name: measures[name] for name in report})
        reasons = [F.when(rule.rejects(document), rule.name) for rule in rules]
        return F.struct(
            measures.alias("measures"),
            F.coalesce(*reasons, F.lit(None).cast("string")).alias("reason"),
        )

    def measure(found: Column) -> Column:
        return eval_once(
            F.struct(*_build_metric_columns(text, found, report)),
            lambda measures: judge(found, measures),
        )

    return carried.restore(
        carried.rows.withColumn("outcome", eval_once(words(text), measure)),
        **{name: f"outcome.measures.{name}" for name in report},
        kept=F.isnull("outcome.reason"),
        rejected_by="outcome.reason",
    )


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Order the rules on a sample of ``docs`` (doc_id, text), then run the cascade over every whole text.

    Adds the measures in ``report``, ``kept`` and ``rejected_by``. Each row is judged alone, so repeated
    rows all stay and agree, and ids may be null. A null or empty text has no words, so ``too_short``
    rejects it. Where several rules would reject a text, ``rejected_by`` depends on the measured
    order and may differ between runs; ``kept`` never does.
    """
    return apply_cascade(
        docs,
        order_rules_by_efficiency(profile_rules(docs, rules, sample_rows, report)),
        report,
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, unchanged."""
    carried = Carried(docs)
    return carried.as_given(
        judge_quality(carried.showing("doc_id", "text"), rules).filter("kept")
    )
