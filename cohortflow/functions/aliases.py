"""Column expressions for event aliases and funnel stages.

Staging adds an ``is_<stage>`` column per funnel stage. Functions here that take no alias argument
read those columns. A set of event types is encoded as a bitmask with one bit per entry of
``EVENT_TYPES``, so a consumer's monthly activity is a fixed-width ``bit_or`` aggregate.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.rules import (
    EMAIL,
    ENGAGEMENT,
    EVENT_TYPES,
    MODELS,
    OTHER,
    STAGE_LABELS,
    STAGES,
    RuleSet,
)


def clean_alias(raw_alias: Column, rules: RuleSet = MODELS) -> Column:
    """Normalise an alias according to ``rules``. Whitespace is never trimmed."""
    alias = (
        F.replace(raw_alias, F.lit("-"), F.lit("_"))
        if rules.unify_hyphens
        else raw_alias
    )
    return F.lower(alias) if rules.fold_case else alias


def build_stage_conditions(rules: RuleSet = MODELS) -> dict[str, Column]:
    """Build the ``is_<stage>`` columns for a DataFrame with ``raw_alias`` and the cleaned ``event_alias``.

    Without case folding a stage has few spellings, so they are enumerated and matched against the raw
    column. This allows predicate pushdown to the Parquet scan, unlike a filter on the cleaned column.
    """

    def build_predicate(stage: str) -> str:
        if rules.fold_case:
            return f"event_alias = '{stage}'"
        char_variants = (
            "_-" if char == "_" and rules.unify_hyphens else char for char in stage
        )
        return "raw_alias IN ({})".format(
            ", ".join(repr("".join(chars)) for chars in product(*char_variants))
        )

    return {f"is_{stage}": F.expr(build_predicate(stage)) for stage in STAGES}


def is_kind(*event_types: str) -> Column:
    """Check whether a staged event is one of ``event_types``. An event with a null alias never matches."""
    if OTHER not in event_types:
        return F.expr(
            " OR ".join(f"is_{stage}" for stage in STAGES if stage in event_types)
        )
    exclusions = (f"NOT is_{stage}" for stage in STAGES if stage not in event_types)
    return F.expr(" AND ".join(["raw_alias IS NOT NULL", *exclusions]))


def event_category() -> Column:
    """Categorise an event as ``communication``, ``engagement`` or ``unknown``. A null alias is unknown."""
    return (
        F.when(is_kind(EMAIL), "communication")
        .when(is_kind(*ENGAGEMENT), "engagement")
        .otherwise("unknown")
    )


def stage_number() -> Column:
    """Return a staged event's funnel stage number (1 to 6), or null for a non-funnel event."""
    when_clauses = (
        f"WHEN is_{stage} THEN {stage_num}"
        for stage_num, stage in enumerate(STAGES, start=1)
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def stage_label(stage_num: Column, labels: Sequence[str] = STAGE_LABELS) -> Column:
    """Return the label for a stage number from 0 to 6."""
    return F.lit(list(labels))[stage_num]


def highest_stage(flag_cols: Sequence[str]) -> Column:
    """Return the 1-based position of the last 0/1 flag column that is set, or 0 if none is."""
    return F.greatest(
        F.lit(0),
        *(F.col(name) * stage_num for stage_num, name in enumerate(flag_cols, start=1)),
    )


def kinds_to_bitmask(*event_types: str) -> int:
    """Encode ``event_types`` as a bitmask."""
    return sum(1 << EVENT_TYPES.index(event_type) for event_type in set(event_types))


def event_kind_bitmask() -> Column:
    """Return the single-bit mask for a staged event's type, or null if its alias is null."""
    when_clauses = (
        f"WHEN is_{stage} THEN {kinds_to_bitmask(stage)}" for stage in STAGES
    )
    return F.expr(
        f"CASE {' '.join(when_clauses)} WHEN raw_alias IS NOT NULL THEN {kinds_to_bitmask(OTHER)} END"
    )


def has_any_kind(mask: Column, *event_types: str) -> Column:
    """Check whether the bitmask contains any of ``event_types``."""
    return mask.bitwiseAND(kinds_to_bitmask(*event_types)) != 0
