"""Boilerplate lines: those that turn up on many different sites, such as notices, menus and licences.

Counting sites rather than documents spares a line that one large site repeats, and a document that
one site holds many copies of. Each line's sites go into a HyperLogLog sketch, which is of fixed
size and merges before the shuffle, so the commonest lines cost the least. Only the lines whose
estimate is too near the threshold to call are counted exactly. Everything is a built-in expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.frames import (
    Carried,
    Materialiser,
    has_word,
    eval_once,
    working_tables,
)
from cohortflow.sources.scratch import materialize

MIN_SITES = 10
SKETCH_BITS = 10
# An estimate within this many standard errors of the threshold is checked exactly.
_SKETCH_ERROR_MARGIN = 6


def _explode_lines(carried: Carried, site_column: str) -> DataFrame:
    """One row for each line with a word: its document's key and site, its ``number`` and a 128-bit hash."""
    numbered = F.posexplode(F.split(carried.text(), "\n")).alias("number", "raw")
    lines = carried.keyed().select(
        "id", "content", carried[site_column].cast("string").alias("site"), numbered
    )
    line_hash = F.unhex(F.md5(F.btrim("raw", F.lit(" \t\v\f\r"))))
    return (
        lines.filter(has_word(F.col("raw")))
        .withColumn("line_hash", line_hash)
        .drop("raw")
    )


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, store: Materialiser
) -> DataFrame:
    """The ``line_hash`` of each of ``lines`` (line_hash, site) that is on ``min_sites`` or more sites."""
    placed = lines.filter(F.col("site").isNotNull()).select(
        "line_hash", F.xxhash64("site").alias("site")
    )
    margin = max(_SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2) * min_sites, 1)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    sites = F.col("sites")
    likely = store(
        placed.groupBy("line_hash")
        .agg(estimate.alias("sites"))
        .filter(sites >= min_sites - margin)
    )

    is_certain = sites > min_sites + margin
    doubtful = placed.join(likely.filter(~is_certain), "line_hash", "left_semi")
    confirmed = (
        doubtful.groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(sites >= min_sites)
    )
    return likely.filter(is_certain).unionByName(confirmed).select("line_hash")


def _remove_lines(text: Column, numbers: Column) -> Column:
    def join_rest(lines: Column) -> Column:
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(rest, lambda number: lines[number]), "\n")

    return eval_once(F.split(text, "\n"), join_rest)


def remove_boilerplate_lines(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove from every ``text`` of ``docs`` (doc_id, text, a site) the lines found on ``min_sites`` or more sites.

    Lines end at line feeds and are compared whole, without the white space around them. Adds
    ``n_removed_lines``. Blank lines are never removed, and a text that loses no line, a null or empty
    one too, stays as it is. A null site counts as no site, but its documents are cleaned like any
    other. Repeated rows add no site and all stay; ids may repeat or be null.
    """
    if min_sites < 2:
        raise ValueError("boilerplate is on at least two sites")
    carried = Carried(docs)
    lines = _explode_lines(carried, site_column)
    with working_tables(docs.sparkSession) as store:
        boilerplate = store(find_cross_site_lines(lines, min_sites, sketch_bits, store))
        found = lines.join(boilerplate, "line_hash", "left_semi")
        removed = materialize(
            found.groupBy("id", "content").agg(F.collect_set("number").alias("numbers"))
        )

    numbers = F.col("numbers")
    return carried.restore(
        carried.keyed().join(removed, ["id", "content"], "left"),
        text=F.when(numbers.isNull(), carried["text"]).otherwise(
            _remove_lines(carried.text(), numbers)
        ),
        n_removed_lines=F.coalesce(F.array_size(numbers), F.lit(0)).cast("long"),
    )
