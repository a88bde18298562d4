"""Curriculum data mixing: allocate a word budget across sources and order documents for training.

A source's schedule is a piecewise linear weight, given at evenly spaced points from the start of
training to the end. Its integral is the source's overall weight, which determines its target. Scaled
to that target, the cumulative integral is the source's demand: the number of its words required by a
given time. A source's documents are ordered by hash, and each is scheduled for the time when demand
reaches its midpoint. Its training position is the total demand across all sources at that time.

Sources are never collected to the driver, so their number and size are unbounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.frames import (
    Carried,
    eval_once,
    get_shuffle_partitions,
    words,
    working_tables,
)
from cohortflow.operators.ordering import add_row_numbers
from cohortflow.sources.scratch import materialize

_BUCKETS_PER_PARTITION = 4


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources of ``docs``, sorted by code point with nulls last."""
    sources = docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    numbered = add_row_numbers(sources, [], ["unnamed", "source"], "number")
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return numbered.select(
        "source",
        schedule_array[((F.col("number") - 1) % len(schedules)).cast("int")].alias(
            "schedule"
        ),
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that keeps the null source distinct from all others."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _cumulative_integral(rates: Column) -> Column:
    """Return the cumulative trapezoidal integral at each schedule point, assuming unit spacing."""
    areas = F.transform(
        F.sequence(F.lit(1), F.size(rates) - 1),
        lambda end: (rates[end - 1] + rates[end]) / 2,
    )
    return F.aggregate(
        areas,
        F.lit([0.0]),
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )


def _demand_at(time: Column, rates: Column, integral: Column) -> Column:
    segment = F.least(F.floor(time), F.size(rates) - 2).cast("int")
    elapsed = time - segment
    return integral[segment] + elapsed * (
        rates[segment] + (rates[segment + 1] - rates[segment]) * elapsed / 2
    )


def _time_at_demand(demand: Column, rates: Column, integral: Column) -> Column:
    """Return the time at which a positive demand is reached, by inverting the piecewise quadratic ``_demand_at``."""

    def solve(segment: Column) -> Column:
        rate = rates[segment]
        remaining = demand - integral[segment]
        final_rate = F.sqrt(
            F.greatest(
                rate * rate + 2 * (rates[segment + 1] - rate) * remaining, F.lit(0.0)
            )
        )
        return segment + F.least(
            F.try_divide(2 * remaining, rate + final_rate), F.lit(1.0)
        )

    return eval_once(
        F.least(
            F.size(F.filter(integral, lambda total: total < demand)), F.size(rates) - 1
        )
        - 1,
        solve,
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's capacity."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity, words_per_weight * weight)
            )
        words_per_weight = next_words_per_weight


def _validate_schedule_length(schedules: DataFrame) -> int:
    """Validate the schedules and return their common length."""
    schedule = F.col("schedule")
    is_valid = F.forall(schedule, lambda weight: weight.between(0, 1e100)) & (
        F.array_size(schedule) > 1
    )
    n_rows, n_sources, n_valid, min_length, max_length = schedules.agg(
        F.count("*"),
        F.count_distinct("key"),
        F.count_if(is_valid),
        F.min(F.size(schedule)),
        F.max(F.size(schedule)),
    ).first()
    if not n_rows == n_sources == n_valid or min_length != max_length:
        raise ValueError(
            "give each source one schedule, all of the same two or more weights that aren't negative"
        )
    return max_length or 2


def schedule_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Schedule ``docs`` (doc_id, text, source) in a training run of ``budget_share`` times their word count.

    ``schedules`` maps each ``source`` to a ``schedule``, an array of weights. Adds ``size`` (words),
    ``source_size``, the source's ``target`` and ``positions``: the word offset into training of each
    use of the document. Each document is used at most ``max_epochs`` times. Documents are never
    truncated, so a source meets its target to within half a document.

    Null is treated as a regular source. Sources without a schedule, null texts and texts with no
    words are never used. Documents are ordered by a hash of ``seed``, id and text, so results are
    deterministic regardless of partitioning; duplicate rows are adjacent in that order.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("need a budget that isn't negative and at least one epoch")
    spark, aliased = docs.sparkSession, Carried(docs)
    doc_hash = F.xxhash64(F.lit(seed), aliased["doc_id"], aliased.text())
    # Bucket each source by the leading bits of the hash so that no task holds an entire source.
    bucket_bits = (get_shuffle_partitions(spark) * _BUCKETS_PER_PARTITION).bit_length()
    bucketed_docs = aliased.rows.withColumns(
        {
            "key": _source_key(aliased["source"]),
            "size": F.size(words(aliased.text())).cast("long"),
            "draw": doc_hash,
        }
    ).withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))

    with working_tables(spark) as store:
        schedule = F.col("schedule").cast("array<double>")
        schedules = store(
            schedules.select(_source_key(F.col("source")).alias("key"), schedule)
        )
        n_points = _validate_schedule_length(schedules)
        buckets = store(
            bucketed_docs.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
        )
        sources = store(
            buckets.groupBy("key")
            .agg(F.sum("words").alias("source_size"))
            .join(schedules, "key", "left")
            .withColumn("schedule", F.coalesce("schedule", F.lit([0.0] * n_points)))
            .withColumn(
                "weight",
                F.element_at(_cumulative_integral(F.col("schedule")), -1)
                / (n_points - 1),
            )
        )
        scale = F.coalesce(
            F.try_divide("target", F.col("weight") * (n_points - 1)), F.lit(0.0)
        )
        sources = _allocate_budget(sources, budget_share, max_epochs)
        sources = sources.withColumn(
            "rates", F.transform("schedule", lambda weight: weight * scale)
        )
        total_rates = sources.agg(
            *(F.sum(F.col("rates")[point]) for point in range(n_points))
        ).first()
        bucket_offset = F.sum("words").over(
            Window.partitionBy("key").orderBy("bucket")
        ) - F.col("words")
        demands = sources.drop("schedule", "weight").withColumn(
            "sums", _cumulative_integral(F.col("rates"))
        )
        buckets = materialize(
            buckets.select("key", "bucket", bucket_offset.alias("ahead")).join(
                demands, "key"
            )
        )

    size = F.col("size")
    total_rates_col = F.lit([rate or 0.0 for rate in total_rates])
    bucket_window = (
        Window.partitionBy("key", "bucket")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_docs = bucketed_docs.join(buckets, ["key", "bucket"])
    offset_docs = offset_docs.withColumn(
        "middle", F.col("ahead") + F.sum(size).over(bucket_window) - size / 2
    )

    def compute_position(demand: Column) -> Column:
        scheduled_time = _time_at_demand(demand, F.col("rates"), F.col("sums"))
        return eval_once(
            scheduled_time,
            lambda time: _demand_at(
                time, total_rates_col, _cumulative_integral(total_rates_col)
            ),
        )

    epoch_midpoints = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    positions = F.transform(
        F.filter(
            epoch_midpoints, lambda demand: (size > 0) & (demand < F.col("target"))
        ),
        compute_position,
    )
    return aliased.restore(
        offset_docs,
        size=size,
        source_size="source_size",
        target="target",
        positions=positions,
    )


def build_training_order(scheduled: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Explode scheduled documents into one row per use, with ``epoch`` and ``position``, range-sorted by position.

    Ties are broken by ascending id. With ``keep_unused``, unused documents appear once at the end with a null position.
    """
    aliased = Carried(scheduled)
    explode = F.posexplode_outer if keep_unused else F.posexplode
    exploded = aliased.rows.select(
        "*", explode(aliased["positions"]).alias("epoch", "position")
    )
    ordered = exploded.orderBy(
        F.asc_nulls_last("position"),
        aliased["doc_id"].asc_nulls_last(),
        aliased["source"],
    )
    return aliased.restore(ordered, epoch="epoch", position="position")


def mix_documents(
    docs: DataFrame, schedules: DataFrame, **settings: float
) -> DataFrame:
    """Return the original rows of ``docs``, sampled, repeated and ordered according to ``schedule_documents``."""
    aliased = Carried(docs)
    scheduled = schedule_documents(
        aliased.showing("doc_id", "text", "source"), schedules, **settings
    )
    return aliased.as_given(build_training_order(scheduled))
