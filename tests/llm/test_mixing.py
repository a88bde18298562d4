from collections import Counter
from itertools import accumulate

import pytest

from cohortflow.llm.mixing import (
    assign_schedules_round_robin,
    schedule_documents,
    build_training_order,
)
from tests.llm.corpus import assert_rows, create_documents_df


def reference_targets(sizes, weights, budget_share=1.5):
    targets, budget = {}, budget_share * sum(sizes.values())
    while uncapped_sources := [source for source in sizes if source not in targets]:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        shares = {
            source: budget_per_weight * weights[source] for source in uncapped_sources
        }
        targets |= {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        } or shares
    return targets


def create_schedules_df(spark, rows):
    return spark.createDataFrame(rows, "source string, schedule array<double>")


def create_corpus_df(spark, source_expr):
    return spark.range(6_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 7)) AS text", f"{source_expr} AS source"
    )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "Z", "a10", "a2", "￿", "\U0001f600", None]
    schedules = assign_schedules_round_robin(
        create_documents_df(
            spark, [(1, "", source) for source in sorted_sources[::-1] * 2]
        ),
        [[3], [1], [2]],
    )
    assert_rows(
        schedules.selectExpr("source", "schedule[0]"),
        list(zip(sorted_sources, [3, 1, 2] * 3)),
    )


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    docs = create_corpus_df(
        spark,
        "CASE WHEN id < 200 THEN 'tiny' WHEN id < 1800 THEN 'small' WHEN id < 4500 THEN 'hot' END",
    )
    weights = {"tiny": 3.0, "small": 2.0, "hot": 1.0, None: 1.0}
    constant_schedules = create_schedules_df(
        spark, [(source, [weight] * 2) for source, weight in weights.items()]
    )
    rows = schedule_documents(docs, constant_schedules).collect()
    assert sorted(rows) == sorted(
        schedule_documents(docs.repartition(5), constant_schedules).collect()
    )

    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * len(row.positions)
    targets = reference_targets(sizes, weights)
    assert targets["small"] == 2 * sizes["small"]
    assert all(
        row.target == pytest.approx(targets[row.source]) and len(row.positions) <= 2
        for row in rows
    )
    assert all(abs(sampled_sizes[source] - targets[source]) <= 3 for source in sizes)


def test_training_order_follows_source_schedules(spark):
    docs = create_corpus_df(spark, "elt(int(id % 3 + 1), 'early', 'late', 'unplanned')")
    schedules = create_schedules_df(
        spark, [("early", [4.0, 2.0, 0.0]), ("late", [0.0, 0.0, 8.0])]
    )
    ordered_rows = build_training_order(
        schedule_documents(docs, schedules, budget_share=1.0)
    ).collect()
    budget = 2 * ordered_rows[0].target
    for row, cumulative_size in zip(
        ordered_rows, accumulate(row.size for row in ordered_rows)
    ):
        assert abs(row.position - cumulative_size) <= 12

    # Each source gets half the budget. By time t, "early" should use 2t - t^2 of its half and "late" max(2t - 1, 0)^2.
    for early, late in [(7 / 16, 0), (3 / 4, 0), (15 / 16, 1 / 4), (1, 1)]:
        consumed = Counter()
        for row in ordered_rows:
            consumed[row.source] += row.size * (
                row.position <= budget * (early + late) / 2
            )
        assert dict(consumed) == pytest.approx(
            {"early": early * budget / 2, "late": late * budget / 2}, abs=6
        )


@pytest.mark.parametrize(
    "other",
    [("a", [1.0, 1.0]), ("b", [1.0, -1.0]), ("b", [1.0] * 3), ("b", [1.0, None])],
)
def test_rejects_invalid_schedules(other, spark):
    with pytest.raises(ValueError, match="schedule"):
        schedule_documents(
            create_documents_df(spark, []),
            create_schedules_df(spark, [("a", [1.0, 1.0]), other]),
        )
