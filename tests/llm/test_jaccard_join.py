import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import metric_join
from cohortflow.llm.frames import working_tables
from cohortflow.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from cohortflow.llm.metric_join import partition, find_similarity_links
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    make_document_rows,
    generate_text,
    words,
)


def reference_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def reference_components(rows, percent, width):
    token_lists = [words(text, fold=True) for _, text, _ in rows]
    shingle_sets = [
        {
            tuple(tokens[n : n + width])
            for n in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        }
        for tokens in token_lists
    ]
    links = reference_similar_pairs(shingle_sets, percent)
    components = [{node} for node in range(len(rows))]
    for left, right in links:
        merged = components[left] | components[right]
        for member in merged:
            components[member] = merged
    degrees = Counter(node for link in links for node in link)
    min_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[n]), min_ids[n], degrees[n])
        for n, row in enumerate(rows)
    ]


def make_near_duplicate_clusters():
    """Build rows with a transitive chain, a dense cluster, a shared passage, duplicates and near-threshold pairs."""
    rng = random.Random(5)
    base_tokens = generate_text(1, 400).split()
    texts = [" ".join(base_tokens[start : start + 100]) for start in range(0, 300, 6)]
    for _ in range(60):
        edited = generate_text(2, 120).split()
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(120)] = rng.choice(["one", "two"])
        texts.append(" ".join(edited))
    texts += [
        generate_text(3, 60) + " " + generate_text(100 + n, rng.choice([2, 8, 60]))
        for n in range(30)
    ]
    texts += [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "",
        None,
    ]
    rng.shuffle(texts)
    return (
        make_document_rows(texts)
        + EDGE_CASE_ROWS
        + [(None, generate_text(9010, 59), None)]
    )


@pytest.mark.parametrize(
    ("percent", "width", "limits"),
    [(80, 5, {}), (80, 5, {"leaf_members": 6, "block_load": 9_000}), (50, 2, {})],
)
def test_groups_and_links_match_all_pairs_reference(
    percent, width, limits, spark, concurrently
):
    def check(percent, width, limits):
        grouped = group_near_duplicates(
            create_documents_df(spark, make_near_duplicate_clusters()),
            percent,
            width,
            **limits,
        )
        assert_rows(
            grouped.drop("text", "source"),
            reference_components(make_near_duplicate_clusters(), percent, width),
        )

    concurrently(check)


def test_recursive_partitioning_finds_each_link_exactly_once(spark):
    # Vary interval lengths and offsets to cover the full range of Jaccard distances.
    rng = random.Random(7)
    sets = [
        set(range(start, start + rng.randint(100, 300)))
        for start in rng.choices(range(400), k=500)
    ]
    schema = (
        "region string, node long, weight long, elements array<long>, marks array<long>"
    )
    degrees = Counter(
        node for link in reference_similar_pairs(sets, 95) for node in link
    )
    with working_tables(spark) as store:
        members = store(
            spark.createDataFrame(
                [("all", n, 1, list(elements), []) for n, elements in enumerate(sets)],
                schema,
            )
        )
        tiles = (
            partition(members, 0.05, store, leaf_members=60)
            .groupBy("tile")
            .count()
            .collect()
        )
        links = find_similarity_links(members, 95, store, leaf_members=60)
        assert_rows(links.groupBy("node").agg(F.sum("partners")), list(degrees.items()))
    assert max(name.count("/") for name, _ in tiles) >= 2
    assert sum(size**2 for _, size in tiles) < len(sets) ** 2 / 4


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    # 3,000 sets differ from a template by one element. Another ten differ by ten, too many to join the clique.
    elements = "transform(sequence(0L, 99L), n -> if(n = id % 100 OR id < 10 AND n % 10 = id, -100 * id - n - 1, n))"
    columns = (
        "'all' AS region",
        "id AS node",
        "2L AS weight",
        f"{elements} AS elements",
        "array(id) AS marks",
    )
    tiled_row_counts = []

    def partition_spy(*args):
        tiled_row_counts.append((tiles := partition(*args)).count())
        return tiles

    monkeypatch.setattr(metric_join, "partition", partition_spy)
    with working_tables(spark) as store:
        links = find_similarity_links(
            store(spark.range(3_010).selectExpr(*columns)),
            80,
            store,
            block_load=100_000,
        )
        degrees = links.groupBy("node").agg(F.sum("partners"))
        assert_rows(
            degrees,
            [(node, 2 * (3_000 if node < 10 else 3_009)) for node in range(3_010)],
        )
    assert max(tiled_row_counts) < 4_000


@pytest.mark.parametrize(("partitions", "most_members"), [(8, 200), (50, 100)])
def test_unsplittable_region_is_distributed_across_all_partitions(
    partitions, most_members, spark
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    # 600 equidistant sets that no pivot can split, small enough to fit in one task.
    elements = "concat(sequence(0L, 8L), array(-id - 1)) AS elements"
    members = session.range(600).selectExpr(
        "'all' region", "id node", "1L weight", elements, "array(id) marks"
    )
    with working_tables(session) as store:
        tiles = partition(store(members), 0.2, store).groupBy("tile").count().collect()
    assert len(tiles) >= partitions
    assert max(size for _, size in tiles) <= most_members


def test_keeps_lowest_id_per_duplicate_group(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text, "a"),
        *[(3, text + " more", "b")] * 2,
        (None, text, "c"),
        (8, generate_text(2, 9), "d"),
    ]
    assert_rows(
        drop_near_duplicates(create_documents_df(spark, rows)), [rows[1], rows[4]]
    )
