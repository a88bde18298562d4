"""Near-duplicate detection using an exact Jaccard join on word shingles and connected components.

Links come from the pivot join in ``metric_join``. Unrelated texts are all at distance 1 from each
other, so they are equidistant from every pivot and would all fall in every window. The join therefore
starts from candidate regions built by prefix filtering: with shingles ordered from rare to common,
the prefixes of two linked sets must overlap. This filter has no false negatives. Shingles are
compared by 64-bit hash, and exact duplicates are collapsed into one weighted node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.arrays import (
    tokenize_lowercase,
    segment_sums,
    concat_ranges,
    find_run_starts,
    lengths_to_offsets,
    window_hashes,
)
from cohortflow.llm.frames import (
    Carried,
    Materialiser,
    text_digest,
    has_word,
    configure_arrow_batch_size,
    working_tables,
)
from cohortflow.llm.metric_join import find_similarity_links
from cohortflow.operators.graph import connected_components
from cohortflow.operators.reshape import first_per_key
from cohortflow.sources.scratch import materialize


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the shingle count per text."""
    tokens = tokenize_lowercase(texts)
    distinct_words = tokens.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    # Pad texts shorter than ``shingle_words`` so that they produce one shingle.
    padded_lengths = np.maximum(tokens.per_text, shingle_words)
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    offsets = lengths_to_offsets(padded_lengths)
    padded[concat_ranges(offsets, tokens.per_text)] = word_hashes[tokens.indexes]

    counts = np.where(tokens.per_text > 0, padded_lengths - shingle_words + 1, 0)
    shingles = window_hashes(padded, shingle_words)[concat_ranges(offsets, counts)]
    for start, length in zip(lengths_to_offsets(counts).tolist(), counts.tolist()):
        shingles[start : start + length].sort()
    text_indexes = np.repeat(np.arange(len(texts)), counts)
    run_starts = find_run_starts(shingles, text_indexes)
    return shingles[run_starts], np.bincount(
        text_indexes[run_starts], minlength=len(texts)
    )


def _sample_shingles(text: Column, shingle_words: int, fraction: float = 1.0) -> Column:
    """Return the full ``size`` of a text's shingle set and its ``elements`` in the lowest ``fraction`` of the hash space."""
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    @F.arrow_udf("struct<size: long, elements: array<long>>")
    def shingle(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            shingles, sizes = _build_shingle_sets(texts, shingle_words)
            is_sampled = shingles <= max_hash
            offsets = np.append(0, np.cumsum(segment_sums(is_sampled, sizes))).astype(
                np.int32
            )
            elements = pa.ListArray.from_arrays(
                offsets, shingles[is_sampled].view(np.int64)
            )
            yield pa.StructArray.from_arrays(
                [pa.array(sizes), elements], ["size", "elements"]
            )

    return shingle(text)


def _prune_isolated_nodes(nodes: DataFrame, percent: int) -> DataFrame:
    """Drop nodes with no shingles, or with too many unshared shingles to reach the similarity threshold."""
    by_shingle = nodes.select("node", F.explode("probes").alias("shingle")).groupBy(
        "shingle"
    )
    unshared_shingles = by_shingle.agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    ).filter("holders = 1")
    with_counts = nodes.drop("probes").join(
        unshared_shingles.groupBy("node").count(), "node", "left"
    )
    max_unshared_scaled = (100 - percent) * F.col("n_shingles")
    return with_counts.filter(
        (F.col("n_shingles") > 0)
        & (100 * F.coalesce("count", F.lit(0)) <= max_unshared_scaled)
    )


def _assign_initial_regions(
    shingle_sets: DataFrame, percent: int, store: Materialiser
) -> DataFrame:
    """Assign each set to a region for each of its rarest shingles, keyed by the lowest node with that shingle.

    Sets that share several regions are compared only in the lowest; ``marks`` excludes the pair from the others.
    """
    postings = shingle_sets.select(
        "node", F.size("elements").alias("size"), F.explode("elements").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("first")
    )
    shared_shingles = store(shingle_stats.filter("holders > 1"))
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("first")
    )
    # A match shares at least ``percent`` of a set, so the most frequent shingles below that total can be skipped.
    regions = (
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "size", "holders", "first")
        .count()
        .withColumn("reached", F.sum("count").over(frequency_window))
        .filter(100 * F.col("reached") >= percent * F.col("size").cast("long"))
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("first")).alias("regions"))
    )
    assignments = shingle_sets.join(regions, "node").select(
        "*", F.posexplode("regions").alias("lower", "region")
    )
    return assignments.select(
        *shingle_sets.columns,
        F.col("region").cast("string"),
        F.slice("regions", 1, "lower").alias("marks")
    )


def _add_identity_key(aliased: Carried) -> DataFrame:
    """Add an ``identity`` key shared by exact duplicates. Texts without words are keyed by doc_id instead."""
    text = aliased.text()
    fallback_key = F.concat_ws("", aliased["doc_id"].cast("string")).cast("binary")
    return aliased.rows.withColumn(
        "identity", F.coalesce(F.when(has_word(text), text_digest(text)), fallback_key)
    )


def _cluster_texts(
    aliased: Carried, percent: int, shingle_words: int, limits: dict[str, int]
) -> DataFrame:
    """Materialise one row per ``identity`` with ``n_shingles``, ``n_links``, ``component_id`` and ``leads``.

    ``leads`` is true for the representative of each connected component.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "need a percentage from 1 to 100 and shingles of at least one word"
        )
    texts = _add_identity_key(aliased).select(
        "identity", aliased["doc_id"].alias("id"), aliased.text().alias("text")
    )
    configure_arrow_batch_size(texts.sparkSession)
    with working_tables(texts.sparkSession) as store:
        # Sampling 1.5 times the unshared shingles a linked set can have is enough to prune most isolated texts.
        with_samples = texts.withColumn(
            "set",
            _sample_shingles(F.col("text"), shingle_words, 1.5 * (1 - percent / 100)),
        )
        nodes = with_samples.groupBy("identity").agg(
            F.min("id").alias("id"),
            F.count("*").alias("weight"),
            F.first("set.size").alias("n_shingles"),
            F.first("set.elements").alias("probes"),
        )
        nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()))
        candidate_nodes = store(
            _prune_isolated_nodes(nodes, percent).select("identity", "node", "weight")
        )
        candidate_texts = (
            texts.drop("id").join(candidate_nodes, "identity").dropDuplicates(["node"])
        )
        shingle_sets = store(
            candidate_texts.select(
                "node",
                "weight",
                _sample_shingles(F.col("text"), shingle_words)["elements"].alias(
                    "elements"
                ),
            )
        )
        links = store(
            find_similarity_links(
                store(_assign_initial_regions(shingle_sets, percent, store)),
                percent,
                store,
                **limits
            )
        )

        components = connected_components(
            links.filter("node != root").select("node", "root").distinct()
        )
        link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        labelled = (
            nodes.drop("probes")
            .join(components, "node", "left")
            .join(link_counts, "node", "left")
        )
        labelled = store(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        min_id_node = F.min(F.struct(F.isnull("id"), "id", "node"))
        representatives = store(
            labelled.groupBy("component").agg(min_id_node.alias("leader"))
        )
        n_links = F.when(
            F.col("n_shingles") > 0,
            F.col("weight") - 1 + F.coalesce("partners", F.lit(0)),
        ).otherwise(0)
        return materialize(
            labelled.join(representatives, "component").select(
                "identity",
                "n_shingles",
                n_links.alias("n_links"),
                F.col("leader.id").alias("component_id"),
                (F.col("leader.node") == F.col("node")).alias("leads"),
            )
        )


def group_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, **limits: int
) -> DataFrame:
    """Link rows of ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``percent``.

    Shingles are the distinct n-grams of ``shingle_words`` words over the full, ASCII-lowercased text;
    a shorter text produces one shingle. Adds ``n_shingles``, ``component_id`` (the lowest id in the
    row's connected component) and ``n_links`` (the number of other rows directly linked to it).

    Null texts and texts without words have no shingles or links. Duplicate rows are preserved and linked
    to each other. Rows are keyed by text, so ids may be duplicated or null; ``component_id`` is null if all
    ids in the component are. ``limits`` are passed to ``find_similarity_links`` and don't affect the result.
    """
    aliased = Carried(docs)
    clustered = _add_identity_key(aliased).join(
        _cluster_texts(aliased, percent, shingle_words, limits), "identity"
    )
    return aliased.restore(
        clustered,
        n_shingles="n_shingles",
        component_id="component_id",
        n_links="n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each ``group_near_duplicates`` component.

    Texts without words are not clustered and are deduplicated by id instead.
    """
    aliased = Carried(docs)
    near_duplicates = _cluster_texts(aliased, percent, shingle_words, {}).filter(
        ~F.col("leads")
    )
    ranked = _add_identity_key(aliased).withColumn(
        "rank", F.struct(F.isnull(aliased["doc_id"]), aliased["doc_id"])
    )
    return aliased.restore(
        first_per_key(ranked, ["identity"], "rank").join(
            near_duplicates, "identity", "left_anti"
        )
    )
