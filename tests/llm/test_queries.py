"""Validate every corpus query and the pipeline on a realistic corpus, using SQL or row-by-row checks."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from html import unescape
from itertools import cycle
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortflow.llm import queries
from tests.llm.corpus import words
from tests.llm.test_lm_scoring import reference_frequency_scores
from tests.llm.test_mixing import reference_targets
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_sharding import assert_balanced_shards
from tests.llm.test_suffix_dedup import reference_removals
from tests.llm.test_token_counts import make_reference_token_counter
from tests.support.compare import assert_same_rows, collect_rows


def table(folder, table_name, *columns):
    return collect_rows(
        pq.read_table(folder / f"{table_name}.parquet", columns=list(columns))
    )


def read_texts_by_id(folder):
    return dict(table(folder, "documents", "doc_id", "text"))


def quality_verdicts(rows, folder):
    texts = read_texts_by_id(folder)
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    labels = {
        doc_id: doc_labels
        for doc_id, *doc_labels in table(folder, "labels", "doc_id", "quality", "toxic")
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        mean(
            row.kept
            for row in rows
            if labels.get(row.doc_id) == [1, 0] and not row.base_failed
        )
        >= 0.99
    )
    assert mean(row.kept for row in rows if labels.get(row.doc_id, [1])[0] == 0) <= 0.05


def repeated_strings(rows, folder):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (removed_spans, retained_bytes) in reference_removals(
            read_texts_by_id(folder).items(), 100
        ).items()
    ]
    assert_same_rows(rows, expected)


def token_counts(rows, folder):
    count_reference_tokens = make_reference_token_counter()
    expected_counts = [
        (doc_id, len(text.encode()), count_reference_tokens(text))
        for doc_id, text in read_texts_by_id(folder).items()
    ]
    assert_same_rows(rows, [(*row, row[2] > 1024) for row in expected_counts])


def shard_assignments(rows, folder):
    contents = {
        doc_id: text.encode() for doc_id, text in read_texts_by_id(folder).items()
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (doc_id, len(content) + 1, zlib.crc32(content))
            for doc_id, content in contents.items()
        ],
    )
    assert_balanced_shards(rows, 8)


def language_model_scores(rows, folder):
    texts = read_texts_by_id(folder)
    held_out_by_id = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts
    }
    scores = reference_frequency_scores(
        texts.values(),
        [texts[doc_id] for doc_id in texts if not held_out_by_id[doc_id]],
    )
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (*split_assignment, *score)
            for split_assignment, score in zip(held_out_by_id.items(), scores)
        ],
    )
    # A uniform distribution over subwords would score -4.7, and a unigram baseline -2.5.
    assert -2.1 < mean(row.score / row.n_subwords for row in rows if row.held_out) < 0


def curriculum_mix(rows, folder):
    sources = dict(table(folder, "documents", "doc_id", "source"))
    texts = read_texts_by_id(folder)
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, len(words(text))) for doc_id, text in texts.items()],
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[sources[row.doc_id]] += row.size
        sampled_sizes[sources[row.doc_id]] += row.taken
    for source, target in reference_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle([3, 1, 2])))
    ).items():
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert all(
            row[2:4] == pytest.approx((source_sizes[source], target))
            and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in source_rows) / 2
        )


def page_texts(rows, folder):
    def extract_article_text(html):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", html, re.S)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = table(folder, "pages", "page_id", "url", "html")
    assert_same_rows(
        rows,
        [
            (page_id, url, extract_article_text(html), len(extract_article_text(html)))
            for page_id, url, html in pages
        ],
    )


def find_contaminated_doc_ids(folder):
    benchmark_items = [
        text.casefold() for (text,) in table(folder, "benchmark", "text")
    ]
    return {
        doc_id
        for doc_id, text in read_texts_by_id(folder).items()
        if any(item in text.casefold() for item in benchmark_items)
    }


def benchmark_contamination(rows, folder):
    assert len(rows) == len(read_texts_by_id(folder))
    assert (
        {row.doc_id for row in rows if row.contaminated}
        == find_contaminated_doc_ids(folder)
        != set()
    )


@pytest.mark.parametrize(
    "check",
    [
        quality_verdicts,
        repeated_strings,
        token_counts,
        shard_assignments,
        language_model_scores,
        curriculum_mix,
        page_texts,
        benchmark_contamination,
    ],
)
def test_query_passes_reference_check(check, spark, test_data, concurrently):
    folder = test_data / "sf0.01"
    concurrently(
        lambda check: check(
            getattr(queries, check.__name__)(spark, str(folder)).collect(), folder
        )
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, test_data
):
    scores_df = queries.language_model_scores(spark, str(test_data / "sf0.1"))
    model_score, baseline_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert baseline_score < model_score < 0


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.boilerplate_removal]
)
def test_query_matches_equivalent_sql(query, spark, test_data, concurrently):
    def check(query):
        connection = duckdb.connect(config={"threads": 2})
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{test_data}/sf0.01/documents.parquet')"
        )
        expected = connection.sql(queries.equivalent_sql(query)).to_arrow_table()
        result_df = query(spark, str(test_data / "sf0.01"))
        assert result_df.columns == expected.column_names
        assert_same_rows(collect_rows(result_df), collect_rows(expected))

    concurrently(check)


def test_each_pipeline_stage_takes_effect(spark, test_data, tmp_path):
    folder, ids_by_stage = test_data / "sf0.01", {}
    docs_df = queries.read_corpus_table(spark, str(folder))
    columns = docs_df.columns
    texts = read_texts_by_id(folder)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(folder)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = pq.read_table(tmp_path / name)["doc_id"].to_pylist()

    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        ids_by_stage.values()
    )
    assert (
        set(texts)
        > set(filtered_ids)
        > set(deduplicated_ids)
        > set(decontaminated_ids)
        > set(mixed_ids)
    )
    assert len({texts[doc_id] for doc_id in deduplicated_ids}) == len(deduplicated_ids)
    assert set(deduplicated_ids) - set(decontaminated_ids) == set(
        deduplicated_ids
    ) & find_contaminated_doc_ids(folder)
    assert max(Counter(mixed_ids).values()) == 2
    assert sharded_ids == mixed_ids
    assert_balanced_shards(docs_df.collect(), 8)
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(folder)).collect()
    ] == sharded_ids
