import re

from cohortflow.llm.frames import working_tables
from cohortflow.llm.line_dedup import remove_boilerplate_lines, find_cross_site_lines
from tests.llm.corpus import EDGE_CASE_ROWS, assert_rows, create_documents_df


def test_removes_lines_by_distinct_site_count_not_document_count(spark, capsys):
    cases = [
        ("a", "notice\nfirst\n\nnotice", "first\n", 2),
        ("b", "second\n\n  notice\r\ntwice", "second\n\ntwice", 1),
        ("c", "notice", "", 1),
        ("c", "Notice\n\ntwice\n", "Notice\n\ntwice\n", 0),
        (None, "twice\nnotice", "twice", 1),
        *[("a", "house rule", "house rule", 0)] * 20,
    ]
    rows = [(1, text, site) for site, text, _, _ in cases]
    cleaned = remove_boilerplate_lines(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), min_sites=3
    )
    assert_rows(
        cleaned,
        [
            (1, clean_text, site, num_removed)
            for site, _, clean_text, num_removed in cases
        ]
        + [(*row, 0) for row in EDGE_CASE_ROWS],
    )
    cleaned.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_site_threshold_is_exact_despite_approximate_sketches(spark):
    lines = spark.range(1, 900).selectExpr(
        "id AS line_hash", "explode(sequence(1000 * id + 1, 1001 * id)) AS site"
    )
    with working_tables(spark) as store:
        assert_rows(
            find_cross_site_lines(lines, 400, 7, store),
            [(num_sites,) for num_sites in range(400, 900)],
        )
