"""Test that a line is removed as boilerplate only from the sites where it is frequent."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from sojourn.llm import queries, statements
from sojourn.llm.boilerplate import boilerplate_lines, remove_boilerplate
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    assert_native_plan,
    create_dataframe,
    with_colliding_columns,
)
from tests.support import rows, get_sample_folder

PAGES_SCHEMA = "n int, site string, text string"
DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
LONG_TEXT = "\n".join(map(str, range(200_000)))

# (site, input text, expected text, expected number of removed lines)
CASES = [
    ("a", "menu\none\n \nmenu", "one\n ", 2),
    ("a", "half\n \nmenu\n", "half\n \n", 1),
    ("a", "menu", "menu", 0),
    ("a", "Menu\nmenu \n \nhalf\nhalf\nhalf", "Menu\nmenu \n \nhalf\nhalf\nhalf", 0),
    *[("b", "menu", "menu", 0)] * 2,
    ("b", None, None, 0),
    ("b", "", "", 0),
    ("lonely", "menu", "menu", 0),
    (None, f"{LONG_TEXT}\nfooter", LONG_TEXT, 1),
    ("", "footer\nmenu", "menu", 1),
]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_removes_lines_above_per_site_ratio(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("sojourn.operators.keyed.BROADCAST_BYTES", broadcast_bytes)
    pages = create_dataframe(
        spark, PAGES_SCHEMA, [(n, *case[:2]) for n, case in enumerate(CASES)]
    )
    pages = with_colliding_columns(pages, "host", "lines", "n_lines")
    cleaned = remove_boilerplate(pages, "site", max_ratio=0.5, min_pages=2)
    assert_native_plan(cleaned)
    actual = cleaned.orderBy("n").collect()
    assert [(row.text, row.n_removed_lines) for row in actual] == [
        case[2:] for case in CASES
    ]
    assert [row.n_lines for row in actual[5:8]] == [1, 0, 1]
    assert_colliding_columns_preserved(actual)


def test_lists_boilerplate_lines_with_ratio(spark):
    pages = create_dataframe(
        spark, PAGES_SCHEMA, [(n, *case[:2]) for n, case in enumerate(CASES)]
    )
    actual = boilerplate_lines(pages, "site", max_ratio=0.5, min_pages=2)
    assert_native_plan(actual)
    assert rows(actual, "host", "pages", "ratio") == [("", 2, 1.0), ("a", 3, 0.75)]


def test_removes_large_number_of_boilerplate_lines(spark):
    bodies = [f"own {n} " * 100_000 for n in range(3)]
    pages = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, "a", f"{text}\n{LONG_TEXT}") for n, text in enumerate(bodies)],
    )
    actual = rows(remove_boilerplate(pages, "site"), "text", "n_removed_lines")
    assert actual == [(text, 200_000) for text in bodies]


def test_preserves_near_duplicates_of_long_page(spark):
    texts = [f"own {n}\n{LONG_TEXT}" for n in range(3)]
    pages = create_dataframe(
        spark, PAGES_SCHEMA, [(n, "a", text) for n, text in enumerate(texts)]
    )
    actual = rows(remove_boilerplate(pages, "site"), "n_removed_lines", "text")
    assert actual == [(0, text) for text in texts]


def test_preserves_near_duplicates_differing_in_longest_line(spark, tmp_path):
    story = " ".join(f"Sentence {n}{'.!?。'[n % 4]}" for n in range(30))
    texts = [f"Title\n{story} Edit {n}" for n in range(3)]
    docs = [(n, "a", text) for n, text in enumerate([*texts, "Title\nAnother story."])]
    pq.write_table(
        create_dataframe(spark, DOCUMENTS_SCHEMA, docs).toArrow(),
        tmp_path / "documents.parquet",
    )
    actual = queries.line_dedup(spark, str(tmp_path))
    assert rows(actual, "doc_id", "text") == list(enumerate([*texts, "Another story."]))
    assert_matches_sql(actual, statements.LINE_DEDUP, str(tmp_path))


def test_exact_duplicates_do_not_affect_boilerplate_detection(spark):
    bodies = ["copied\nstory"] * 200 + ["first story", "second story"]
    pages = [(n, "a", f"{body}\nmenu") for n, body in enumerate(bodies)]
    pages += [(-1, "a", "plain")] * 20_000
    actual = remove_boilerplate(
        create_dataframe(spark, PAGES_SCHEMA, pages), "site"
    ).distinct()
    assert rows(actual, "n", "text") == [(-1, "plain"), *enumerate(bodies)]


def test_skips_removal_only_if_page_is_almost_all_boilerplate(spark, tmp_path):
    texts = [
        "site map\nab",
        "site map\na",
        "site map\n \t      \n",
        *["copy\nsite map"] * 3,
    ]
    docs = [(n, "a", text) for n, text in enumerate([*texts, "", None])]
    pq.write_table(
        create_dataframe(spark, DOCUMENTS_SCHEMA, docs).toArrow(),
        tmp_path / "documents.parquet",
    )
    actual = queries.line_dedup(spark, str(tmp_path))
    expected = ["ab", *texts[1:3], *["copy"] * 3, "", None]
    assert rows(actual, "doc_id", "text") == list(enumerate(expected))
    assert_matches_sql(actual, statements.LINE_DEDUP, str(tmp_path))


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(remove_boilerplate(create_dataframe(spark, PAGES_SCHEMA, []), "site"))
        == []
    )


def test_query_matches_reference_sql(spark):
    folder = get_sample_folder("sf0.01")
    assert_matches_sql(queries.line_dedup(spark, folder), statements.LINE_DEDUP, folder)
