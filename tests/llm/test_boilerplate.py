"""Tests for cross-site boilerplate removal using sketch estimates followed by exact counts."""

import pytest

from spendrisk.llm import queries
from spendrisk.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    sort_rows,
    run_reference_sql,
)
from tests.support import assert_same_rows


@pytest.mark.usefixtures("any_size")
def test_removes_lines_by_distinct_site_count(spark):
    cases = [
        ((1, "Menu\nown\n\nMenu", "a"), ("own\n", 4, 2)),
        ((2, "  Menu \r\n\nlocal", "b"), ("\nlocal", 3, 1)),
        *[((3, "local\nlocal\nMenu", "b"), ("local\nlocal", 3, 1))] * 2,
        ((3, "Menu\nsame id", "b"), ("same id", 2, 1)),
        ((None, "local\nMenu", None), ("local", 2, 1)),
        ((4, "Menu", "a"), ("", 1, 1)),
        ((5, None, "c"), (None, 0, 0)),
        ((6, "", "c"), ("", 1, 0)),
        ((7, "Menu\nmenu\n" * 50_000, "c"), ("menu\n" * 50_000, 100_001, 50_000)),
    ]
    docs = create_documents_df(
        spark, [(doc_id, text, None, site) for (doc_id, text, site), _ in cases]
    )
    cleaned_df = remove_boilerplate(docs, min_sites=2)
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_removed"]
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    expected = [
        (row[0], text, None, row[2], *extra_values, *counts)
        for row, (text, *counts) in cases
    ]
    assert sort_rows(cleaned_df.collect()) == sort_rows(expected)
    # Spark inlines the text expression into the filter; long texts must still be split only once.
    assert cleaned_df.filter("text LIKE 'menu%'").count() == 1


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [3, 280, 298, 299, 300, 301, 320, 1500]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(1500)
    ]
    docs = create_documents_df(
        spark, [(site, text, None, f"s{site}") for site, text in enumerate(texts)]
    )
    cleaned_row = (
        remove_boilerplate(docs, min_sites=300, sketch_bits=7)
        .filter("doc_id = 0")
        .first()
    )
    assert cleaned_row.text.split("\n") == [
        f"on {n} sites" for n in site_counts if n < 300
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).collect() == []


def test_line_dedup_matches_reference_sql(spark, medium_dir):
    actual = queries.line_dedup(spark, medium_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("texts_without_boilerplate", medium_dir))
