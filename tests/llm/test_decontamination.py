"""Tests for contamination detection against exact edit distances, using synthetic benchmark items."""

import random

import pytest

from spendrisk.llm import queries
from spendrisk.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    random_words,
    table,
)

BENCHMARK_QUESTION = (
    "Which of the seven great rivers on the old Straße map runs north, and why does it?"
)
CJK_QUESTION = "哪一条河流在旧地图上向北流动"


def create_benchmark_df(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def substring_edit_distance(pattern: list[str], text: list[str]) -> int:
    costs = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def test_fuzzy_matching_meets_target_recall_with_exact_distances(spark):
    rng = random.Random(0)
    items = [random_words(rng, length, 500) for length in range(6, 64, 3)]
    texts, expected = [], set()
    for doc_id in range(1500):
        item_id = doc_id % len(items)
        max_edits = len(items[item_id]) // 5
        edited_item = apply_random_edits(
            rng, items[item_id], rng.choice([0, max_edits, max_edits, max_edits + 2])
        )
        prefix = random_words(rng, rng.randrange(9), 500)
        suffix = random_words(rng, doc_id % 3)
        texts.append(prefix + edited_item + suffix)
        if (
            distance := substring_edit_distance(items[item_id], texts[-1])
        ) <= max_edits:
            expected.add((doc_id, item_id, distance))

    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches = find_contamination(docs, benchmark, index_characters=2000)
    actual = set(map(tuple, matches.drop("row_hash").collect()))
    assert actual <= expected and len(actual) >= 0.99 * len(expected)
    assert all(distance > 0 for _, _, distance in expected - actual)


@pytest.mark.usefixtures("any_size")
def test_handles_edge_case_documents_and_items(spark):
    rng = random.Random(1)
    long_item = random_words(rng, 500)
    filler = " ".join(random_words(rng, 400_000))
    question_with_answer = f"{BENCHMARK_QUESTION}\n{' '.join(random_words(rng, 20))}"
    items = [
        (1, question_with_answer),
        (1, question_with_answer),
        (2, None),
        (3, "one"),
        (4, " ".join(long_item)),
    ]
    items += [(5, CJK_QUESTION), (None, "an item that has no id at all"), (6, "?!")]
    contaminated_rows = [
        (10, BENCHMARK_QUESTION.upper().replace(" ", " — "), [1]),
        (11, f"{filler}.{BENCHMARK_QUESTION}", [1]),
        (12, f"他问{CJK_QUESTION}。{' '.join(long_item[200:330])}", [4, 5]),
        (13, "An item that has no ID at all!", []),
        (None, BENCHMARK_QUESTION, [1]),
        *[(0, BENCHMARK_QUESTION, [1])] * 2,
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "other"),
        (20, BENCHMARK_QUESTION[:40]),
        (21, BENCHMARK_QUESTION[40:]),
    ]
    docs = create_documents_df(
        spark, [row[:2] for row in contaminated_rows] + clean_rows
    )

    expected = [(i, True, item_ids, 0) for i, _, item_ids in contaminated_rows] + [
        (i, False, [], None) for i, _ in clean_rows
    ]
    actual = flag_contaminated(docs, create_benchmark_df(spark, items)).collect()
    assert sort_rows(actual) == sort_rows(expected)
    decontaminated_df = drop_contaminated(docs, create_benchmark_df(spark, items))
    assert decontaminated_df.columns == docs.columns
    assert sort_rows(decontaminated_df.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )


def test_short_items_are_logged_and_skipped_unless_min_words_is_lowered(spark, caplog):
    docs = create_documents_df(
        spark, [(1, BENCHMARK_QUESTION), (2, "The old map runs south")]
    )
    benchmark = create_benchmark_df(
        spark, [(7, "north"), (8, "Seven great rivers?"), (9, "rivers great")]
    )
    assert find_contamination(docs, benchmark).isEmpty()
    assert "not searching for 3 items" in caplog.text
    matches = find_contamination(
        docs, benchmark, ContaminationRule(min_words=1)
    ).select("doc_id", "item_id")
    assert sort_rows(matches.collect()) == [(1, 7), (1, 8)]


def test_empty_benchmark_or_corpus_returns_no_matches(spark):
    assert find_contamination(
        create_documents_df(spark, [(1, BENCHMARK_QUESTION)]),
        create_benchmark_df(spark, []),
    ).isEmpty()
    assert find_contamination(
        create_documents_df(spark, []),
        create_benchmark_df(spark, [(1, BENCHMARK_QUESTION)]),
    ).isEmpty()


def test_benchmark_contamination_matches_substring_search(spark, medium_dir):
    items = (
        queries.read_corpus(spark, medium_dir, "benchmark").orderBy("item_id").collect()
    )
    texts = {
        doc.doc_id: doc.text.casefold()
        for doc in queries.read_corpus(spark, medium_dir).collect()
    }
    expected = {
        doc_id: [item_id for item_id, item in items if item.casefold() in text]
        for doc_id, text in texts.items()
    }
    actual = (
        queries.benchmark_contamination(spark, medium_dir)
        .select("doc_id", "item_ids")
        .collect()
    )
    assert dict(actual) == expected and any(expected.values())
