"""Tests for preference formatting against hand-computed examples. All chat turns are synthetic."""

import pytest

from spendrisk.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.corpus import table
from tests.support import session_settings

SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
COMPACT_TEMPLATE = ChatTemplate("[", ":", "]", trained_role="a", missing_role="?")


def turns(pair_id: int | None, side: str, conversation: str) -> list[tuple]:
    """Parse whitespace-separated `role:text` turns into input rows."""
    return [
        (pair_id, side, i, *turn.split(":"))
        for i, turn in enumerate(conversation.split())
    ]


def to_example_tuple(row) -> tuple:
    loss_spans = (
        [row[side][start:end] for start, end in row[f"{side}_mask"]] for side in SIDES
    )
    return row.prompt, row.chosen, row.rejected, *loss_spans, row.trainable


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_responses(spark):
    rows = turns(1, "chosen", "u:hi a:yo u:2+2 a:4😀 u:ok a:bye")
    rows += turns(1, "rejected", "u:hi a:yo u:2+2 a:5 u:ok") * 2
    rows += turns(2, "chosen", "u:same a:same") + turns(2, "rejected", "u:same a:same")
    rows += turns(3, "chosen", "u:x a:y") + turns(3, "rejected", "s:x a:y")
    rows += turns(None, "chosen", "u:x a:more") + turns(None, "rejected", "u:x")
    rows += [(4, "chosen", 0, "a", "z"), (4, "chosen", 0, "a", None)]
    rows += [(4, "chosen", None, None, "n")]
    rows += [(4, None, 0, "a", "neither"), (5, "rejected", 0, "a", "x" * 2_000_000)]
    actual = format_preferences(
        table(spark, rows[::-1], SCHEMA), COMPACT_TEMPLATE
    ).collect()
    prompt = "[u:hi][a:yo][u:2+2]"
    long_response = "x" * 2_000_000 + "]"
    assert {row.pair_id: to_example_tuple(row) for row in actual} == {
        1: (
            prompt,
            "[a:4😀][u:ok][a:bye]",
            "[a:5][u:ok]",
            ["4😀]", "bye]"],
            ["5]"],
            True,
        ),
        2: ("[u:same][a:same]", "", "", [], [], False),
        3: ("", "[u:x][a:y]", "[s:x][a:y]", ["y]"], ["y]"], True),
        None: ("[u:x]", "[a:more]", "", ["more]"], [], False),
        4: ("", "[?:n][a:][a:z]", "", ["]", "z]"], [], False),
        5: ("", "", f"[a:{long_response}", [], [long_response], False),
    }


@pytest.mark.usefixtures("any_size")
def test_long_pair_is_split_into_parts_without_losing_turns(spark):
    rows = turns(None, "chosen", "u:0 a:1 u:2 a:good u:4 a:5 u:6")
    rows += turns(None, "rejected", "u:0 a:1 u:2 a:bad u:4 a:5")
    parts_df = format_preferences(
        table(spark, rows, SCHEMA), COMPACT_TEMPLATE, turns_per_part=2
    ).orderBy("part")
    assert parts_df.select("prompt", "chosen", "rejected").collect() == [
        ("[u:0][a:1]", "", ""),
        ("[u:2]", "[a:good]", "[a:bad]"),
        ("", "[u:4][a:5]", "[u:4][a:5]"),
        ("", "[u:6]", ""),
    ]


def test_turn_numbers_are_used_only_for_ordering(spark):
    rows = [
        (1, "chosen", 1_700_000_000, "u", "q"),
        (1, "chosen", 1_700_009_000, "a", "yes"),
    ]
    rows += turns(1, "rejected", "u:q a:no")
    [row] = format_preferences(table(spark, rows, SCHEMA), COMPACT_TEMPLATE).collect()
    assert to_example_tuple(row) == (
        "[u:q]",
        "[a:yes]",
        "[a:no]",
        ["yes]"],
        ["no]"],
        True,
    )


@pytest.mark.usefixtures("any_size")
def test_pair_with_duplicate_turn_numbers_is_split_into_bounded_parts(spark):
    messages = [((None, 0, 1)[i // 400], "a", f"{i:04}") for i in range(1000)]
    rows = [(7, "chosen", *turn) for turn in messages * 2] + turns(
        8, "chosen", "u:short"
    )
    rows += [(7, "rejected", *turn) for turn in messages[:650] + messages[651:]]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        examples_df = format_preferences(
            table(spark, rows, SCHEMA), COMPACT_TEMPLATE, turns_per_part=100
        )
        *parts, short_pair = examples_df.orderBy("pair_id", "part").collect()

    rendered = [f"[a:{text}]" for _, _, text in messages]
    expected = {
        "prompt": rendered[:650],
        "chosen": rendered[650:],
        "rejected": rendered[651:],
    }
    for column, expected_turns in expected.items():
        assert "".join(part[column] for part in parts) == "".join(expected_turns)
    assert [(part.prompt + part.chosen).count("[") for part in parts] == [100] * 10
    assert (short_pair.part, short_pair.chosen) == (0, "[u:short]")


def test_default_template_is_chatml_and_plan_has_no_python_udfs(spark, capsys):
    rows = turns(1, "chosen", "user:q assistant:yes") + turns(
        1, "rejected", "user:q assistant:no"
    )
    examples_df = format_preferences(table(spark, rows, SCHEMA))
    [row] = examples_df.collect()
    assert row.prompt == "<|im_start|>user\nq<|im_end|>\n"
    assert to_example_tuple(row)[3:5] == (["yes<|im_end|>\n"], ["no<|im_end|>\n"])
    examples_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert format_preferences(table(spark, [], SCHEMA)).collect() == []
