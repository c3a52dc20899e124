"""Format chosen and rejected conversations for preference training using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.llm.workspace import TempWorkspace, persist_for_session
from spendrisk.operators.joins import join_lookup

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening + role + separator + text + closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.separator))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))

    def render(self, turns: Column) -> Column:
        rendered_turns = F.transform(
            turns, lambda turn: F.concat(self.header(turn), self.body(turn))
        )
        return F.array_join(rendered_turns, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the zero-based `[start, end)` character spans of the trained role in `render(turns)`."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + F.length(self.header(turn))
            end = start + F.length(self.body(turn))
            span = F.struct(start.alias("start"), end.alias("end"))
            appended = F.array_append(acc["spans"], span)
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(end.alias("end"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial_value = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate `(pair_id, side, turn, role, text)` rows into one training example per pair.

    `side` is `chosen` or `rejected`; rows with any other value belong to neither conversation. The
    longest common prefix of turns, compared by role and text, is rendered once as `prompt`. The
    remaining turns form the `chosen` and `rejected` completions, and `chosen_mask` and
    `rejected_mask` list the spans in them that contribute to the loss. A row is `trainable` if both
    masks are non-empty.

    Turn numbers are used only for ordering. Each output row holds at most `turns_per_part` turns
    per side. Longer pairs are split across rows, whose prompts and completions should be
    concatenated in `part` order.

    Input rows are deduplicated. Turns are sorted by number with nulls first, and ties are broken by
    role and text. A null text is treated as empty, a null role defaults to the template's
    `missing_role`, and rows with a null `pair_id` form one pair. Extra columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    rows = turns.select(
        F.struct("pair_id").alias("pair"),
        "side",
        "turn",
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    long_pairs = persist_for_session(_find_long_pairs(rows, turns_per_part))
    rows = join_lookup(rows, long_pairs, ["pair"], "left", long_pairs.count())
    unsplit_pairs = _collect_parts(
        rows.filter("is_long IS NULL").withColumn("part", F.lit(0))
    )
    split_pairs = _split_into_parts(rows.filter("is_long"), turns_per_part)
    parts = unsplit_pairs.unionByName(split_pairs, allowMissingColumns=True)

    turn_matches = F.zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = F.array_position(F.array_append(turn_matches, False), False) - 1
    is_after_fork = F.col("part") > F.col("fork_part")
    parts = parts.withColumn(
        "n_shared", F.when(is_after_fork, 0).otherwise(prefix_length).cast("int")
    )

    completions = {
        side: F.slice(side, F.col("n_shared") + 1, F.size(side)) for side in SIDES
    }
    examples = parts.select(
        "pair.pair_id",
        "part",
        F.col("n_shared").alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, F.col("n_shared"))).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(
            template.loss_spans(completions[side]).alias(f"{side}_mask")
            for side in SIDES
        ),
    )
    return examples.withColumn(
        "trainable", F.expr("size(chosen_mask) * size(rejected_mask) > 0")
    )


def _collect_parts(rows: DataFrame) -> DataFrame:
    """Group by pair and part, collecting each side's distinct turns into a sorted array."""

    def collect_turns(side: str) -> Column:
        side_turns = F.collect_set(
            F.when(F.col("side") == side, F.struct("turn", "role", "text"))
        )
        return F.transform(
            F.sort_array(side_turns), lambda turn: turn.dropFields("turn")
        ).alias(side)

    return rows.groupBy("pair", "part").agg(*map(collect_turns, SIDES))


def _find_long_pairs(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the pairs with more than `turns_per_part` rows on either side."""
    max_side_count = F.greatest(*(F.count_if(F.col("side") == side) for side in SIDES))
    is_long = (max_side_count > turns_per_part).alias("is_long")
    return rows.groupBy("pair").agg(is_long).filter("is_long")


def _split_into_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long pairs into parts and add `fork_part`, the first part in which the sides differ."""
    with TempWorkspace(rows.sparkSession) as workspace:
        indexed = _with_turn_positions(
            rows.filter(F.col("side").isin(*SIDES)).distinct(), workspace
        )
        parts = persist_for_session(
            _collect_parts(
                indexed.withColumn("part", F.expr(f"place DIV {turns_per_part}"))
            )
        )
    fork_parts = (
        parts.filter("chosen != rejected")
        .groupBy("pair")
        .agg(F.min("part").alias("fork_part"))
    )
    return join_lookup(parts, fork_parts, ["pair"])


def _with_turn_positions(rows: DataFrame, workspace: TempWorkspace) -> DataFrame:
    """Assign zero-based positions to each side's distinct turns without sorting a side in one task.

    Range partitions are numbered in parallel, and the window function runs only over their row counts.
    """
    sort_keys = ["pair", "side", "turn", "role", "text"]
    id_columns = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered = workspace.store(sorted_rows.withColumns(id_columns))
    slice_keys = ["pair", "side", "slice"]
    slice_stats = numbered.groupBy(*slice_keys).agg(
        F.expr("count(*) AS n"), F.expr("min(serial) AS first")
    )
    preceding_count_sql = "sum(n) OVER (PARTITION BY pair, side ORDER BY slice) - n"
    offsets = slice_stats.selectExpr(
        *slice_keys, f"{preceding_count_sql} - first AS shift"
    )
    return numbered.join(offsets, slice_keys).select(
        *sort_keys, F.expr("serial + shift AS place")
    )
