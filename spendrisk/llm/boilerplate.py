"""Remove boilerplate lines shared by many sites, using only built-in Spark functions.

Menus, cookie notices and licence lines appear across sites, unlike a line that a single site repeats
a million times, so lines are classified by their distinct site count. Texts are split on line feeds,
and lines are compared by a 64-bit hash after trimming leading and trailing whitespace.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.llm.documents import ROW_KEY, with_row_key, left_join_on_row_key
from spendrisk.llm.workspace import TempWorkspace, persist_for_session
from spendrisk.operators.joins import join_lookup

MIN_SITES = 10
SKETCH_BITS = 10

# Estimates more than this many standard errors from the threshold skip the exact count.
_ERROR_MARGIN_SIGMAS = 8
_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from `text`, keeping every row.

    `with_counts` adds or replaces `n_lines` and `n_removed`; other columns pass through. Blank lines
    are always kept. A null text stays null and counts as zero lines, and a text with all its lines
    removed becomes empty. Rows with a null site do not contribute to site counts but are still
    cleaned, as are rows with a null or duplicate `doc_id`.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    with TempWorkspace(docs.sparkSession) as workspace:
        lines = workspace.store(_explode_lines(docs, site_col))
        hashes = workspace.store(
            _find_boilerplate_hashes(lines, min_sites, sketch_bits, workspace)
        )
        boilerplate_lines = join_lookup(
            lines, hashes, ["line_hash"], "inner", hashes.count()
        )
        removal_masks = persist_for_session(_build_removal_masks(boilerplate_lines))

    extra_cols = [
        name for name in docs.columns if name.lower() not in ("doc_id", "text")
    ]
    # Pack the extra columns into a struct to avoid name collisions; its first field is a placeholder.
    extra_struct = F.struct(
        F.lit(0).alias("text"), *(docs[_quote_identifier(name)] for name in extra_cols)
    )
    joined = left_join_on_row_key(
        with_row_key(docs, extra_struct.alias("others")), removal_masks
    )
    text_lines = F.split("text", "\n")
    retained_lines = F.filter(
        text_lines, lambda _, i: ~F.get("goes", i).eqNullSafe(True)
    )
    core_exprs = {
        "doc_id": F.col("doc_id"),
        "text": F.when(F.isnull("goes"), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
    }
    count_exprs = {"n_lines": F.array_size(text_lines), "n_removed": F.col("n_removed")}
    count_exprs = count_exprs if with_counts else {}
    retained_cols = [name for name in docs.columns if name.lower() not in count_exprs]
    return joined.select(
        *(
            core_exprs.get(name.lower(), F.col("others")[name]).alias(name)
            for name in retained_cols
        ),
        *(
            F.coalesce(expr, F.lit(0)).cast("bigint").alias(name)
            for name, expr in count_exprs.items()
        ),
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return the row key, line index, line hash and site hash of every non-blank line."""
    keyed_docs = with_row_key(docs, F.col(site_col).cast("string").alias("site"))
    exploded = F.posexplode(F.split("text", "\n")).alias("number", "line")
    lines = keyed_docs.select(*ROW_KEY, "site", exploded)
    trimmed_line = F.btrim("line", F.lit(_TRIM_CHARS))
    return lines.filter(trimmed_line != "").select(
        *ROW_KEY,
        "number",
        F.xxhash64(trimmed_line).alias("line_hash"),
        F.when(F.isnotnull("site"), F.xxhash64("site")).alias("site"),
    )


def _build_removal_masks(boilerplate_lines: DataFrame) -> DataFrame:
    """Build a boolean removal mask (`goes`) for each affected row, ending at its last removed line."""
    indices = boilerplate_lines.groupBy(*ROW_KEY).agg(
        F.expr("sort_array(collect_set(number)) AS numbers")
    )
    segments_expr = """transform(numbers, (number, i) ->
        array_append(array_repeat(false, number - coalesce(get(numbers, i - 1), -1) - 1), true))"""
    mask_expr = f"flatten({segments_expr}) AS goes"
    return indices.selectExpr(*ROW_KEY, "size(numbers) AS n_removed", mask_expr)


def _find_boilerplate_hashes(
    lines: DataFrame, min_sites: int, sketch_bits: int, workspace: TempWorkspace
) -> DataFrame:
    """Return the hashes of lines that appear on at least `min_sites` distinct sites.

    Each task shuffles one HyperLogLog sketch per distinct line, however often the line occurs. Only
    lines with an estimate near the threshold are counted exactly, and by construction these have
    few sites.
    """
    margin = 1 + min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)
    occurrences = lines.filter("site IS NOT NULL").select("line_hash", "site")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    site_counts = occurrences.groupBy("line_hash").agg(estimate.alias("n_sites"))
    candidates = workspace.store(
        site_counts.filter(F.col("n_sites") >= min_sites - margin)
    )

    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline = candidates.filter(~is_above_margin).select("line_hash")
    verified = (
        join_lookup(occurrences, borderline, ["line_hash"], "inner", borderline.count())
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).unionByName(verified).select("line_hash")
