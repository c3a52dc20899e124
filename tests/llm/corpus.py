"""Helpers for the corpus tests. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendrisk.llm.queries import read_reference_sql
from spendrisk.sources.models import create_small_df
from spendrisk.sources.tables import get_table_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row_hash",
        "word",
        "count",
        "size",
        "key",
        "node",
        "parent",
        "lines",
        "removed",
        "ids",
    ),
    *(
        "score",
        "fold",
        "segments",
        "rare",
        "trains",
        "others",
        "site",
        "digest",
        "part",
        "a.b",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "12 + 3",
    "a\x0bb\x0cc\xa0d e\x1cf \x00",
    "ÉCOLE İ ß 😀",
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame with extra columns to expose column name collisions."""
    df = create_small_df(spark, list(rows), schema).repartition(2)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text, lang, source)` rows. Trailing fields are optional."""
    return table(spark, rows, "doc_id bigint, text string, lang string, source string")


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with random deletions, substitutions and insertions."""
    result = list(words)
    for word in random_words(rng, n_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice([[], [word], [word, result[index]]])
    return result


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on whitespace and optionally lowercase it, using ASCII rules only."""
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a `spendrisk.llm` reference query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{get_table_path(data_dir, table_name)}'"
            )
        return connection.sql(read_reference_sql(query_name)).to_arrow_table()
