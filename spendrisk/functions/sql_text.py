"""Spark SQL fragments shared by the column functions and operators.

Expressions are built as SQL strings because parsing one string takes a single JVM call, whereas a
tree of `Column` operators takes several per node.
"""

from collections.abc import Iterable

from spendrisk.config import DISTRESS_MCCS, EPSILON, GAMBLING_MCCS, DISCRETIONARY_MCCS

MICROS_PER_DAY = 86_400_000_000

IS_DISTRESS = f"mcc IN {DISTRESS_MCCS}"
IS_GAMBLING = f"mcc IN {GAMBLING_MCCS}"
IS_DISCRETIONARY = f"mcc IN {DISCRETIONARY_MCCS}"


def double(value: float) -> str:
    """Build a full-precision double literal. Without the `D` suffix, Spark parses a decimal."""
    return f"({float(value)!r}D)"


def string(value: object) -> str:
    """Build an escaped string literal."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def array(items: Iterable[object]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(map(str, items))})"


def stack(rows: Iterable[Iterable[str]], *aliases: str) -> str:
    """Build a `stack` generator that expands each input row into the given rows of expressions."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(aliases)})"


def round_for_comparison(value: str) -> str:
    """Round to nine decimal places so that floating-point error does not break ties."""
    return f"(rint(({value}) * 1e9) / 1e9 + 0D)"


def is_finite(value: str) -> str:
    """Build a predicate: true for finite values, false for NaN and infinity, null for null."""
    return f"abs({value}) < double('Infinity')"


def clip_to_range(value: str, low: object, high: object) -> str:
    """Clip a value to [low, high], preserving nulls."""
    return f"if({value} IS NULL, NULL, least(greatest({value}, {low}), {high}))"


def safe_denominator(value: str) -> str:
    """Replace an exact zero with `EPSILON` to avoid division by zero."""
    return f"if({value} = 0, {double(EPSILON)}, {value})"


def cents_to_dollars(cents: str) -> str:
    """Convert whole cents to dollars. Amounts are summed in cents to keep totals exact."""
    return f"({cents} / 100D)"


def full_days_between(start: str, end: str) -> str:
    """Count the complete 24-hour periods from `start` to a later timestamp `end`."""
    return f"((unix_micros({end}) - unix_micros({start})) div {MICROS_PER_DAY})"


def uniform(*keys: object) -> str:
    """Hash the keys to a uniform value in [0, 1), independent of row order and task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, keys))}), 11) / {double(2**53)})"


def constant_array(values: Iterable[float], element_type: str = "double") -> str:
    """Build a non-empty numeric array from one literal, keeping planning cheap at any length."""
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"
