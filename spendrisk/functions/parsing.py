"""Parse amounts, timestamps and codes from raw strings. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendrisk.functions.sql_text import is_finite

# Spark's casts also accept `12d`, `nan` or `2024-1-1`, so validate the format with a regex first.
_MONEY_CHARS_PATTERN = r"^[-+.0-9eE$ ]+\z"
_DOLLARS_AND_CENTS_PATTERN = r"^[$]-?[0-9]{1,13}[.][0-9][0-9]\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d([.]\d{1,6})?)?"
_ISO_OFFSET_PATTERN = r"(Z|[-+]([01]\d|2[0-3]):[0-5]\d)\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"^\d\d\d\d-\d\d-\d\d({_ISO_TIME_PATTERN}({_ISO_OFFSET_PATTERN})?)?\z"
)
_MCC_PATTERN = r"^ *[0-9]{1,9} *\z"
_DECIMAL_INTEGER_PATTERN = r"^(-?[0-9]+)[.]0*\z"


def parse_money(text: str) -> Column:
    """Parse dollars from strings such as `$-77.00` or `1.2e+03`; `$1,200` and `inf` become null."""
    value = f"try_cast(replace({text}, '$', '') AS double)"
    is_valid = f"{text} RLIKE r'{_MONEY_CHARS_PATTERN}' AND {is_finite(value)}"
    return F.expr(f"if({is_valid}, {value}, NULL)")


def parse_amount(text: str) -> Column:
    """Parse any amount that `parse_money` accepts into dollars, rounded to the nearest cent."""
    return _parse_amount(text, usual="{} / 100D", exact="double({})", beyond="{}")


def parse_cents(text: str) -> Column:
    """Parse an amount into whole cents, as a 38-digit decimal so that sums are exact.

    An amount that overflows the decimal range fails the job, since totals would be unreliable.
    """
    overflow_error = (
        "raise_error(concat('the amount ', {}, ' is too large to be summed exactly'))"
    )
    return _parse_amount(
        text, "cast({} AS decimal(38))", "cast({} * 100 AS decimal(38))", overflow_error
    )


def _parse_amount(text: str, usual: str, exact: str, beyond: str) -> Column:
    """Parse an amount and substitute it into one of three SQL templates.

    `usual` is the fast path for the common `$12.34` format and receives whole cents. For other
    formats, `exact` receives decimal dollars, or `beyond` receives a double on decimal overflow.
    """
    numeric_text = f"replace({text}, '$', '')"
    value = f"try_cast({numeric_text} AS double)"
    return F.expr(f"""
        CASE
            WHEN {text} RLIKE r'{_DOLLARS_AND_CENTS_PATTERN}'
                THEN {usual.format(f"bigint(replace(substr({text}, 2), '.', ''))")}
            WHEN {text} NOT RLIKE r'{_MONEY_CHARS_PATTERN}' THEN NULL
            WHEN abs({value}) < 1e-3 THEN 0
            WHEN abs({value}) < 1e34 THEN {exact.format(f"try_cast({numeric_text} AS decimal(36, 2))")}
            WHEN {is_finite(value)} THEN {beyond.format(value)}
        END""")


def parse_time(text: str) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp. Other formats and invalid values become null."""
    return F.expr(
        f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp), NULL)"
    )


def parse_iso_time(text: str) -> Column:
    """Parse an ISO 8601 date, with an optional time and UTC offset, into a timestamp.

    The time defaults to midnight and the offset to UTC. Results outside years 1 to 9999 are null.
    """
    # In a string that matches the pattern, an offset such as `+05:30` is the last six characters.
    sign = f"substr({text}, -6, 1)"
    has_offset = f"length({text}) > length('yyyy-MM-dd') AND {sign} IN ('+', '-')"
    hours = f"try_cast(substr({text}, -6, 3) AS int)"
    minutes = f"try_cast({sign} || substr({text}, -2) AS int)"
    local_time = (
        f"if({has_offset}, left({text}, length({text}) - 6), replace({text}, 'Z', ''))"
    )
    utc_offset = f"if({has_offset}, 60 * {hours} + {minutes}, 0) * INTERVAL '1' MINUTE"
    utc_time = f"(try_cast({local_time} AS timestamp) - {utc_offset})"
    # Spark reparses the string for each use of `utc_time`, so only range-check the boundary years.
    is_safe_year = f"left({text}, 4) NOT IN ('0000', '0001', '9999')"
    valid_time = (
        f"if({is_safe_year} OR year({utc_time}) BETWEEN 1 AND 9999, {utc_time}, NULL)"
    )
    return F.expr(f"if({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', {valid_time}, NULL)")


def parse_category_code(text: str) -> Column:
    """Parse a merchant category code of one to nine digits, e.g. `0742` becomes 742."""
    return F.expr(f"if({text} RLIKE r'{_MCC_PATTERN}', try_cast({text} AS int), NULL)")


def parse_integer(text: str, integer_type: str) -> Column:
    """Parse an integer from `5411`, or from `5411.0` as some tools write columns with nulls."""
    digits = f"nullif(regexp_extract({text}, r'{_DECIMAL_INTEGER_PATTERN}'), '')"
    return F.expr(
        f"try_cast(if(contains({text}, '.'), {digits}, {text}) AS {integer_type})"
    )


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinity with null."""
    return F.expr(f"if({is_finite(value)}, {value}, NULL)")
