"""Display formatting for profiles. `format_number` rounds half to even and ignores the locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_age(age: str) -> Column:
    """Format an age, e.g. `45 years`."""
    return F.expr(f"concat({age}, ' years')")


def format_dollars(amount: str) -> Column:
    """Format an amount in whole dollars, e.g. `$1,234`. Negatives that round to zero show `$0`."""
    return F.expr(f"concat('$', format_number(rint({amount}) + 0D, 0))")


def format_coordinates(latitude: str, longitude: str) -> Column:
    """Format coordinates, e.g. `40.70, -74.00`. Return null if either is null."""
    return F.expr(
        f"concat(format_number({latitude}, '0.00'), ', ', format_number({longitude}, '0.00'))"
    )
