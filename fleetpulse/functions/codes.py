"""Route and duty codes as the speed table stores them: numbers where the code is numeric."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
NUMERIC_CODE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def numeric_code(code: Column) -> Column:
    """The code read as a double (``"010"`` gives 10.0), or NULL when it is not a number.

    Codes such as ``N07``, ``E-3``, ``12/2`` or the empty string give NULL instead of failing
    the job, so one odd route code cannot stop the speed table.
    """
    return F.when(code.rlike(NUMERIC_CODE_PATTERN), code.try_cast("double"))


def strict_numeric_code(code: Column) -> Column:
    """Like :func:`numeric_code`, but a non-numeric code fails the query (ANSI cast)."""
    return F.when(code.isNotNull(), code.cast("double"))
