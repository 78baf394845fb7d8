"""Scalar column expressions: flags, trimming, integer text and code files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing spaces and tabs; code files pad their fields with both.
_BLANK_EDGES = r"^[ \t]+|[ \t]+$"
# A whole-string signed decimal integer (\z so a trailing newline never passes).
_INTEGER = r"\A[+-]?[0-9]+\z"
_DIGITS = r"\A[0-9]+\z"


def completed() -> Column:
    """True for a flight that was neither cancelled nor diverted.

    Written as two equalities so that the predicate reaches the Parquet scan
    as pushed filters.
    """
    return (F.col("cancelled") == F.lit(False)) & (F.col("diverted") == F.lit(False))


def trim_blank(col: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (Spark's trim leaves tabs)."""
    return F.regexp_replace(_as_col(col), _BLANK_EDGES, "")


def is_all_digits(col: Column | str) -> Column:
    """True when the whole string is one or more ASCII digits."""
    return _as_col(col).rlike(_DIGITS)


def integer_text(col: Column | str, trim: bool = False) -> Column:
    """The value of a string holding a signed 32-bit integer, else null."""
    text = trim_blank(col) if trim else _as_col(col)
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def description_part(description: Column | str, index: int) -> Column:
    """Part ``index`` (0-based) of a colon-separated description, trimmed.

    Null when the description has fewer parts.
    """
    parts = F.split(_as_col(description), ":", -1)
    return trim_blank(F.get(parts, F.lit(index)))


def departure_hour(crs_dep_time: Column | str) -> Column:
    """Scheduled departure hour 0-23 from ``hhmm`` text; ``2400`` (midnight) is hour 0.

    Null when the text is not a time of day.
    """
    hhmm = _as_col(crs_dep_time).try_cast("int")
    return F.when(hhmm.between(0, 2400) & (hhmm % 100 < 60), F.floor(hhmm / 100) % 24).cast("int")


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
