"""Parsing monthly flight extract lines into typed flights.

Extract lines are comma-separated. A double quote switches quoting on or off
and is removed; inside quotes a comma is data. Two quoting dialects exist:
in ``backslash`` (the extracts' own) a backslash inside quotes takes the next
character literally; in ``excel`` a doubled quote inside quotes is one quote
and a backslash is ordinary. Outside quotes a backslash is always ordinary.
Lines end in a trailing comma, so a full row has 21 fields, and some files end
every line in a carriage return, which is dropped.

A *data* line has an all-digit first field. Headers (first field ``Year`` in
any case) and blank lines are skipped. Any other line is quarantined with a
reason: ``not_data`` (first field not all digits), ``short_row`` (fewer than
20 fields) or ``bad_integer`` (a non-integer in fields 1-4, 6 or 9-14).

The parse is a chain of JVM regular expressions with no Python on the
executors; plain lines (no quoted commas, quotes or escapes) skip the
quote-aware part and are split on commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import integer_text, is_all_digits
from tarmac.sources.tables import EXTRACT_FIELDS

# One field with the comma before it: runs of characters other than comma and
# quote, or quoted sections (a backslash inside quotes escapes the next
# character; an unterminated quote runs to the end of the line). The line is
# given a leading comma, so every field match starts with its own separator:
# matches never overlap or come out empty, and a comma inside an unterminated
# quote never starts another field.
FIELD_PATTERN = r',(?:[^,"]++|"(?:[^"\\]++|\\[\s\S])*+(?:"|\\?\z))*+'
# The parts of one field: a quoted section or a run without quotes.
SEGMENT_PATTERN = r'"(?:[^"\\]++|\\[\s\S])*+(?:"|\\?\z)|[^"]++'
# Inside a quoted section (opening quote already removed): an escape pair,
# the closing quote, or a dangling backslash at the end.
UNESCAPE_PATTERN = r'\\([\s\S])|"\z|\\\z'
# The same three patterns for Excel quoting, where "" inside quotes is a quote.
EXCEL_FIELD_PATTERN = r',(?:[^,"]++|"(?:[^"]++|"")*+(?:"|\z))*+'
EXCEL_SEGMENT_PATTERN = r'"(?:[^"]++|"")*+(?:"|\z)|[^"]++'
EXCEL_UNESCAPE_PATTERN = r'"(")|"\z'
DIALECTS = {
    "backslash": (FIELD_PATTERN, SEGMENT_PATTERN, UNESCAPE_PATTERN),
    "excel": (EXCEL_FIELD_PATTERN, EXCEL_SEGMENT_PATTERN, EXCEL_UNESCAPE_PATTERN),
}

# A plain data line: an all-digit first field, integers of at most nine digits
# where integers belong, and every other field either unquoted or quoted
# without commas, quotes or backslashes inside, for at least 20 fields, with
# no quote at all after the 20th. Such a
# line is data under the full rules, and removing its quotes then splitting on
# commas gives its fields, so the quote-aware parser is needed only for the
# other lines.
_ANY = r'(?:[^,"]*+|"[^"\\,]*+")'
_INT = r"[+-]?[0-9]{1,9}"
PLAIN_DATA_PATTERN = (r"\A[0-9]{1,9}" + f",{_INT}" * 3 + f",{_ANY},{_INT}" + f",{_ANY}" * 2
                      + f",{_INT}" * 6 + f",{_ANY}" * 6 + r'(?:,[^"]*+)?\z')

# 0-based positions of the fields that must hold integers.
INTEGER_POSITIONS = [0, 1, 2, 3, 5, 8, 9, 10, 11, 12, 13]
MIN_FIELDS = 20

QUARANTINE_REASONS = ("not_data", "short_row", "bad_integer")


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)
                  ).otherwise(line)


def _patterns(dialect: str) -> tuple[str, str, str]:
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {', '.join(DIALECTS)}, not {dialect!r}")
    return DIALECTS[dialect]


def _clean_field(field: Column, dialect: str = "backslash") -> Column:
    _, segment, unescape = _patterns(dialect)
    segments = F.regexp_extract_all(field, F.lit(segment), 0)
    cleaned = F.transform(
        segments,
        lambda s: F.when(
            s.startswith('"'),
            F.regexp_replace(F.substring(s, 2, 1 << 30), unescape, "$1"),
        ).otherwise(s),
    )
    return F.when(F.instr(field, '"') == 0, field).otherwise(F.array_join(cleaned, ""))


def split_fields(line: Column, dialect: str = "backslash") -> Column:
    """The fields of a line as an array of strings, quotes and escapes resolved."""
    field, _, _ = _patterns(dialect)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(field), 0)
    # Drop each match's leading separator, then resolve quotes and escapes.
    return F.transform(raw, lambda f: _clean_field(F.substring(f, 2, 1 << 30), dialect))


def is_plain_data(line: Column) -> Column:
    """True for a line matching :data:`PLAIN_DATA_PATTERN`."""
    return line.rlike(PLAIN_DATA_PATTERN)


def split_plain(line: Column) -> Column:
    """The fields of a plain data line: quotes removed, split on every comma."""
    return F.split(F.replace(line, F.lit('"'), F.lit("")), ",", -1)


def line_fields(line: Column, dialect: str = "backslash") -> Column:
    """The fields of any line: the plain split where it applies, else the full parse.

    Plain lines hold no backslash or quote inside quotes, so both dialects
    split them alike.
    """
    return F.when(is_plain_data(line), split_plain(line)).otherwise(split_fields(line, dialect))


def classify_lines(lines: DataFrame, dialect: str = "backslash") -> DataFrame:
    """Add ``text`` (line without its carriage return), ``fields`` and ``kind``.

    ``kind`` is ``blank``, ``header``, ``data`` or a quarantine reason.
    """
    text = strip_carriage_return(F.col("line"))
    # The split is evaluated once per line by a one-row generator: a filter on
    # ``kind`` cannot be pushed below it, so the optimizer does not inline the
    # split into every reference of ``fields`` in the filter.
    split_once = F.inline(F.array(F.struct(text.alias("text"),
                                           line_fields(text, dialect).alias("fields"))))
    staged = lines.select(*lines.columns, split_once)
    first = F.get(F.col("fields"), 0)
    bad_integer = F.exists(
        F.array(*[F.lit(i) for i in INTEGER_POSITIONS]),
        lambda i: integer_text(F.get(F.col("fields"), i)).isNull(),
    )
    kind = (
        F.when(F.col("text").rlike(r"\A\s*\z"), F.lit("blank"))
        .when(F.lower(first) == "year", F.lit("header"))
        .when(first.isNull() | ~is_all_digits(first), F.lit("not_data"))
        .when(F.size("fields") < MIN_FIELDS, F.lit("short_row"))
        .when(bad_integer, F.lit("bad_integer"))
        .otherwise(F.lit("data"))
    )
    return staged.withColumn("kind", kind)


_DECIMAL = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def _delay(field: Column) -> Column:
    # A cast alone would also take texts such as 5d or 0x10p0.
    return F.when(field.rlike(_DECIMAL), field.try_cast("double").try_cast("bigint"))


def _flag(field: Column) -> Column:
    return ~field.eqNullSafe(F.lit("0.00"))


def _date(field: Column) -> Column:
    return F.when(field.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(field, "yyyy-MM-dd"))


def typed_flight_columns(fields: Column) -> list[Column]:
    """The twenty typed flight columns of a data line's field array."""
    def f(i: int) -> Column:
        return F.get(fields, i)

    typed = {
        "year": integer_text(f(0)),
        "month": integer_text(f(1)),
        "day_of_month": integer_text(f(2)),
        "day_of_week": integer_text(f(3)),
        "flight_date": _date(f(4)),
        "airline_id": integer_text(f(5)),
        "tail_number": f(6),
        "flight_number": f(7),
        "origin_airport_id": integer_text(f(8)),
        "origin_airport_seq_id": integer_text(f(9)),
        "origin_city_market_id": integer_text(f(10)),
        "dest_airport_id": integer_text(f(11)),
        "dest_airport_seq_id": integer_text(f(12)),
        "dest_city_market_id": integer_text(f(13)),
        "crs_dep_time": f(14),
        "dep_delay": _delay(f(15)),
        "crs_arr_time": F.when(f(16) != "", f(16)),
        "arr_delay": _delay(f(17)),
        "cancelled": _flag(f(18)),
        "diverted": _flag(f(19)),
    }
    return [typed[name].alias(name) for name in EXTRACT_FIELDS]


def parse_extract_lines(lines: DataFrame, dialect: str = "backslash") -> DataFrame:
    """Typed flights of the data lines, keyed by ``file_name`` and ``line_no``.

    Malformed and non-data lines are excluded; see :func:`quarantine_lines`.
    Repeated lines stay separate flights.
    """
    classified = classify_lines(lines, dialect).where(F.col("kind") == "data")
    return classified.select("file_name", "line_no", *typed_flight_columns(F.col("fields")))


def quarantine_lines(lines: DataFrame, dialect: str = "backslash") -> DataFrame:
    """Lines that are neither data, header nor blank, with the reason.

    Plain lines are data, so one cheap pattern test sets them aside and only
    the few other lines go through the full classification.
    """
    others = lines.where(~is_plain_data(strip_carriage_return(F.col("line"))))
    classified = classify_lines(others, dialect)
    return (classified.where(F.col("kind").isin(*QUARANTINE_REASONS))
            .select("file_name", "line_no", "line", F.col("kind").alias("reason")))
