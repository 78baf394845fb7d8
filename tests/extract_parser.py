"""A plain-Python parser of extract lines, written from the format alone.

It reads one character at a time, so it shares nothing with the library's
regular-expression parser and serves as its brute-force check.
"""

from __future__ import annotations

import datetime as dt
import re

_SPACE = re.compile(r"[ \t\n\x0b\f\r]*")
_INTEGER = re.compile(r"[+-]?[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INTEGER_POSITIONS = [0, 1, 2, 3, 5, 8, 9, 10, 11, 12, 13]


def split(text: str, dialect: str = "backslash") -> list[str]:
    fields, current, quoted, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if quoted and dialect == "excel":
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                current.append('"')
                i += 2
                continue
            if ch == '"':
                quoted = False
            else:
                current.append(ch)
        elif quoted:
            if ch == "\\":
                if i + 1 < len(text):
                    current.append(text[i + 1])
                i += 2
                continue
            if ch == '"':
                quoted = False
            else:
                current.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
        i += 1
    fields.append("".join(current))
    return fields


def _int(text: str):
    if _INTEGER.fullmatch(text):
        value = int(text)
        if -2**31 <= value < 2**31:
            return value
    return None


def _delay(text: str):
    t = text.strip()
    if not _DECIMAL.fullmatch(t):
        return None
    return int(float(t))


def _date(text: str):
    if not _DATE.fullmatch(text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


def classify(line: str, dialect: str = "backslash") -> tuple[str, list[str]]:
    text = line[:-1] if line.endswith("\r") else line
    fields = split(text, dialect)
    if _SPACE.fullmatch(text):
        return "blank", fields
    if fields[0].lower() == "year":
        return "header", fields
    if not _DIGITS.fullmatch(fields[0]):
        return "not_data", fields
    if len(fields) < 20:
        return "short_row", fields
    if any(_int(fields[i]) is None for i in INTEGER_POSITIONS):
        return "bad_integer", fields
    return "data", fields


def typed(fields: list[str]) -> tuple:
    f = fields
    return (_int(f[0]), _int(f[1]), _int(f[2]), _int(f[3]), _date(f[4]), _int(f[5]), f[6], f[7],
            _int(f[8]), _int(f[9]), _int(f[10]), _int(f[11]), _int(f[12]), _int(f[13]), f[14],
            _delay(f[15]), f[16] if f[16] != "" else None, _delay(f[17]),
            f[18] != "0.00", f[19] != "0.00")
