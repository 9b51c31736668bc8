"""Text helpers: GUID hex keys, parcel references and Jaro distance."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Parcel references in free text read "Private Land - Parcel ID: <id> - Legal Description: ...".
PARCEL_PREFIX = "Private Land - Parcel ID:"
PARCEL_SUFFIX = "- Legal Description:"
# The shortest text between prefix and suffix, within one line.
_PARCEL_RE = PARCEL_PREFIX + "([^\\n]*?)" + PARCEL_SUFFIX


def hex_key(binary: Column) -> Column:
    """Bytes as lower-case hex text (Spark's ``hex`` is upper-case)."""
    return F.lower(F.hex(binary))


def parcel_text(text: Column) -> Column:
    """The shortest text between the parcel prefix and suffix on one line,
    blanks trimmed; null when the text holds no such reference."""
    raw = F.regexp_extract(text, _PARCEL_RE, 1)
    return F.when(text.rlike(_PARCEL_RE), F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))


def parcel_id_9(parcel: Column) -> Column:
    """The reference with hyphens removed, kept only at exactly nine characters."""
    bare = F.regexp_replace(parcel, "-", "")
    return F.when(F.length(bare) == 9, bare)


def parcel_pid(id9: Column) -> Column:
    """The nine characters as an integer when they are all ASCII digits."""
    return F.when(id9.rlike("^[0-9]{9}$"), id9.cast("long"))


def jaro(a: str, b: str) -> tuple[int, int, int, int]:
    """(matches m, half-transposition count T, |a|, |b|) of the Jaro measure.

    Characters match when equal, unused and within the window
    ``max(0, max(|a|, |b|) // 2 - 1)``; a is scanned left to right and takes
    the first unused match in b. T counts positions where the matched
    characters, in order, differ (t = T / 2).
    """
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0, 0, la, lb
    window = max(0, max(la, lb) // 2 - 1)
    used = [False] * lb
    a_hits = []
    for i, ch in enumerate(a):
        lo, hi = max(0, i - window), min(lb, i + window + 1)
        for j in range(lo, hi):
            if not used[j] and b[j] == ch:
                used[j] = True
                a_hits.append(ch)
                break
    m = len(a_hits)
    if m == 0:
        return 0, 0, la, lb
    b_hits = [b[j] for j in range(lb) if used[j]]
    diff = sum(1 for x, y in zip(a_hits, b_hits) if x != y)
    return m, diff, la, lb


def _distance(m: int, diff: int, la: int, lb: int) -> float:
    return 1.0 - (m / la + m / lb + (m - diff / 2.0) / m) / 3.0 if m else 1.0


def _within(m: int, diff: int, la: int, lb: int, num: int, den: int) -> bool:
    if m == 0:
        return num >= den
    # (m/la + m/lb + (m - diff/2)/m) / 3 >= 1 - num/den, scaled by 6*la*lb*m*den
    return den * (2 * m * m * (la + lb) + la * lb * (2 * m - diff)) >= 6 * la * lb * m * (den - num)


def jaro_distance(a: str, b: str) -> float:
    return _distance(*jaro(a, b))


def jaro_within(a: str, b: str, num: int = 1, den: int = 20) -> bool:
    """Exact test of distance <= num/den in integer arithmetic (threshold included)."""
    return _within(*jaro(a, b), num, den)


def jaro_within_udf(max_distance: Fraction):
    """Jaro distance of each pair of strings within ``max_distance``, else null.

    The function is declared non-deterministic only so that Catalyst keeps it where it
    is written: filters on its result must not be pushed below the steps before it.
    """
    num, den = max_distance.numerator, max_distance.denominator

    def distances(a: pd.Series, b: pd.Series) -> pd.Series:
        matches = [jaro(x, y) for x, y in zip(a, b)]
        return pd.Series([_distance(*m) if _within(*m, num, den) else None for m in matches], dtype="float64")

    return pandas_udf(distances, T.DoubleType()).asNondeterministic()
