"""Similarity join on Jaro distance without comparing all pairs.

Strings of lengths n and m within Jaro distance d match in at least
``k = ceil((2 - 3d) * n * m / (n + m))`` characters, and matched characters are
equal. Sort the characters of both strings in one fixed order: their first ``s``
common characters then lie among the first ``n - k + s`` of one string and the
first ``m - k + s`` of the other. Every string offers all choices of ``s`` from these,
so an equi-join on both lengths and the choice finds every true pair. Names of
usual length offer all but one or two of their characters, which few other names
share, however many there are. Names that swap syllables share their letters too, but take many edits to turn into each
other; Spark's own edit distance leaves these out. Exact distances are computed for the other pairs alone.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import comb

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from geoferry.functions.text import jaro_within_udf
from geoferry.operators.sizing import spread
from geoferry.session import materialize

MAX_DISTANCE = Fraction(1, 20)
# A string offers at most about so many choices for each length of a partner.
MAX_CHOICES = 300


def shared_choices(text: str, partner: int, max_distance: Fraction) -> set[str]:
    """What ``text`` offers to strings of ``partner`` characters: all choices of its first characters in fixed order."""
    n, share = len(text), 2 - 3 * max_distance
    matched = -(-share.numerator * n * partner // (share.denominator * (n + partner)))
    if matched > min(n, partner):
        return set()
    spare = max(n, partner) - matched
    size = matched
    while size > 1 and comb(spare + size, size) > MAX_CHOICES:
        size -= 1
    # Letters late in the alphabet are rare on the whole and tell strings apart best.
    first = sorted(text, reverse=True)[:n - matched + size]
    return set(first) if size == 1 else {"".join(c) for c in combinations(first, size)}


def _choices_udf(max_distance: Fraction):
    def choices(texts: pd.Series, partners: pd.Series) -> pd.Series:
        return pd.Series([list(shared_choices(t, m, max_distance)) for t, m in zip(texts, partners)], dtype=object)

    return pandas_udf(choices, "array<string>")


def _offered(strings: DataFrame, other_longest: int, max_distance: Fraction, is_left: bool) -> DataFrame:
    """(id, key) for every length a partner can have and every choice of characters."""
    keep = 1 - 3 * max_distance  # the shorter string has at least this part of the longer one's length

    def floored(value: Column, by: Fraction) -> Column:
        return F.floor(value * F.lit(by.numerator) / F.lit(by.denominator)).cast("int")

    n = F.length("_text")
    shortest, longest = -floored(-n, keep), F.least(floored(n, 1 / keep), F.lit(other_longest))
    lengths = strings.where(shortest <= longest).withColumn("_m", F.explode(F.sequence(shortest, longest)))
    choices = lengths.select("_id", n.alias("_n"), "_m", F.explode(_choices_udf(max_distance)("_text", "_m")).alias("_choice"))
    # Strings that differ may share a key by chance; their distance then tells them apart.
    return choices.select("_id", F.xxhash64(*(("_n", "_m") if is_left else ("_m", "_n")), "_choice").alias("_key"))


def candidate_pairs(left: DataFrame, right: DataFrame, max_distance: Fraction = MAX_DISTANCE) -> DataFrame:
    """Distinct pairs ``_a, _b`` of strings that share a choice of characters."""
    a, b = (materialize(df.select(F.col(col).alias("_text"), F.monotonically_increasing_id().alias("_id")))
            for df, col in ((left, "_a"), (right, "_b")))
    longest = [df.agg(F.max(F.length("_text"))).first()[0] or 0 for df in (a, b)]
    keys_a = _offered(spread(a), longest[1], max_distance, True).withColumnRenamed("_id", "_id_a")
    keys_b = _offered(spread(b), longest[0], max_distance, False).withColumnRenamed("_id", "_id_b")
    # Spark's estimate knows the strings, not how many keys they offer, so it must not choose to broadcast these.
    pairs = keys_a.join(keys_b.hint("merge"), "_key").select("_id_a", "_id_b").distinct()
    return pairs.join(a.toDF("_a", "_id_a"), "_id_a").join(b.toDF("_b", "_id_b"), "_id_b").select("_a", "_b")


def few_edits(max_distance: Fraction) -> Column:
    """Whether ``_a`` turns into ``_b`` by as few edits as Jaro ``max_distance`` allows.

    Take out the unmatched characters of one string, replace matched ones that are out of order and put in the unmatched
    ones of the other. With unmatched parts x / n and y / m, and 2t of k matched characters out of order, the distance
    is (x / n + y / m + t / k) / 3, so these x + y + 2t edits are at most 3 * distance * max(n, m, 2k).
    """
    n, m = F.length("_a"), F.length("_b")
    most = F.greatest(n, m, 2 * F.least(n, m)) * F.lit(3 * max_distance.numerator)
    return F.levenshtein("_a", "_b") <= F.floor(most / F.lit(max_distance.denominator))


def similar_pairs(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
                  max_distance: Fraction = MAX_DISTANCE) -> DataFrame:
    """Distinct (left text, right text, distance) pairs within Jaro ``max_distance``.

    Both inputs should hold distinct strings. Strings are compared as given
    (callers lower-case them for case-insensitive matching). From a distance of 1/3
    on, lengths no longer bound the search, so such limits are refused.
    """
    max_distance = Fraction(max_distance).limit_denominator(10_000)
    if not 0 <= max_distance < Fraction(1, 3):
        raise ValueError("max_distance must be at least 0 and below 1/3")
    a = left.select(F.col(left_col).alias("_a")).where(F.length("_a") > 0)
    b = right.select(F.col(right_col).alias("_b")).where(F.length("_b") > 0)
    close = candidate_pairs(a, b, max_distance).where(few_edits(max_distance))
    scored = close.withColumn("distance", jaro_within_udf(max_distance)("_a", "_b"))
    return scored.where("distance is not null").select(
        F.col("_a").alias(left_col), F.col("_b").alias(right_col), "distance")
