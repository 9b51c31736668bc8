"""Place-name reductions and whole-string pattern matching against them.

Free-text locations are matched to gazetteer names read as case-insensitive
``LIKE`` patterns: ``%`` matches any run, ``_`` one character, and a
backslash makes the next character literal. Nothing is added around the
name, so the whole location must match.

Spark cannot plan a pattern join as anything but a nested loop, so the names
are split by shape and each group gets an equi-join key:

* plain names (no unescaped wildcard) join on the lower-cased literal text;
* names with ``_`` but no ``%`` match texts of exactly their length, so they
  join on (length, first character), or (length, last character) when the
  first is a wildcard, or length alone when both ends are wildcards;
* names with ``%`` join on the first character when it is literal, else on
  the last character;
* names with ``%`` and wildcards at both ends carry no anchor; they join on a
  literal piece of the name. Only names of nothing but wildcards meet every text.

All matching runs on the distinct location texts, never on repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoferry.operators.sizing import broadcast_if_small

# Marker placed before each escaped character while names are analysed; it
# cannot occur in text that reached us through Parquet strings as a name.
_ESC = "\u0000"


def place_name_averages(places: DataFrame) -> DataFrame:
    """One row per exact name with the mean of its non-null coordinates."""
    return places.groupBy("geographical_name").agg(
        F.avg("latitude").alias("average_lat"), F.avg("longitude").alias("average_lon"))


def first_per_name(places: DataFrame) -> DataFrame:
    """The gazetteer row with the smallest id for each exact name.

    ``min_by`` aggregates partially on each executor before the shuffle, so a
    name repeated millions of times never lands whole in one task.
    """
    best = F.min_by(F.struct("geographical_name_id", "latitude", "longitude"), F.col("geographical_name_id"))
    return (places.where(F.col("geographical_name").isNotNull())
            .groupBy("geographical_name").agg(best.alias("_b"))
            .select("geographical_name", "_b.geographical_name_id", "_b.latitude", "_b.longitude"))


def pattern_parts(name: Column) -> dict[str, Column]:
    """Analyse a name read as a LIKE pattern with backslash escapes."""
    marked = F.regexp_replace(name, r"(?s)\\(.)", _ESC + "$1")
    marked = F.regexp_replace(marked, r"\\$", _ESC + r"\\")
    wild = marked.rlike("(^|[^" + _ESC + "])[%_]")
    literal = F.regexp_replace(marked, _ESC, "")
    spark_pattern = F.regexp_replace(F.regexp_replace(marked, _ESC + r"([%_\\])", r"\\$1"), _ESC, "")
    first_literal = ~marked.rlike(r"^[%_]")
    first_char = F.when(F.substring(marked, 1, 1) == _ESC, F.substring(marked, 2, 1)).otherwise(F.substring(marked, 1, 1))
    last_literal = ~marked.rlike("(^|[^" + _ESC + "])[%_]$")
    last_char = F.substring(marked, -1, 1)
    open_ = marked.rlike("(^|[^" + _ESC + "])%")
    units = F.length(F.regexp_replace(F.regexp_replace(marked, "(?<!" + _ESC + ")%", ""), _ESC, ""))
    piece = F.coalesce(*(F.nullif(F.regexp_extract(marked, f"[^%_{_ESC}]{{{n}}}", 0), F.lit("")) for n in (3, 1)))
    return {"piece": piece, "wild": wild, "literal": literal, "pattern": spark_pattern, "open": open_, "units": units,
            "first_literal": first_literal, "first_char": F.lower(first_char),
            "last_literal": last_literal, "last_char": F.lower(last_char)}


def _by_piece(texts: DataFrame, patterns: DataFrame, like: Column) -> DataFrame:
    """Matches of patterns without a fixed start or end, by a literal piece of three characters or one.

    A pattern of wildcards alone has none and matches every text that is long enough. Few names are such patterns, so
    they are sent to the texts: a shuffle would carry each text once for each of its pieces.
    """
    letters = F.split("_tl", "")
    runs = F.transform(F.sequence(F.lit(1), F.size("_letters")), lambda i: F.array_join(F.slice("_letters", i, 3), ""))
    keyed = (texts.withColumn("_letters", letters)
             .withColumn("_p_piece", F.explode(F.array_distinct(F.concat("_letters", runs)))).drop("_letters"))
    found = keyed.join(broadcast_if_small(patterns.where(F.col("_p_piece").isNotNull())), "_p_piece").where(like)
    every = texts.join(broadcast_if_small(patterns.where(F.col("_p_piece").isNull())), like)
    return found.unionByName(every, allowMissingColumns=True)


def ilike_matches(texts: DataFrame, text_col: str, names: DataFrame, name_col: str) -> DataFrame:
    """(text, every ``names`` row whose name matches it as a pattern).

    ``texts`` should hold distinct texts; nulls match nothing. Returns the
    text column plus all columns of ``names``.
    """
    t = texts.select(text_col).where(F.col(text_col).isNotNull())
    t = t.withColumn("_tl", F.lower(F.col(text_col)))
    # Lower-casing can change a name's length, so its parts are those of the lower-case name.
    parts = pattern_parts(F.lower(F.col(name_col)))
    n = names.where(F.col(name_col).isNotNull())
    for k, v in parts.items():
        n = n.withColumn(f"_p_{k}", v)
    payload = [c for c in names.columns]

    plain = n.where(~F.col("_p_wild")).withColumn("_tl", F.lower(F.col("_p_literal")))
    plain_hits = t.join(broadcast_if_small(plain.select("_tl", *payload)), "_tl")

    wild = n.where(F.col("_p_wild")).withColumn("_p_pattern_l", F.lower(F.col("_p_pattern")))
    like = F.expr("_tl LIKE _p_pattern_l")
    anchor = (F.when(F.col("_p_first_literal"), F.concat(F.lit("f"), F.col("_p_first_char")))
              .when(F.col("_p_last_literal"), F.concat(F.lit("l"), F.col("_p_last_char")))
              .otherwise(F.lit("-")))
    wild = wild.withColumn("_k", anchor)
    # Texts offer every anchor they could meet: first character, last
    # character, or none.
    keyed = t.withColumn("_len", F.length("_tl")).withColumn("_k", F.explode(F.array(
        F.concat(F.lit("f"), F.substring(F.col("_tl"), 1, 1)), F.concat(F.lit("l"), F.substring(F.col("_tl"), -1, 1)),
        F.lit("-"))))

    fixed = wild.where(~F.col("_p_open")).select(F.col("_p_units").alias("_len"), "_k", "_p_pattern_l", *payload)
    fixed_hits = keyed.join(broadcast_if_small(fixed), ["_len", "_k"]).where(like)

    opened = wild.where(F.col("_p_open"))
    anchored = opened.where(F.col("_k") != "-").select("_k", "_p_units", "_p_pattern_l", *payload)
    open_hits = (keyed.join(broadcast_if_small(anchored), "_k")
                 .where((F.col("_len") >= F.col("_p_units")) & like))
    loose = opened.where(F.col("_k") == "-").select("_p_piece", "_p_pattern_l", *payload)
    loose_hits = _by_piece(t, loose, like)
    cols = [text_col, *payload]
    return (plain_hits.select(*cols).unionByName(fixed_hits.select(*cols))
            .unionByName(open_hits.select(*cols)).unionByName(loose_hits.select(*cols)))
