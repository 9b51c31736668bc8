"""Document fingerprints from closed syncmers, in built-in expressions only."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoferry.operators.sizing import broadcast_if_small
from geoferry.sources.tables import load_table

# Texts are read as units: words, those over eight characters in parts.
UNIT = r"[^\x20\x09-\x0D]{1,8}"
SPAN, INNER = 6, 2
# Ids are cut into ranges by so many measured bounds at most, and these evenly.
BOUNDS = 1024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for each element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column) -> Column:
    """Closed syncmers of a text: ``position`` (in units) and ``hash`` of each, as an array.

    Of all runs of ``SPAN`` units those are chosen whose smallest inner run of
    ``INNER`` units is the first or the last one. That depends on the run
    alone, so a passage has the same anchors wherever it stands. A text of
    fewer units is one anchor, one without units has none.
    """
    inner = SPAN - INNER + 1

    def chosen(units: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(units) - INNER + 1),
                             lambda i: F.xxhash64(*(F.element_at(units, i + k) for k in range(INNER))))

        def closed(small: Column) -> Column:
            def at_edge(i: Column) -> Column:
                return F.least(*(F.element_at(small, i + k) for k in range(inner))) == F.least(
                    F.element_at(small, i), F.element_at(small, i + inner - 1))

            return F.filter(F.sequence(F.lit(1), F.size(units) - SPAN + 1), at_edge)

        # The inner runs' hashes at every second place cover the whole run.
        return let(hashes, lambda small: F.transform(closed(small), lambda i: F.struct(
            i.alias("position"), F.hash(*(F.element_at(small, i + k) for k in range(0, inner, INNER))).alias("hash"))))

    def found(units: Column) -> Column:
        whole = F.array(F.struct(F.lit(1).alias("position"), F.hash(units).alias("hash")))
        return (F.when(F.size(units) >= SPAN, chosen(units)).when(F.size(units) > 0, whole)
                .otherwise(F.slice(whole, 1, 0)))

    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), found)


def likeness(one: Column, other: Column) -> Column:
    """Share of common anchors in all anchors of two texts (0 to 1), wherever they stand; two texts without any are alike."""
    def hashes(found: Column) -> Column:
        return F.transform(found, lambda a: a["hash"])

    return let(F.struct(F.size(F.array_intersect(hashes(one), hashes(other))).alias("both"), F.size(F.array_union(hashes(one), hashes(other))).alias("all")),
               lambda n: F.when(n["all"] == 0, 1.0).otherwise(n["both"] / n["all"]))


def as_text(found: Column) -> Column:
    """The hashes of all anchors in the order of the text. Equal texts have equal fingerprints."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.hex(a["hash"].cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def _bins(docs: DataFrame, rows: int = 2000) -> tuple[Column, DataFrame]:
    """A column that cuts ``doc_id`` into ranges of about ``rows`` documents, and the id that follows each range.

    However many ranges there are, only ``BOUNDS`` of their bounds are measured; between two of them ids are taken as evenly spread.
    """
    size = docs.where(F.col("doc_id").isNotNull()).agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    count = max(1, math.ceil(size["n"] / rows))
    coarse = min(BOUNDS, count)
    inner = docs.agg(F.percentile_approx("doc_id", [i / coarse for i in range(1, coarse)], 10 * coarse)).first()[0] if coarse > 1 else []
    low, high = (size["low"], size["high"] + 1) if size["n"] else (0, 1)
    edges = sorted({low, high, *(b for b in inner or [] if low < b < high)})
    fine = math.ceil(count / coarse)
    table = F.array(*(F.lit(e).cast("long") for e in edges))
    steps = F.array(*(F.lit(1 << k) for k in range(len(edges).bit_length() - 1, -1, -1)))
    # A binary search for the last edge that isn't above the id; the first never is.
    range_ = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step < len(edges) - 1) & (F.get(table, at + step) <= F.col("doc_id")), at + step).otherwise(at))
    part = let(range_, lambda at: at * fine + F.least(F.lit(fine - 1), F.floor(
        (F.col("doc_id") - F.get(table, at)) / (F.get(table, at + 1) - F.get(table, at)) * fine).cast("int")))
    # Rows without an id follow nothing; a hash spreads them.
    column = F.coalesce(F.when(F.col("doc_id").isNotNull(), part), -1 - F.pmod(F.xxhash64("text"), F.lit(count)).cast("int"))
    tops = docs.where(F.col("doc_id").isNotNull()).withColumn("_bin", column).groupBy("_bin").agg(F.max("doc_id").alias("_top"))
    follower = F.coalesce(F.lag("_top").over(Window.orderBy("_bin")), F.max("_top").over(Window.partitionBy()))
    return column, tops.select(F.col("_bin").alias("_of"), follower.alias("_top"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the same text with its second half taken from the next document.

    ``docs`` has ``doc_id, text``; the next document is the one with the next
    smaller id, after the smallest the largest. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, positions``: all anchors of a text, in order, are its fingerprint, and
    ``positions`` tells where they stand. Null texts are empty. Rows
    that repeat an id follow one another; rows without an id have no next document, which counts
    as an empty one. Other columns are ignored. Ids are cut into ranges of equal
    numbers, so each text is moved once, and no task sorts more than a range.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    column, followers = _bins(docs)
    # Texts are moved first: their anchors would add to what is moved.
    printed = docs.withColumn("_bin", column).repartition("_bin").withColumn("_print", anchors(F.col("text")))
    order = Window.partitionBy("_bin").orderBy(F.desc("doc_id"), F.xxhash64("text"))
    following = F.lead(F.struct("text", "_print")).over(order)
    # The last document of each range is followed by the first one of the range below.
    followers = broadcast_if_small(followers, F.lit(32))
    first = (docs.join(followers, F.col("doc_id") == F.col("_top")).groupBy("_of").agg(F.min("text").alias("text"))
             .select("_of", F.struct("text", anchors(F.col("text")).alias("_print")).alias("_first")))
    nothing = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<position:int,hash:int>>").alias("_print"))
    paired = (printed.withColumn("_next", following).join(first, F.col("_bin") == F.col("_of"), "left")
              .withColumn("_next", F.when(F.col("_bin") < 0, nothing).otherwise(F.coalesce("_next", "_first", nothing))))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring(F.col("_next.text"), F.lit(1), half))
    changed = paired.select("doc_id", size.cast("long").alias("n_chars"), "_print", F.col("_next._print").alias("_other"), edited.alias("_edited"))
    return (changed.withColumn("_changed", anchors(F.col("_edited")))
            .select("doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
                    as_text(F.col("_print")).alias("fingerprint"), as_text(F.col("_changed")).alias("edited_fingerprint"),
                    likeness(F.col("_print"), F.col("_changed")).alias("near_edited"),
                    likeness(F.col("_print"), F.col("_other")).alias("near_next"), F.col("_print.position").alias("positions")))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_next(load_table(spark, tables, "documents"))
