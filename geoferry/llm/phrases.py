"""Find phrases whose words stand together more often than apart, by prefix-free parsing.

Texts are parsed into chunks that begin wherever the next word's hash says so, and
reach over the start of the following chunk. Repeated text gives the same chunks, so each
distinct chunk is kept once with its frequency, and phrases are counted inside
these chunks. A phrase belongs to the chunk in which it starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoferry.llm.text import stored
from geoferry.llm.words import Words, mixed
from geoferry.session import ship_package
from geoferry.sources.tables import load_table

LONGEST = 4
# About one word in so many begins a chunk.
CHUNK = 12
# Texts in bytes: A-Z become lower case, a tab a space, and all that ends a piece of text a line break.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[9] = 32
PLAIN[list(b".,;:!?\x0b\x0c\r")] = 10
# Texts are parsed so many bytes at a time, and phrases summed up so many at a time.
BYTES_AT_ONCE, PHRASES_AT_ONCE = 1 << 20, 1 << 21
# A filter of so many bits tells which phrases may be frequent. It is the one thing sent to all tasks, 16 MB at any corpus size.
FILTER_BITS = 1 << 27

# Twice the part of both halves' occurrences that are the phrase's, in millionths; the product may pass 64 bits.
SCORE = "cast(cast(a as decimal(20)) * 2000000 as decimal(38)) div cast(cast(l as decimal(20)) + r as decimal(38))"


def dictionary(docs: DataFrame) -> DataFrame:
    """``lang, chunk, starts, times``: every distinct chunk of whole texts with its frequency.

    ``starts`` is the number of words that belong to the chunk; the others, at most ``LONGEST - 1``, are also the
    first ones of the next. Punctuation and line breaks end a chunk. A-Z are lower-cased, a null language reads ``und``.
    """
    ship_package(docs.sparkSession)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null(b"")
            ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
            cuts = np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
                data = PLAIN[np.frombuffer(b"\n".join(texts[low:high].to_pylist()), np.uint8)]
                words, text = Words(data), data.tobytes()
                if not len(words.starts):
                    continue
                first = np.flatnonzero((np.diff(words.lines, prepend=-1) != 0) | (words.hashes % np.uint64(CHUNK) == 0))
                after = np.append(first[1:], len(words.starts))
                last = np.minimum(after + LONGEST - 1, words.line_ends[first])
                begins, stops = words.starts[first], words.ends[last - 1]
                letters = np.append(0, np.cumsum(words.ends - words.starts))
                single = stops - begins - (letters[last] - letters[first]) == last - first - 1
                chunks = [text[a:b] if tidy else b" ".join(text[a:b].split()) for a, b, tidy in zip(begins.tolist(), stops.tolist(), single.tolist())]
                owner = low + np.searchsorted(ends[low:high] - (ends[low - 1] if low else 0), begins, "right")
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(owner)), pa.array(chunks, pa.binary()), pa.array((after - first).astype(np.int32))],
                                                 ["lang", "chunk", "starts"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(parse, "lang string, chunk binary, starts int").groupBy("lang", "chunk", "starts").agg(F.count("*").alias("times"))


class Phrases:
    """All phrases of 1 to ``LONGEST`` words in some chunks, as hashes with the places of their words."""

    def __init__(self, batch: pa.RecordBatch):
        self.text = b"\n".join(batch["chunk"].to_pylist())
        self.words = Words(np.frombuffer(self.text, np.uint8))
        number, lines = np.arange(len(self.words.starts)), self.words.lines
        self.left = self.words.line_ends - number  # words up to the chunk's end
        first = np.searchsorted(lines, lines)
        self.own = number - first < batch["starts"].to_numpy()[lines]
        named = batch["lang"].dictionary_encode()
        self.langs = named.dictionary.to_pylist()
        self.lang = named.indices.to_numpy()[lines]
        self.salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.langs], np.uint64)[self.lang]
        self.times = batch["times"].to_numpy()[lines]

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start, the chunk's last ones included, and their hashes, which depend on the language too."""
        at = np.flatnonzero(self.left >= size)
        values = self.salts[at]
        for k in range(size):
            values = mixed(values + self.words.hashes[at + k])
        return at, values


def summed(values: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row number for each distinct value, and the sum of its ``times``."""
    order = np.argsort(values)
    ordered = values[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return order[first], np.add.reduceat(times[order], first)


def frequent_filter(chunks: DataFrame, sizes: tuple[int, ...], least: int, known: np.ndarray | None) -> np.ndarray:
    """A bit for every hash of a phrase of ``sizes`` words that occurs ``least`` times or more.

    With ``known``, the filter of all pairs of words, only phrases are counted whose pairs
    are all in it, as no phrase is more frequent than its parts. Phrases that share a bit with a frequent one pass too.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, times, held = [], [], 0
        for batch in chain(batches, (None,)):
            if held and (batch is None or held > PHRASES_AT_ONCE):
                every = np.concatenate(values)
                rows, total = summed(every, np.concatenate(times))
                yield pa.RecordBatch.from_arrays([pa.array(every[rows].view(np.int64)), pa.array(total)], ["phrase", "times"])
                values, times, held = [], [], 0
            if batch is None or not batch.num_rows:
                continue
            phrases = Phrases(batch)
            passed = pairs_passed(phrases, shared.value)
            for size in sizes:
                at, found = phrases.of(size)
                chosen = phrases.own[at]
                if passed is not None:
                    for k in range(size - 1):
                        chosen &= passed[at + k]
                values.append(found[chosen])
                times.append(phrases.times[at[chosen]])
                held += len(values[-1])

    counted = chunks.mapInArrow(count, "phrase long, times long").groupBy("phrase").agg(F.sum("times").alias("times"))
    place = F.pmod("phrase", F.lit(FILTER_BITS)) + 1  # the built-in bitmaps count from 1
    blocks = (counted.where(F.col("times") >= least).groupBy(F.bitmap_bucket_number(place).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in blocks.toLocalIterator():
        block = np.frombuffer(row["bits"], np.uint8)
        bits[(row["block"] - 1) * len(block):row["block"] * len(block)] = block
    return bits


def in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def pairs_passed(phrases: Phrases, known: np.ndarray | None) -> np.ndarray | None:
    """For each word, whether it and the next one are a pair in the filter ``known``."""
    if known is None:
        return None
    at, values = phrases.of(2)
    passed = np.zeros(len(phrases.left), bool)
    passed[at] = in_filter(known, values)
    return passed


def frequent_phrases(chunks: DataFrame, least: int = 30) -> DataFrame:
    """``lang, phrase, size, f``: all phrases of 1 to ``LONGEST`` words that occur ``least`` times or more, counted exactly.

    Two rounds of counting hashes leave few phrases that are rare; the others are then counted by their text.
    """
    ship_package(chunks.sparkSession)
    short = frequent_filter(chunks, (1, 2), least, None)
    long = frequent_filter(chunks, tuple(range(3, LONGEST + 1)), least, short)
    shared = chunks.sparkSession.sparkContext.broadcast((short, long))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, long = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            phrases = Phrases(batch)
            passed, words = pairs_passed(phrases, short), phrases.words
            for size in range(1, LONGEST + 1):
                at, values = phrases.of(size)
                chosen = phrases.own[at] & in_filter(short if size < 3 else long, values)
                for k in range(size - 1):
                    chosen &= passed[at + k]
                at, values = at[chosen], values[chosen]
                if len(at):
                    rows, total = summed(values, phrases.times[at])
                    at = at[rows]
                    texts = [phrases.text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at + size - 1].tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(phrases.langs).take(pa.array(phrases.lang[at])), pa.array(texts, pa.binary()).cast(pa.string()),
                                                      pa.array(np.full(len(at), size, np.int32)), pa.array(total)], ["lang", "phrase", "size", "f"])

    spelled = chunks.mapInArrow(spell, "lang string, phrase string, size int, f long")
    return spelled.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of 2 to ``LONGEST`` words in each language.

    ``docs`` has ``text, lang``. A phrase counts if it occurs ``least`` times (``a``). Cut in two, its parts occur ``l`` and
    ``r`` times, and it scores ``2000000 * a / (l + r)``, rounded down, at its weakest cut, of equals the first. Phrases are
    left out that stand inside a longer one four times in five. ``n`` is the number of words in the language. Null and empty texts
    have no phrases, a null language is ``und``, other columns are ignored.
    """
    chunks = stored(dictionary(docs), "chunks")
    counted = stored(frequent_phrases(chunks, least), "phrases")
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    candidates = counted.where("size > 1")
    cut = F.col("cut")
    halves = candidates.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "*", part(F.lit(1), cut).alias("_first"), part(cut + 1, F.col("size") - cut).alias("_rest"))
    counts = counted.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), "f")
    for side, name in (("_first", "l"), ("_rest", "r")):
        halves = halves.join(counts.withColumnRenamed("f", name), (F.col("lang") == F.col("_lang")) & (F.col(side) == F.col("_phrase"))).drop("_lang", "_phrase")
    scored = (halves.withColumn("score", F.expr(SCORE)).groupBy("lang", "phrase", "a")
              .agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("_c")).select("lang", "phrase", "a", "_c.*"))
    # Every shorter phrase inside a longer one, with the frequency of the most frequent longer one.
    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: part(start, size))))
    longer = (candidates.where("size > 2").select(F.col("lang").alias("_lang"), F.explode(inside).alias("_phrase"), "f")
              .groupBy("_lang", "_phrase").agg(F.max("f").alias("_longer")))
    alone = scored.join(longer, (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_phrase")), "left").where(
        "_longer is null or cast(_longer as decimal(20)) * 100 < cast(a as decimal(20)) * 80")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("starts") * F.col("times")).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(load_table(spark, tables, "documents"))
