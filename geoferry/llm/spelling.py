"""Group words that differ by one character with the spelling that they probably stand for."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.llm.text import stored
from geoferry.session import ship_package
from geoferry.sources.tables import load_table

SHORTEST = 6
RUN = re.compile(f"[A-Za-zÀ-ÿ]{{{SHORTEST},}}")
LOWER = {c: c + 32 for c in range(65, 91)}
# A run of letters loses one letter if its checksum is divisible by this number.
SLIP = 199
# Words with one key are compared in blocks of about so many.
BLOCK = 2048


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: runs of six or more Latin letters in whole texts, A-Z lower-cased, with the number of their occurrences.

    To have misspellings to find, a run loses one letter where the CRC-32 of ``<doc_id>:<run>`` is divisible by ``SLIP``,
    in every occurrence in that document alike. Null texts have no words; a null id reads as empty text.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                head = zlib.crc32(f"{'' if key is None else key}:".encode())
                for run, n in Counter(RUN.findall((text.as_py() or "").translate(LOWER))).items():
                    check = zlib.crc32(run.encode(), head)
                    if not check % SLIP:
                        at = check % len(run)
                        run = run[:at] + run[at + 1:]
                    if len(run) >= SHORTEST:
                        found[run] += n
            if len(found) > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: list[str], width: int, to_right: bool) -> np.ndarray:
    """Words as rows of code points, padded with zeros at one side."""
    padded = [w.rjust(width, "\0") if to_right else w.ljust(width, "\0") for w in words]
    return np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).reshape(len(words), width)


def common_start(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of equal columns before the first that differs, for each pair of rows."""
    differs = one != other
    return np.where(differs.any(1), differs.argmax(1), one.shape[1])


def near_rows(words: list[str], groups: np.ndarray, blocks: np.ndarray, kind: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of words in one group that a single edit turns into each other.

    All words are ``size`` code points long or one less. Each block of rows is compared with the block ``shift`` rows
    further down, as dense matrices: padded at the right for the common start, at the left for the
    common end. Both together reach ``size - 1`` for exactly one edit. ``kind`` tells
    which parts the group shares; pairs that another kind of group has as well are left to the first such kind.
    """
    left, right = code_points(words, size, False), code_points(words, size, True)[:, ::-1]
    lengths = np.array([len(w) for w in words])
    part = size - 1 - (size - 1) // 3
    rows = np.arange(len(words))
    shift = 1
    while True:
        rows = rows[rows + shift < len(words)]
        rows = rows[groups[rows] == groups[rows + shift]]
        if not len(rows):
            return
        for some in np.array_split(rows, 1 + len(rows) * size // 4_000_000):
            other = some + shift
            longer = np.maximum(lengths[some], lengths[other])
            start, end = common_start(left[some], left[other]), common_start(right[some], right[other])
            near = (longer == size) & (start + end >= size - 1) & (start < size) & (blocks[some] != blocks[other])
            if kind > 0:
                near &= start < part
            if kind > 1:
                near &= end < part
            yield some[near], other[near]
        shift += 1


def near_in_groups(rows: pa.Table, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``word, n, other, other_n`` for the near words among whole groups of rows."""
    if not rows.num_rows:
        return
    sizes, kinds, low, high, own = (rows[name].to_numpy() for name in ("size", "kind", "low", "high", "own"))
    # Within one block every row stands for itself; between two, rows of the same block aren't compared.
    blocks = np.where(low == high, np.arange(len(sizes)), -1 - own)
    words = rows["word"].to_pylist()
    edges = [0, *(np.flatnonzero((np.diff(sizes) != 0) | (np.diff(kinds) != 0)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        for one, other in near_rows(words[a:b], groups[a:b], blocks[a:b], int(kinds[a]), int(sizes[a])):
            here, there = (rows.select(["word", "n"]).take(pa.array(np.concatenate(pair) + a)) for pair in ((one, other), (other, one)))
            found = pa.table([*here.columns, *there.columns], ["word", "n", "other", "other_n"])
            yield from found.to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: every pair of ``words`` (``word, n``, distinct) one edit apart, from both sides.

    One inserted, deleted or replaced code point leaves two thirds of the longer word as they are: its start, its
    end, or a third at both ends. Words meet only where they share such a part, in groups sorted side by side in
    tasks of mixed groups. A group of very many words is cut into blocks, and every pair of blocks compared by itself.
    """
    ship_package(words.sparkSession)
    size, length = F.col("size"), F.char_length("word")
    third = F.floor((size - 1) / 3).cast("int")
    long_part = size - 1 - third
    shared = F.array(F.substring("word", F.lit(1), long_part), F.substring("word", length - long_part + 1, long_part),
                     F.concat(F.substring("word", F.lit(1), third + 1), F.lit(" "), F.substring("word", length - third, third + 1)))
    keyed = (words.withColumn("size", F.explode(F.array(length, length + 1)))
             .select("word", "n", "size", F.posexplode(shared).alias("kind", "part")))
    key = ["size", "kind", "part"]
    crowded = keyed.groupBy(*key).count().where(F.col("count") > BLOCK).select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("_blocks"))
    blocks = F.coalesce("_blocks", F.lit(1))
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    # A word of block b meets the blocks pair by pair; within its own block it is a block of its own.
    placed = (keyed.join(crowded, key, "left").withColumns({"own": own, "_beside": F.explode(F.sequence(F.lit(0), blocks - 1))})
              .select(*key, F.least("own", "_beside").alias("low"), F.greatest("own", "_beside").alias("high"), "own", "word", "n"))
    order = [*key, "low", "high"]
    placed = placed.repartition(*order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, (None,)):
            rows = pa.Table.from_batches([*held, *([] if batch is None else [batch])], None if held or batch else pa.schema([])).combine_chunks()
            if not rows.num_rows:
                continue
            starts = np.zeros(rows.num_rows, bool)
            for name in order:
                starts[1:] |= pc.not_equal(rows[name].slice(1), rows[name].slice(0, rows.num_rows - 1)).to_numpy()
            # The last group may go on in the next batch.
            end = rows.num_rows if batch is None else int(starts.nonzero()[0].max(initial=0))
            held = rows.slice(end).to_batches()
            yield from near_in_groups(rows.slice(0, end), np.cumsum(starts[:end]))

    return placed.mapInArrow(compare, "word string, n long, other string, other_n long")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Add ``form, root, n_near, form_n`` to ``words`` (``word, n``, distinct).

    A word's ``form`` is its most frequent near word (of equals the first in code-point order), if that is ``times`` as
    frequent as the word; ``root`` is where the forms lead in the end. ``n_near`` counts the words one edit away.
    """
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), F.col("other"))).alias("_b"))
    known = words.join(best, "word", "left").withColumn("_b", F.when(F.col("_b.other_n") >= times * F.col("n"), F.col("_b")))
    linked = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("_b.other").alias("form"), F.col("_b.other_n").alias("form_n")), "forms")
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the steps taken; a word is ``times`` as rare as the next, so there are few.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        if roots.where("_moved").isEmpty():
            break
        roots = roots.select("word", "root")
    return linked.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words that all documents use five times or more."""
    return spelling_variants(stored(word_counts(load_table(spark, tables, "documents")).where("n >= 5"), "words"))
