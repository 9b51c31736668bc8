"""Pack token sequences to a fixed length with patterns fitted to the length histogram."""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.llm.text import stored
from geoferry.llm.totals import running_totals
from geoferry.session import ship_package
from geoferry.sources.tables import load_table

# Token ids of so many distinct words are remembered by a worker (about 200 MB).
REMEMBERED_WORDS = 1_000_000


class WordTokens(dict):
    """Token ids (little-endian uint32 bytes) of single lower-case words.

    The tokenizer splits at white space before anything else, so a text's ids
    are those of its words in a row, and each distinct word is encoded once. It
    also parts letters from punctuation, so ``word.`` has the ids of ``word``
    and ``.``; a run of a-z passes its other steps unchanged and goes straight
    to its model. It ignores case but for its special tokens, which start with ``<|``.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,;:!?")
        if stem.isalpha() and stem.islower():
            if stem != word:
                ids = self[stem] + self[word[len(stem):]]
            else:
                found = [t.id for t in self.tokenizer.model.tokenize(word.decode())]
                ids = struct.pack(f"<{len(found)}I", *found)
        else:
            found = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


_LOADED: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if
    wanted, ``ids`` (little-endian unsigned 32-bit). Every document ends with
    ``end_id``; null and empty texts consist of that alone.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _LOADED:
            _LOADED[tokenizer_path] = WordTokens(tokenizer_path)
        tokens, end = _LOADED[tokenizer_path], np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for few in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                rows: list[tuple] = []
                for doc_id, text in zip(few["doc_id"].to_pylist(), few["text"].to_pylist()):
                    ids = tokens.encode(text or b"") + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part), part)[:len(names)])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    types = [batch_type(id_type), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][:len(names)]
    schema = (f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, schema)


def batch_type(simple: str) -> pa.DataType:
    """Arrow type of an id column."""
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[simple]


def candidate_patterns(counts: np.ndarray, splits: int = 8) -> np.ndarray:
    """Patterns of two and three lengths that fill a sequence exactly.

    For each longest length there is the pair and ``splits`` ways to share the
    rest between two more. Rows hold three lengths, 0 for none; only lengths that occur are used.
    """
    capacity = len(counts) - 1
    first = np.arange(1, capacity)
    rest = capacity - first
    pairs = np.stack([first, rest, np.zeros_like(first)], 1)
    shares = [np.stack([first, rest - (second := rest * k // (2 * splits)), second], 1) for k in range(1, splits + 1)]
    found = np.concatenate([pairs, *shares])
    found = np.unique(-np.sort(-found, 1), axis=0)
    present = counts > 0
    present[0] = True
    return found[present[found].all(1) & (found[:, 1] > 0)]


def fit_repeats(counts: np.ndarray, patterns: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that the lengths
    used come near ``counts``. Multiplicative updates keep every count above 0 and
    lower the squared error at each step."""
    size = len(counts)
    wanted = counts.astype(float)
    wanted[0] = 0
    repeats = np.full(len(patterns), max(1.0, wanted.sum() / max(1, 3 * len(patterns))))
    aim = wanted[patterns].sum(1)
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), size)
        used[0] = 0
        repeats *= aim / np.maximum(used[patterns].sum(1), 1e-9)
    return repeats


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns and how often each is packed, so that every length is used up.

    ``counts[n]`` is the number of pieces of length n; the last index is the
    capacity. Fitted patterns are rounded so that their running sum is kept,
    never beyond the pieces there are. What remains is packed best fit, longest
    first, one pattern for as many sequences as its lengths last. The work
    depends on the number of distinct lengths, not of pieces.
    """
    left = counts.astype(np.int64).copy()
    capacity = len(left) - 1
    plan = [([capacity], int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = candidate_patterns(left)
    if len(patterns):
        total = np.floor(np.cumsum(fit_repeats(left, patterns)) + 0.5).astype(np.int64)
        for pattern, repeats in zip(patterns.tolist(), np.diff(total, prepend=0).tolist()):
            lengths = [n for n in pattern if n]
            times = min(repeats, *(int(left[n]) // lengths.count(n) for n in lengths)) if repeats else 0
            if times > 0:
                for n in lengths:
                    left[n] -= times
                plan.append((lengths, times))
    present = np.flatnonzero(left).tolist()
    while present:
        room, lengths, uses = capacity, [], defaultdict(int)
        at = len(present)
        while at and room:
            at = min(at, bisect_right(present, room))
            if not at:
                break
            n = present[at - 1]
            fits = min(room // n, int(left[n]) - uses[n])
            lengths += [n] * fits
            uses[n] += fits
            room -= n * fits
            at -= 1
        times = min(int(left[n]) // k for n, k in uses.items() if k)
        for n, k in uses.items():
            left[n] -= k * times
        plan.append((lengths, times))
        present = [n for n in present if left[n]]
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, piece, length``.

    Pieces of one length are interchangeable: the plan is made from the
    histogram, which has at most ``capacity`` rows, and each piece takes the
    place that its number within its length has in the plan. Pieces without a
    length, or with one outside 1 to ``capacity``, are an error. ``pieces`` is read three times; store it
    first. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    histogram = pieces.groupBy("length").count().collect()
    if any(r["length"] is None or not 1 <= r["length"] <= capacity for r in histogram):
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")
    counts = np.zeros(capacity + 1, np.int64)
    for r in histogram:
        counts[r["length"]] = r["count"]
    ranks, places, sequence = defaultdict(int), [], 0
    for lengths, times in plan_sequences(counts):
        offset = 0
        for n in lengths:
            places.append((n, ranks[n], ranks[n] + times, sequence, offset))
            ranks[n] += times
            offset += n
        sequence += times
    # The places come from the histogram, so their number is bounded however many pieces there are.
    table = spark.createDataFrame(places, "_length long, _from long, _to long, _sequence long, offset long")
    ranked = running_totals(pieces.drop("sequence_id", "offset"), "length", F.lit(1), ["doc_id", "piece"], "_rank")
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return (ranked.join(F.broadcast(table), here)
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
            .drop("_length", "_from", "_to", "_sequence", "_rank")
            .select(*(c for c in pieces.columns if c not in ("sequence_id", "offset")), "sequence_id", "offset"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(load_table(spark, tables, "documents"), tokenizer), "pieces"))
