"""Passages that repeat across documents, found by content-defined chunks and followed to their edges in the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.llm.text import stored
from geoferry.llm.words import Words
from geoferry.session import ship_package
from geoferry.sources.tables import load_table

# Texts are cut before words whose gear hash is the lowest of so many neighbouring ones. A chunk begins at every cut
# and ends at the first one at least so many words later. So any 50 words hold a whole chunk, wherever they stand.
NEIGHBOURS, LEAST_CHUNK = 9, 14
# Chunks that say the same again within so many words are kept once.
ECHO = 512
# Chunks of a document are compared in stretches of so many characters, with so many around them.
STRETCH, AROUND = 1024, 256
SPACES = np.arange(256, dtype=np.uint8)
SPACES[9:14] = 32


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:])


def chunks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and digest of every chunk of some texts, one text a line.

    The gear hash of a word adds its own hash to the shifted one of the word before: each step moves the
    old value up by half, so two words count. So cuts, and with them chunks, depend on the words nearby alone, and text
    put in elsewhere doesn't move them.
    """
    before = np.append(np.uint64(0), words.hashes[:-1])
    before[np.diff(words.lines, prepend=-1) != 0] = 0
    rolled = (before << np.uint64(32)) + words.hashes
    # Texts are laid out with a gap between them, so that none bears on the cuts of the next.
    place = np.arange(len(rolled)) + (words.lines + 1) * NEIGHBOURS
    spread = np.full(len(rolled) + (int(words.lines[-1]) + 2) * NEIGHBOURS, np.iinfo(np.uint64).max, np.uint64)
    spread[place] = rolled
    low = lowest(spread, NEIGHBOURS)
    # A value is a cut if it is the lowest of any of the neighbourhoods that it stands in.
    cut = np.zeros(len(rolled), bool)
    for back in range(NEIGHBOURS):
        cut |= rolled == low[np.minimum(place - back, len(low) - 1)]
    cuts = np.flatnonzero(cut)
    after = np.searchsorted(cuts, cuts + LEAST_CHUNK)
    whole = after < len(cuts)
    first, end = cuts[whole], cuts[after[whole]]
    inside = words.lines[first] == words.lines[end]
    first, end = first[inside], end[inside]
    return first, end - 1, words.digests(first, end)


def document_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, place, size, digest`` of every chunk of whole texts; places and sizes are in code points."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                data = np.frombuffer(b"\n".join(SPACES[np.frombuffer(text or b"", np.uint8)].tobytes() for text in few["text"].to_pylist()), np.uint8)
                words = Words(data)
                if not len(words.starts):
                    continue
                first, last, digests = chunks(words)
                echo = np.stack([words.lines[first], first // ECHO, digests.view(np.int64)])
                kept = np.sort(np.unique(echo, axis=1, return_index=True)[1])
                first, last, digests = first[kept], last[kept], digests[kept]
                characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                texts_at = np.append(0, np.flatnonzero(data == 10) + 1)
                start = characters[words.starts[first]]
                owners = words.lines[first]
                yield pa.RecordBatch.from_arrays(
                    [few["doc_id"].take(pa.array(owners)), pa.array((start - characters[texts_at[owners]]).astype(np.int32)),
                     pa.array((characters[words.ends[last]] - start).astype(np.int32)), pa.array(digests.view(np.int64))], ["doc_id", "place", "size", "digest"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"doc_id {id_type}, place int, size int, digest long")


def equal_stretches(text: str, other: str, at: int, least_words: int) -> Iterator[tuple[int, int]]:
    """Start and end in ``text`` of what it shares with ``other``, laid on it from ``at`` on, in ``least_words`` words or more."""
    piece = text[at:at + len(other)]
    one, two = (np.frombuffer(x.encode("utf-32-le", "surrogatepass"), np.uint32) for x in (piece, other[:len(piece)]))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], one == two, [False]]).astype(np.int8)))
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= 2 * least_words - 1 and len(piece[start:end].encode("utf-8", "surrogatepass").split()) >= least_words:
            yield at + start, at + end


def repeated_passages(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """``doc_id, start, end, words, first_doc_id``: passages that a document with a smaller id has too.

    Every chunk is looked up in the document with the smallest id that has it, and
    the two texts are compared outwards from there, so passages are reported
    up to their last common character. A passage pieced together from shorter ones that other documents have
    holds chunks across their seams, which lead to the documents that have it whole. Those under ``least_words`` are left
    out; those that overlap or touch make one, with the ``first_doc_id`` of its start. Text that
    repeats within one document only, in null texts or in rows without an id isn't
    reported; repeated rows count once. Other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = stored(document_chunks(docs), "text-chunks")
    firsts = (found.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("_first"), F.max("doc_id").alias("_last"))
              .where("_first.doc_id < _last").select("digest", F.col("_first.doc_id").alias("first_doc_id"), F.col("_first.place").alias("_from")))
    # Chunks at the same distance from their first place are compared together.
    pairs = (found.join(firsts, "digest").where("doc_id > first_doc_id")
             .groupBy("doc_id", "first_doc_id", (F.col("place") - F.col("_from")).alias("_shift"), F.floor(F.col("place") / STRETCH).alias("_part"))
             .agg(F.min("place").alias("_low"), F.max(F.col("place") + F.col("size")).alias("_high")))
    pairs = stored(pairs, "pairs")
    before = F.least(F.lit(AROUND), F.col("_low"), F.col("_low") - F.col("_shift"))
    start, size = F.col("_low") - before, F.col("_high") - F.col("_low") + before + AROUND
    others = (pairs.join(docs.withColumnRenamed("doc_id", "first_doc_id"), "first_doc_id")
              .select("doc_id", F.struct(start.alias("at"), "first_doc_id", F.substring(
                  "text", (start - F.col("_shift") + 1).cast("int"), size.cast("int")).alias("text")).alias("_other"))
              .groupBy("doc_id").agg(F.collect_list("_other").alias("_others")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, others in zip(batch["doc_id"], batch["text"], batch["_others"]):
                doc_id, text = doc_id.as_py(), text.as_py() or ""
                passages: list[list] = []
                for start, first, end in sorted({(a, o["first_doc_id"], b) for o in others.as_py()
                                                 for a, b in equal_stretches(text, o["text"], o["at"], least_words)}):
                    if passages and start <= passages[-1][1] + 1:
                        passages[-1][1] = max(end, passages[-1][1])
                    else:
                        passages.append([start, end, first])
                rows += [(doc_id, a, b, len(text[a:b].encode("utf-8", "surrogatepass").split()), first) for a, b, first in passages]
            if rows:
                ids = batch.schema.field("doc_id").type
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (ids, pa.int64(), pa.int64(), pa.int64(), ids))],
                                                 ["doc_id", "start", "end", "words", "first_doc_id"])

    return docs.join(others, "doc_id").mapInArrow(
        compare, f"doc_id {id_type}, start long, end long, words long, first_doc_id {id_type}").distinct()


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(load_table(spark, tables, "documents"))
