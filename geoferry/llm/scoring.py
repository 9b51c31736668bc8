"""Probability of texts under a subword lattice and under smoothed word counts."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.llm.language import held_out
from geoferry.llm.text import stored, words_of
from geoferry.session import ship_package
from geoferry.sources.tables import load_table

# At most so many frequent words are looked up in memory by every task; all others are joined.
FREQUENT = 200_000
# A task passes its word counts on when it has so many distinct words.
GATHERED = 500_000
END = b"\n"  # stands for the end of a text; no word holds white space


def piece_vocabulary(model_path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces that can occur in lower-case words, and initial log weights.

    The word mark is written as a space. Every single byte is a piece, so every word has a
    segmentation. The vocabulary's scores rank its pieces; a piece of rank r
    gets a weight in proportion to 1 / (r + 100), as word frequencies fall.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ranks = {bytes([b]): 30_000.0 for b in range(256)}
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
            continue
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if piece == piece.lower() and b" " not in piece[1:]:
            ranks[piece] = -model.get_score(i)
    weights = 1 / (np.array(list(ranks.values())) + 100)
    return list(ranks), np.log(weights / weights.sum())


class Lattice:
    """All segmentations of words into pieces, weighted by the pieces' log probabilities."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        self.logs, self.longest = logs, max(map(len, pieces))
        keys = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            key = 0
            for byte in piece:
                key = (key * 0x100000001B3 + byte + 1) % (1 << 64)
            keys[i] = key
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.intp)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Index of the piece with each key, or -1."""
        found = np.full(keys.shape, -1, np.int32)
        likely = np.nonzero(self.seen[self._slot(keys)])
        at = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == keys[likely], self.order[at], -1)
        return found

    def _batches(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Words of one length at a time: their places, and the piece of each size that ends at each byte."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(sizes, kind="stable")
        for size, start, count in zip(*np.unique(sizes[order], return_index=True, return_counts=True)):
            step = max(1, (1 << 19) // size)
            for at in range(start, start + count, step):
                rows = order[at:min(at + step, start + count)]
                codes = np.frombuffer(b"".join(b" " + words[r] for r in rows), np.uint8).reshape(len(rows), size) + np.uint64(1)
                keys, ends = np.zeros_like(codes), []
                for length in range(1, min(self.longest, int(size)) + 1):
                    keys = keys[:, :-1] if length > 1 else keys
                    keys = keys * np.uint64(0x100000001B3) + codes[:, length - 1:]
                    ends.append(self._find(keys))
                yield rows, size, ends

    def _forward(self, count: int, size: int, ends: list[np.ndarray]) -> np.ndarray:
        """Log probability of each word's first bytes, over all segmentations."""
        sums = np.full((size + 1, count), -np.inf)
        sums[0] = 0
        for end in range(1, size + 1):
            for length in range(1, min(end, len(ends)) + 1):
                piece = ends[length - 1][:, end - length]
                rows = np.flatnonzero(piece >= 0)
                if len(rows):
                    sums[end, rows] = np.logaddexp(sums[end, rows], sums[end - length, rows] + self.logs[piece[rows]])
        return sums

    def scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, summed over its segmentations."""
        found = np.zeros(len(words))
        for rows, size, ends in self._batches(words):
            found[rows] = self._forward(len(rows), size, ends)[-1]
        return found

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``counts`` copies of the words."""
        total = np.zeros(len(self.logs))
        for places, size, ends in self._batches(words):
            before = self._forward(len(places), size, ends)
            after = np.full_like(before, -np.inf)
            after[size] = 0
            for end in range(size, 0, -1):
                for length in range(1, min(end, len(ends)) + 1):
                    piece = ends[length - 1][:, end - length]
                    rows = np.flatnonzero(piece >= 0)
                    if len(rows):
                        piece, start = piece[rows], end - length
                        onward = self.logs[piece] + after[end, rows]
                        share = np.exp(before[start, rows] + onward - before[size, rows]) * counts[places[rows]]
                        total += np.bincount(piece, share, len(total))
                        after[start, rows] = np.logaddexp(after[start, rows], onward)
        return total


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` for every word of ``text``, and the end of texts: how often it occurs where ``learn`` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for learn, text in zip(batch["learn"].to_pylist(), batch["text"]):
                words = words_of(text.as_py())
                if learn:
                    counts.update(words)
                    counts[END] += 1
                else:
                    counts.update(dict.fromkeys(words, 0))
                if len(counts) > GATHERED:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    return docs.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(counts: DataFrame, model_path: str, rounds: int = 2) -> tuple[list[bytes], np.ndarray]:
    """Log probabilities of the pieces by expectation maximisation over all counted words.

    Each round returns one number for each piece to the driver, however many words there are.
    """
    pieces, logs = piece_vocabulary(model_path)
    spark, ends = counts.sparkSession, counts.where(F.col("word") == F.lit(END)).first()
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((pieces, logs))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(*shared.value)
            total = np.zeros(len(lattice.logs))
            for batch in batches:
                total += lattice.expected(batch["word"].to_pylist(), batch["n"].to_numpy())
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        learnt = counts.where((F.col("n") > 0) & (F.col("word") != F.lit(END)))
        rows = learnt.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        expected = np.full(len(pieces), 0.1)
        expected[rows["piece"]] += rows["n"]
        # The end of a text is drawn like a piece.
        logs = np.log(expected / (expected.sum() + (ends["n"] if ends else 0) + 0.1))
    return pieces, logs


def most_frequent(weighed: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The words above the lowest step of frequency that leaves at most ``most``; a step is a twentieth of a power of ten."""
    step = F.floor(F.col("base") * 20)
    steps, total, least = weighed.groupBy(step.alias("step")).count().collect(), 0, None
    for row in sorted(steps, reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["step"]
    return weighed.where(step >= least if least is not None else F.lit(False))


def score_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of whole texts.

    ``docs`` has ``doc_id, text, held_out``; rows that aren't held out are learnt
    from. Tokens are words in lower case and one end for each text. ``score`` is the log10
    probability of the text over all segmentations of its words into the
    vocabulary's pieces; ``base_score`` that of its tokens by their counts, plus
    one. A null text is empty, with its end as the only token. Repeated rows are
    scored one by one, other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("text"))
    counts = stored(word_counts(texts.select((~F.col("held_out")).alias("learn"), "text")), "words")
    sums = counts.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    tokens, per_token = sums["n"] or 0, np.log10((sums["n"] or 0) + sums["distinct"] + 1)
    model = fit_pieces(counts, model_path)
    shared = spark.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            base = np.log10(batch["n"].to_numpy() + 1.0) - per_token
            yield pa.RecordBatch.from_arrays(
                [batch["word"], pa.array(batch["n"].to_numpy() > 0), pa.array(base),
                 pa.array(lattice.scores(batch["word"].to_pylist()) / np.log(10))], ["word", "known", "base", "piece"])

    weighed = stored(counts.mapInArrow(weigh, "word binary, known boolean, base double, piece double"), "weighed")
    top = most_frequent(weighed.where(F.col("word") != F.lit(END))).toPandas()
    frequent = dict(zip(top["word"].map(bytes), zip(top["known"].astype(int), top["base"], top["piece"])))
    end = weighed.where(F.col("word") == F.lit(END)).first()
    end_log = np.log10(max(0.0, 1 - np.exp(model[1]).sum()) or 1e-9)
    frequent[END] = (int(bool(end and end["known"])), end["base"] if end else -per_token, end_log)
    known_words = spark.sparkContext.broadcast(frequent)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, with the sums over its frequent words, and one for each other word."""
        look_up, names = known_words.value, ["row", "doc_id", "held_out", "word", "n", "known", "base", "piece"]
        kinds = [pa.int64(), None, pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        for batch in batches:
            kinds[1] = batch["doc_id"].type
            for few in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                rows = []
                for row, doc_id, apart, text in zip(*(few[c].to_pylist() for c in ("row", "doc_id", "held_out", "text"))):
                    words = words_of(text)
                    words.append(END)
                    found = [x for x in map(look_up.get, words) if x]
                    known, base, piece = map(sum, zip(*found))
                    rows.append((row, doc_id, apart, None, len(words), known, base, piece))
                    if len(found) < len(words):
                        rare = Counter(w for w in words if w not in look_up)
                        rows += [(row, None, None, w, n, None, None, None) for w, n in rare.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        add_up, f"row long, doc_id {id_type}, held_out boolean, word binary, n long, known long, base double, piece double")
    # Rows without a word meet none; their own number spreads them over the tasks of the join.
    parts = parts.withColumn("spread", F.when(F.col("word").isNull(), F.col("row")).otherwise(-1))
    rare = weighed.select("word", F.lit(-1).cast("long").alias("spread"), F.col("known").cast("long").alias("_known"),
                          F.col("base").alias("_base"), F.col("piece").alias("_piece"))
    joined = parts.withColumn("word", F.coalesce("word", F.lit(b""))).join(rare, ["word", "spread"], "left")
    alone = F.col("spread") != -1

    def total(column: str):
        return F.sum(F.when(alone, F.col(column)).otherwise(F.col("n") * F.col(f"_{column}")))

    return (joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum(F.when(alone, F.col("n"))).alias("n_tokens"),
        total("known").alias("n_known"), total("base").alias("base_score"), total("piece").alias("score"))
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them."""
    docs = load_table(spark, tables, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_texts(docs.select("doc_id", "text", held_out(F.col("doc_id"), 7, 2).alias("held_out")), vocabulary)
