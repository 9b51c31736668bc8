"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.session import ship_package
from geoferry.sources.tables import load_table

BUCKETS = 1 << 16
# Texts are handled in slices of so many characters, which bounds the memory of a task.
SLICE = 1 << 20
UNKNOWN = "und"
LETTER = r"\p{L}"


def gram_buckets(text: str) -> list[np.ndarray]:
    """Hash bucket of the one, two and three characters that end at each position."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) * np.uint32(0x9E3779B1)
    grams, found = codes, []
    for size in (1, 2, 3):
        mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        found.append((mixed >> np.uint32(16)).astype(np.intp))
        if size < 3:
            grams = grams[1:] * np.uint32(31) + codes[:-size]
    return found


def _slices(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in lower case, each after two line ends that keep n-grams apart, in slices of bounded length."""
    owners, parts, size = [], [], 0
    for at, text in enumerate(texts):
        for start in range(0, max(1, len(text)), SLICE):
            owners.append(at)
            parts.append("\n\n" + text[start:start + SLICE].lower())
            size += len(parts[-1])
            if size >= SLICE:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log priors and log probabilities (bucket by language) from all labelled texts.

    ``docs`` has ``text, lang``; rows without a label or text don't count. What
    reaches the driver is one count for each language and bucket: 256 kB for a
    language at most, however many documents there are.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                counts = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                counts[BUCKETS] += len(texts)
                for _, parts in _slices(texts):
                    for buckets in gram_buckets("".join(parts)):
                        counts[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                                             ["lang", "bucket", "n"])

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    rows = (labelled.mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(langs)))
    counts[rows["bucket"], rows["lang"].map({x: i for i, x in enumerate(langs)})] = rows["n"]
    grams = counts[:BUCKETS] + 0.5
    return langs, np.log(counts[BUCKETS] / max(1, counts[BUCKETS].sum())), np.log(grams / grams.sum(0)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    Whole texts are scored. Null texts and those without a letter are ``und``
    with score 0, as is every text if the model has no language. Columns that
    have the names of the new ones are replaced, others kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("lang_pred", "score")
    names, shared = docs.columns, spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, prior, logs = shared.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            likely = np.tile(prior, (len(texts), 1))
            for owners, parts in _slices([t or "" for t in texts]):
                one, two, three = gram_buckets("".join(parts))
                sums = logs[one]
                sums[1:] += logs[two]
                sums[2:] += logs[three]
                starts = np.cumsum([0, *map(len, parts[:-1])])
                np.add.at(likely, owners, np.add.reduceat(sums, starts, axis=0, dtype=np.float64))
            best = likely.argmax(1)
            chance = 1 / np.exp(likely - likely.max(1, keepdims=True)).sum(1)
            found = [bool(x) for x in batch["_letters"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array([langs[b] if ok else UNKNOWN for b, ok in zip(best, found)]),
                 pa.array(np.where(found, chance, 0.0))], [*names, "lang_pred", "score"])

    if not model[0]:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    for field in schema:
        field.nullable = True
    return docs.withColumn("_letters", F.col("text").rlike(LETTER)).mapInArrow(score, schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the share kept from training, by a checksum of its id (null: no)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = load_table(spark, tables, "documents")
    apart = held_out(F.col("doc_id"), 3, 1)
    texts = docs.select("doc_id", apart.alias("held_out"), "text")
    return predict(texts, fit(docs.where(~apart))).drop("text")
