"""Prepare a corpus for training: language, near duplicates, personal data, mix, packing.

Every stage takes ``(spark, docs, tables)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.llm import language, mixing, near_duplicates, packing, personal_data
from geoferry.llm.text import stored, word_count
from geoferry.sources.tables import load_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Set ``lang`` to the language found; null texts and those without a letter go.

    If no text has a label to learn from, ``lang`` stays as it is.
    """
    written = docs.select(*COLUMNS).where(F.col("text").rlike(language.LETTER))
    found = language.predict(written, language.fit(docs))
    return found.withColumn("lang", F.when(F.col("score") > 0, F.col("lang_pred")).otherwise(F.col("lang"))).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its runs of five words.

    Repeated rows become one. Rows without an id stay, once for each text.
    """
    kept = (near_duplicates.near_duplicates(docs).where("kept and doc_id is not null")
            .select("doc_id").distinct())
    named = docs.select(*COLUMNS).join(kept, "doc_id", "left_semi")
    return named.union(docs.select(*COLUMNS).where("doc_id is null")).dropDuplicates(["doc_id", "text"])


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the kind of each identifier in its place."""
    clean = personal_data.personal_data(docs.select(*COLUMNS), redact=True)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    Copies are worked out on ids and sizes alone and then joined to the texts.
    """
    row = F.xxhash64(*COLUMNS)
    sized = stored(docs.select("doc_id", "source", row.alias("_row"), word_count(F.col("text")).alias("size")), "sizes")
    # Equal rows are sampled one by one, then joined as one.
    mixed = mixing.mix(sized).groupBy("doc_id", "_row").agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    texts = docs.select(*COLUMNS, row.alias("_row"), F.col("doc_id").alias("_id")).dropDuplicates(["_id", "_row"])
    same = texts["_row"].eqNullSafe(mixed["_row"]) & texts["_id"].eqNullSafe(mixed["doc_id"])
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return texts.join(mixed.drop("source"), same).select(*(texts[c] for c in COLUMNS), copies.alias("_copy")).drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(stored(packing.token_pieces(docs, tokenizer, keep_ids=True), "pieces"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = load_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
