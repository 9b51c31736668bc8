"""Words and stored tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoferry.session import fresh_workspace

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text with A-Z lower-cased; ``bytes`` leaves other letters alone
    and splits at exactly the characters that ``WORD`` excludes."""
    return (text or b"").lower().split()


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps then read the rows from storage that outlives executors, in
    place of computing them again.
    """
    path = fresh_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
