"""Words of a text, the same for column expressions and for code inside tasks.

A word is a run of digits, letters a-z and non-ASCII characters, after A-Z has been lower-cased.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.session import work_dir

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORD_BYTES = {*b"0123456789", *string.ascii_letters.encode(), *range(128, 256)}
_TO_WORDS = bytes(ord(chr(b).lower()) if b < 128 and b in _WORD_BYTES else b if b in _WORD_BYTES
                  else 32 for b in range(256))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Array of the words of ``text``; NULL has none."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), WORD_BREAK), "")


def word_list(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes, for code inside tasks."""
    return (text or "").encode().translate(_TO_WORDS).split()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
