"""Find benchmark passages in a corpus by a prefix-filtered set join.

Every run of ``size`` consecutive words of a benchmark item is a window. A text that contains a
window contains its rarest word, so only places of those words are joined; the word's position in
the window then fixes where the window would start, which must fit into the text, and the words
there are compared with the window's. Windows are joined in blocks of bounded size, each sent to
all executors, so no text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.text import stored, words

#: Windows, and words, sent to the executors at a time; a window takes about 200 bytes.
WINDOWS_PER_BLOCK, WORDS_PER_BLOCK = 100_000, 500_000


def in_blocks(rows: DataFrame, by: str, block_rows: int) -> list[DataFrame]:
    """``rows``, a stored table, in blocks of about ``block_rows`` rows to be sent to all executors."""
    n_blocks = rows.count() // block_rows + 1
    return [F.broadcast(rows.where(F.pmod(F.xxhash64(by), F.lit(n_blocks)) == i)) for i in range(n_blocks)]


def item_windows(items: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """``item`` and ``window`` (array of words) for every run of ``size`` words of each item. An
    item of fewer words is one window; one without words has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (items.select(F.col(key).alias("item"), words(F.col(text)).alias("w"))
            .where(F.size("w") > 0).select("item", "w", F.explode(starts).alias("at"))
            .select("item", F.slice("w", F.col("at"), F.lit(size)).alias("window")).distinct())


def rarest_words(windows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``windows`` with ``word``, the one that all texts hold the fewest times, and ``offset``, its
    first position in the window."""
    vocabulary = stored(windows.select(F.explode("window").alias("word")).distinct(), "vocabulary")
    places = docs.select(F.explode_outer(words(F.col(text))).alias("word"))
    found = stored(reduce(DataFrame.union, [places.join(part, "word").groupBy("word").count()
                                            for part in in_blocks(vocabulary, "word", WORDS_PER_BLOCK)]),
                   "word-counts")
    ranked = (windows.select("window_id", "window", F.posexplode("window").alias("offset", "word"))
              .join(found, "word", "left"))
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "offset"))
    return (ranked.groupBy("window_id").agg(rarest.alias("r"), F.first("window").alias("window"))
            .select("window_id", "window", "r.word", "r.offset"))


def find_items(docs: DataFrame, items: DataFrame, size: int = 10, key: str = "doc_id",
               text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key`` of every document that contains a window of an item, with ``hit_words`` (number of
    its words inside any occurrence) and ``items`` (keys of the items, as sorted text).

    Documents without a hit, NULL and empty texts give no row. Rows that share a key are taken as
    one document per distinct text, and each gives a row; ``text_hash`` tells them apart.
    """
    pairs = stored(item_windows(items, size, item_key, item_text)
                   .withColumn("window_id", F.xxhash64("window")), "item-windows")
    windows = stored(rarest_words(pairs.select("window_id", "window").distinct(), docs, text),
                     "windows")
    tokens = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"),
                         words(F.col(text)).alias("w"))
    places = tokens.select("doc", "text_hash", "w", F.posexplode_outer("w").alias("at", "word"))

    def hits(part: DataFrame) -> DataFrame:
        start = F.col("at") - F.col("offset")
        length = F.size("window")
        return (places.join(part, "word")
                .where((start >= 0) & (start + length <= F.size("w")))
                .where(F.slice("w", start + 1, length) == F.col("window"))
                .select("doc", "text_hash", "window_id", start.alias("start"),
                        (start + length).alias("end")))

    found = reduce(DataFrame.union, map(hits, in_blocks(windows, "window_id", WINDOWS_PER_BLOCK)))
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(span["end"] - F.greatest(span["start"], seen["upto"]), F.lit(0))).alias("n"),
            F.greatest(span["end"], seen["upto"]).alias("upto")),
        lambda seen: seen["n"].cast("long"))
    by_doc = stored(found.groupBy("doc", "text_hash").agg(
        covered.alias("hit_words"), F.collect_set("window_id").alias("windows")), "hits")
    named = (by_doc.select("doc", "text_hash", F.explode("windows").alias("window_id"))
             .join(pairs.select("window_id", F.col("item").cast("string").alias("item")), "window_id")
             .groupBy("doc", "text_hash").agg(F.array_sort(F.collect_set("item")).alias("items"))
             .toDF("doc2", "hash2", "items"))
    same = F.col("doc").eqNullSafe(F.col("doc2")) & (F.col("text_hash") == F.col("hash2"))
    return by_doc.join(named, same, "left").select(
        F.col("doc").alias(key), "text_hash", "hit_words",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
