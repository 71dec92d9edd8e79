"""Near-duplicate texts: a Jaccard join on word n-grams through a MinHash LSH forest.

Each text gets one MinHash signature per tree. Sorted by signature, a tree is a prefix trie, and
texts that share a long enough prefix are candidates. The prefix starts at the whole signature and
is shortened until the expected recall over all trees, for a pair just at the threshold, reaches
the target. Candidates are then compared exactly, by their whole sets of n-grams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.linkage import link_classes, link_members
from adfunnel.llm.text import stored, word_list

TREES, DEPTH, TARGET_RECALL = 24, 10, 0.999
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=None)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, x, np.uint64)])
                 for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` (unsigned 64-bit) with every bit depending on all of theirs."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values = (values ^ (values >> np.uint64(31))) * np.uint64(factor)
    return values ^ (values >> np.uint64(29))


def ngrams(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run, and a text
    without words has none."""
    words = word_list(text)
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    power, inverse = _powers(1 << len(data).bit_length())
    total = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)])]
    end = np.flatnonzero(data == 32) + 1
    start = np.r_[0, end[:-1]]
    size = min(size, len(words))
    start, end = start[:len(words) - size + 1], end[size - 1:]
    return np.unique(mixed((total[end] - total[start]) * inverse[start]))


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH,
                  recall: float = TARGET_RECALL) -> int:
    """The longest signature prefix by which a pair at ``threshold`` meets in some tree with a
    probability of at least ``recall``."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def tree_prefixes(grams: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each tree, the first ``length`` MinHash values of ``grams`` as one number."""
    seeds = np.random.default_rng(11).integers(0, 1 << 32, (2, trees * length), np.uint64).astype(np.uint32)
    values, factor, shift = (grams >> np.uint64(32)).astype(np.uint32), seeds[0] | np.uint32(1), seeds[1]
    least = np.full(trees * length, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 1024):
        part = values[None, at:at + 1024] * factor[:, None]
        part ^= shift[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    keys = np.arange(1, trees + 1, dtype=np.uint64)
    for column in least.reshape(trees, length).T:
        keys = mixed(keys * np.uint64(_BASE) + column)
    return (keys >> np.uint64(1)).astype(np.int64)


def _linked(threshold: float):
    def compare(group: int, a: list, b: list) -> np.ndarray:
        """Whether the Jaccard similarity of the n-gram sets reaches the threshold."""
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in (*a, *b)]
        sizes = np.array([len(x) for x in sets], float)
        row = np.repeat(np.arange(len(sets)), sizes.astype(int))
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        row, (kept, column) = row[shared], np.unique(column[shared], return_inverse=True)
        common = np.zeros((len(a), len(b)))
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for at in range(0, len(kept), 16_384):
            low, high = np.searchsorted(column, (at, at + 16_384))
            holds = np.zeros((len(sets), min(16_384, len(kept) - at)), np.float32)
            holds[row[low:high], column[low:high] - at] = 1
            common += holds[:len(a)] @ holds[len(a):].T
        return common >= threshold * (sizes[:len(a), None] + sizes[None, len(a):] - common) - 1e-9

    return compare


def probably_in(rows: DataFrame, wanted: DataFrame, key: str, bits: int = 1 << 26) -> DataFrame:
    """``rows`` whose ``key`` is in ``wanted``, and a few others, found without a shuffle of them.

    All executors get one bit for each hash of a key, ``bits`` in all (8 MB). The more keys are
    wanted, the more other rows pass; none that is wanted is lost.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    bucket, at = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    maps = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_map"))
    byte = F.conv(F.hex(F.substring("_map", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(maps), bucket == F.col("_bucket"))
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``id``, ``n_links`` (other documents at least ``threshold`` similar) and ``class_id`` (the
    smallest id reachable by links, its own included) of every document.

    ``key`` is a whole number. Texts with the same n-grams are copies; so are all texts without
    words, NULL included. Rows that repeat a key are one document: the text whose n-grams hash
    lowest counts. Rows without a key are left out.
    """
    length = prefix_length(threshold)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, prefixes = [], []
            for value in batch.column(1):
                grams = ngrams(value.as_py(), size)
                marks.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                prefixes.append(tree_prefixes(grams, TREES, length) if len(grams) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["id", "mark", "prefixes"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).dropna(subset=["id"])
    sketches = stored(rows.mapInArrow(sketch, "id bigint, mark binary, prefixes array<bigint>"), "sketches")
    marks = sketches.groupBy("id").agg(F.min("mark").alias("mark"))
    # Stored, so that a text with very many copies can be joined with them in several tasks.
    sets = stored(marks.groupBy("mark").agg(F.min("id").alias("node"), F.count("*").alias("weight")), "texts")
    nodes = stored(sketches.withColumnRenamed("id", "node").join(sets, ["node", "mark"])
                   .dropDuplicates(["node"]), "distinct-texts")

    entries = nodes.select("node", F.explode("prefixes").alias("group"))
    groups = (entries.groupBy("group").agg(F.count("*").alias("group_rows"),
                                           F.bit_xor(F.xxhash64("node")).alias("who"))
              .where("group_rows > 1").groupBy("group_rows", "who").agg(F.min("group").alias("group")))
    joined = (entries.join(groups.select("group", "group_rows"), "group").groupBy("node")
              .agg(F.collect_list(F.struct("group", "group_rows")).alias("entries")))
    wanted = stored(joined.join(nodes.select("node", "weight", "mark"), "node"), "candidates")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [ngrams(x.as_py(), size).tobytes() for x in batch.column("text")]
            same = pa.array([hashlib.blake2b(x, digest_size=16).digest() == y.as_py()
                             for x, y in zip(grams, batch.column("mark"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("weight"), batch.column("entries"),
                 pa.array(grams, pa.binary())], names=["node", "weight", "entries", "payload"]).filter(same)

    kind = "node bigint, weight bigint, entries array<struct<group:bigint,group_rows:bigint>>, payload binary"
    texts = probably_in(rows.withColumnRenamed("id", "node"), wanted, "node")
    members = (texts.join(wanted, "node").mapInArrow(sets_of, kind)
               .select("node", "weight", F.col("entries.group").alias("groups"), "payload", F.inline("entries")))
    found = link_members(members, _linked(threshold))
    copies = marks.join(sets, "mark").select("id", "node", "weight")
    return link_classes(copies, found)
