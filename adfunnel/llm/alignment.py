"""Which tokens of two tokenizers cover the same bytes, and how often over the whole corpus.

Both tokenizers part text before white space, so texts are aligned unit by unit: a run of white space
with the word after it. In a unit, the shorter list of token ends is searched in the longer one by
galloping: steps that double, then a binary search between the last two. Ends that both lists hold cut
the tokens into groups; the ranks of one token's two ends give the range of tokens that overlap it.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from adfunnel.llm.text import stored

UNIT = re.compile(r"[ \t\n]*[^ \t\n]+|[ \t\n]+")
#: White space that one of the tokenizers may join with its neighbours: such a text is one unit.
OTHER_SPACE = re.compile(r"[^\S \t\n]")
#: How a byte-level tokenizer parts a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Units that a worker keeps for reuse, twice.
CACHED_UNITS = 300_000
#: Pairs that hold at least one in so many links are looked up in every task; rarer ones are joined.
FREQUENT = 1 << 20


def gallop(ends: list[int], end: int, start: int) -> int:
    """Rank of ``end`` in the ordered ``ends``, searched from rank ``start`` on."""
    step = 1
    while start + step < len(ends) and ends[start + step] < end:
        step *= 2
    return bisect_left(ends, end, start + step // 2, min(start + step + 1, len(ends)))


def overlaps(short: list[int], long: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """For each token of the shorter list of ends, the range of tokens of the longer one that overlap it;
    and the ranks after each end that both lists hold, in the shorter and in the longer one."""
    ranges, common = [], []
    first = 0
    for at, end in enumerate(short, 1):
        last = first if long[first] >= end else gallop(long, end, first)
        ranges.append((first, last + 1))
        first = last
        if long[last] == end:
            first += 1
            common.append((at, first))
    return ranges, common


def align_tokens(a: list[int], b: list[int], a_ends: list[int], b_ends: list[int]
                 ) -> tuple[list[tuple[list[int], list[int]]], list[tuple[int, int]]]:
    """Groups of ids that cover the same bytes, and all pairs of ids that overlap. The last ends of
    both lists must be equal."""
    if len(a) > len(b):
        ranges, common = overlaps(b_ends, a_ends)
        links = [(other, one) for one, (start, stop) in zip(b, ranges) for other in a[start:stop]]
        common = [(x, y) for y, x in common]
    else:
        ranges, common = overlaps(a_ends, b_ends)
        links = [(one, other) for one, (start, stop) in zip(a, ranges) for other in b[start:stop]]
    starts = [(0, 0), *common]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(starts, common)], links


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: printable Latin-1 characters
    stand for themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level tokenizer file, by id; special tokens have none."""
    tokenizer, of = Tokenizer.from_file(path), byte_level_bytes()
    special = tokenizer.get_added_tokens_decoder()
    return [b"" if i in special else bytes(of[c] for c in tokenizer.id_to_token(i))
            for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]


class Aligner:
    """Alignments of whole texts, put together from those of their units."""

    def __init__(self, byte_level: str, pieces: str):
        self.b = SentencePieceProcessor(model_file=pieces)
        self.a_bytes = byte_level_tokens(byte_level)
        ranks = {token: i for i, token in enumerate(self.a_bytes) if token}
        self.a = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.b))]
        self.a_names, self.b_names = ([str(i) for i in range(len(x))] for x in (self.a_bytes, self.b_bytes))
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}
        self.before: dict[str, tuple[str, bytes, int, int] | None] = {}

    def learn(self, units: set[str]) -> None:
        """Make all ``units`` known: their groups as text, packed links, and numbers of tokens; None
        if the tokens' bytes differ from the unit's."""
        new = [unit for unit in units if unit not in self.known]
        if len(self.known) + len(new) > CACHED_UNITS:  # what is still in use is taken over from before
            self.before, self.known, new = self.known, {}, list(units)
        self.known.update((unit, self.before[unit]) for unit in new if unit in self.before)
        new = [unit for unit in new if unit not in self.known]
        # A line break keeps apart what precedes it: the first two tokens stand for the added space and it.
        b_ids = self.b.encode(["\n" + unit for unit in new], num_threads=1)
        a_bytes, b_bytes, a_names, b_names = self.a_bytes, self.b_bytes, self.a_names, self.b_names
        for unit, b in zip(new, b_ids):
            a, b = self.a.encode_ordinary(unit), b[2:]
            a_parts, b_parts = [a_bytes[i] for i in a], [b_bytes[i] for i in b]
            if not b"".join(a_parts) == b"".join(b_parts) == unit.encode():
                self.known[unit] = None
                continue
            groups, links = align_tokens(a, b, [*accumulate(map(len, a_parts))], [*accumulate(map(len, b_parts))])
            shown = ";".join([",".join([a_names[i] for i in x]) + "|" + ",".join([b_names[i] for i in y])
                              for x, y in groups])
            self.known[unit] = shown, array("I", [x << 16 | y for x, y in links]).tobytes(), len(a), len(b)

    def align(self, texts: list[str | None]) -> list[tuple[str, bytes, int, int]]:
        """Groups as text, packed links, and the numbers of tokens of both sides, for each text."""
        units = [[] if not text else [" " + text] if OTHER_SPACE.search(text) else UNIT.findall(" " + text)
                 for text in texts]
        self.learn(set().union(*units))
        out = []
        for of_text in units:
            found = [self.known[unit] for unit in of_text]
            if found and None not in found:
                groups, links, n_a, n_b = zip(*found)
                out.append((";".join(groups), b"".join(links), sum(n_a), sum(n_b)))
            else:
                out.append(("", b"", 0, 0))
        return out


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """This worker's aligner, with what it knows from earlier tasks."""
    return Aligner(byte_level, pieces)


def align(docs: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """Align the tokens that two tokenizers cut each text into, a space put before it.

    ``byte_level`` is the path of a byte-level BPE file whose ids are in the order of its merges (A),
    ``pieces`` that of a piece model with byte fallback that adds the space itself (B); every task
    must be able to read both, and both have at most 65,536 ids. Instead of ``text`` the rows get ``groups`` (ids that cover the same
    bytes, ``a1,a2|b1;a3|b2,b3``), ``links`` (all pairs of overlapping tokens, each 4 bytes:
    A's id times 65,536 plus B's), ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; columns of those
    names are replaced. Texts that are NULL or empty, or that one tokenizer doesn't render exactly,
    have no tokens. Repeated rows stay, an empty table stays empty, texts may have any length.
    """
    docs = docs.drop("groups", "links", "n_a", "n_b", "n_groups", "n_links")
    others = [name for name in docs.columns if name != text]
    schema = docs.select(*others, F.lit("").alias("groups"), F.lit(b"").alias("links"),
                         F.lit(0).cast("long").alias("n_a"), F.lit(0).cast("long").alias("n_b")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(byte_level, pieces)
        for batch in (whole.slice(at, 128) for whole in batches for at in range(0, whole.num_rows, 128)):
            groups, links, n_a, n_b = zip(*found.align(batch.column(text).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in others), pa.array(groups, pa.string()),
                 pa.array(links, pa.binary()), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64())],
                names=[*others, "groups", "links", "n_a", "n_b"])

    n_links = (F.octet_length("links") / 4).cast("long")
    # Each group of x and y tokens has x + y - 1 overlapping pairs.
    return (docs.mapInArrow(run, schema).withColumn("n_links", n_links)
            .withColumn("n_groups", F.col("n_a") + F.col("n_b") - F.col("n_links")))


def pair_counts(links: DataFrame) -> DataFrame:
    """How many links of the corpus hold each ``pair`` of ids: its ``count``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1024) for whole in batches for at in range(0, whole.num_rows, 1024)):
            packed = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
            pairs, counts = np.unique(packed, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)],
                                             names=["pair", "count"])

    parts = links.select("links").mapInArrow(run, "pair bigint, count bigint")
    return parts.groupBy("pair").agg(F.sum("count").alias("count"))


def score_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Judge the links of ``align`` by how often the whole corpus has them.

    Adds ``n_best`` (links whose pair is the most frequent of its B id, ties included) and
    ``count_sum`` (the counts of all links' pairs added up); drops ``links``. At most ``frequent``
    pairs can hold one in ``frequent`` of all links each: these are sent to every task. The rarer
    pairs, none of which can be a hot key, are joined.
    """
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(aligned), "pair-counts")
    best = counts.groupBy((F.col("pair") % 65536).alias("b")).agg(F.max("count").alias("best"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    known = counts.where(F.col("count") * frequent >= total).orderBy("pair").toArrow()
    of_b = np.zeros(1 << 16, np.int64)
    best_rows = best.toArrow()
    of_b[best_rows.column("b").to_numpy()] = best_rows.column("best").to_numpy()
    shared = aligned.sparkSession.sparkContext.broadcast(
        (known.column("pair").to_numpy(), known.column("count").to_numpy(), of_b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, of_b = shared.value
        is_best = count == of_b[pairs % 65536]
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):
            sums, rare = [], []
            for packed in batch.column("links"):
                links, times = np.unique(np.frombuffer(packed.as_py(), "<u4"), return_counts=True)
                at = np.searchsorted(pairs, links)
                fits = np.take(pairs, at, mode="clip") == links if len(pairs) else np.zeros(len(links), bool)
                at, n = at[fits], times[fits]
                sums.append((int(n[is_best[at]].sum()), int((n * count[at]).sum())))
                rare.append([{"pair": p, "times": t} for p, t in zip(links[~fits].tolist(), times[~fits].tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array([x for x, _ in sums], pa.int64()),
                 pa.array([x for _, x in sums], pa.int64()),
                 pa.array(rare, pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))],
                names=["_row", "n_best", "count_sum", "rare"])

    scored = stored(aligned.select("_row", "links").mapInArrow(
        run, "_row bigint, n_best bigint, count_sum bigint, rare array<struct<pair:bigint,times:bigint>>"), "scored")
    judged = counts.join(F.broadcast(best), F.col("pair") % 65536 == F.col("b"))
    rare = (scored.select("_row", F.inline("rare")).join(judged, "pair")
            .select("_row", F.when(F.col("count") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("times") * F.col("count")).alias("count_sum")))
    sums = (scored.select("_row", "n_best", "count_sum").unionByName(rare)
            .groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.drop("links", "n_best", "count_sum").join(sums, "_row").drop("_row")
