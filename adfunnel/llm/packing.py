"""Fixed-length training sequences in which neighbours in meaning stand together.

Each document is tokenized once. A random projection of its token counts gives a point in a few
dimensions; the point's index on a Hilbert curve orders the corpus, so that documents near each
other on the curve are similar. The ordered corpus is cut into sequences, range by range.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from adfunnel.llm.text import stored

DIMENSIONS, BITS = 4, 12
#: Tokenized words that a worker keeps for reuse, and bytes of text whose words it looks up at once.
CACHED_WORDS, TEXT_BYTES = 300_000, 16 << 20
#: ASCII punctuation that a tokenizer parts from the letters before it. Apostrophes may join them.
_TRAILING = r"[!-&(-/:-@\[-`{-~]"
#: Latin, Greek and Cyrillic letters that stay single letters when lower-cased ("İ" does not).
_LETTER = "[a-zA-ZÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԯ]"
#: Words of such letters, with or without punctuation after them.
_SIMPLE = f"^{_LETTER}+{_TRAILING}*$"


def byte_characters() -> np.ndarray:
    """The character that stands for each byte in byte-level tokens: printable ones for themselves,
    those from U+0100 on for the others."""
    shown = np.array(sorted(map(ord, ByteLevel.alphabet())), "<u4")
    own = shown[shown < 256]
    out = np.zeros(256, "<u4")
    out[own] = own
    out[np.setdiff1d(np.arange(256), own)] = shown[len(own):]
    return out


BYTE_CHARACTERS = byte_characters()
SPACE = chr(BYTE_CHARACTERS[ord(" ")])


def spaces_as_ends(tokenizer: Tokenizer) -> Tokenizer | None:
    """A tokenizer with the same merges and ids that takes a space for the end of the word before it,
    so that one call merges many words. It needs the characters of lower-cased words' bytes, and a
    space after each run of letters or punctuation. None if ``tokenizer`` doesn't lower-case, part
    such runs and mark the ends of words in bytes, or has special tokens that may stand in them."""
    spec = json.loads(tokenizer.to_str())
    model, end = spec["model"], spec["model"].get("end_of_word_suffix")
    special = any(re.fullmatch(f"{_LETTER}*{_TRAILING}*", token["content"]) for token in spec["added_tokens"])
    if special or not end or model.get("ignore_merges") or '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"]):
        return None
    shown = tokenizer.normalizer.normalize_str("AB.)") if tokenizer.normalizer else "AB.)"
    if [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(shown)] != ["ab", ".)"]:
        return None
    vocab = {token.replace(end, SPACE): i for token, i in model["vocab"].items()}
    ends = [(token[0], SPACE) for token in model["vocab"] if token[1:] == end]
    merges = [(a.replace(end, SPACE), b.replace(end, SPACE)) for a, b in model["merges"]]
    return Tokenizer(BPE(vocab=vocab, merges=ends + merges))


def packed_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Binary values that lie end to end in ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


class WordTokenizer:
    """Ids of whole texts, by looking up words already seen.

    For tokenizers that lower-case, never join text across white space, nor letters with the
    punctuation after them, and take a run of punctuation as one word. Words and their ids are
    columns: the distinct words of many texts are found at once, and the new ones encoded together.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.joined = spaces_as_ends(self.tokenizer)
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.kind = id_type(len(vocab))
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if self.joined:
            end = self.tokenizer.model.end_of_word_suffix
            self.ends_word[[i for token, i in vocab.items() if token.endswith(end)]] = True
        #: Words found in several calls, and those that were new in the call before; ``packed`` has the ids of both.
        self.known = self.before = pa.array([], pa.string())
        self.packed = pa.array([], pa.large_binary())

    def encode_runs(self, runs: pa.Array) -> pa.Array:
        """Packed ids of lower-cased runs of letters, or of punctuation."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(runs)], runs), " ")[0].as_buffer()
        shown = BYTE_CHARACTERS[np.frombuffer(text, np.uint8)].tobytes().decode("utf-32-le") + SPACE
        stops = np.cumsum(pc.binary_length(runs).to_numpy().astype(np.int64) + 1)
        cuts = [0, *stops[49:-1:50].tolist(), len(shown)]
        lines = [shown[a:b] for a, b in zip(cuts, cuts[1:])]
        ids = np.concatenate([np.array(found.ids, self.kind) for at in range(0, len(lines), 100)
                              for found in self.joined.encode_batch_fast(lines[at:at + 100])])
        return packed_array(ids, np.r_[0, np.flatnonzero(self.ends_word[ids]) + 1] * ids.itemsize)

    def encode_simple(self, words: pa.Array) -> pa.Array:
        """Packed ids of words that ``_SIMPLE`` matches: those of the letters, then of the punctuation."""
        parted = pc.replace_substring_regex(pc.utf8_lower(words), f"({_TRAILING}+)$", r" \1")
        runs = pc.ascii_split_whitespace(parted)
        coded = runs.flatten().dictionary_encode()
        packed = self.encode_runs(coded.dictionary).take(coded.indices)
        return packed_array(packed.buffers()[2], np.frombuffer(packed.buffers()[1], np.int64)[runs.offsets.to_numpy()])

    def encode(self, words: pa.Array) -> pa.Array:
        """Packed ids of each word."""
        simple = pc.and_(pc.match_substring_regex(words, _SIMPLE), self.joined is not None)
        some, others = words.filter(simple), words.filter(pc.invert(simple))
        found = [np.array(x.ids, self.kind).tobytes() for at in range(0, len(others), 1000)
                 for x in self.tokenizer.encode_batch_fast(others[at:at + 1000].to_pylist(), add_special_tokens=False)]
        ids = [self.encode_simple(some)] if len(some) else []
        first = simple.to_numpy(zero_copy_only=False)
        place = np.where(first, np.cumsum(first) - 1, len(some) + np.cumsum(~first) - 1)
        return pa.concat_arrays([*ids, pa.array(found, pa.large_binary())]).take(pa.array(place))

    def look_up(self, words: pa.Array) -> pa.Array:
        """Packed ids of each of ``words``, which may repeat."""
        n_known, n_old = len(self.known), len(self.known) + len(self.before)
        coded = pa.concat_arrays([self.known, self.before, words]).dictionary_encode()
        old, new, places = coded.dictionary[:n_old], coded.dictionary[n_old:], coded.indices[n_old:]
        packed = pa.concat_arrays([self.packed, self.encode(new)])
        kept = np.zeros(len(packed), bool)
        kept[places.to_numpy()] = True
        if n_known <= CACHED_WORDS:
            kept[:n_known] = True
        kept[n_old:] = True
        self.known, self.before = old.filter(pa.array(kept[:n_old])), new
        self.packed = packed.filter(pa.array(kept))
        return packed.take(places)

    def ids(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The packed ids of each text."""
        texts = pc.coalesce(texts, "")
        # Lower-casing A-Z first saves look-ups. Names of special tokens must stay as they are, and so
        # must letters with marks of their own (U+0300 on), as only some small ones join with them.
        as_is = pc.match_substring_regex(texts, r"<\||[\x{300}-\x{37F}]")
        words = pc.ascii_split_whitespace(pc.if_else(as_is, texts, pc.ascii_lower(texts)))
        packed = self.look_up(words.flatten())
        # The ids of all words lie end to end; a text's begin where those of its first word do.
        starts = np.frombuffer(packed.buffers()[1], np.int64)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        data = packed.buffers()[2] or pa.py_buffer(b"")
        return [data[a:b].to_pybytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """This worker's tokenizer, with what it knows from earlier tasks."""
    return WordTokenizer(path)


def id_type(n_ids: int) -> str:
    """Little-endian unsigned type that holds ids below ``n_ids``."""
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whole coordinates below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for axis in range(len(x)):
            high = (x[axis] >> shift) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap if axis else 0
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> shift) & 1 == 1, (1 << shift) - 1, 0)
    x ^= flip
    index = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            index = (index << 1) | ((x[axis] >> bit) & 1)
    return index


def portions(batch: pa.RecordBatch, column: int, size: int | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text each (if not given, ``TEXT_BYTES``), more only
    for a single longer text."""
    sizes = pc.coalesce(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
    starts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // (size or TEXT_BYTES))) + 1).tolist(), len(sizes)]
    return (batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if b > a)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
             ) -> DataFrame:
    """``key``, ``curve`` (the place on the Hilbert curve) and ``ids`` (packed, with ``end_id``
    after the document's own) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        directions = np.random.default_rng(7).standard_normal((1 << 16, DIMENSIONS), np.float32)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in (part for whole in batches for part in portions(whole, 1)):
            ids = [x + end for x in encoder.ids(batch.column(1))]
            points = np.array([directions.take(np.frombuffer(x, encoder.kind) & 0xFFFF, axis=0).mean(axis=0)
                               for x in ids]).reshape(-1, DIMENSIONS)
            cells = (1 / (1 + np.exp(-8 * points)) * ((1 << BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hilbert_index(cells)), pa.array(ids, pa.binary())],
                names=[key, "curve", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, curve bigint, ids binary")


def cut(rows: Iterator[tuple[object, np.ndarray]], length: int
        ) -> Iterator[tuple[int, int, object, int, np.ndarray, int]]:
    """Pieces (sequence, offset there, document, start in it, ids, ids of the document) of the
    documents laid end to end. Sequences are full; what remains at the end is cut into sequences
    whose lengths are powers of two, the largest first, so that none needs padding."""
    waiting: list[tuple[object, int, np.ndarray, int]] = []
    n_waiting = sequence = 0

    def take(size: int) -> Iterator[tuple[int, int, object, int, np.ndarray, int]]:
        nonlocal n_waiting, sequence
        offset = 0
        while offset < size:
            doc, start, ids, total = waiting.pop(0)
            part = ids[:size - offset]
            yield sequence, offset, doc, start, part, total
            offset += len(part)
            if len(part) < len(ids):
                waiting.insert(0, (doc, start + len(part), ids[len(part):], total))
        n_waiting -= size
        sequence += 1

    for doc, ids in rows:
        if len(ids):
            waiting.append((doc, 0, ids, len(ids)))
            n_waiting += len(ids)
        while n_waiting >= length:
            yield from take(length)
    while n_waiting:
        yield from take(min(length, 1 << (n_waiting.bit_length() - 1)))


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, key: str = "doc_id",
         text: str = "text", id_bytes: int | None = None) -> DataFrame:
    """Cut all documents into sequences of at most ``length`` tokens, similar documents together.

    ``tokenizer`` is the path of a tokenizer file that every task can read, of a lower-casing kind
    that fits ``WordTokenizer``. Returns one row per
    piece: ``key``, ``start`` (the document's ids before the piece), ``ids`` (little-endian, ``id_bytes``
    each; if not given, 2, or 4 for vocabularies over 65,536), ``doc_tokens``, ``sequence_id`` and ``offset`` there.
    Each id of a document, ``end_id`` at its end included, is in exactly one piece. NULL is an
    empty text. Repeated rows are packed as often as they occur.
    """
    tokens = stored(tokenize(docs, tokenizer, end_id, key, text), "tokens")
    width = id_type(Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True))
    given = f"<u{id_bytes}" if id_bytes else width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 36
        rows = ((doc.as_py(), np.frombuffer(ids.as_py(), width)) for batch in batches
                for doc, ids in zip(batch.column(0), batch.column(1)))
        out: list[tuple] = []

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            sequence, offset, doc, start, ids, total = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, kind), pa.array(start, pa.int64()),
                 pa.array([x.astype(given).tobytes() for x in ids], pa.binary()), pa.array(total, pa.int64()),
                 pa.array([first + x for x in sequence], pa.int64()), pa.array(offset, pa.int64())],
                names=[key, "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for piece in cut(rows, length):
            out.append(piece)
            if len(out) == 2000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(docs.schema[key].dataType)
    name = docs.schema[key].dataType.simpleString()
    ordered = (tokens.repartitionByRange("curve", key).sortWithinPartitions("curve", key)
               .select(key, "ids"))
    return ordered.mapInArrow(run, f"`{key}` {name}, start bigint, ids binary, doc_tokens bigint, "
                                   "sequence_id bigint, offset bigint")
