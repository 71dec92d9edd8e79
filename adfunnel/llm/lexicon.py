"""Exact token ids of whole texts, and texts from ids, for tokenizers that split at white space.

The corpus's frequent words are compiled, with their ids, into a minimal acyclic transducer: words
share their endings as well as their beginnings, and the steps on a word's way add up to its place
in the table of ids. The automaton is one flat file that all workers of a machine map into memory.
Words it lacks are merged by the tokenizer itself, so that every text gets the tokenizer's own ids.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adfunnel.llm.packing import WordTokenizer, portions, word_tokenizer
from adfunnel.llm.text import stored

#: The white space that parts words. It also ends each word in the automaton.
WHITE_SPACE, END = r"[\t\n\x0B\f\r ]+", ord("\n")
#: Longer words are left to the tokenizer, so that a lexicon's size is bounded by its word count.
LONGEST_WORD = 64
#: Bytes of text whose words are looked up at once. A worker's memory grows with them, not with the corpus.
TEXT_BYTES = 2 << 20


def frequent_words(docs: DataFrame, size: int, text: str = "text") -> list[bytes]:
    """Words that make up at least one in ``size`` of all words of the corpus, of which there are
    at most ``size``, in byte order."""
    words = docs.select(F.explode(F.split(text, WHITE_SPACE)).alias("word")).where("word <> ''")
    counts = stored(words.groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = counts.where((F.col("count") * size >= total) & (F.octet_length("word") <= LONGEST_WORD))
    return sorted(row.word.encode() for row in often.select("word").collect())


def compile_words(words: list[bytes], ids: list[list[int]]) -> np.ndarray:
    """The minimal automaton of ``words`` (in byte order, each once) with the ids of each, as one
    array: the number of edges and of words, then per edge its key (state and byte), target and
    number of words passed by, then where each word's ids start, then all ids."""
    nodes: dict[tuple, int] = {(): 0}
    below = [1]
    open_nodes: list[list[tuple[int, int]]] = [[]]
    before = b""

    def close(depth: int) -> None:
        """Fix the nodes of the last word that lie deeper; equal ones become one."""
        while len(open_nodes) > depth + 1:
            node = tuple(open_nodes.pop())
            if node not in nodes:
                nodes[node] = len(nodes)
                below.append(sum(below[target] for _, target in node))
            open_nodes[-1].append((before[len(open_nodes) - 1], nodes[node]))

    for word in words:
        word += bytes([END])
        shared = len(os.path.commonprefix([before, word]))
        close(shared)
        open_nodes += [[] for _ in word[shared:]]
        before = word
    close(0)
    nodes[("root", *open_nodes[0])] = len(nodes)
    keys, targets, passed = [], [], []
    for node, state in nodes.items():
        skipped = 0
        for label, target in node[1:] if node[:1] == ("root",) else node:
            keys.append(state << 8 | label)
            targets.append(target)
            passed.append(skipped)
            skipped += below[target]
    starts = np.cumsum([0, *map(len, ids)])
    flat = [i for x in ids for i in x]
    return np.concatenate([[len(keys), len(words), len(nodes) - 1], keys, targets, passed, starts, flat]
                          ).astype(np.uint32)


class Lexicon:
    """A compiled automaton, mapped into memory."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r")
        edges, words, self.root = (int(x) for x in data[:3])
        parts = np.cumsum([edges, edges, edges, words + 1])
        self.keys, self.targets, self.passed, self.starts, self.ids = np.split(data[3:], parts)

    def ranks(self, words: pa.Array | list[bytes]) -> np.ndarray:
        """Place of each word in the table of ids, -1 for words that the automaton lacks. All words
        take their next step together."""
        words = pa.array(words, pa.binary()) if isinstance(words, list) else words
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), bytes([END]))[0]
        text = np.frombuffer(joined.as_py() + bytes([END]), np.uint8)
        at = np.cumsum(np.r_[0, pc.binary_length(words).to_numpy().astype(np.int64) + 1])[:-1]
        found = np.full(len(words), -1)
        alive = np.arange(len(words) if len(self.keys) else 0)
        state, rank = np.full(len(alive), self.root, np.uint32), np.zeros(len(alive), np.int64)
        while len(alive):
            key = state << np.uint32(8) | text[at[alive]]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = self.keys[edge] == key
            alive, edge = alive[fits], edge[fits]
            rank, state = rank[fits] + self.passed[edge], self.targets[edge]
            ended = text[at[alive]] == END
            found[alive[ended]] = rank[ended]
            at[alive] += 1
            alive, rank, state = alive[~ended], rank[~ended], state[~ended]
        return found


def text_ids(texts: pa.Array, tokenizer: WordTokenizer, lexicon: Lexicon) -> pa.ListArray:
    """The ids of each text. Each different word is looked up once, or else merged, and then forgotten."""
    words = pc.ascii_split_whitespace(pc.coalesce(texts, "").cast(pa.string()))
    coded = words.flatten().dictionary_encode()
    places = lexicon.ranks(coded.dictionary.cast(pa.binary()))
    unseen = places < 0
    places[unseen] = len(lexicon.starts) - 1 + np.arange(unseen.sum())
    merged = tokenizer.encode(coded.dictionary.filter(pa.array(unseen)))
    ids = np.frombuffer(merged.buffers()[2] or b"", tokenizer.kind)
    starts = np.frombuffer(merged.buffers()[1], np.int64)[:len(merged) + 1] // ids.itemsize
    known = pa.concat_arrays([id_lists(lexicon.starts, lexicon.ids), id_lists(starts, ids)])
    found = known.take(pa.array(places).take(coded.indices))
    # The ids of all words lie end to end; a text's begin where those of its first word do.
    firsts = words.offsets.to_numpy() - words.offsets[0].as_py()
    return pa.ListArray.from_arrays(found.offsets.take(pa.array(firsts)), found.values)


def id_lists(starts: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    """Lists of ids that lie end to end."""
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))


def open_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def share_lexicon(docs: DataFrame, tokenizer: str, size: int = 1 << 16, text: str = "text") -> str:
    """Compile the frequent words of ``docs``, at most ``size``, and send the file to all machines
    of the cluster. Returns the name under which workers find it."""
    words = frequent_words(docs, size, text)
    found = open_tokenizer(tokenizer).encode_batch_fast([x.decode() for x in words], add_special_tokens=False)
    folder = tempfile.TemporaryDirectory(prefix="lexicon-")
    atexit.register(folder.cleanup)
    name = f"lexicon-{uuid.uuid4().hex[:12]}.npy"
    np.save(os.path.join(folder.name, name), compile_words(words, [x.ids for x in found]))
    docs.sparkSession.sparkContext.addFile(os.path.join(folder.name, name))
    return name


def encode(docs: DataFrame, tokenizer: str, size: int = 1 << 16, text: str = "text") -> DataFrame:
    """``docs`` with their token ids in a column ``ids`` (array of int); one of that name is replaced.

    ``tokenizer`` is the path of a tokenizer file that every task can read, of a kind that neither
    joins text across white space nor keeps it. NULL and blank texts have no ids. Each row is encoded
    by itself: repeated rows stay, an empty table stays empty, and texts may have any length.
    """
    docs = docs.drop("ids")
    lexicon, place = share_lexicon(docs, tokenizer, size, text), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, frequent = word_tokenizer(tokenizer), Lexicon(SparkFiles.get(lexicon))
        for batch in (part for whole in batches for part in portions(whole, place, TEXT_BYTES)):
            yield batch.append_column("ids", text_ids(batch.column(place), merger, frequent))
            pa.default_memory_pool().release_unused()  # several workers share an executor's memory

    schema = docs.withColumn("ids", F.array().cast("array<int>")).schema
    return docs.mapInArrow(run, schema)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """The text of an array of token ids, special tokens included, for tokenizer files without a
    decoder, whose tokens are joined by spaces. NULL stays NULL; no ids give an empty text."""

    @F.arrow_udf("string")
    def run(ids: pa.Array) -> pa.Array:
        texts = token_texts(tokenizer)
        parts = [ids.slice(at, 256) for at in range(0, len(ids), 256)]
        ends = [pa.array(np.cumsum([0, *pc.fill_null(pc.list_value_length(x), 0).to_pylist()]), pa.int32())
                for x in parts]
        joined = [pc.if_else(x.is_valid(), pc.binary_join(pa.ListArray.from_arrays(end, texts.take(x.flatten())), " "), None)
                  for x, end in zip(parts, ends)]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(joined) if joined else pa.array([], pa.string())

    return run(ids)


@lru_cache(maxsize=1)
def token_texts(tokenizer: str) -> pa.Array:
    """The text of every token, by id."""
    opened = open_tokenizer(tokenizer)
    return pa.array([opened.id_to_token(i) for i in range(opened.get_vocab_size(with_added_tokens=True))],
                    pa.string())
