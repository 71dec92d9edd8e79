"""Token ids and alignments against the tokenizers themselves, on made-up texts with odd characters."""

import json
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adfunnel.llm import alignment, lexicon, packing

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, x) for x in (
    "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "\n", "aİ,b İ. H̱ J̌ ΟΔΟΣ", "x<|endoftext|>y <|startoftext|>", "a\x1cb\x85c d", "z" * 3000,
       "word " * 20_000, "a▁b", "▁", "a\r\n\nb", "a  b   c \n\n d\t\te \n", "same text", "same text", "<s> </s> <0x41>"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    made = ["".join(rng.choices("aHİ̱'sI.,!<|>;}) \n\t1é漢́Σl\U0001f600 \r", k=rng.randint(1, 50))) for _ in range(800)]
    rows = [(i, text, "x", "y") for i, text in enumerate(ODD + made)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_best string").repartition(3)


@pytest.mark.parametrize("size", [1, 20, 1 << 16])
def test_ids_and_texts_equal_the_tokenizers(docs, size):
    tokenizer = Tokenizer.from_file(WORDS)
    for row in lexicon.encode(docs, WORDS, size).withColumn("decoded", lexicon.decode("ids", WORDS)).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids, row.text
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_automaton_holds_its_words_only(tmp_path):
    words = sorted({b"a", b"ab", b"abc", b"bc", b"bbc", "é".encode(), b"talking", b"walking", b"walk"})
    ids = [[i] * (i % 3) for i in range(len(words))]
    np.save(tmp_path / "words.npy", lexicon.compile_words(words, ids))
    found = lexicon.Lexicon(str(tmp_path / "words.npy"))
    asked = [*words, b"", b"b", b"wal", b"walkin", b"talk", b"walkings", b"\xff"]
    ranks = found.ranks(asked).tolist()
    assert ranks == [*range(len(words)), *[-1] * 7]
    assert [found.ids[found.starts[r]:found.starts[r + 1]].tolist() for r in range(len(words))] == ids
    # "talking" and "walking" share all states after their first letter.
    assert len(found.keys) < sum(len(x) + 1 for x in words) - 7


def compiled(path, tokenizer, words):
    """A lexicon of ``words``."""
    ids = [tokenizer.encode(word, add_special_tokens=False).ids for word in sorted(words)]
    np.save(path, lexicon.compile_words([word.encode() for word in sorted(words)], ids))
    return lexicon.Lexicon(str(path))


def test_memory_does_not_grow_with_the_words_seen(tmp_path):
    """Made-up words, each in one text only."""
    merger = packing.WordTokenizer(WORDS)
    frequent = compiled(tmp_path / "words.npy", merger.tokenizer, ["the"])
    sizes = []
    tracemalloc.start()
    for at in range(6):
        texts = pa.array([" ".join(f"the w{at}x{i}x{j}" for j in range(100)) for i in range(100)])
        lexicon.text_ids(texts, merger, frequent)
        del texts
        sizes.append(tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes())
    tracemalloc.stop()
    assert sizes[-1] - sizes[0] < 200_000  # 50,000 more words


@pytest.mark.parametrize("lower", [True, False])
def test_known_and_new_words_get_the_tokenizers_ids(tmp_path, lower):
    spec = json.loads(Tokenizer.from_file(WORDS).to_str())
    if not lower:
        spec["normalizer"]["normalizers"].pop()
    (tmp_path / "own.json").write_text(json.dumps(spec))
    merger, plain = packing.WordTokenizer(str(tmp_path / "own.json")), Tokenizer.from_file(str(tmp_path / "own.json"))
    frequent = compiled(tmp_path / "words.npy", plain, ["The", "end."])
    for texts in ([], [None], ["", " "], ["The end.", None], ["New WORDS, only"], ["The New end.", None, "the END. The"]):
        found = lexicon.text_ids(pa.array(["cut off", *texts], pa.string())[1:], merger, frequent)
        assert found.to_pylist() == [plain.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert lexicon.encode(empty, WORDS).collect() == []
    assert alignment.score_links(alignment.align(empty, BYTES, PIECES)).collect() == []


def aligned_by_all_pairs(text, a, b, a_bytes, b_bytes):
    """Ids of both sides and all pairs of tokens whose bytes overlap, by comparing every two."""
    a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
    b_ids = b.encode(text) if text else []
    if not b"".join(a_bytes[i] for i in a_ids) == b"".join(b_bytes[i] for i in b_ids) == (" " + (text or "")).encode():
        return [], [], "", []

    def spans(ids, table):
        at, out = 0, []
        for i in ids:
            out.append((at, at + len(table[i]), i))
            at += len(table[i])
        return out

    a_spans, b_spans = spans(a_ids, a_bytes), spans(b_ids, b_bytes)
    ends, groups, start = sorted({x[1] for x in a_spans} & {x[1] for x in b_spans}), [], 0
    links = []
    for end in ends:
        mine = [[x for x in side if start < x[1] <= end] for side in (a_spans, b_spans)]
        groups.append("|".join(",".join(str(x[2]) for x in side) for side in mine))
        links += [(x[2], y[2]) for x in mine[0] for y in mine[1] if x[0] < y[1] and y[0] < x[1]]
        start = end
    return a_ids, b_ids, ";".join(groups), links


@pytest.mark.parametrize("frequent", [100, alignment.FREQUENT])
def test_alignment_equals_all_pairs(docs, frequent):
    a, b = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    of = alignment.byte_level_bytes()
    a_bytes = [bytes(of.get(c, 63) for c in a.id_to_token(i)) for i in range(a.get_vocab_size())]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in range(len(b))]
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 5000)
    want = {r.doc_id: aligned_by_all_pairs(r.text, a, b, a_bytes, b_bytes) for r in short.collect()}
    counts = Counter(link for x in want.values() for link in x[3])
    best = Counter()
    for (_, of_b), n in counts.items():
        best[of_b] = max(best[of_b], n)
    got = alignment.score_links(alignment.align(short, BYTES, PIECES), frequent).collect()
    assert len(got) == len(want)
    for row in got:
        a_ids, b_ids, groups, links = want[row.doc_id]
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (len(a_ids), len(b_ids), groups, len(links))
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)
        assert row.count_sum == sum(counts[x] for x in links)


def test_galloping_finds_every_overlap():
    rng = random.Random(6)
    for _ in range(300):
        end = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, end + 1), rng.randint(1, end)), end}) for _ in range(2))
        groups, links = alignment.align_tokens(a, b, a, b)
        a_start, b_start = dict(zip(a, [0, *a])), dict(zip(b, [0, *b]))
        assert sorted(links) == [(x, y) for x in a for y in b if a_start[x] < y and b_start[y] < x]
        assert [x[0][-1] for x in groups] == sorted({*a} & {*b})
