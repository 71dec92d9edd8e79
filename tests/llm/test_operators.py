"""Corpus operators against brute force, on small made-up tables with odd rows."""

import os
import math
import random
import re
import time
from itertools import combinations, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adfunnel.llm import (decontamination, embeddings, htmltext, licenses, linededup, ngram_join, packing,
                          queries, sharding, toxicity, urlfilter)
from adfunnel.llm.text import word_list

SCHEMA = "doc_id bigint, text string, n_removed string, toxicity string, items string"
#: Made-up texts: NULL, empty, blank, marks only, very long, repeated.
ODD = [None, "", " \n ", "?!", "word " * 30_000, "Été à ÉCOLE 3x", "same words again and again here", "same words again and again here"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents, some of them copies with a few words changed."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(400)]
    out = list(ODD)
    for _ in range(40):
        lines = [rng.choices(words, k=rng.randint(1, 30)) for _ in range(rng.randint(1, 6))]
        out.append("\n".join(" ".join(x) for x in lines))
        for _ in range(rng.randint(0, 2)):
            copy = [list(x) for x in lines]
            line = rng.choice(copy)
            at = rng.randrange(len(line))
            line[at:at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
            out.append("\n".join(" ".join(x) for x in copy))
    return out


def _ngrams(text):
    w = word_list(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_all_pairs(spark, texts):
    got = {r.id: (r.n_links, r.class_id) for r in ngram_join.near_duplicates(_docs(spark, texts)).collect()}
    sets = [_ngrams(t) for t in texts]
    links, component = [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = [new if c == old else c for c in component]
    assert got == {i: (links[i], component[i]) for i in range(len(texts))}


def test_wanted_rows_pass_and_few_others(spark):
    found = ngram_join.probably_in(spark.range(20_000), spark.range(0, 20_000, 10), "id")
    ids = {r.id for r in found.collect()}
    assert ids >= set(range(0, 20_000, 10)) and len(ids) < 2_100


def test_repeated_lines_equal_brute_force(spark, texts):
    got = {r.doc_id: (r.text, r.n_removed) for r in linededup.drop_repeated_lines(_docs(spark, texts)).collect()}
    seen = []

    def one_edit(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) < 10 or len(long) - len(short) > 1:
            return a == b
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    for doc, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            w = word_list(line) or line.split()
            repeated = bool(w) and any(one_edit(w, x) for x in seen)
            seen += [w] if w else []
            kept += [] if repeated else [line]
        if text is None:
            assert got[doc] == (None, 0)
        else:
            assert got[doc] == ("\n".join(kept), len(text.split("\n")) - len(kept))


def test_short_lines_repeat_too(spark):
    made_up = ["Share\n\n* * *\nread more here", "share!\n\n***\nRead more here\n- - -\nread more", None]
    got = linededup.drop_repeated_lines(_docs(spark, made_up)).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in got] == [(made_up[0], 0), ("\n- - -\nread more", 3), (None, 0)]


def test_benchmark_windows_equal_brute_force(spark, texts):
    items = [(1, " ".join(texts[12].split()[:14])), (2, "same words"), (3, None), (4, "?"), (5, "same words")]
    found = decontamination.find_items(_docs(spark, texts), spark.createDataFrame(items, "item_id int, text string"))
    got = {r.doc_id: (r.hit_words, r["items"]) for r in found.collect()}
    for doc, text in enumerate(texts):
        w, hit, names = word_list(text), set(), set()
        for item, passage in items:
            p = word_list(passage)
            for i in range(max(1, len(p) - 9)) if p else ():
                window = p[i:i + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(item))
        assert got.get(doc, (0, [])) == (len(hit), sorted(names))


def test_shards_are_even_and_reproducible(spark):
    for n in (0, 1, 3, 1000):
        rows = spark.range(n).withColumn("shard", F.lit("old"))
        got = sharding.assign_shards(rows, ["id"], 7).collect()
        again = sharding.assign_shards(rows.repartition(5), ["id"], 7).collect()
        assert sorted(got) == sorted(again)
        assert sorted((r.slot, r.shard) for r in got) == [divmod(i, 7) for i in range(n)]


def test_packing_is_an_exact_round_trip(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*texts, "It's <|endoftext|> İstanbul, áb   'x'. (99%)…!!"]
    rows = packing.pack(_docs(spark, texts), path, length=128).collect()
    plain = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc)
        ids = np.frombuffer(b"".join(x[1] for x in pieces), "<u2").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, len(r.ids) // 2) for r in rows if r.sequence_id == sequence)
        assert [x[0] for x in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(x[1] for x in own).bit_count() == 1


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    vectors = [*base, *(base[:30] + 0.05 * rng.standard_normal((30, 16))), base[0], base[0] * 3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, []), (904, [None, 1.0])]
    got = {r.id: r.n_links for r in embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    assert got == {**dict(enumerate(expected.tolist())), 900: 0, 901: 0, 902: 0, 903: 0, 904: 0}


def test_license_statements(spark):
    """Made-up notices, one with a word left out of a long template."""
    texts = [*ODD, "x CC-BY, cc by!", "Permission is hereby granted, free of charge, to any person obtaining copy of "
             "this software and associated documentation files", "released under the license"]
    got = licenses.find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    assert (got[8].n_base, got[8].first_word, got[8].last_word, got[8].labels) == (2, 1, 3, ["cc-by"])
    assert got[9].labels == ["mit"] and 0.9 <= got[9].score < 1 and not got[10].labels
    assert all(r.n_base == 0 and r.score == 0 and r.first_word is None for r in got[:8])


def test_license_blocks_equal_every_window(spark):
    """Made-up texts of template words and others, compared with a look at every block of words."""
    rng = random.Random(8)
    templates = [("a", "one two three four five six seven eight nine ten"), ("b", "red one green two blue"),
                 ("a", "the end of the line of the page")]
    listed = [(label, wording.split()) for label, wording in templates]
    texts = []
    for _ in range(150):
        text = []
        for _ in range(rng.randint(1, 4)):
            text += rng.choices(["x", "the", "one", "two", "of"], k=rng.randint(0, 12))
            part = list(rng.choice(listed)[1])
            for _ in range(rng.randint(0, 3)):
                part[rng.randrange(len(part))] = rng.choice(["x", "one", "the"])
            text += part
        texts.append(" ".join(text))
    found = licenses.find_licenses(_docs(spark, [*texts, None, ""]), threshold=0.8, phrases={}, templates=templates)
    rows = found.orderBy("doc_id").collect()
    assert not rows[-1].blocks and not rows[-2].blocks
    for text, row in zip(texts, rows):
        words, want = text.split(), {}
        for label, wording in listed:
            length = math.ceil(len(wording) / 0.8)
            for at in range(len(words)):
                share = len(set(wording) & set(words[at:at + length])) / len(set(wording))
                if share >= 0.8 - 1e-9:
                    want[label] = max(share, want.get(label, 0))
        assert row.labels == sorted(want) and row.score == pytest.approx(max(want.values(), default=0))
        for label in want:
            assert max(b.share for b in row.blocks if b.label == label) == pytest.approx(want[label])
        for block in row.blocks:
            inside = set(words[block.first_word:block.last_word + 1])
            assert any(len(inside & set(w)) / len(set(w)) == pytest.approx(block.share)
                       for label, w in listed if label == block.label)
        for label in want:
            own = [b for b in row.blocks if b.label == label]
            assert all(a.last_word < b.first_word for a, b in zip(own, own[1:]))


def test_toxicity_is_learned(spark):
    """Made-up insults in half of the documents; a third of them is held out."""
    rng = random.Random(5)
    rows = []
    for i in range(300):
        words = rng.choices(["the", "house", "is", "near", "a", "lake", "and", "road"], k=40)
        if i % 2:
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(["snorkface", "grubling", "muckhead"])
        rows.append((i, " ".join(words), i % 2))
    df = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit(df.where("doc_id % 3 > 0"))
    got = toxicity.score_texts(df.where("doc_id % 3 = 0"), model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in got)
    odd = toxicity.score_texts(_docs(spark, ODD), model).collect()
    assert all(0 <= r.toxicity < 0.5 and not r.passages for r in odd)
    assert toxicity.fit(df.limit(0)).scores == {}


def test_segments_are_maximal():
    assert toxicity.segments([(2, 3.0), (4, 3.0), (90, 1.0)], 0.5) == [(2, 4, 5.5), (90, 90, 1.0)]


def test_main_text_of_an_unseen_page():
    page = ("<body><nav><a href=1>Home</a></nav><script>x<p></script><div class='content'><h1>A &amp; B</h1><p>First <b>"
            "bold</b>\n text<p>Second, with a good deal more to say.</div><footer>Imprint</footer>")
    model = htmltext.learn(htmltext.LABELLED_PAGES)
    assert htmltext.main_text(page, model) == "A & B\n\nFirst bold text\n\nSecond, with a good deal more to say."
    assert [htmltext.main_text(x, model) for x in (None, "", "<", "<div>" * 50_000)][::3] == ["", ""]


def test_url_rules_and_model(spark):
    urls = [None, "no host", "http://A.Example.com/en/1?q", "https://www.example.com/en/", "http://x.net", "http://x.net/es/2#a",
            "https://best-casino-win.example.org/en/5", "https://city-library.example.org/en/5"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in urlfilter.judge_urls(rows).orderBy("page_id").collect()]
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2:6] == [("a.example.com", "/en/1", "example.com/en/", "block"),
                        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
                        ("x.net", "", None, got[4][3]), ("x.net", "/es/2", "net/es/", "block")]
    assert (got[6][3], got[7][3]) == ("block", "allow")


def test_texts_that_share_an_id_lose_repeated_lines_only(spark):
    rows = [(1, "one two three\nkept"), (2, "one two three"), (2, "a line found nowhere else"), (None, "one two three"),
            (3, "\n".join(["again and again"] * 20_000))]
    found = linededup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in found) == [
        (0, "one two three", 0), (1, "kept", 1), (2, "", 1), (2, "a line found nowhere else", 0),
        (3, "again and again", 19_999)]


def test_ids_equal_the_tokenizer_beside_letters_that_become_marks(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(8)
    made = ["BELEDİYESİ, 2024", "H\u0331. T\u0308! \u0958, x", "<|endoftext|>İ."]
    made += ["".join(rng.choices("aHİ\u0331\u0958.,!'s ΣK", k=rng.randint(1, 12))) for _ in range(2000)]
    encoder, plain = packing.WordTokenizer(path), Tokenizer.from_file(path)
    for text, ids in zip(made, encoder.ids(made)):
        assert np.frombuffer(ids, "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_ids_stay_right_when_a_worker_forgets_words(monkeypatch):
    """Made-up words, more than a worker keeps."""
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    made = [" ".join("".join(rng.choices("abéß", k=3)) + rng.choice(["", ".", ",)"]) for _ in range(20)) for _ in range(300)]
    encoder, plain = packing.WordTokenizer(path), Tokenizer.from_file(path)
    for at in range(0, 300, 3):
        texts = [*made[at:at + 3], None, " \n"]
        assert [np.frombuffer(x, "<u2").tolist() for x in encoder.ids(texts)] == [
            plain.encode(x or "", add_special_tokens=False).ids for x in texts]
        assert len(encoder.known) + len(encoder.before) < 2 * (50 + 2 * 60)
    assert encoder.ids([None, ""]) == [b"", b""]


def test_new_words_are_merged_together():
    """Every letter that needs no rule of its own, in made-up words with and without punctuation."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, plain = packing.WordTokenizer(path), Tokenizer.from_file(path)
    rng = random.Random(4)
    letters = [chr(i) for i in range(0x530) if re.match(packing._SIMPLE, chr(i))]
    assert len(letters) > 700 and all(x.isalpha() for x in letters)
    made = [f"a{x} {x}b{x}, {x}" for x in letters]
    made += [" ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) + "".join(rng.choices("!\"#&(-/:@[`{~", k=rng.randint(0, 3)))
                      for _ in range(30)) for _ in range(200)]
    made += ["some known words," + " some known words," * 9, "Some KNOWN words!!"]
    encoder.tokenizer = None  # the slower way, for all other words
    for text, ids in zip(made, encoder.ids(made)):
        assert np.frombuffer(ids, "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_texts_are_looked_up_in_portions(monkeypatch):
    monkeypatch.setattr(packing, "TEXT_BYTES", 10)
    texts = ["abc", None, "x" * 35, "", "y" * 9, "z", "z"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts)], names=["doc_id", "text"])
    parts = [part.column(1).to_pylist() for part in packing.portions(batch, 1)]
    assert sum(parts, []) == texts and len(parts) > 2
    assert all(sum(len(x or "") for x in part) <= 20 or len([x for x in part if x]) == 1 for part in parts)
    assert not list(packing.portions(batch.slice(0, 0), 1))


def test_piece_digests_need_no_further_python_worker(spark, texts, tmp_path):
    _docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.pack_documents(spark, str(tmp_path))
    assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = found.collect()
    for doc, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc)
        assert sum(x[1] for x in own) == len(ids)
        assert all(crc32(ids[at:at + n].tobytes()) == code for at, n, code in own)


def test_marginals_equal_all_labellings():
    model = htmltext.learn(htmltext.LABELLED_PAGES)
    page = htmltext.parse("<main><p>Some words here</p><div class=ad>Buy now</div></main><footer>Imprint</footer>")
    size, odds = len(page.parent), [np.exp(sum(model.features.get(f, 0) for f in x)) for x in page.features]
    total, on = 0.0, np.zeros(size)
    for labels in product([0], *[(0, 1)] * (size - 1)):
        chance = 1.0
        for node in range(1, size):
            above = model.follows[labels[page.parent[node]]]
            chance *= above * odds[node] if labels[node] else 1 - above
        total += chance
        on += chance * np.array(labels)
    assert htmltext.content_marginals(page, model) == pytest.approx((on / total).tolist())


@pytest.mark.parametrize("part", ["<a ", "<!", "<script ", "<p class='x", "<a b=\">\" ", "<a '\"", "</script "])
def test_time_for_a_page_grows_with_its_length(part):
    """A page of half a million characters takes well under a second; trying parts again takes hours."""
    model = htmltext.learn(htmltext.LABELLED_PAGES)
    start = time.process_time()
    htmltext.main_text(part * (500_000 // len(part)), model)
    htmltext.main_text("<div>" * 20_000 + "</p>" * 20_000, model)
    assert time.process_time() - start < 20


def test_label_sample_has_a_bounded_size(spark):
    labels = spark.range(50_000).selectExpr("id doc_id", "cast(id % 2 as int) toxic")
    assert toxicity.label_sample(labels, rows=100_000).count() == 50_000
    assert abs(toxicity.label_sample(labels, rows=5_000).count() - 5_000) < 400
    assert toxicity.label_sample(labels.limit(0)).count() == 0
