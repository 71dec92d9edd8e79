"""Toxic passages by maximum-scoring segment search, and a calibrated score per document.

Each word's score is its log-odds between toxic and other documents. Rare and inflected words lean
on their beginnings: the odds of a longer beginning have those of the next shorter one as their
Dirichlet prior. One linear scan finds every maximal segment of positive total score; extreme-value
statistics say how likely such a segment is by chance in a text of that length, and a logistic fit
on labelled documents turns the evidence of the significant segments into a score from 0 to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.text import stored, word_list, words

#: Lengths, in bytes, of the beginnings of a word (with a space at its end) that are counted.
SHORTEST, LONGEST = 4, 11

PASSAGES = "array<struct<first_word:bigint,last_word:bigint,score:double>>"


@dataclass(frozen=True)
class Model:
    """Scores of word beginnings; a word has that of the longest listed one, and ``-drift`` if none
    is listed or the score is not positive."""

    scores: dict[bytes, float]
    drift: float
    decay: float  # of the extreme-value distribution of segment scores
    intercept: float = 0.0
    slope: float = 1.0


def beginnings(word: bytes) -> list[bytes]:
    """The counted beginnings of ``word``, the longest first; the whole word is one of them."""
    whole = word + b" "
    return [whole, *(whole[:n] for n in range(min(LONGEST, len(whole) - 1), SHORTEST - 1, -1))]


def scored_words(tokens: list[bytes], scores: dict[bytes, float]) -> list[tuple[int, float]]:
    """Positions and scores of the words with a positive score."""
    positive = {}
    for word in set(tokens):
        if (word + b" ")[:SHORTEST] in scores:
            score = next(scores[x] for x in beginnings(word) if x in scores)
            if score > 0:
                positive[word] = score
    return [(i, positive[w]) for i, w in enumerate(tokens) if w in positive] if positive else []


def segments(found: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text whose words at the
    ``found`` positions have positive scores and whose other words score ``-drift``."""
    kept: list[tuple[float, float, int, int, int]] = []  # total before and after, words, link
    total, last = 0.0, -1
    for at, score in found:
        total -= drift * (at - last - 1)
        before, total, first, last = total, total + score, at, at
        link = len(kept) - 1
        while True:
            while link >= 0 and kept[link][0] >= before:
                link = kept[link][4]
            if link < 0 or kept[link][1] >= total:
                break
            before, first, next_link = kept[link][0], kept[link][2], kept[link][4]
            del kept[link:]
            link = next_link
        kept.append((before, total, first, last, link))
    return [(first, last, after - before) for before, after, first, last, _ in kept]


def passages(text: str | None, model: Model, chance: float = 0.1
             ) -> tuple[list[tuple[int, int, float]], float]:
    """The significant toxic passages of ``text`` (expected by chance fewer than ``chance`` times
    in a text of its length), and the evidence of all its segments: log(1 + 1 / expected times)."""
    tokens = word_list(text)
    found = scored_words(tokens, model.scores)
    evidence = [(first, last, model.decay * score - math.log(len(tokens)))
                for first, last, score in segments(found, model.drift)]
    total = sum(float(np.logaddexp(0, x[2])) for x in evidence)
    return [x for x in evidence if x[2] > -math.log(chance)], total


def _decay(scores: np.ndarray, rates: np.ndarray, drift: float) -> float:
    """The positive root of sum(rate * exp(root * score)) = 1 over the words of clean text, 3 at
    most."""
    low, high = 0.0, 3.0
    for _ in range(60):
        root = (low + high) / 2
        mass = (rates * np.exp(root * scores)).sum() + (1 - rates.sum()) * math.exp(-root * drift)
        low, high = (root, high) if mass < 1 else (low, root)
    return low


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of other documents with each beginning, in parts."""
    counts: dict[bytes, list[int]] = {}

    def part() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts, pa.binary()), pa.array([x[1] for x in counts.values()], pa.int64()),
             pa.array([x[0] for x in counts.values()], pa.int64())], names=["start", "toxic", "other"])

    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1)):
            for start in {x for w in set(word_list(text.as_py())) for x in beginnings(w)}:
                counts.setdefault(start, [0, 0])[label.as_py()] += 1
            if len(counts) > 200_000:
                yield part()
                counts = {}
    yield part()


def label_sample(labels: DataFrame, key: str = "doc_id", rows: int = 20_000) -> DataFrame:
    """About ``rows`` of the labels, chosen by a hash of ``key``; all if there are no more. Joined to their
    texts as a small table, they let ``fit`` read only the texts that it uses."""
    share = rows / max(labels.count(), rows)
    return F.broadcast(labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = 20_000,
        prior: float = 1.0, certainty: float = 12.0, drift: float = 0.02) -> Model:
    """Learn a model from rows with a text and a 0/1 label.

    At most ``max_rows`` rows are used, those whose text hashes lowest. ``prior`` is the weight, in
    documents, of the Dirichlet prior. Beginnings count if their log-likelihood ratio against the
    class shares exceeds ``certainty``, and with them all longer ones. Rows without a label are
    ignored; with only one class every text scores that class's share.
    """
    rows = stored(labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
                  .where(F.col("label").isin(0, 1))
                  .orderBy(F.xxhash64("text"), "text", "label").limit(max_rows).repartition(32),
                  "toxicity-training")
    by_class = dict(rows.groupBy("label").count().collect())
    n_toxic, n_other = by_class.get(1, 0), by_class.get(0, 0)
    base = math.log((n_toxic + 0.5) / (n_other + 0.5))
    flat = Model({}, drift, 1.0, base, 0.0)
    if not n_toxic or not n_other:
        return flat
    share = n_toxic / (n_toxic + n_other)
    counts = stored(rows.mapInArrow(_count_beginnings, "start binary, toxic bigint, other bigint")
                    .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
                    .where(F.col("toxic") + F.col("other") > 2), "toxicity-counts")
    n = F.col("toxic") + F.col("other")
    ratio = (F.col("toxic") * F.log(F.greatest("toxic", F.lit(0.5)) / (n * share))
             + F.col("other") * F.log(F.greatest("other", F.lit(0.5)) / (n * (1 - share))))
    telling = [bytes(x[0]) for x in counts.where((ratio > certainty) & (F.col("toxic") > n * share))
               .select("start").collect()]
    if not telling:
        return flat
    below = F.lit(False)
    for size in range(SHORTEST, LONGEST + 1):
        below |= F.substring("start", 1, size).isin(telling)
    n_words = rows.where("label = 0").agg(F.sum(F.size(words(F.col("text"))))).first()[0]
    shares, scores, clean = {}, {}, []
    for x in sorted(counts.where(below | F.col("start").isin(telling)).collect(), key=lambda x: len(x[0])):
        start = bytes(x["start"])
        above = next((shares[start[:k]] for k in range(min(len(start) - 1, LONGEST), 0, -1)
                      if start[:k] in shares), share)
        shares[start] = (x["toxic"] + prior * above + 0.01) / (x["toxic"] + x["other"] + prior + 0.02)
        scores[start] = math.log(shares[start] / (1 - shares[start])) - base
        if start.endswith(b" ") and scores[start] > 0:
            clean.append((scores[start], (x["other"] + 0.5) / max(n_words, 1)))
    for start in list(scores):  # so that a word's first bytes tell whether to look further
        scores.setdefault(start[:SHORTEST], 0.0)
    model = Model(scores, drift, _decay(*np.array(clean or [(1.0, 0.0)]).T, drift))
    seen = score_texts(rows, model).select("evidence", "label").toPandas()
    intercept, slope = _logistic(np.log1p(seen["evidence"].to_numpy()), seen["label"].to_numpy())
    return Model(model.scores, drift, model.decay, intercept, slope)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[float, float]:
    """Intercept and slope by Newton's method; the penalty keeps separable classes finite."""
    design, w = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        slope = design.T @ (p - y) + penalty * w
        w = w - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2), slope)
    return float(w[0]), float(w[1])


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), ``evidence`` and ``passages`` (the significant toxic
    ones: first and last word, counted from 0, and their evidence). Columns of those names are
    replaced. NULL and empty texts have no passage and the score of a text without any."""
    added = {"toxicity", "evidence", "passages"}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(f"struct<toxicity:double,evidence:double,passages:{PASSAGES}>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        for batch in texts:
            found = [passages(x.as_py(), m) for x in batch]
            evidence = np.array([x[1] for x in found], dtype=float)
            score = 1 / (1 + np.exp(-(m.intercept + m.slope * np.log1p(evidence))))
            spans = [[{"first_word": a, "last_word": b, "score": s} for a, b, s in x[0]] for x in found]
            kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()),
                                       ("score", pa.float64())]))
            yield pa.StructArray.from_arrays(
                [pa.array(score), pa.array(evidence), pa.array(spans, kind)],
                names=["toxicity", "evidence", "passages"])

    kept = [c for c in docs.columns if c.lower() not in added]
    return docs.withColumn("_scan", scan(F.col(text))).select(*kept, "_scan.*")
