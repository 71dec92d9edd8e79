"""Near-duplicate vectors through an inverted index with product quantisation.

A bounded sample gives coarse centres and, for the residuals, one codebook per subspace. Each vector
is entered into the lists of its nearest centres with its residual's codes and their error. Within a
list, distances are first read from tables of query residual against codebook; only pairs that the
codes' error leaves in doubt or within the bound are compared exactly, by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.linkage import link_classes, link_members
from adfunnel.llm.text import stored

SUBSPACES, CODES = 8, 64


def centres(points: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """``n`` centres of ``points`` by k-means, started at points drawn with a fixed seed."""
    found = points[np.random.default_rng(5).choice(len(points), min(n, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((found ** 2).sum(1) - 2 * points @ found.T, axis=1)
        size = np.bincount(nearest, minlength=len(found))
        order, starts = np.argsort(nearest, kind="stable"), np.r_[0, np.cumsum(size)[:-1]]
        filled = size > 0
        found[filled] = np.add.reduceat(points[order], starts[filled]) / size[filled, None]
    return found


class Index:
    """Coarse centres and residual codebooks fitted to a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, n_lists: int):
        self.lists = centres(sample, n_lists)
        nearest = np.argmin((self.lists ** 2).sum(1) - 2 * sample @ self.lists.T, axis=1)
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        residual = sample - self.lists[nearest]
        self.books = [centres(residual[:, part], CODES) for part in self.parts]

    def nearest(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` nearest lists of each vector."""
        distance = (self.lists ** 2).sum(1) - 2 * vectors @ self.lists.T
        probes = min(probes, len(self.lists))
        return np.argpartition(distance, probes - 1, axis=1)[:, :probes]

    def encode(self, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of ``residual`` by subspace, and their distance from it."""
        codes, error = np.zeros((len(residual), len(self.parts)), np.uint8), np.zeros(len(residual))
        for j, (part, book) in enumerate(zip(self.parts, self.books)):
            distance = ((residual[:, None, part] - book) ** 2).sum(-1)
            codes[:, j] = distance.argmin(1)
            error += distance.min(1)
        return codes, np.sqrt(error)

    def distances(self, residual: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each ``residual`` from the vectors that ``codes`` stand for, from tables."""
        total = np.zeros((len(residual), len(codes)))
        for j, (part, book) in enumerate(zip(self.parts, self.books)):
            table = ((residual[:, None, part] - book) ** 2).sum(-1)
            total += table[:, codes[:, j]]
        return np.sqrt(total)


def near_vectors(rows: DataFrame, similarity: float = 0.95, probes: int = 6, sample_rows: int = 20_000,
                 list_rows: int = 500, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``n_links`` (other vectors linked to it) and ``class_id`` (the smallest id reachable
    by links, its own included) of every vector.

    Vectors link if their cosine is at least ``similarity``. Those that are NULL, zero, or hold NULL
    or non-finite components link with nothing, nor do vectors of different lengths. The index is
    fitted to at most ``sample_rows`` vectors and holds all, in one list per ``list_rows`` vectors,
    up to 4096 lists. Links are sought in the ``probes`` nearest lists of each vector: more find more
    of the pairs that lie between lists. Rows that repeat an id count as copies of one vector.
    """
    v = F.col("v")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(v, lambda x: x != 0)
    all_rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    good = all_rows.where(F.coalesce(usable, F.lit(False)) & F.col("id").isNotNull())
    distinct = stored(good.groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("weight")), "vectors")
    copies = good.join(distinct, "v").select("id", "node", "weight").union(
        all_rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.col("id").alias("node"),
                                                                F.lit(1).cast("long").alias("weight")))
    indexes = {}
    for size, n in distinct.groupBy(F.size("v")).count().collect():
        sample = distinct.where(F.size("v") == size).orderBy(F.xxhash64("v"), "node").limit(sample_rows)
        points = np.array([x[0] for x in sample.select("v").collect()])
        points /= np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        indexes[size] = Index(points, min(4096, n // list_rows + 1))
    shared = rows.sparkSession.sparkContext.broadcast(indexes)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [x.values.to_numpy() for x in batch.column("v")]
            out: list[tuple] = []
            for i, x in enumerate(vectors):
                index = shared.value[len(x)]
                unit = x / np.abs(x).max()
                unit = unit / np.linalg.norm(unit)
                lists = np.sort(index.nearest(unit[None], probes)[0])
                codes, error = index.encode(unit - index.lists[lists])
                groups = [int(g) + (len(x) << 32) for g in lists]
                node, weight = batch.column("node")[i].as_py(), batch.column("weight")[i].as_py()
                out += [(g, node, weight, groups, unit.tobytes() + float(e).hex().encode().ljust(32) + c.tobytes())
                        for g, c, e in zip(groups, codes, error)]
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["group", "node", "weight", "groups", "payload"])

    bound = np.sqrt(max(0.0, 2 - 2 * similarity))

    def compare(group: int, a: list, b: list) -> np.ndarray:
        size, own = group >> 32, group & 0xFFFFFFFF
        index = shared.value[size]

        def unpack(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            data = [x.as_py() for x in rows]
            return (np.array([np.frombuffer(x[:8 * size]) for x in data]),
                    np.array([float.fromhex(x[8 * size:8 * size + 32].decode().strip()) for x in data]),
                    np.array([np.frombuffer(x[8 * size + 32:], np.uint8) for x in data]))

        (left, _, _), (right, error, codes) = unpack(a), unpack(b)
        near = index.distances(left - index.lists[own], codes) <= bound + error + 1e-9
        row, column = np.nonzero(near)
        exact = np.einsum("ij,ij->i", left[row], right[column]) >= similarity
        near[row, column] = exact
        return near

    kind = "group bigint, node bigint, weight bigint, groups array<bigint>, payload binary"
    indexed = stored(distinct.mapInArrow(entries, kind), "lists")
    sizes = indexed.groupBy("group").agg(F.count("*").alias("group_rows"))
    return link_classes(copies, link_members(indexed.join(sizes, "group"), compare))
