"""Similarity links inside groups of candidates, counted without emitting pairs.

A group is split into parts of bounded size and each two parts meet in one task step, so a group of
any size needs bounded memory. A step reports, for each member, only its number of links and the
smallest member it is connected to; classes come from those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.text import stored
from adfunnel.operators.components import connected_components

#: (group, payloads, payloads) -> which of the first are linked to which of the second.
Compare = Callable[[int, list, list], np.ndarray]


def _other_group(group: int, a: list[list[int]], b: list[list[int]]) -> np.ndarray:
    """Whether two members also share a group with a smaller number, by pairs of ``a`` and ``b``."""
    def padded(lists: list[list[int]], filler: int) -> np.ndarray:
        lower = [[g for g in x if g < group] for x in lists]
        width = max(map(len, lower), default=0)
        return np.array([x + [filler] * (width - len(x)) for x in lower], np.int64).reshape(len(lists), width)

    left, right = padded(a, -1), padded(b, -2)
    return (left[:, :, None] == right[:, None, :]).any(axis=(1, 2))


def _step(group: int, rows: list[tuple], compare: Compare) -> Iterator[tuple[int, int, int]]:
    """Node, smallest node connected here and weighted number of links of the linked rows. Each
    row: part, whether it is on the step's first side, node, weight, its groups, payload."""
    rows = list({(x[0], x[1]): x for x in rows}.values())
    sides = sorted({x[0] for x in rows})
    first = [i for i, x in enumerate(rows) if x[0] == sides[0]]
    second = [i for i, x in enumerate(rows) if x[0] == sides[-1]]
    linked = compare(group, [rows[i][4] for i in first], [rows[i][4] for i in second])
    if len(sides) == 1:
        linked = np.triu(linked, 1)
    a, b = (np.asarray(side)[found] for side, found in zip((first, second), np.nonzero(linked)))
    if any(len(x[3]) > 1 for x in rows):
        groups, own = [x[3] for x in rows], []
        for at in range(0, len(a), 20_000):
            left, right = a[at:at + 20_000], b[at:at + 20_000]
            own.append(~_other_group(group, [groups[i] for i in left], [groups[i] for i in right]))
        own = np.concatenate(own) if own else np.zeros(0, bool)
        a, b = a[own], b[own]
    if not len(a):
        return
    weight = np.array([x[2] for x in rows], np.int64)
    links = (np.bincount(a, weight[b], len(rows)) + np.bincount(b, weight[a], len(rows))).astype(np.int64)
    node = np.array([x[1] for x in rows], np.int64)
    least, before = node.copy(), None
    while before is None or (before != least).any():
        before = least.copy()
        least_pair = np.minimum(least[a], least[b])
        np.minimum.at(least, a, least_pair)
        np.minimum.at(least, b, least_pair)
    for i in np.nonzero(links)[0]:
        yield int(node[i]), int(least[i]), int(links[i])


def link_members(members: DataFrame, compare: Compare, part_rows: int = 256) -> DataFrame:
    """``node``, ``least`` and ``links`` of the members linked in any group, one row per step.

    ``members``: ``group`` and ``group_rows`` (its size), ``node``, ``weight`` (the copies it stands
    for), ``groups`` (all groups it is in) and ``payload`` (what ``compare`` takes). A link found in
    several groups counts in the one with the smallest number.
    """
    parts = F.ceil(F.col("group_rows") / part_rows)
    part = F.pmod(F.xxhash64("node"), parts)
    steps = (members.withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select("group", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
                     "part", "node", "weight", "groups", "payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches
                for row in zip(*(c.to_pylist() for c in batch.columns[:-1]), batch.column("payload")))
        found: list[tuple[int, int, int]] = []
        for (group, _, _), step in groupby(rows, key=lambda x: x[:3]):
            found.extend(_step(group, [x[3:] for x in step], compare))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)],
                                                 names=["node", "least", "links"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)],
                                             names=["node", "least", "links"])

    together = (steps.repartition("group", "one", "two").sortWithinPartitions("group", "one", "two"))
    return together.mapInArrow(run, "node bigint, least bigint, links bigint")


def link_classes(copies: DataFrame, found: DataFrame) -> DataFrame:
    """``copies`` (``id``, ``node``: the smallest id among its copies, ``weight``: their number)
    with ``n_links`` and ``class_id``, the smallest id reachable by links."""
    found = stored(found, "links")
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("node", "least"))
    # Stored, so that a node with very many copies can be joined with them in several tasks.
    linked = stored(totals.join(classes, "node"), "classes")
    return (copies.join(linked, "node", "left")
            .select("id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "node").alias("class_id")))
