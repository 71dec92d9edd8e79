"""Repair conversations at the least cost, so that turns alternate between user and assistant.

A repaired conversation has the role initials ``(s?(ua)+)?``: perhaps a system turn, then pairs of user
and assistant. The edits are a path through a graph of turns and states. An edit's weight is one whole
number: its cost stands in the high digits, the letter that records it in low digits at a fixed place,
with zeros after a turn's last letter. The smallest sum of weights is therefore the cheapest repair and,
among equally cheap ones, the first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = range(1, 5)
LETTERS = "\0DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
#: State after a turn, by state before and its initial: 0 at the start, 1 after system, 2 after user, 3
#: after assistant.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
#: Bits of a letter, and of a turn: two inserted turns and the edit of its own. Two insertions lead back to
#: the same place in the alternation, so more are never cheaper.
LETTER_BITS, TURN_BITS = 3, 9
#: Turns whose letters stand in one number. Longer conversations are solved block by block, each for every
#: state it may start in, so that the time grows with their length.
BLOCK = 128
_SPACE = " \t\n\v\f\r"
_PAIRS = ("su", "ua", "au")


def inserted(state: int) -> int:
    """State after an inserted turn, a user's or an assistant's."""
    return NEXT[state, "a" if state == 2 else "u"]


@lru_cache(maxsize=None)
def turn_edits(initial: str, fault: str) -> list[list[tuple[int, int, int]]]:
    """For each state before a turn, every way to edit it: the state after it, cost and letters."""
    out = []
    for start in range(4):
        ways, state, cost, letters = [], start, 0, 0
        for shift in (2 * LETTER_BITS, LETTER_BITS, 0):
            ways.append((state, cost + COSTS[DELETE], letters | DELETE << shift))
            if fault not in ("blank", "duplicate"):
                paid = cost + (TRUNCATED_COST if fault == "truncated" else 0)
                if (state, initial) in NEXT:
                    ways.append((NEXT[state, initial], paid, letters | KEEP << shift))
                ways.append((inserted(state), paid + COSTS[REROLE], letters | REROLE << shift))
            state, cost, letters = inserted(state), cost + COSTS[INSERT], letters | INSERT << shift
        out.append(ways)
    return out


def endings() -> list[dict[int, int]]:
    """For each state after the last turn, the letters of the insertions that complete it, by cost."""
    out = []
    for state in range(4):
        ways, cost, letters = {}, 0, 0
        for shift in (2 * LETTER_BITS, LETTER_BITS, 0):
            if state in COMPLETE:
                ways[cost] = letters
            state, cost, letters = inserted(state), cost + COSTS[INSERT], letters | INSERT << shift
        out.append(ways)
    return out


def block_paths(turns: list[tuple[str, str]], start: int) -> dict[int, int]:
    """Least weight of the edits of ``turns`` (initial, fault) from state ``start`` to each state."""
    width = TURN_BITS * len(turns)
    best = {start: 0}
    for at, (initial, fault) in enumerate(turns, 1):
        place = width - TURN_BITS * at
        edits, reached = turn_edits(initial, fault), {}
        for state, weight in best.items():
            for after, cost, letters in edits[state]:
                found = weight + (cost << width) + (letters << place)
                if after not in reached or found < reached[after]:
                    reached[after] = found
        best = reached
    return best


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of ``turns`` (initial and fault of each)."""
    blocks = [turns[at:at + BLOCK] for at in range(0, len(turns), BLOCK)]
    # Cost of everything after a block, by the state it ends in, and the choice made there.
    costs = [min(ways) for ways in endings()]
    choices = []
    for block in reversed(blocks):
        width = TURN_BITS * len(block)
        options = [{weight + (costs[after] << width): after for after, weight in block_paths(block, start).items()}
                   for start in range(4)]
        least = [min(x) for x in options]
        choices.append([(weight & ((1 << width) - 1), found[weight]) for weight, found in zip(least, options)])
        costs = [weight >> width for weight in least]
    state, digits = 0, []
    for block, choice in zip(blocks, reversed(choices)):
        letters, state = choice[state]
        digits.append((letters, TURN_BITS * len(block)))
    last = endings()[state]
    digits.append((last[min(last)], TURN_BITS))
    text = "".join(LETTERS[letters >> shift & 7] for letters, width in digits
                   for shift in range(width - LETTER_BITS, -1, -LETTER_BITS))
    return costs[0], text.replace("\0", "")


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits of ``audit``."""
    state, rows = 0, iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "K":
            state = NEXT[state, role[:1]]
        elif letter != "D":
            role = ROLES["a" if state == 2 else "u"]
            state = inserted(state)
        if letter != "D":
            yield role, text


def faults(turns: list[tuple[str, str]]) -> Iterator[str]:
    """First fault of each turn: blank, duplicate (role and text stood before), truncated, or none."""
    seen = set()
    for role, text in turns:
        shown, key = text.rstrip(_SPACE), hashlib.sha1(f"{role}\0{text}".encode()).digest()
        yield ("blank" if not shown else "duplicate" if key in seen
               else "truncated" if shown[-1] not in ".!?" else "")
        seen.add(key)


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """Gaps, faults by kind, illegal neighbours, cost, letters and repaired turns of one conversation."""
    known = {x for x in numbers if x is not None}
    found = list(faults(turns))
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(list(zip(initials, found)))
    return (max(known) - min(known) + 1 - len(known) if known else 0,
            *(found.count(kind) for kind in ("blank", "duplicate", "truncated")),
            sum(x + y not in _PAIRS for x, y in zip(initials, initials[1:])), cost, audit,
            [{"role": role, "text": text} for role, text in repaired_turns(turns, audit)])


_COLUMNS = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
            "audit string, repaired array<struct<role:string,text:string>>")


def repair_conversations(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Check and repair every conversation of ``rows`` (``key``, ``turn``, ``role``, ``text``).

    Turns are taken by number, NULLs first, equal numbers by role and text. Returns per ``key``
    ``gaps`` (numbers missing between the lowest and highest), ``blank``, ``duplicate`` and
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, ``audit`` (a letter per edit: Keep, Rerole, Delete, Insert) and ``repaired``, the
    turns that result. Blank and duplicate turns are always deleted.

    NULL roles and texts are taken as one space, so such turns are rerole or deleted. Rows with a NULL
    key form one conversation. Repeated rows are duplicates. Other columns are ignored, an empty table
    gives no rows. A conversation is one row of the result, so one task holds it; its time and memory
    grow in proportion to its length.
    """
    from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

    blank = F.lit(" ")
    ordered = (rows.select(key, F.col("turn").cast("long").alias("turn"),
                           F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
               .repartition(key).sortWithinPartitions(key, F.asc_nulls_first("turn"), "role", "text"))
    name = f"`{key}` {rows.schema[key].dataType.simpleString()}, "
    kinds = rows.sparkSession.createDataFrame([], name + _COLUMNS).schema
    key_type, schema = to_arrow_type(rows.schema[key].dataType), to_arrow_schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, numbers, turns = None, [], []

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            keys, *columns = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type), *(pa.array(x, field.type) for x, field in zip(columns, list(schema)[1:]))],
                schema=schema)

        for batch in batches:
            for owner, number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if turns and owner != current:
                    done.append((current, *repair(numbers, turns)))
                    numbers, turns = [], []
                    if len(done) == 500:
                        yield batch_of(done)
                        done = []
                current = owner
                numbers.append(number)
                turns.append((role, text))
        if turns:
            done.append((current, *repair(numbers, turns)))
        if done:
            yield batch_of(done)

    return ordered.mapInArrow(run, kinds)
