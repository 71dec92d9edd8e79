"""Remove repeated lines from a corpus, counting lines that differ in one word as repeats.

Lines are compared by their words, lines without words by their marks. Equal lines share a hash. Lines
one word apart are found through their deletion neighbourhoods: a line stands under the hash of each
variant with one word left out, and under its own, so two lines one edit apart share a key; equal keys
are then verified on the words themselves. Two such lines also share their first or their last half, so
only lines that share a half are expanded, and only in the other half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.text import stored, words

#: From so many words on, one word may differ; shorter lines must be equal.
EDIT_WORDS = 10
_MASK = (1 << 62) - 1


def _pair(left: Column, right: Column) -> Column:
    return F.xxhash64(left, right).bitwiseAND(F.lit(_MASK))


def line_parts(content: Column, w: Column) -> Column:
    """What a line is compared by: its words ``w``, or else its marks as one part. A blank line has none."""
    marks = F.regexp_replace(content, r"\s+", "")
    return F.when(F.size(w) > 0, w).otherwise(F.array_remove(F.array(marks), ""))


def half_keys(w: Column) -> Column:
    """Hashes of a line's first and last half, each also as for a line with one word less."""
    n = F.size(w)

    def key(length: Column, first: bool) -> Column:
        part = F.slice(w, F.lit(1) if first else -length, length)
        return F.struct(F.xxhash64(part, F.lit(first)).alias("half"), F.lit(first).alias("first"))

    first, last = F.floor(n / 2).cast("int"), F.ceil(n / 2).cast("int")
    return F.array_distinct(F.array(key(first, True), key(F.floor((n - 1) / 2).cast("int"), True),
                                    key(last, False), key(F.ceil((n - 1) / 2).cast("int"), False)))


def deletion_keys(w: Column, low: Column, high: Column) -> Column:
    """Array of ``key`` and ``role`` for a line's words: ``same`` for each variant with one word
    from number ``low`` to ``high`` left out and its position (shared by lines that differ in that
    word), ``less`` for the variant alone, and ``whole`` for the line itself (shared by lines of
    which one lacks a word).

    A sequence is hashed as the sum of its word pairs' hashes, so each variant takes constant time.
    """
    padded = F.concat(F.array(F.lit("")), w, F.array(F.lit("")))

    def with_ends(line: Column) -> Column:
        p = line["p"]
        total = F.aggregate(
            F.sequence(F.lit(0), F.size(p) - 2), F.lit(0).cast("long"),
            lambda sum_, i: (sum_ + _pair(F.get(p, i), F.get(p, i + 1))).bitwiseAND(F.lit(_MASK)))
        return F.struct(p.alias("p"), total.alias("total"), line["low"].alias("low"), line["high"].alias("high"))

    def variants(line: Column) -> Column:
        p, total = line["p"], line["total"]
        def without(i: Column) -> Column:
            before, word, after = F.get(p, i - 1), F.get(p, i), F.get(p, i + 1)
            key = (total - _pair(before, word) - _pair(word, after) + _pair(before, after)
                   ).bitwiseAND(F.lit(_MASK))
            return F.struct(key.alias("key"), i.alias("at"))
        lacking = F.transform(F.sequence(line["low"], line["high"]), without)
        return F.concat(
            F.transform(lacking, lambda v: F.struct(F.xxhash64(v["key"], v["at"]).alias("key"),
                                                    F.lit("same").alias("role"))),
            F.transform(lacking, lambda v: F.struct(v["key"].alias("key"), F.lit("less").alias("role"))),
            F.array(F.struct(total.alias("key"), F.lit("whole").alias("role"))))

    start = F.struct(padded.alias("p"), low.alias("low"), high.alias("high"))
    return F.flatten(F.transform(F.transform(F.array(start), with_ends), variants))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays are equal but for one word changed, added or left out."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    n, m = F.size(a), F.size(b)

    def rest(line: Column, skip: int, size: Column) -> Column:
        return F.slice(line, differs + skip, size + 1)

    return F.when(F.abs(n - m) > 1, False).when(differs == 0, True).otherwise(
        F.when(n == m, rest(a, 1, n) == rest(b, 1, m))
        .when(n > m, rest(a, 1, n) == rest(b, 0, m)).otherwise(rest(a, 0, n) == rest(b, 1, m)))


def _near_repeats(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``at`` of each distinct line that is one word apart from an earlier one."""
    halves = distinct.select("at", F.inline("halves"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    possible = (halves.join(shared, "half").groupBy("at")
                .agg(F.max("first").alias("first"), F.max(~F.col("first")).alias("last")))
    by_doc = possible.groupBy(F.col("at.doc").alias("doc")).agg(
        F.collect_list(F.struct("at.line", "first", "last")).alias("wanted"))
    lines = (docs.join(by_doc, "doc").select("doc", "wanted", F.split("text", "\n").alias("lines"))
             .select("doc", "lines", F.inline("wanted"))
             .select(F.struct("doc", "line").alias("at"), "first", "last",
                     words(F.get("lines", F.col("line"))).alias("w")))
    lines = stored(lines, "near-lines")
    middle = F.floor(F.size("w") / 2).cast("int")
    low = F.when(F.col("last"), 1).otherwise(middle)
    high = F.when(F.col("first"), F.size("w")).otherwise(middle + 1)
    keys = lines.select("at", F.inline(deletion_keys(F.col("w"), low, high)))

    def earliest(role: str) -> Column:
        return F.min(F.when(F.col("role") == role, F.col("at"))).alias(role)

    met = (keys.groupBy("key").agg(F.count("*").alias("n"), *map(earliest, ("same", "less", "whole")))
           .where("n > 1").drop("n"))
    partner = (F.when(F.col("role") == "same", F.col("same")).when(F.col("role") == "less", F.col("whole"))
               .otherwise(F.col("less")))
    pairs = keys.join(met, "key").select("at", partner.alias("earlier")).where("earlier < at").distinct()
    other = lines.select(F.col("at").alias("earlier"), F.col("w").alias("v"))
    return (pairs.join(lines, "at").join(other, "earlier").where(one_edit_apart(F.col("w"), F.col("v")))
            .select("at").distinct())


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every repeated line taken out of ``text``, and ``n_removed``, their number (an
    input column of that name is replaced).

    The earliest line, by ``key`` and place in the text, stays. Lines end at a line feed; blank
    ones always stay, as they part paragraphs. From ten words on, one word may differ from an earlier
    line, itself kept or not. NULL texts stay NULL. Texts that share a key are compared like any others,
    rows without a key come first, and equal rows keep the same lines. An empty table stays empty.
    """
    owner = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("hash"))
    source = docs.select(owner.alias("doc"), F.col(text).alias("text"))
    w = F.col("w")
    halves = F.when(F.size(w) >= EDIT_WORDS, half_keys(w))
    lines = stored(
        source.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select("doc", "line", "content", words(F.col("content")).alias("w"))
        .select("doc", "line", line_parts(F.col("content"), w).alias("w"))
        .select(F.struct("doc", "line").alias("at"), F.size(w).alias("n"), F.xxhash64(w).alias("hash"),
                F.hash(w).alias("hash2"), halves.alias("halves")), "lines").where("n > 0")
    distinct = stored(lines.groupBy("hash", "hash2").agg(
        F.min(F.struct("at", "halves")).alias("first"), F.count("*").alias("times"))
        .select("hash", "hash2", "times", "first.*"), "distinct-lines")
    near = _near_repeats(source, distinct).withColumn("near", F.lit(True))
    repeated = (distinct.join(near, "at", "left").where("times > 1 or near")
                .select("hash", "hash2", F.col("at").alias("first"), F.coalesce("near", F.lit(False)).alias("near")))
    removed = (lines.join(repeated, ["hash", "hash2"]).where("near or at <> first")
               .groupBy(F.col("at.doc").alias("_doc")).agg(F.collect_set("at.line").alias("_removed")))
    # The array around the lines keeps them from being split anew for every line that stays.
    kept = F.flatten(F.transform(F.array(F.split(text, "\n")), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed"), lambda i: F.get(lines, i))))
    columns = [c for c in docs.columns if c.lower() != "n_removed"]
    return (docs.select(*columns).join(removed, owner == F.col("_doc"), "left")
            .withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
            .select(*columns, F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("n_removed")))
