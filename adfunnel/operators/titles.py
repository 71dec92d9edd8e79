"""Roles and cities read from job titles such as ``Senior Kế toán - Hà Nội | benefits``."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.reports import resum_totals, stage_totals

LEVELS = ("senior", "junior", "lead", "intern", "mid-level")
#: Roles with a name in Vietnamese and in English.
SAME_ROLE = {"ky su du lieu": "data engineer"}


@lru_cache(maxsize=1)
def accented_letters() -> tuple[str, str]:
    """All letters that Unicode composes from one letter and its accents, and those letters."""
    found = {"đ": "d"}
    for letter in map(chr, range(128, sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", letter)
        if parts != letter and ord(parts[0]) < 0x10000 and ord(letter) < 0x10000 and all(
                unicodedata.category(x) == "Mn" for x in parts[1:]):
            found[letter] = parts[0]
    return "".join(found), "".join(found.values())


def plain_text(text: Column) -> Column:
    """``text`` in lower case, without accents and extra spaces."""
    letters = F.translate(F.lower(text), *accented_letters())
    return F.trim(F.regexp_replace(F.regexp_replace(letters, r"\p{Mn}+", ""), " +", " "))


def role_and_city(title: Column) -> tuple[Column, Column]:
    """The role and the city of a job title; ``(none)`` for one that is missing."""
    text = plain_text(F.substring_index(title, "|", 1))
    split = r"(?s)^(.*) - (.*)$"
    has_city = text.rlike(split)
    role = F.when(has_city, F.regexp_extract(text, split, 1)).otherwise(text)
    role = F.regexp_replace(role, f"^({'|'.join(LEVELS)})( |$)", "")
    for name, same in SAME_ROLE.items():
        role = F.when(role == name, same).otherwise(role)
    city = F.when(has_city, F.regexp_extract(text, split, 2))
    return tuple(F.coalesce(F.nullif(x, F.lit("")), F.lit("(none)")) for x in (role, city))


def job_title_funnel(events: DataFrame, job: DataFrame) -> DataFrame:
    """Funnel counts, spend and cost per qualified application by role and city of the job."""
    role, city = role_and_city(F.col("title"))
    titles = job.select(F.col("id").alias("job_id"), role.alias("role"), city.alias("city"))
    per_job = events.groupBy("job_id").agg(*stage_totals()).join(titles, "job_id", "left")
    none = F.lit("(none)")
    spend = F.col("spend_sum").cast("double")
    return (per_job.groupBy(F.coalesce("role", none).alias("role"), F.coalesce("city", none).alias("city"))
            .agg(*resum_totals())
            .select("role", "city", "clicks", "conversions", "qualified", "unqualified", spend.alias("spend"),
                    F.when(F.col("qualified") > 0, spend / F.col("qualified")).alias("cost_per_qualified")))
