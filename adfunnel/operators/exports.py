"""Typing the warehouse's text export.

Each field is trimmed of spaces (empty means NULL) and converted only when it
has the exact shape of its logical type; a field that fails becomes NULL and
its column name is recorded in ``bad_fields``, in table order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-number export columns and their types, in table order.
WHOLE_NUMBERS = {
    "id": "bigint", "is_active": "int", "hours": "int", "disqualified_application": "int",
    "qualified_application": "int", "company_id": "bigint", "group_id": "bigint",
    "campaign_id": "bigint", "publisher_id": "bigint", "job_id": "bigint", "clicks": "int",
    "feed_id": "int", "conversion": "int",
}
MONEY = ("bid_set", "spend_hour")
TIMESTAMPS = ("created_date", "last_modified_date")
DATES = ("dates",)
# Output columns in table order; ``sources`` is copied.
TYPED_COLUMNS = ("id", "created_date", "last_modified_date", "is_active", "dates", "hours",
                 "disqualified_application", "qualified_application", "company_id", "group_id",
                 "campaign_id", "publisher_id", "job_id", "bid_set", "clicks", "spend_hour",
                 "feed_id", "conversion")

_INT_SHAPE = r"^-?[0-9]+$"
_MONEY_SHAPE = r"^[0-9]+(\.[0-9]+)?$"
_TS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def clean_text(c: str) -> Column:
    """Trimmed of spaces; empty text becomes NULL."""
    t = F.trim(F.col(c))
    return F.when(t != F.lit(""), t)


def _typed(c: str) -> Column:
    t = clean_text(c)
    if c in WHOLE_NUMBERS:
        return F.when(t.rlike(_INT_SHAPE), t.try_cast(WHOLE_NUMBERS[c]))
    if c in MONEY:
        return F.when(t.rlike(_MONEY_SHAPE), t.try_cast("decimal(18,4)"))
    if c in DATES:
        return F.when(t.rlike(_DATE_SHAPE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))).cast("date")
    if c in TIMESTAMPS:
        head = F.substring(t, 1, 19)
        seconds = F.concat(F.substring(t, 18, 2),
                           F.when(F.length(t) > 19, F.substring(t, 20, 7)).otherwise(F.lit("")))
        real = F.try_to_timestamp(head, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()

        def part(start, n):
            return F.substring(t, start, n).cast("int")
        return F.when(t.rlike(_TS_SHAPE) & real, F.make_timestamp(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
            seconds.cast("decimal(8,6)"), F.lit("UTC")))
    raise KeyError(c)


def type_fact_export(export: DataFrame) -> DataFrame:
    """Typed export rows with ``bad_fields`` naming the fields that failed to convert."""
    typed = {c: _typed(c) for c in TYPED_COLUMNS}
    failed = [F.when(clean_text(c).isNotNull() & typed[c].isNull(), F.lit(c)) for c in TYPED_COLUMNS]
    return export.select(*[typed[c].alias(c) for c in TYPED_COLUMNS],
                         "sources",
                         F.filter(F.array(*failed), lambda x: x.isNotNull()).alias("bad_fields"))
