"""Column expressions shared by the operators; all are built-in Spark expressions."""

from adfunnel.functions.numeric import half_up_ratio
from adfunnel.functions.timeparse import (
    TS_FORMAT, event_date, event_hour, event_time, is_valid_ts, utc_date, utc_hour,
    uuid_v1_arrival,
)

__all__ = ["TS_FORMAT", "event_date", "event_hour", "event_time", "half_up_ratio", "is_valid_ts",
           "utc_date", "utc_hour", "uuid_v1_arrival"]
