"""Column-expression helpers shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from dimforge.functions.columns import (
    bucketize,
    contains_flag,
    event_date_from_text,
    event_ts_from_text,
    epoch_millis_to_ts,
    epoch_millis_to_date,
    hour_start_millis,
    mmss_to_minutes,
    null_safe_changed,
    props_json,
    utc_date,
)

__all__ = [
    "bucketize",
    "contains_flag",
    "event_date_from_text",
    "event_ts_from_text",
    "epoch_millis_to_ts",
    "epoch_millis_to_date",
    "hour_start_millis",
    "mmss_to_minutes",
    "null_safe_changed",
    "props_json",
    "utc_date",
]
