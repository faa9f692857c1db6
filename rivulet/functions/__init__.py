"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from rivulet.functions.columns import (
    floor_to,
    millis_to_ts,
    utc_hhmmss,
    space_tokens,
    strict_utc_datetime,
    parse_sensor_line,
    utf8_text,
)
