"""Column expressions: time buckets, UTC formatting, the single-space tokenizer, parsers.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation
and behaves identically on batch and streaming DataFrames.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ms, size_ms: int) -> Column:
    """``ms`` rounded down to a multiple of ``size_ms`` since the epoch (also for negative values)."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))


def millis_to_ts(ms) -> Column:
    """Epoch milliseconds as a TIMESTAMP (an instant, independent of the session zone)."""
    return F.timestamp_millis(_col(ms))


def utc_hhmmss(ms) -> Column:
    """Epoch milliseconds rendered as ``HH:mm:ss`` in UTC, whatever the session zone."""
    day_ms = F.pmod(_col(ms), F.lit(MS_PER_DAY))
    secs = F.floor(day_ms / 1000).cast("bigint")
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(secs / 3600).cast("int"),
        F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )


def space_tokens(line) -> Column:
    """Tokens of a line split at single spaces, with the classic JVM ``split(" ")`` rule.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped, an empty line
    gives one empty token and a line of spaces gives none. Tabs, carriage returns and other
    white space do not split. NULL gives NULL.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def strict_utc_datetime(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (exactly 19 characters, ASCII digits, a real date and time)
    as a UTC timestamp; anything else gives NULL. The zone is fixed, not the session's."""
    s = _col(text)
    shaped = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z")

    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        F.substring(s, 18, 2).cast("decimal(8,6)"), F.lit("UTC"),
    )
    return F.when(shaped, ts)


def _decimal_digit_maps() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, built from the Unicode
    database so that counts written in e.g. full-width digits parse like ASCII ones."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_maps()


def parse_sensor_line(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``sensor_id`` and ``car_count`` parsed from a ``sensorId,count`` line.

    The line splits at commas with trailing empty fields dropped (a tab does not split).
    ``status`` is ``null_line``, ``missing_count`` (fewer than two fields), ``bad_count`` (field 2 is
    not an optional sign followed only by decimal digits, any Unicode decimal digit),
    ``out_of_range`` (outside the 32-bit signed range) or ``ok``; extra fields are ignored.
    ``sensor_id`` (field 1 as is) and ``car_count`` are NULL unless the line is ok.

    The steps are separate projections: Catalyst keeps an expensive expression that later steps
    use more than once in its own projection instead of copying it into every use.
    """
    pattern = r"^([+-]?)(\p{Nd}+)\z"
    line = F.col(line_col)
    step1 = df.withColumn("_rv_kept", F.rtrim(line, F.lit(",")))
    step2 = step1.withColumn("_rv_fields", F.split("_rv_kept", ",", -1)).withColumn(
        "_rv_raw", F.try_element_at(F.split("_rv_kept", ",", -1), F.lit(2))
    )
    step3 = step2.withColumn("_rv_well", F.col("_rv_raw").rlike(pattern)).withColumn(
        "_rv_value",
        F.concat(
            F.regexp_extract("_rv_raw", pattern, 1),
            F.translate(F.regexp_extract("_rv_raw", pattern, 2), _DIGITS_FROM, _DIGITS_TO),
        ).try_cast("bigint"),
    )
    status = (
        F.when(line.isNull(), F.lit("null_line"))
        .when((F.col("_rv_kept") == "") | (F.size("_rv_fields") < 2), F.lit("missing_count"))
        .when(~F.col("_rv_well"), F.lit("bad_count"))
        .when(F.col("_rv_value").isNull() | ~F.col("_rv_value").between(INT32_MIN, INT32_MAX), F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )
    step4 = step3.withColumn("status", status)
    ok = F.col("status") == "ok"
    out = step4.withColumn("sensor_id", F.when(ok, F.try_element_at("_rv_fields", F.lit(1)))).withColumn(
        "car_count", F.when(ok, F.col("_rv_value").cast("int"))
    )
    return out.drop("_rv_kept", "_rv_fields", "_rv_raw", "_rv_well", "_rv_value")


def utf8_text(binary) -> Column:
    """Decode bytes as UTF-8, each invalid byte sequence replaced by U+FFFD. NULL stays NULL."""
    return F.make_valid_utf8(_col(binary).cast("string"))
