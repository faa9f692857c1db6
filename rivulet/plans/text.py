"""Word counts and line jobs over landed text lines and the text topic.

Tokens follow the single-space rule of :func:`rivulet.functions.columns.space_tokens`: case,
accents and Unicode form are kept, so composed and decomposed spellings are different words,
and the empty token is a word. Counts are partially aggregated before the shuffle, so a hot
word costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import space_tokens
from rivulet.operators.scan import Running, running_aggregates
from rivulet.sources.tables import TEXT_LINES, TOPIC_MESSAGES, read_table
from rivulet.sources.text_files import read_text_files
from rivulet.sources.topic import decode_records, distinct_records, record_lines


def _text_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, TEXT_LINES)


def tokens_of(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``token_no`` (1-based) and ``token``."""
    return lines.select(*keep, F.posexplode(space_tokens(line_col)).alias("_rv_p", "token")).select(
        *keep, (F.col("_rv_p") + 1).cast("int").alias("token_no"), "token"
    )


def word_counts(lines: DataFrame, line_col: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every token (optionally per ``by`` columns) as ``word``, ``count``."""
    exploded = lines.select(*by, F.explode(space_tokens(line_col)).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


# DuckDB: the token rule (empty line -> one empty token, blank line -> none, else split after
# removing trailing spaces).
_DUCK_TOKENS = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(line, ' '), ' ') END"""


def tokenize_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each text line split into its tokens with 1-based positions."""
    return tokens_of(_text_lines(spark, table_dir))


TOKENIZE_LINES_SQL = f"""SELECT seq, CAST(token_no AS INTEGER) AS token_no, token FROM (
    SELECT seq, generate_subscripts(t, 1) AS token_no, unnest(t) AS token
    FROM (SELECT seq, {_DUCK_TOKENS} AS t FROM text_lines))"""


def batch_word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final count of every word over all landed text lines."""
    return word_counts(_text_lines(spark, table_dir))


BATCH_WORD_COUNT_SQL = f"""SELECT word, count(*) AS count FROM (SELECT unnest({_DUCK_TOKENS}) AS word FROM text_lines)
    GROUP BY word"""


def word_count_files(spark: SparkSession, root: str, out_path: str | None = None, keep_returns: bool = False) -> DataFrame:
    """Word totals over the text files landed under ``root``; written as a Parquet table and read from it when
    ``out_path`` is given. With ``keep_returns`` a carriage return at the end of a line belongs to its last word."""
    totals = word_counts(read_text_files(spark, root, keep_returns))
    if not out_path:
        return totals
    totals.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(totals.schema).parquet(out_path)


def word_count_by_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word counts per landed file."""
    return word_counts(_text_lines(spark, table_dir), by=("file_name",))


WORD_COUNT_BY_FILE_SQL = f"""SELECT file_name, word, count(*) AS count FROM (
    SELECT file_name, unnest({_DUCK_TOKENS}) AS word FROM text_lines) GROUP BY file_name, word"""


def stream_word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per token occurrence in arrival order, the word's running count and ``word:count``.

    Batch form of :mod:`rivulet.streaming.word_count`; the running count is the skew-safe
    keyed scan, so a word as frequent as a third of all tokens is still spread over many tasks.
    """
    toks = tokens_of(_text_lines(spark, table_dir)).withColumnRenamed("token", "word")
    counted = running_aggregates(toks, ["word"], ["seq", "token_no"], [Running("count", "count")])
    return counted.select(
        "seq", "token_no", "word", "count", F.concat("word", F.lit(":"), F.col("count").cast("string")).alias("rendered")
    )


STREAM_WORD_COUNT_SQL = f"""WITH t AS (
      SELECT seq, CAST(generate_subscripts(tk, 1) AS INTEGER) AS token_no, unnest(tk) AS word
      FROM (SELECT seq, {_DUCK_TOKENS} AS tk FROM text_lines))
    SELECT seq, token_no, word, count, word || ':' || CAST(count AS VARCHAR) AS rendered FROM (
      SELECT *, count(*) OVER (PARTITION BY word ORDER BY seq, token_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
      FROM t)"""


def _topic_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return record_lines(distinct_records(read_table(spark, table_dir, TOPIC_MESSAGES)))


def topic_word_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final word totals over the text topic, each record counted once."""
    return word_counts(_topic_lines(spark, table_dir))


def kafka_word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ``word:count`` messages of the topic word count: for each word, one message per
    occurrence carrying its running count (1 to the word's total), keyed by the word.

    Batch form of :mod:`rivulet.streaming.word_count` over the topic; occurrences are counted
    in ``(offset, partition, token_no)`` order, and the set of messages does not depend on it.
    """
    toks = tokens_of(_topic_lines(spark, table_dir), keep=("partition", "offset")).withColumnRenamed("token", "word")
    counted = running_aggregates(toks, ["word"], ["offset", "partition", "token_no"], [Running("count", "count")])
    return counted.select("word", "count", F.concat("word", F.lit(":"), F.col("count").cast("string")).alias("value"))


def decode_topic_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw topic records as text lines, once per record, with ok / tombstone / invalid status."""
    decoded = decode_records(distinct_records(read_table(spark, table_dir, TOPIC_MESSAGES)))
    return decoded.select("topic", "partition", "offset", "key_text", "line", "timestamp", "status")


DECODE_TOPIC_LINES_SQL = """WITH d AS (SELECT DISTINCT * FROM topic_messages)
    SELECT topic, partition, "offset", try(decode(key)) AS key_text,
           try(decode(value)) AS line, timestamp,
           CASE WHEN value IS NULL THEN 'tombstone' WHEN try(decode(value)) IS NULL THEN 'invalid' ELSE 'ok' END AS status
    FROM d"""


def write_topic_quarantine(spark: SparkSession, table_dir: str, out_path: str) -> None:
    """Quarantine the records whose value is not valid UTF-8, unchanged, to their own table."""
    decoded = decode_records(distinct_records(read_table(spark, table_dir, TOPIC_MESSAGES)))
    decoded.filter(F.col("status") == "invalid").select("topic", "partition", "offset", "key", "value", "timestamp") \
        .write.mode("overwrite").parquet(out_path)


def word_counts_per_arrival_window(spark: SparkSession, table_dir: str, window_ms: int = 5000) -> DataFrame:
    """Word counts per 5 s window of arrival time: the windowed streaming word count, with the
    arrival time taken from the stored column rather than the wall clock."""
    from rivulet.functions.columns import floor_to

    lines = _text_lines(spark, table_dir).withColumn("window_start_ms", floor_to("arrival_ms", window_ms))
    counts = word_counts(lines, by=("window_start_ms",))
    return counts.select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + F.lit(window_ms)).alias("window_end"),
        "word", "count",
    )


WORD_COUNTS_PER_ARRIVAL_WINDOW_SQL = f"""WITH w AS (
      SELECT arrival_ms - (((arrival_ms % 5000) + 5000) % 5000) AS ws, unnest({_DUCK_TOKENS}) AS word FROM text_lines)
    SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, word, count(*) AS count
    FROM w GROUP BY ws, word"""
