"""What landed files are about: the words that set each one apart from the others."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rivulet.plans.orders import ASCII_LOWER, ASCII_UPPER
from rivulet.sources.tables import TEXT_LINES, read_table


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in composed Unicode form (NFC)."""
    # Arrow's own utf8_normalize leaves accents apart.
    return pa.array([t if t is None else normalize("NFC", t) for t in text.to_pylist()], pa.string())


def file_keywords(spark: SparkSession, table_dir: str, most: int = 10) -> DataFrame:
    """Up to ``most`` words per file with the highest TF-IDF: how often a word occurs in the file, times the
    log of how rare files with it are.

    Words lose their case (ASCII) and the marks ``,.!?;`` around them. Words of every file say nothing about one
    and are left out; equal scores (to nine decimals) come by word.
    """
    lines = read_table(spark, table_dir, TEXT_LINES)
    files = lines.agg(F.count_distinct("file_name")).first()[0]
    # Only lines with other than ASCII characters can change, so only these go through Python.
    plain = ~F.col("line").rlike(r"[^\x00-\x7F]")
    text = lines.filter(plain).select("file_name", "line").unionByName(lines.filter(~plain).select("file_name", composed("line").alias("line")))
    word = F.translate(F.btrim("word", F.lit(",.!?;")), ASCII_UPPER, ASCII_LOWER).alias("word")
    counts = text.select("file_name", F.explode(F.split("line", r"[ \t\r]+")).alias("word")).select("file_name", word).filter(
        "word <> ''").groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).filter(F.col("files") < files)
    scores = counts.join(spread, "word").withColumn("score", F.col("count") * F.log(F.lit(files) / F.col("files")))
    best = Window.partitionBy("file_name").orderBy(F.round("score", 9).desc(), "word")
    return scores.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= most).select(
        "file_name", "place", "word", "count", "files", "score")


FILE_KEYWORDS_SQL = """WITH t AS (
      SELECT file_name, translate(trim(unnest(string_split_regex(nfc_normalize(line), '[ \\t\\r]+')), ',.!?;'),
                                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word FROM text_lines),
    c AS (SELECT file_name, word, count(*) AS count FROM t WHERE word <> '' GROUP BY ALL),
    f AS (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM c),
    s AS (SELECT *, count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files) AS score FROM f)
    SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, word) AS INTEGER) AS place,
           word, count, files, score
    FROM s WHERE score > 0 QUALIFY place <= 10"""
