"""SQL aggregates and retract streams over word frequency records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.changelog import having_equal, running_changelog
from rivulet.sources.tables import WORD_FREQ, read_table


def word_frequency_sql(spark: SparkSession, table_dir: str) -> DataFrame:
    """``SUM(frequency) GROUP BY word`` over all records: the final table."""
    return spark.sql(
        "SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM {wf} GROUP BY word",
        wf=read_table(spark, table_dir, WORD_FREQ),
    )


WORD_FREQUENCY_SQL_SQL = "SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM word_freq GROUP BY word"


def word_frequency_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running frequency sum per word as a retract stream, in arrival order."""
    wf = read_table(spark, table_dir, WORD_FREQ)
    return running_changelog(wf, ["word"], "frequency", "frequency", dedupe=False)


def word_frequency_having(spark: SparkSession, table_dir: str, target: int = 2) -> DataFrame:
    """Words whose frequency sum equals ``target``, kept current as a retract stream."""
    return having_equal(word_frequency_changelog(spark, table_dir), "frequency", target)


WORD_FREQUENCY_CHANGELOG_SQL = """WITH r AS (
      SELECT seq, word,
        CAST(sum(frequency) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS old_sum,
        CAST(sum(frequency) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS new_sum,
        row_number() OVER (PARTITION BY word ORDER BY seq) AS n
      FROM word_freq)
    SELECT seq, true AS is_add, word, new_sum AS frequency FROM r WHERE n = 1
    UNION ALL SELECT seq, false, word, old_sum FROM r WHERE n > 1 AND old_sum IS DISTINCT FROM new_sum
    UNION ALL SELECT seq, true, word, new_sum FROM r WHERE n > 1 AND old_sum IS DISTINCT FROM new_sum"""

WORD_FREQUENCY_HAVING_SQL = f"SELECT * FROM ({WORD_FREQUENCY_CHANGELOG_SQL}) WHERE frequency = 2"
