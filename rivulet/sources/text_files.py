"""Landed text files read back as numbered lines, in batch or as a stream.

Spark's text reader splits large files into blocks read in parallel, but it does not number
lines. The number of a line is its position inside its block plus the number of lines in the
file's earlier blocks: the position comes from the row id within the block (a block is always
read whole, in order, by one task, so its ids are consecutive), and the earlier-block counts
from a running sum over the small table of per-block counts. No file is ever read by a single
task as a whole, and the lines are never shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Only the line feed ends a line (a lone carriage return stays in the line).
LINE_SEP = "\n"


def _root_uri(root: str) -> str:
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/")
    return "file:" + os.path.abspath(root).rstrip("/")


def relative_name(path_col: str, root: str):
    """The file path relative to ``root`` (the landed file name). Scan paths are URIs with
    percent-encoded characters; they are decoded (a literal ``+`` stays a plus)."""
    prefix = _root_uri(root) + "/"
    if prefix.startswith("file:///"):
        prefix = "file:/" + prefix[len("file:///"):]
    decoded = F.try_url_decode(F.replace(F.col(path_col), F.lit("+"), F.lit("%2B")))
    p = F.regexp_replace(F.coalesce(decoded, F.col(path_col)), "^file:///", "file:/")
    return F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30)).otherwise(p)


def with_file_position(lines: DataFrame) -> DataFrame:
    """From a text scan, keep ``value`` with ``_rv_path``, ``_rv_block`` and ``_rv_pos`` (row
    order inside the block). Must be applied directly on a (batch) text scan."""
    return lines.select(
        "value",
        F.col("_metadata.file_path").alias("_rv_path"),
        F.col("_metadata.file_block_start").alias("_rv_block"),
        F.monotonically_increasing_id().alias("_rv_pos"),
    )


def number_lines(positioned: DataFrame, keep_returns: bool = False) -> DataFrame:
    """``(_rv_path, line_no, line)`` from :func:`with_file_position` rows; a carriage return
    right before the line feed is part of the line ending and is removed, unless ``keep_returns`` is set.

    Row ids are consecutive inside a block, so a line's number is the block's offset (lines in
    the file's earlier blocks) plus its id minus the block's first id, plus one. Only the small
    per-block table is aggregated; the lines themselves are not shuffled.
    """
    blocks = positioned.groupBy("_rv_path", "_rv_block").agg(
        F.count(F.lit(1)).alias("_rv_n"), F.min("_rv_pos").alias("_rv_first")
    )
    earlier = Window.partitionBy("_rv_path").orderBy("_rv_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_rv_path", "_rv_block", "_rv_first", F.coalesce(F.sum("_rv_n").over(earlier), F.lit(0)).alias("_rv_off")
    )
    # Spark broadcasts the offsets when their measured size allows.
    numbered = positioned.join(offsets, on=["_rv_path", "_rv_block"])
    return numbered.select(
        "_rv_path",
        (F.col("_rv_off") + F.col("_rv_pos") - F.col("_rv_first") + 1).cast("int").alias("line_no"),
        F.col("value").alias("line") if keep_returns else F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def read_text_files(spark: SparkSession, root: str, keep_returns: bool = False) -> DataFrame:
    """Every file under ``root`` as ``(file_name, line_no, line)``; ``file_name`` is the path
    relative to ``root`` and ``line_no`` is 1-based. With ``keep_returns`` a line keeps a carriage return at
    its end."""
    scan = spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true").text(root)
    numbered = number_lines(with_file_position(scan), keep_returns)
    return numbered.select(relative_name("_rv_path", root).alias("file_name"), "line_no", "line")
