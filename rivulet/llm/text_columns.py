"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space. Everything between runs of it is a word.
SPACES = r"[\x20\x09-\x0D]+"
_SPACE_CHARS = "\x20\x09\x0a\x0b\x0c\x0d"


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; NULL gives ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def row_key(row_id: Column, text: Column, *others: Column) -> Column:
    """What tells a document from others, also where ids are missing or repeated: the id, a hash of the text
    and ``others``. Keys are ordered by id, those without one last, and equal where both have NULL."""
    return F.struct(row_id.isNull().alias("no_id"), row_id.alias("id"), F.unhex(F.md5(text.cast("binary"))).alias("content"),
                    *[c.alias(f"other_{i}") for i, c in enumerate(others)])


def words(text: Column) -> Column:
    """The words of a text in order; NULL and blank texts give an empty array."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def word_count(text: Column) -> Column:
    """Number of words as a bigint; NULL gives 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
