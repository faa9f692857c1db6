"""Keywords of landed files, on small hand-made files."""

from rivulet.plans import keywords


def test_keywords_by_hand(spark, tmp_path):
    # Made-up lines. The last word of the first file is written with a combining accent, that of the second without.
    lines = [("a", "The Boat, the boat! cafe\u0301"), ("a", "\t  ,.;  \r"), ("b", "the caf\u00e9 caf\u00e9"), ("c", "the zebra apple"), ("d", "the")]
    spark.createDataFrame(lines, "file_name string, line string").write.parquet(str(tmp_path / "text_lines.parquet"))
    got = {(r["file_name"], r["place"]): (r["word"], r["count"], r["files"]) for r in keywords.file_keywords(spark, str(tmp_path)).collect()}
    assert got == {("a", 1): ("boat", 2, 1), ("a", 2): ("caf\u00e9", 1, 2), ("b", 1): ("caf\u00e9", 2, 2),
                   ("c", 1): ("apple", 1, 1), ("c", 2): ("zebra", 1, 1)}


def test_no_lines_give_no_keywords(spark, tmp_path):
    spark.createDataFrame([], "file_name string, line string").write.parquet(str(tmp_path / "text_lines.parquet"))
    assert keywords.file_keywords(spark, str(tmp_path)).count() == 0
