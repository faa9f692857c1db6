"""Column expressions against hand-worked cases and a row-at-a-time model."""

from pyspark.sql import functions as F

from rivulet.functions.columns import parse_sensor_line, space_tokens, strict_utc_datetime, utc_hhmmss, utf8_text


def java_split_space(line):
    """The JVM String.split(" ") rule, written out: trailing empty tokens are dropped and an
    empty line gives one empty token."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_space_tokens_edge_cases(spark):
    lines = ["a  b", " a", "a  ", "", " ", "a\tb", "hello java", "  ", "x\r", "Café  CAFÉ "]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", space_tokens("line").alias("t")).collect()}
    assert got[0] == ["a", "", "b"]
    assert got[1] == ["", "a"]
    assert got[2] == ["a"]
    assert got[3] == [""]
    assert got[4] == []
    assert got[5] == ["a\tb"]
    for i, s in enumerate(lines):
        assert got[i] == java_split_space(s)


def test_space_tokens_null(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(space_tokens("line").alias("t")).first().t is None


def java_int_parse(field):
    """Model of the count rule: optional sign, then only Unicode decimal digits, 32-bit range."""
    import unicodedata

    body = field[1:] if field[:1] in "+-" else field
    if not body or not all(unicodedata.category(c) == "Nd" for c in body):
        return "bad_count", None
    value = int("".join(str(unicodedata.decimal(c)) for c in body))
    if field.startswith("-"):
        value = -value
    if not -(2**31) <= value <= 2**31 - 1:
        return "out_of_range", None
    return "ok", value


def model_sensor(line):
    if line is None:
        return ("null_line", None, None)
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return ("missing_count", None, None)
    status, value = java_int_parse(fields[1])
    return (status, fields[0] if status == "ok" else None, value)


def test_sensor_parser_matches_model(spark):
    lines = ["9,3", "4,7", "9,2,extra", "9", "9,x", "9, 3", "9,2147483648", "9,-2147483648", "9,+5",
             "9,３", "", "   ", None, "7,", "7,,", ",5", "9\t3", "1,2,", "x,-0", "5,00000000000000000012",
             "5,99999999999", "5,-", "5,+"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: (r.status, r.sensor_id, r.car_count) for r in parse_sensor_line(df).collect()}
    for i, s in enumerate(lines):
        assert got[i] == model_sensor(s), s


def test_strict_datetime(spark):
    cases = {
        "2024-03-04 00:00:24": "2024-03-04T00:00:24",
        "2024-02-29 23:59:59": "2024-02-29T23:59:59",
        "2023-02-29 00:00:00": None,
        "2024-03-04T00:00:24": None,
        "2024-03-04 00:00:24.5": None,
        "2024/03/04 00:00:24": None,
        "2024-03-04": None,
        "": None,
        "2024-03-04 24:00:00": None,
        "２024-03-04 00:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (r.t.isoformat() if r.t else None) for r in df.select("s", strict_utc_datetime("s").alias("t")).collect()}
    assert got == cases


def test_utc_hhmmss_and_utf8(spark):
    # The invalid UTF-8 bytes are made up for the test.
    df = spark.createDataFrame([(1704067201000, b"ab\xff\xfecd"), (-1000, None), (0, b"ok")], "ms bigint, v binary")
    rows = df.select(utc_hhmmss("ms").alias("t"), utf8_text("v").alias("u")).collect()
    assert [r.t for r in rows] == ["00:00:01", "23:59:59", "00:00:00"]
    assert rows[0].u == b"ab\xff\xfecd".decode("utf-8", "replace")
    assert rows[1].u is None
    assert rows[2].u == "ok"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(utc_hhmmss(F.col("ms")).alias("t")).first().t == "00:00:01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sensor_totals_keep_the_reject_row_without_rejects(spark, tmp_path):
    from rivulet.plans.sensors import sensor_daily_totals

    clean = spark.createDataFrame([(1, 0, "7,3"), (2, 0, "7,4"), (3, 0, "12,1")], "seq bigint, arrival_ms bigint, line string")
    clean.write.parquet(str(tmp_path / "sensor_lines.parquet"))
    got = sorted((r.sensor_id or "", r.lines, r.car_count) for r in sensor_daily_totals(spark, str(tmp_path)).collect())
    assert got == [("", 0, None), ("12", 1, 1), ("7", 2, 7)]


def test_line_ends_inside_values(spark):
    """Carriage returns and line feeds are ordinary characters wherever a line has been cut already."""
    def first(column, text):
        return spark.createDataFrame([(text,)], "line string").select(column.alias("v")).first()["v"]

    assert first(space_tokens("line"), "foo \r") == ["foo", "\r"]
    assert first(space_tokens("line"), "foo \n") == ["foo", "\n"]
    for text in ("2024-03-04 10:00:59\n", "2024-03-04 10:00:59\r", "2024-03-04 10:00:60", "2024-03-04 23:59:60"):
        assert first(strict_utc_datetime("line"), text) is None
    assert first(strict_utc_datetime("line"), "2024-03-04 23:59:59") is not None
    lines = spark.createDataFrame([("7,5\r",), ("7,5\n",), ("7,5,\r",), ("7,5,,",)], "line string")
    assert [(r["status"], r["car_count"]) for r in parse_sensor_line(lines).collect()] == [
        ("bad_count", None), ("bad_count", None), ("ok", 5), ("ok", 5)]


def test_one_carriage_return_belongs_to_the_line_end(spark, tmp_path):
    from rivulet.sources.text_files import read_text_files

    (tmp_path / "a.txt").write_bytes(b"x\r\r\ny\r\nz")
    assert [r["line"] for r in read_text_files(spark, str(tmp_path)).orderBy("line_no").collect()] == ["x\r", "y", "z"]
