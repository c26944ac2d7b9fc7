"""Text, timestamp and rounding expressions against plain-Python statements of the rules."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderlens.functions import mean_half_up, parse_timestamp, ratio_pct_half_up, strip_unicode, title_case


def python_title(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def test_title_case_matches_rule(spark):
    samples = [
        "são paulo",
        "santa barbara d'oeste",
        "mogi-guacu",
        "RIO DE JANEIRO",
        "  padded\t",
        "x",
        "",
        "1st avenue",
        "árvore-ÉTICA",
        "a.b.c",
    ]
    df = spark.createDataFrame([(s,) for s in samples] + [(None,)], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", title_case("s").alias("t")).collect()}
    for s in samples:
        assert got[s] == python_title(s), s
    assert got[None] is None


def test_strip_removes_unicode_white_space(spark):
    samples = [" PR", " SP ", "\tRJ", "RS  ", " mg　", "a b", ""]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", strip_unicode("s").alias("t")).collect()}
    for s in samples:
        assert got[s] == s.strip(), repr(s)


def test_parse_timestamp_is_strict(spark):
    samples = {
        "2018-01-05 10:00:00": "2018-01-05 10:00:00",
        "2018-02-30 10:00:00": None,
        "0000-00-00 00:00:00": None,
        "31/12/2017": None,
        "bad": None,
        "": None,
        "N/A": None,
        " 2018-01-05 10:00:00": None,
        "2018-1-5 10:00:00": None,
        "2018-01-05 24:00:00": None,
        "2018-01-05 10:00:00\n": None,
    }
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {
        r["s"]: r["t"]
        for r in df.select("s", parse_timestamp("s").cast("string").alias("t")).collect()
    }
    assert got == samples
    assert dict(df.select(parse_timestamp("s")).dtypes).popitem()[1] == "timestamp_ntz"


def test_half_up_rounding_is_exact(spark):
    rows = [(Decimal("0.05"), 2), (Decimal("134.97"), 3), (Decimal("0.01"), 8), (Decimal("10.00"), 3), (Decimal("1.25"), 1)]
    df = spark.createDataFrame(rows, "total decimal(18,2), n long")
    got = [r[0] for r in df.select(mean_half_up("total", "n")).collect()]
    want = [float((t / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for t, n in rows]
    assert got == want
    pct = df.select(ratio_pct_half_up(F.col("n"), F.lit(3))).collect()
    assert [r[0] for r in pct] == [66.67, 100.0, 266.67, 100.0, 33.33]
    assert df.select(ratio_pct_half_up(F.col("n"), F.lit(0))).first()[0] is None
