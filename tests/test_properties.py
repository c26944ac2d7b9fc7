"""Property tests: text normalisation and rounding agree with plain-Python statements of the rules."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.functions import mean_half_up, strip_unicode, title_case

TEXT = st.text(
    alphabet=st.sampled_from(list("abcSÃãçÉ éx'-.1 \t 　")),
    max_size=12,
)


def python_title(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_title_and_strip_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", title_case("s").alias("t"), strip_unicode("s").alias("u")).collect()
    for r in got:
        assert r["t"] == python_title(r["s"])
        assert r["u"] == r["s"].strip()


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_mean_half_up_is_exact(spark, pairs):
    rows = [(Decimal(c).scaleb(-2), n) for c, n in pairs]
    df = spark.createDataFrame(rows, "total decimal(18,2), n long")
    got = [r[0] for r in df.select(mean_half_up("total", "n")).collect()]
    want = [float((t / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for t, n in rows]
    assert got == want
