"""Property-based checks of two laws the analyses rely on."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthkit.functions.exprs import pct
from growthkit.functions.properties import parse_properties

keys = st.text(alphabet="abcdefghijklmnopqrstuvwxyz_", min_size=1, max_size=12)
# Printable text only: the text form of a Python dict escapes other characters as \x.., which is
# not JSON, and such bags are reported as unreadable rather than guessed at.
values = st.one_of(st.integers(min_value=-10**9, max_value=10**9),
                   st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF), max_size=20)
                   .filter(str.isprintable))
bags = st.dictionaries(keys, values, max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bags, min_size=1, max_size=8))
def test_quote_style_never_changes_a_value(spark, batch):
    rows = [(i, repr(b), json.dumps(b, ensure_ascii=False)) for i, b in enumerate(batch)]
    df = spark.createDataFrame(rows, "i int, single string, double string")
    got = df.select("i", parse_properties("single").alias("a"), parse_properties("double").alias("b")).collect()
    for r in got:
        want = {k: str(v) for k, v in batch[r.i].items()}
        assert r.a == r.b == want


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 20000), st.integers(1, 20000)), min_size=1, max_size=30),
       st.integers(0, 3))
def test_pct_rounds_the_exact_ratio_half_away_from_zero(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b", digits)).collect()]
    q = Decimal(1).scaleb(-digits)
    want = [float((Decimal(100 * a) / Decimal(b)).quantize(q, rounding=ROUND_HALF_UP)) for a, b in pairs]
    assert got == want
    assert df.select(pct(F.col("a"), F.lit(0))).first()[0] is None
