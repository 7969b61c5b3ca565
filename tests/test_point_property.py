"""The point rule agrees with a plain regular expression and float parsing."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agrolake.functions.points import wkt_point

RULE = re.compile(r"POINT[ \t]*\([ \t]*([-.0-9]+)[ \t]+([-.0-9]+)[ \t]*\)")


def reference(text):
    m = RULE.match(text) if text is not None else None
    if not m:
        return None
    try:
        return float(m.group(1)), float(m.group(2))
    except ValueError:
        return None


token = st.text(alphabet="-.0123456789", min_size=0, max_size=6)
space = st.text(alphabet=" \t", max_size=2)
texts = st.one_of(
    st.builds(lambda a, b, c, d, e, tail: f"POINT{a}({b}{c}{d}{e}){tail}",
              space, space, token, st.text(alphabet=" \t", min_size=0, max_size=2), token,
              st.sampled_from(["", " x", "z"])).map(lambda s: s.replace("()", "( )")),
    st.text(alphabet="POINTpoint( )-.0123456789\t", max_size=20),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_point_rule_matches_reference(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r.i: r for r in df.select("i", wkt_point(F.col("t")).alias("p")).select("i", "p.*").collect()}
    for i, text in enumerate(batch):
        want = reference(text)
        r = got[i]
        if want is None:
            assert not r.is_valid and r.lon is None, text
        else:
            assert r.is_valid and (r.lon, r.lat) == want, text
