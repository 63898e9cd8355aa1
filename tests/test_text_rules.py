"""Property checks of field trimming and number validation against a plain-Python reading of the rules."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.functions.text import as_finite_decimal, as_integer, trim_field

ALPHABET = "0123456789+-.eE \t\r\x0bxNaIfy,"
fields = st.text(alphabet=ALPHABET, max_size=12) | st.sampled_from(
    ["99999999999999999999", "-9223372036854775808", "9223372036854775808", "1e400", "NaN", "Infinity", "4.", ".5"])


def _trim(s: str) -> str:
    return s.strip("".join(chr(c) for c in range(0x21)))


def _integer(s: str):
    t = _trim(s)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(1 << 63) <= v < (1 << 63) else None


def _decimal(s: str):
    t = _trim(s)
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


@settings(max_examples=25, deadline=None)
@given(st.lists(fields, min_size=1, max_size=40))
def test_trim_and_numbers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    t = trim_field(F.col("v"))
    rows = df.select("v", t.alias("t"), as_integer(t).alias("i"), as_finite_decimal(t).alias("d")).collect()
    for r in rows:
        assert r.t == _trim(r.v)
        assert r.i == _integer(r.v)
        want = _decimal(r.v)
        assert (r.d is None and want is None) or (want is not None and math.isclose(r.d, want, rel_tol=1e-15))
