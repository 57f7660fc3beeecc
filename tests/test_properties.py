"""Column expressions against plain-Python definitions on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.hexbits import hex_bits
from ledgerloom.functions.numeric import integer_text
from ledgerloom.functions.time import month_label, utc_hour, utc_weekday

INT64 = (-(2**63), 2**63 - 1)


def python_integer(text: str, low: int, high: int):
    if not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    value = int(text.strip(" "))
    return value if low <= value <= high else None


integer_like = st.one_of(
    st.text(alphabet=" +-0123456789.eE_anx", max_size=24),
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.integers().map(lambda i: f" {i} "),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(integer_like, min_size=1, max_size=60))
def test_integer_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(integer_text("t", "bigint").alias("v")).collect()]
    assert got == [python_integer(t, *INT64) for t in texts]
    wide = [r.v for r in df.select(integer_text("t", "decimal(38,0)").alias("v")).collect()]
    assert [None if v is None else int(v) for v in wide] == [python_integer(t, -(10**38) + 1, 10**38 - 1) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**33), min_size=1, max_size=60))
def test_month_hour_weekday_match_utc_calendar(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s long")
    rows = df.select(month_label("s").alias("m"), utc_hour("s").alias("h"), utc_weekday("s").alias("w")).collect()
    for s, r in zip(seconds, rows):
        t = dt.datetime.fromtimestamp(s, dt.timezone.utc)
        assert (r.m, r.h, r.w) == (t.strftime("%m/%Y"), t.hour, t.isoweekday())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0x123abc", max_size=70)), min_size=1, max_size=40))
def test_hex_bits_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.b for r in df.select(hex_bits("v").alias("b")).collect()]
    assert got == [(len(v) - 2) * 4 if v else 0 for v in values]


row = st.tuples(
    st.sampled_from(["h1", "h2", "h3", "h4", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    st.text(alphabet="ab", max_size=2),
)


edge = st.tuples(st.sampled_from(["a", "b", "c", "d", "e", None]), st.sampled_from(["a", "b", "c", "d", "e", None]))


def _ledger(spark, pairs):
    from decimal import Decimal

    from ledgerloom.schemas import TRANSACTIONS

    rows = [("0x", 0, "0x", 1, 0, a, b, Decimal(1), 1, 1, "0x", 1, None, None, 0) for a, b in pairs]
    return spark.createDataFrame(rows, TRANSACTIONS)


@settings(max_examples=8, deadline=None)
@given(st.lists(edge, min_size=1, max_size=25))
def test_triangles_and_round_trips_match_brute_force(spark, pairs):
    from itertools import permutations

    from ledgerloom.plans.graph import round_trip_pairs, transfer_triangles

    tx = _ledger(spark, pairs)
    weight = {}
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            weight[(a, b)] = weight.get((a, b), 0) + 1
    expected = set()
    for x, y, z in permutations(sorted({n for e in weight for n in e}), 3):
        if x < y and x < z and (x, y) in weight and (y, z) in weight and (z, x) in weight:
            expected.add((x, y, z, weight[(x, y)] + weight[(y, z)] + weight[(z, x)]))
    assert {tuple(r) for r in transfer_triangles(tx).collect()} == expected
    trips = {(a, b): (weight[(a, b)], weight[(b, a)]) for (a, b) in weight if a < b and (b, a) in weight}
    got = {(r.address_a, r.address_b): (r.tx_ab, r.tx_ba) for r in round_trip_pairs(tx).collect()}
    assert got == trips


NUMERIC_FIELDS = {1: INT64, 3: INT64, 4: INT64, 7: (-(10**38) + 1, 10**38 - 1), 8: INT64, 9: INT64,
                  11: INT64, 12: INT64, 13: INT64, 14: (-(2**31), 2**31 - 1)}
field_text = st.sampled_from(["", " ", "0xab", "hash", "12", " 12 ", "+3", "-", "abc", "1.5", "1e3", "nan",
                              "9" * 38, "9" * 39, "9223372036854775808", "-7", "2147483648"])


def python_reason(line: str):
    """The first rule a raw export line breaks, or None when it is valid."""
    fields = line.split(",")
    if line.strip(" \t\n\r\f\v") == "":
        return "blank"
    if len(fields) != 15:
        return "field_count"
    if fields[0] == "hash":
        return "header"
    if fields[0] == "":
        return "missing_hash"
    for i, (low, high) in NUMERIC_FIELDS.items():
        if fields[i] != "" and python_integer(fields[i], low, high) is None:
            return "bad_number"
    return None
