"""Operators of scams, versions of transactions and round-trip alerts, against answers by hand and by brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import types as T

from ledgerloom import streaming
from ledgerloom.plans.fraud import operator_takings, report_operators
from ledgerloom.schemas import TRANSACTIONS


def _tx(value=None, **fields):
    fields["value"] = None if value is None else Decimal(value)
    return tuple(fields.get(f.name) for f in TRANSACTIONS.fields)


def test_reports_of_one_operator_and_its_takings(spark):
    reports = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "d"), (5, None), (6, "D"), (7, "e")]
    scams = spark.createDataFrame(reports, "id long, address string")
    moves = [
        ("b", "c", 5), ("b", "c", 5),  # joins 3 to 1 and 2, and is no taking
        ("c", "d", 0),  # moves nothing, so 4 stays apart; yet a payment from another operator
        ("v", "a", 7), ("v", "c", 8), ("w", "a", 1), ("w", "a", 1), (None, "b", 2), ("v", "other", 9), ("v", "a", None), ("a", None, 3),
    ]
    tx = spark.createDataFrame(
        [_tx(hash=str(k), from_address=f, to_address=t, value=v, gas_price=1, block_timestamp=k) for k, (f, t, v) in enumerate(moves)], TRANSACTIONS
    )
    operators = report_operators(tx, scams)
    assert dict(operators.collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7}
    found = {r["operator"]: tuple(r)[1:] for r in operator_takings(tx, scams, operators).collect()}
    assert found == {1: (3, 3, 5, 2, 19), 4: (1, 1, 1, 1, 0), 5: (1, 0, 0, 0, 0), 6: (1, 1, 0, 0, 0), 7: (1, 1, 0, 0, 0)}


def test_round_trips_in_any_order_of_arrival(spark, tmp_path):
    draw = random.Random(4)
    times = [7 * 86400 * 3 + draw.randrange(-9000, 9000) for _ in range(150)]
    rows = [
        _tx(hash=f"h{k}", from_address=draw.choice("abc"), to_address=draw.choice("abc"), value=draw.choice([0, 1, 2, None]), block_timestamp=at, transaction_index=draw.choice([0, 1, None]))
        for k, at in enumerate(times)
    ]
    rows += [_tx(hash="x", from_address="p", to_address="q", value=1, block_timestamp=50, transaction_index=1)]
    rows += [_tx(hash="y", from_address="q", to_address="p", value=1, block_timestamp=at, transaction_index=2) for at in (50, 3650, 3651, None)]
    rows += rows[::7]
    draw.shuffle(rows)
    for part in range(3):
        some = spark.createDataFrame(rows[part::3], TRANSACTIONS)
        some.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        stream = streaming.read_landing(spark, str(tmp_path / "landing"), TRANSACTIONS)
        streaming.run_to_end(streaming.round_trip_stream(stream, str(tmp_path / "checkpoint"), str(tmp_path / "output")))
    name = {f.name: k for k, f in enumerate(TRANSACTIONS.fields)}
    get = lambda row, *columns: tuple(row[name[c]] for c in columns)
    paid = [r for r in rows if r[name["value"]] and r[name["block_timestamp"]] is not None and len(set(get(r, "from_address", "to_address"))) == 2]
    expected = set()
    for p in paid:
        for r in paid:
            (start, first), (end, second) = get(p, "block_timestamp", "transaction_index"), get(r, "block_timestamp", "transaction_index")
            later = end > start or (end == start and None not in (first, second) and second > first)
            if get(p, "from_address", "to_address") == get(r, "to_address", "from_address") and later and end - start <= 3600:
                expected.add(get(p, "from_address", "to_address", "hash", "block_timestamp", "value") + get(r, "hash", "block_timestamp", "value"))
    found = [tuple(r) for r in streaming.round_trip_alerts(spark, str(tmp_path / "output")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and ("p", "q", "x", 50, 1, "y", 3650, 1) in expected
    written = spark.read.parquet(str(tmp_path / "output" / "alerts" / "batch=*"))
    assert written.count() == len(found)
