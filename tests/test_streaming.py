"""Streaming jobs over small landed files: no line is lost, and quiet contracts can alert."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from ledgerloom import streaming
from ledgerloom.schemas import EXPORT_LINES, TRANSACTIONS
from ledgerloom.streaming.jobs import _alert_on_bursts, hourly_counts, late_lines, misdated_lines

DAY = 86400


def _line(k: int, timestamp: int) -> str:
    """A made-up export line with the given block time."""
    return f"0x{k:064x},1,0x{k:064x},5,0,0x{1:040x},0x{2:040x},7,21000,3,0x,{timestamp},,,0"


def test_late_export_lines_are_counted_or_set_apart(spark, tmp_path):
    landing, output = str(tmp_path / "landing"), str(tmp_path / "output")
    runs = [[100 * DAY, 100 * DAY + 60, 20 * DAY], [100 * DAY + 120, 95 * DAY, 30 * DAY, 101 * DAY], [92 * DAY, 80 * DAY]]
    for n, times in enumerate(runs):
        rows = [(f"file{n}", k, _line(10 * n + k, t), None) for k, t in enumerate(times)] + [(f"file{n}", 9, "not a line", None)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string, exported_at timestamp").write.mode("append").parquet(landing)
        stream = streaming.read_landing(spark, landing, EXPORT_LINES)
        streaming.run_to_end(streaming.export_hourly_counts(stream, str(tmp_path / "checkpoint"), output, lateness_days=10))
    counted = {r.hour: r.tx_count for r in hourly_counts(spark, output).selectExpr("unix_seconds(hour_start) AS hour", "tx_count").collect()}
    assert counted == {100 * DAY: 3, 20 * DAY: 1, 95 * DAY: 1, 101 * DAY: 1, 92 * DAY: 1}
    assert sorted(r.block_timestamp for r in late_lines(spark, output).collect()) == [30 * DAY, 80 * DAY]


def test_a_time_in_another_unit_makes_no_other_line_late(spark, tmp_path):
    landing, output = str(tmp_path / "landing"), str(tmp_path / "output")
    exported = dt.datetime(1970, 4, 15)  # day 104
    for n, times in enumerate([[100 * DAY], [101 * DAY * 1_000_000, 100 * DAY], [102 * DAY], [103 * DAY, 80 * DAY]]):
        rows = [(f"file{n}", k, _line(10 * n + k, t), exported) for k, t in enumerate(times)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string, exported_at timestamp").write.mode("append").parquet(landing)
        stream = streaming.read_landing(spark, landing, EXPORT_LINES)
        streaming.run_to_end(streaming.export_hourly_counts(stream, str(tmp_path / "checkpoint"), output, lateness_days=10))
    counted = {r.hour: r.tx_count for r in hourly_counts(spark, output).selectExpr("unix_seconds(hour_start) AS hour", "tx_count").collect()}
    assert counted == {100 * DAY: 2, 102 * DAY: 1, 103 * DAY: 1}
    assert [tuple(r) for r in misdated_lines(spark, output).collect()] == [("file1", 0, 101 * DAY * 1_000_000)]
    assert [r.block_timestamp for r in late_lines(spark, output).collect()] == [80 * DAY]


def test_quiet_contract_alerts_on_a_burst(spark, tmp_path):
    quiet, steady = "0xaa", "0xbb"
    calls = [(quiet, 100 * 3600)] + [(quiet, 200 * 3600 + s) for s in range(12)]
    calls += [(steady, hour * 3600 + s) for hour in range(176, 201) for s in range(5)] + [(None, 200 * 3600), (steady, None), (quiet, 10**15)]
    tx = spark.createDataFrame(calls, "to_address string, block_timestamp long")
    landing, output = str(tmp_path / "landing"), str(tmp_path / "output")
    tx.write.parquet(landing)
    contracts = spark.createDataFrame([(quiet,), (steady,), (steady,), (None,)], "address string")
    stream = streaming.read_landing(spark, landing, TRANSACTIONS)
    streaming.run_to_end(streaming.contract_call_alerts(stream, contracts, str(tmp_path / "checkpoint"), output))
    alerts = spark.read.parquet(f"{output}/batch=*").collect()
    assert [(r.address, r.hour_start, r.calls) for r in alerts] == [(quiet, 200 * 3600, 12)]


def test_a_contract_without_an_alert_makes_no_frame():
    class State:
        hasTimedOut, exists = False, False
        getCurrentWatermarkMs = staticmethod(lambda: 0)
        setTimeoutTimestamp = staticmethod(lambda ms: None)
        remove = staticmethod(lambda: None)

        def update(self, value):
            self.value = value

    state, update = State(), _alert_on_bursts(10.0, 24, 10)
    assert list(update(("0xaa",), iter([pd.DataFrame({"hour": [5, 5, 6], "n": [2, 3, 4]})]), state)) == []
    assert state.value == ([5, 6], [5, 4], [])
    state.hasTimedOut = True
    assert list(update(("0xaa",), iter([]), state)) == []
