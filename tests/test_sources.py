"""Raw CSV scans, dirty lines, and writing and reading results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import pack_delimited, unpack_delimited, with_rounded
from ledgerloom.functions.time import month_start_of_label, with_month
from ledgerloom.plans import blocks
from ledgerloom.sources import (
    new_run_id,
    read_result,
    write_result,
)

HEADER = "hash,nonce,block_hash,block_number,transaction_index,from_address,to_address,value,gas,gas_price,input,block_timestamp,max_fee_per_gas,max_priority_fee_per_gas,transaction_type"


def tx_line(h="0xaa", value="5", ts="1517443200", gas_price="20", block_number="7", to="0xbb", input_="0x"):
    return f"{h},1,0xb,{block_number},0,0xaa,{to},{value},21000,{gas_price},{input_},{ts},,,0"


def write_lines(tmp_path, name, lines):
    path = tmp_path / name
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_wide_total_survives_json_round_trip(spark, tmp_path):
    total = Decimal("84155363699941767867374641")
    df = spark.createDataFrame([("0xc", total)], "address string, total_value decimal(38,0)")
    run_id = new_run_id()
    assert ":" not in run_id
    path = write_result(df, str(tmp_path), "top", run_id)
    back = read_result(spark, path, "address string, total_value decimal(38,0)").collect()
    assert back[0].total_value == total
    csv_path = write_result(df, str(tmp_path), "top_csv", run_id, format="csv")
    assert read_result(spark, csv_path, df.schema, format="csv").collect()[0].total_value == total


def test_timelines_written_one_folder_per_status(spark, tmp_path):
    df = spark.createDataFrame([("a", "Active", 1), ("b", "Offline", 2)], "category string, status string, v int")
    path = write_result(df, str(tmp_path), "timelines", "r1", partition_by=["status"])
    assert sorted(p.name for p in (tmp_path / "r1" / "timelines").iterdir() if p.name.startswith("status=")) == [
        "status=Active", "status=Offline"]
    assert spark.read.json(path).where(F.col("status") == "Active").count() == 1


def test_month_labels_round_and_pack(spark):
    df = spark.createDataFrame([(1517443199, 2.345), (1517443200, 2.355)], "ts long, m double")
    labelled = with_month(df, "ts").withColumn("start", month_start_of_label("month"))
    rows = labelled.collect()
    assert [r.month for r in rows] == ["01/2018", "02/2018"]
    assert [str(r.start) for r in rows] == ["2018-01-01", "2018-02-01"]
    packed = df.select(pack_delimited(["ts", "m"]).alias("p")).select(unpack_delimited("p", 0).alias("ts"))
    assert [r.ts for r in packed.collect()] == ["1517443199", "1517443200"]
    rounded = with_rounded(spark.createDataFrame([(0.125,), (0.375,)], "m double"), "m")
    assert [r.m for r in rounded.collect()] == [0.12, 0.38]


@pytest.mark.parametrize("value, ok", [("12", True), (" -3 ", True), ("+4", True), ("1.5", False), ("", None)])
def test_integer_text(spark, value, ok):
    from ledgerloom.functions.numeric import integer_text

    got = spark.createDataFrame([(value,)], "t string").select(integer_text("t", "bigint").alias("v")).first().v
    assert (got is not None) == bool(ok)
