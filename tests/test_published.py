"""Whole runs of the published analyses: from CSV files, and before and after an export."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom import jobs
from ledgerloom.__main__ import main
from ledgerloom.schemas import EXPORT_LINES, TABLES
from tests.ledger_fixture import A, BLOCK_ROWS, C, CONTRACT_ROWS, D, E22, SCAM_ROWS, TX_ROWS

ROWS = {"eth_transactions": TX_ROWS, "eth_blocks": BLOCK_ROWS, "eth_contracts": CONTRACT_ROWS, "scam_reports": SCAM_ROWS}


def line(row) -> str:
    return ",".join("" if value is None else str(value) for value in row)


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    """CSV files of the small ledger, with made-up faulty lines between its own."""
    folder = tmp_path_factory.mktemp("csv")
    for name, rows in ROWS.items():
        names = TABLES[name].names
        faulty = ["", line(["x"] * (len(names) - 1)), line(["x"] * (len(names) + 1))]
        quoted = line([C, "0x6060", '"0xa9059cbb,0x095ea7b3"', "", "", ""])  # as a contract with two functions is written
        faulty += [quoted] if name == "eth_contracts" else []
        (folder / f"{name}.csv").write_text("\n".join([",".join(names), *faulty, *map(line, rows)]) + "\n")
    return str(folder)


def test_all_analyses_from_csv(spark, csv_dir):
    rows = jobs.analyses_from_csv(spark, csv_dir, k=1, threshold=E22 + 2, categories=["Phishing"], statuses=["Offline"]).collect()
    found = {tuple(r)[:5]: r["value"] for r in rows}
    assert len(found) == len(rows)
    assert found == {
        ("monthly_transaction_count", None, None, None, "12/2017"): 2,
        ("monthly_transaction_count", None, None, None, "01/2018"): 1,
        ("monthly_transaction_count", None, None, None, "02/2018"): 2,
        ("monthly_average_value", None, None, None, "12/2017"): 3.5,
        ("monthly_average_value", None, None, None, "01/2018"): float(E22 + 1),
        ("monthly_average_value", None, None, None, "02/2018"): (E22 + 7) / 2,
        ("monthly_average_gas_price", None, None, None, "12/2017"): 45,
        ("monthly_average_gas_price", None, None, None, "01/2018"): 10,
        ("monthly_average_gas_price", None, None, None, "02/2018"): 25,
        ("monthly_average_contract_gas", None, None, None, "01/2018"): 100,
        ("monthly_average_contract_gas", None, None, None, "02/2018"): 300,
        ("top_contracts_by_value", C, None, None, None): float(2 * E22 + 3),
        ("top_miners_by_size", A, None, None, None): 600,  # as much as the next one, and first in order
        ("top_self_transfers", A, None, None, None): 5,
        ("top_scams_by_value", "2", "Scamming", None, None): float(2 * E22 + 10),
        ("scam_value_by_category", None, "Phishing", None, None): 7,
        ("scam_value_by_category", None, "Scamming", None, None): float(2 * E22 + 10),
        ("scam_value_by_category_month", None, "Phishing", None, "12/2017"): 7,
        ("scam_value_by_status_month", None, "Scamming", "Offline", "12/2017"): 7,
        ("scam_value_by_status_month", None, "Scamming", "Offline", "01/2018"): float(E22 + 1),
        ("scam_value_by_status_month", None, "Scamming", "Offline", "02/2018"): float(E22 + 2),
        ("block_overhead_bits", None, None, None, None): 12288,
        ("whale_transfers", TX_ROWS[1][0], None, None, "02/2018"): float(E22 + 2),
    }


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """The small ledger with one repeated row, and an export that re-sends one transaction and adds one."""
    folder = str(tmp_path_factory.mktemp("tables"))
    resent = (*TX_ROWS[2][:7], 9, *TX_ROWS[2][8:])
    added = (f"0x{9:064x}", *TX_ROWS[3][1:])
    lines = [line(TABLES["eth_transactions"].names), line(resent), line(added), line(added[:14]), line((*added[:7], "1.5", *added[8:]))]
    rows = ROWS | {
        "eth_transactions": [*TX_ROWS, TX_ROWS[0]],
        "tx_export_lines": [("f", k, text, dt.datetime(2019, 2, 1, 0, k)) for k, text in enumerate(lines)],
    }
    for name, table in rows.items():
        schema = EXPORT_LINES if name == "tx_export_lines" else TABLES[name]
        spark.createDataFrame(table, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_refresh_shows_what_an_export_changes(spark, tables_dir, tmp_path):
    spark.conf.set("ledgerloom.results.dir", str(tmp_path))
    try:
        rows = jobs.refresh_after_export(spark, tables_dir).collect()
    finally:
        spark.conf.unset("ledgerloom.results.dir")
    found = {tuple(r)[:5]: (r["before"], r["after"]) for r in rows}
    assert len(found) == len(rows)
    changed = {key: sides for key, sides in found.items() if sides[0] != sides[1]}
    assert changed == {
        ("monthly_transaction_count", None, None, None, "12/2017"): (2, 3),
        ("monthly_average_value", None, None, None, "12/2017"): (3.5, 14 / 3),
        ("monthly_average_gas_price", None, None, None, "12/2017"): (45, 130 / 3),
        ("top_self_transfers", A, None, None, None): (5, 9),
        ("top_scams_by_value", "1", "Phishing", None, None): (7, 14),
        ("scam_value_by_category", None, "Phishing", None, None): (7, 14),
        ("scam_value_by_category_month", None, "Phishing", None, "12/2017"): (7, 14),
        ("scam_value_by_category_month", None, "Scamming", None, "12/2017"): (7, 14),
        ("scam_value_by_status_month", None, "Phishing", "Active", "12/2017"): (7, 14),
        ("scam_value_by_status_month", None, "Scamming", "Offline", "12/2017"): (7, 14),
    }
    # The repeated ledger row counts once on both sides.
    assert found["monthly_transaction_count", None, None, None, "01/2018"] == (1, 1)
    (run,) = tmp_path.iterdir()
    assert {r["reason"] for r in spark.read.parquet(f"{run}/quarantine").collect()} == {"header", "field_count", "bad_number"}
    assert spark.read.parquet(f"{run}/merged_transactions").count() == 6
    assert spark.read.json(f"{run}/top_self_transfers").count() == 1


def test_jobs_take_slices_and_limits(spark, tables_dir, capsys):
    assert [r["category"] for r in jobs.scam_value_by_category_month(spark, tables_dir, ["Phishing"]).collect()] == ["Phishing"]
    assert jobs.scam_value_by_status_month(spark, tables_dir, ["Suspended"]).count() == 0
    main(["whale_transfers", "--tables", tables_dir, "--threshold", str(E22 + 2)])
    assert TX_ROWS[1][0][:60] in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["whale_transfers", "--tables", tables_dir, "--k", "3"])
    assert "no setting k" in capsys.readouterr().err
    assert D in {r["to_address"] for r in jobs.whale_transfers(spark, tables_dir, threshold=7).collect()}
