"""The command line lists the jobs and runs one over a tables folder."""

from __future__ import annotations

import os

from ledgerloom.__main__ import available, main


def test_lists_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    names = available()
    assert "top_contracts_by_value" in names and "run_all_analyses" in names
    assert all(name in out for name in names)


def test_runs_one_job(spark, data_dir, capsys):
    main(["block_overhead_bits", "--tables", os.path.join(data_dir, "sf0.001"), "--show", "1"])
    assert "total_bits" in capsys.readouterr().out
