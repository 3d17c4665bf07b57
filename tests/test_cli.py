"""The command-line runner: runs a whole job into the given folder and reports it."""

import os

import pytest

from geocover.__main__ import main
from tests.conftest import tables_dir


def test_runner_writes_the_job_folder(spark, outdir, capsys):
    main(["tree", "--tables", tables_dir("sf0.01"), "--out", outdir])
    assert sorted(os.listdir(outdir)) == ["locations.csv", "locations.parquet", "tree.csv"]
    assert capsys.readouterr().out.strip().endswith(f"rows written under {outdir}")


def test_runner_rejects_unknown_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["unknown", "--tables", "x"])
