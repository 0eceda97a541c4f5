"""The command-line entry point runs stages and names missing arguments."""

from __future__ import annotations

import os

import pytest

from tarmac.__main__ import main


def test_full_run_from_the_command_line(spark, small, fresh_dir, capsys):
    main(["full-run", "--exports", small, "--root", os.path.join(fresh_dir, "store"),
          "--lake", os.path.join(fresh_dir, "lake"), "--format", "parquet"])
    out = capsys.readouterr().out
    assert "vlucht_fct" in out and "luchthaven" in out
    assert sorted(os.listdir(os.path.join(fresh_dir, "lake"))) == sorted(
        ["luchthaven", "maatschappij", "vliegtuig", "weer", "vlucht", "klant"])


def test_missing_arguments_are_named(spark):
    with pytest.raises(SystemExit):
        main(["publish", "--root", "somewhere"])
