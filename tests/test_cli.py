"""Tests for the command-line interface."""

import pytest

from claimspark.cli import main
from claimspark.sources.outputs import get_latest_output


def test_run_writes_and_prints_report(spark, small_dir, tmp_path, capsys):
    main(["run", "class_balance", small_dir, "--output-dir", str(tmp_path)])
    assert "claim_pct" in capsys.readouterr().out
    assert get_latest_output(spark, str(tmp_path)).read("result").count() >= 2


def test_run_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "data"])
    assert "unknown job" in capsys.readouterr().err
