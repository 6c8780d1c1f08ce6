"""Tests that the exact corpus jobs match their brute-force SQL and that the CLI lists all jobs."""

import subprocess
import sys
from pathlib import Path

import pytest

import claimspark
from claimspark.llm import jobs, jobs_sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
        (jobs.ngram_duplicates, jobs_sql.NGRAM_DUPLICATES),
        (jobs.fill_in_middle_texts, jobs_sql.FILL_IN_MIDDLE_TEXTS),
        (jobs.filter_interactions, jobs_sql.FILTER_INTERACTIONS),
    ],
    ids=["passages", "duplicates", "fill_in_middle", "filters"],
)
def test_jobs_match_sql(spark, medium_dir, job, statement):
    assert_matches_sql(job(spark, medium_dir), medium_dir, statement)


def test_cli_lists_all_jobs():
    command = [sys.executable, "-m", "claimspark.llm", "list"]
    output = subprocess.check_output(
        command, cwd=Path(claimspark.__file__).parents[1], text=True
    )
    assert len(output.splitlines()) == 13
    assert "personal_data: Count and locate" in output
