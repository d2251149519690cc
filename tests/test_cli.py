"""The command line fails a run whose checks fail and succeeds otherwise."""

from __future__ import annotations

from larder.__main__ import main
from tests.conftest import data_dir


def test_check_suite_failure_sets_exit_status(spark):
    assert main(["check_suite", data_dir("odd"), "--show", "0"]) == 1


def test_plain_job_succeeds(spark):
    assert main(["fct_revenue", data_dir("sf0.001"), "--show", "0"]) == 0
