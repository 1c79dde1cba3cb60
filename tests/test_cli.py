"""The job registry and the command-line entry."""

from __future__ import annotations

import inspect

from marquee.__main__ import main
from marquee.jobs import registry


def test_registry_jobs_take_spark_and_root():
    for name, fn in registry().items():
        params = list(inspect.signature(fn).parameters.values())
        assert [p.name for p in params[:2]] == ["spark", "root"], name
        assert all(p.default is not inspect.Parameter.empty for p in params[2:]), name


def test_cli_reports_a_refused_delete(spark, small, capsys):
    assert main(["delete_restrict", small]) == 1
    assert "refused" in capsys.readouterr().err
