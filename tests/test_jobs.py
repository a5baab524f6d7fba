"""Running jobs by name."""

from __future__ import annotations

import pytest

from forecourt.jobs import all_jobs, run
from tests.conftest import rows_of


def test_every_job_takes_a_data_folder():
    jobs = all_jobs()
    assert {"filter_equals", "merge_inventory_changes", "stream_calls_per_hour"} <= set(jobs)
    assert "base_store" not in jobs


def test_run_by_name_passes_parameters(spark, sf01):
    from forecourt.plans import lookups
    assert rows_of(run(spark, "filter_equals", sf01, model="Corvana")) == \
        rows_of(lookups.filter_equals(spark, sf01, "Corvana"))
    with pytest.raises(KeyError):
        run(spark, "no_such_job", sf01)


def test_command_line_lists_and_writes(spark, sf01, capsys, tmp_path):
    from forecourt.__main__ import main
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert "filter_equals" in listed and "stream_calls_per_hour" in listed
    out = str(tmp_path / "rav4")
    main(["filter_equals", sf01, "--param", "model='RAV4'", "--out", out])
    assert spark.read.parquet(out).count() == run(spark, "filter_equals", sf01).count()
