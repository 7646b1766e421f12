"""The command line lists jobs and runs one into an output folder."""

import json
import os

from tests.conftest import dataset
from wikipulse.__main__ import job_table, main


def test_lists_every_job(capsys):
    assert main(["jobs"]) == 0
    listed = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(job_table()) and "trending_report" in listed


def test_runs_a_job_to_json(spark, scratch_dir):
    out = os.path.join(scratch_dir, "cli-total")
    assert main(["run", "total_count", dataset("sf0.001"), "--output", out, "--format", "json"]) == 0
    rows = [json.loads(line) for f in os.listdir(out) if f.endswith(".json")
            for line in open(os.path.join(out, f)) if line.strip()]
    assert rows == [{"total_edits": spark.read.parquet(f"{dataset('sf0.001')}/edit_archive.parquet").count()}]
