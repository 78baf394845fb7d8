"""The command-line runner."""

from __future__ import annotations

from tarmac.__main__ import jobs, main


def test_lists_and_runs_jobs(spark, small_dir, scratch_dir, capsys):
    assert {"top_carriers", "flight_extract_load", "streaming_flight_ingest"} <= set(jobs())
    assert main(["list"]) == 0
    assert "top_carriers" in capsys.readouterr().out
    out = f"{scratch_dir}/result"
    assert main(["top_carriers", small_dir, "--out", out, "--param", "n=3"]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3]
