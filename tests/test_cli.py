"""The command line runs a named job and stores its result."""

from __future__ import annotations

from orderlens.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "monthly_revenue" in listed and "warehouse_refresh" in listed
    assert listed == job_names()


def test_runs_a_job_to_parquet(spark, odd, scratch):
    out = f"{scratch}/monthly"
    assert main(["monthly_revenue", odd, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("year", "month").distinct().count() > 0


def test_runs_a_job_to_csv(spark, odd, scratch):
    out = f"{scratch}/retention"
    assert main(["customer_retention", odd, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["customer_type", "customer_count", "percentage"]
    assert back.count() == 3
