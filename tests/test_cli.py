"""The command line runs a refresh and writes a job's result."""

import os

from tripyard.__main__ import job_names, main
from tripyard.sources.table_store import TableStore


def test_refresh_then_run_a_report_over_the_published_tables(spark, sf0001, scratch_dir):
    warehouse = os.path.join(scratch_dir, "warehouse")
    main(["refresh", sf0001, warehouse])
    assert TableStore(spark, warehouse).read("fact_rides").count() > 0
    out = os.path.join(scratch_dir, "earnings")
    main(["run", "driver_daily_earnings", sf0001, out, "--warehouse", warehouse])
    assert spark.read.parquet(out).count() > 0
    assert "fact_rides" in job_names() and "driver_daily_earnings" in job_names()
