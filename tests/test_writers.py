"""Job writers: side tables land where documented, and existing output is
never replaced unless the caller asks for it."""

import os
import tempfile

import pytest

from tidemark.plans import ingest, logins, sensors, traffic, weblog
from tidemark.sinks.tables import write_table


def test_access_log_writer_splits_requests_and_quarantine(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="tidemark-out-"), "web")
    weblog.write_access_log(spark, sf_small, out)
    lines = spark.read.parquet(f"{sf_small}/access_lines.parquet").count()
    good = spark.read.parquet(f"{out}/requests").count()
    bad = spark.read.parquet(f"{out}/quarantine").count()
    assert good + bad == lines and bad > 0


def test_running_an_ingest_job_again_leaves_each_record_once(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="tidemark-out-"), "shop")
    ingest.write_behavior_log(spark, sf_small, out)
    with pytest.raises(Exception):
        ingest.write_behavior_log(spark, sf_small, out)
    ingest.write_behavior_log(spark, sf_small, out, mode="overwrite")
    rows = spark.read.parquet(f"{out}/behavior")
    assert rows.count() == rows.select("seq").distinct().count() == ingest.ingest_behavior_log(spark, sf_small).count()


@pytest.mark.parametrize("job", [traffic.hot_items, weblog.hot_urls, logins.login_fail_pattern,
                                 sensors.late_side_output])
def test_results_are_kept_as_tables(spark, sf_small, job):
    out = os.path.join(tempfile.mkdtemp(prefix="tidemark-out-"), "result")
    rows = job(spark, sf_small)
    write_table(rows, out)
    assert spark.read.parquet(out).exceptAll(rows).isEmpty() and spark.read.parquet(out).count() == rows.count()
