"""The batch report job: exports, modes, reruns after a failure, read-back."""

from __future__ import annotations

import glob
import os

import pytest

from cartlens.plans import jobs, reports
from cartlens.sources import feeds
from cartlens.sources.csv_files import is_complete_export, read_export
from cartlens.sources.tables import read_table
from tests.helpers import spark_rows


def folder_rows(spark, root, name):
    folder = f"{root}/{reports.EXPORT_FOLDERS[name]}"
    return sorted(map(tuple, read_export(spark, folder, jobs.REPORT_SCHEMAS[name]).collect()), key=repr)


def test_all_reports_export_and_count(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "feed_lines")
    summary = dict(spark_rows(jobs.run_reports_from_feeds(lines, scratch_dir, "all")))
    assert set(summary) == set(reports.EXPORT_FOLDERS.values())
    staged = jobs.tables_from_feeds(
        {f: spark.read.parquet(f"{scratch_dir}/_tables/{f}") for f in jobs.FEED_SCHEMAS}
    )
    for name in jobs.REPORT_ORDER:
        folder = reports.EXPORT_FOLDERS[name]
        assert summary[folder] == jobs.REPORT_BUILDERS[name](staged).count()
        assert is_complete_export(spark, f"{scratch_dir}/{folder}")
        with open(sorted(glob.glob(f"{scratch_dir}/{folder}/part-*"))[0]) as fh:
            assert fh.readline().strip() == ",".join(jobs.REPORT_SCHEMAS[name].names)


def test_unknown_mode_writes_nothing(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "feed_lines")
    for mode in ("6", "", None, "ALL"):
        with pytest.raises(ValueError):
            jobs.run_reports_from_feeds(lines, scratch_dir, mode)
    assert os.listdir(scratch_dir) == []


def test_single_mode_writes_only_its_folder(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "feed_lines")
    summary = spark_rows(jobs.run_reports_from_feeds(lines, scratch_dir, "2"))
    assert [r[0] for r in summary] == ["totalOrdersPerWeekdayReport"]
    written = {d for d in os.listdir(scratch_dir) if not d.startswith("_")}
    assert written == {"totalOrdersPerWeekdayReport"}


def test_rerun_after_failure_equals_clean_run(spark, odd, scratch_dir):
    lines = read_table(spark, odd, "feed_lines")
    clean, broken = f"{scratch_dir}/clean", f"{scratch_dir}/broken"
    jobs.run_reports_from_feeds(lines, clean, "all")

    class Stop(Exception):
        pass

    def stop_after_two(name):
        if name == jobs.REPORT_ORDER[1]:
            raise Stop(name)

    with pytest.raises(Stop):
        jobs.run_reports_from_feeds(lines, broken, "all", after_each=stop_after_two)
    # A stale half-written folder left by the stopped run: no completion marker.
    stale = f"{broken}/{reports.EXPORT_FOLDERS['top_reordered_products']}"
    os.makedirs(stale, exist_ok=True)
    with open(f"{stale}/part-stale.csv", "w") as fh:
        fh.write("Department_Name,Product_Name,Max_Times_Ordered\nstale,stale,1\n")
    assert not is_complete_export(spark, stale)

    rerun = dict(spark_rows(jobs.run_reports_from_feeds(lines, broken, "all")))
    assert rerun == dict(spark_rows(jobs.export_summary(spark, clean)))
    for name in jobs.REPORT_ORDER:
        assert folder_rows(spark, broken, name) == folder_rows(spark, clean, name)


def test_export_readback_infers_types(spark, sf001):
    back = jobs.run_export_readback(spark, sf001)
    assert back.dtypes == [("Department_Name", "string"), ("Products_Count", "int")]
    expected = spark_rows(reports.run_products_per_department(spark, sf001))
    assert sorted(spark_rows(back), key=repr) == sorted(
        [(None if n is None else n.strip() or None, c) for n, c in expected], key=repr
    )


def test_quarantine_keeps_only_good_lines(spark, odd, scratch_dir):
    lines = read_table(spark, odd, "feed_lines")
    tables = jobs.write_feed_tables(lines, scratch_dir, quarantine=True)
    bad = jobs.read_quarantine(spark, scratch_dir)
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, feeds.rejected_lines(lines).collect()))
    for feed, table in tables.items():
        total = feeds.data_lines(lines, feed).count()
        assert table.count() + bad.where(f"feed = '{feed}'").count() == total


def test_work_dir_in_local_mode(spark):
    from cartlens.session import new_run_dir, work_dir

    folder = work_dir(spark)
    assert folder
    assert new_run_dir(spark, "x").startswith(folder + "/cartlens/x/")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_and_readback_match_sql(spark, request, folder):
    from tests.helpers import assert_matches_sql

    root = request.getfixturevalue(folder)
    assert_matches_sql(spark, jobs.run_all_reports(spark, root), root, jobs.ALL_REPORTS_FROM_FEEDS_SQL)
    assert_matches_sql(spark, jobs.run_export_readback(spark, root), root, jobs.EXPORT_READBACK_SQL)
