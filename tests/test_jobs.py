"""Jobs deliver results: text folders, counts, per-bin folders, feed loads."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tempora.__main__ import main
from tempora.jobs import run_job
from tests.compare import data_dir


def _lines(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_csv_result_is_sorted_and_survives_a_rerun(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tempora-job-"), "lows")
    run_job(spark, "stock_daily_lows", data_dir("sf0.001"), out)
    first = _lines(out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run_job(spark, "stock_daily_lows", data_dir("sf0.001"), out)
    run_job(spark, "stock_daily_lows", data_dir("sf0.001"), f"{out}-again")
    assert _lines(out) == _lines(f"{out}-again") == first and first
    keys = [(ln.split(",")[0], ln.split(",")[1]) for ln in first]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1]))


def test_counts_and_parameters(spark):
    n = run_job(spark, "patch_streak_app_count", data_dir("sf0.01"))
    m = run_job(spark, "patch_streak_app_count", data_dir("sf0.01"), params={"min_patches": "1"})
    assert isinstance(n, int) and m >= n


def test_bins_and_routes_folders(spark):
    root = tempfile.mkdtemp(prefix="tempora-job-")
    run_job(spark, "fault_severity_bins", data_dir("sf0.001"), f"{root}/bins")
    run_job(spark, "route_faults_to_outputs", data_dir("sf0.001"), f"{root}/routes")
    assert {os.path.basename(p) for p in glob.glob(f"{root}/bins/bin=*")} <= {
        "bin=unknown", "bin=critical", "bin=major", "bin=minor", "bin=trivial"}
    assert "output=long" in {os.path.basename(p) for p in glob.glob(f"{root}/routes/output=*")}


def test_feed_load_writes_typed_and_quarantined_lines(spark):
    root = tempfile.mkdtemp(prefix="tempora-job-")
    counts = run_job(spark, "load_climate_feed", data_dir("sf0.001"), f"{root}/climate")
    typed = spark.read.parquet(f"{root}/climate/typed")
    bad = spark.read.text(f"{root}/climate/quarantine")
    assert counts["n_valid"] == typed.count()
    assert counts["n_lines"] == counts["n_valid"] + bad.count()
    assert counts["n_lines"] == counts["n_blank"] + counts["n_bad_fields"] + counts["n_bad_values"] \
        + counts["n_valid"]


def test_robot_reports_from_one_read(spark):
    root = tempfile.mkdtemp(prefix="tempora-job-")
    run_job(spark, "robot_fault_reports", data_dir("sf0.01"), root)
    assert _lines(f"{root}/plants_with_many_faults") and _lines(f"{root}/chronically_faulty_robots")


def test_command_line(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="tempora-cli-"), "hot")
    assert main(["hot_cities", "--tables", data_dir("sf0.01"), "--out", out, "--set", "margin=2"]) == 0
    assert _lines(out)
    main(["reliable_city_count", "--tables", data_dir("sf0.01")])
    assert capsys.readouterr().out.strip().isdigit()


def test_foreign_folder_is_not_replaced(spark):
    out = tempfile.mkdtemp(prefix="tempora-foreign-")
    with open(os.path.join(out, "keep.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a tempora output\n")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run_job(spark, "stock_daily_lows", data_dir("sf0.001"), out)
    assert os.path.exists(os.path.join(out, "keep.txt"))


def test_all_feeds_load_with_observed_counts(spark):
    from tempora.plans import feeds
    root = tempfile.mkdtemp(prefix="tempora-feeds-")
    counts = run_job(spark, "load_feeds", data_dir("sf0.01"), root)
    want = {r.feed: r.asDict() for r in feeds.feed_quality_counts(spark, data_dir("sf0.01")).collect()}
    for feed, c in counts.items():
        assert {k: c[k] for k in want[feed] if k != "feed"} == {k: v for k, v in want[feed].items()
                                                                 if k != "feed"}
        assert spark.read.parquet(f"{root}/{feed}/typed").count() == c["n_valid"]


def test_report_parameters_from_text(spark):
    root = tempfile.mkdtemp(prefix="tempora-job-")
    run_job(spark, "robot_fault_reports", data_dir("sf0.01"), root, params={"min_faults": "1000000"})
    assert _lines(f"{root}/plants_with_many_faults") == []


def test_command_line_stream_reports_current_rows(spark, capsys):
    root = tempfile.mkdtemp(prefix="tempora-cli-stream-")
    assert main(["stream_server_patch_counts", "--tables", data_dir("sf0.001"),
                 "--out", f"{root}/out", "--checkpoint", f"{root}/ck"]) == 0
    assert "current rows in" in capsys.readouterr().out
