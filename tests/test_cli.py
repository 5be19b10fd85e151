"""The command-line runner."""

from tradewatch.__main__ import available_jobs, main


def test_jobs_are_listed(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "risk_score:" in out and "mart_trader_risk:" in out
    assert "ingest_topic_stream" not in available_jobs()


def test_run_writes_the_result_with_custom_thresholds(spark, small_dir, tmp_path):
    main(["run", "batch_summary", "--data", small_dir, "--out", str(tmp_path / "default")])
    main(["run", "batch_summary", "--data", small_dir, "--out", str(tmp_path / "strict"), "--price-deviation-pct", "50"])
    default = spark.read.parquet(str(tmp_path / "default")).agg({"flagged": "sum"}).first()[0]
    strict = spark.read.parquet(str(tmp_path / "strict")).agg({"flagged": "sum"}).first()[0]
    assert 0 < strict < default


def test_run_refuses_to_replace_an_existing_result(spark, small_dir, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    out = str(tmp_path / "once")
    main(["run", "feed_summary", "--data", small_dir, "--out", out])
    with pytest.raises(AnalysisException):
        main(["run", "feed_summary", "--data", small_dir, "--out", out])
    main(["run", "feed_summary", "--data", small_dir, "--out", out, "--overwrite"])


def test_ingest_resumes_on_its_root(spark, small_dir, tmp_path):
    command = ["ingest", "--archive", f"{small_dir}/trade_messages.parquet", "--root", str(tmp_path)]
    main(command)
    first = spark.read.parquet(f"{tmp_path}/cleaned_trades").select("trade_id", "ingestion_timestamp")
    rows = sorted(first.collect(), key=str)
    main(command)
    again = spark.read.parquet(f"{tmp_path}/cleaned_trades").select("trade_id", "ingestion_timestamp")
    assert rows and sorted(again.collect(), key=str) == rows


def test_strict_report_fails_by_name_with_the_reports_written(spark, small_dir, tmp_path):
    import pytest

    command = ["report", "--log", f"{small_dir}/trade_log.parquet", "--root", str(tmp_path)]
    main(command)
    with pytest.raises(SystemExit) as ended:
        main([*command, "--strict"])
    assert "unique" in str(ended.value.code)
    assert spark.read.parquet(f"{tmp_path}/reports/mart_trader_risk").count() > 0


def test_publish_appends_to_an_archive(spark, small_dir, tmp_path):
    main(["publish", "--data", small_dir, "--archive", str(tmp_path / "topic"), "--side", str(tmp_path / "side")])
    assert spark.read.parquet(str(tmp_path / "side" / "feed_summary")).count() == 1
    assert spark.read.parquet(str(tmp_path / "side" / "labelled_trade_notices")).count() > 0
    assert spark.read.parquet(str(tmp_path / "topic")).count() == spark.read.parquet(f"{small_dir}/trade_tickets.parquet").count()


def test_jobs_with_failed_checks_write_their_result_and_fail(spark, small_dir, tmp_path):
    import pytest

    for job in ("quality_gate", "risk_tier_changes"):
        with pytest.raises(SystemExit) as ended:
            main(["run", job, "--data", small_dir, "--out", str(tmp_path / job)])
        assert "unique" in str(ended.value.code)
        assert spark.read.parquet(str(tmp_path / job)).columns
    assert "merged_desk_reports" in available_jobs()
