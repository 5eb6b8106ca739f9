"""Tests for the command-line interface."""

import pytest

from tests.support import collect_rows
from tickertone.cli import discover_jobs, main
from tickertone.sources.exports import Export


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in discover_jobs())


def test_passes_options_to_job_and_saves_result(spark, odd_source, tmp_path, capsys):
    save_args = ["--save", str(tmp_path / "out"), "--csv"]
    job_args = ["--today", "2024-03-28", "--days", "1"]
    main(
        ["top_mentioned_stocks", str(tmp_path), odd_source, *job_args, *save_args],
        spark,
    )
    assert collect_rows(Export(spark, tmp_path / "out", "csv").read()) == [
        ("ZQVO", "Twin Inc.", 1)
    ]
    assert "Twin Inc." in capsys.readouterr().out


def test_show_option_limits_displayed_rows(spark, odd_source, capsys):
    main(
        [
            "sentiment_calendar_wide",
            odd_source,
            "--tickers",
            "A.B",
            "QXLM",
            "--show",
            "5",
        ],
        spark,
    )
    stdout = capsys.readouterr().out
    assert "a.b" in stdout and stdout.count("|2024-") == 5


@pytest.mark.parametrize(
    "job", ["top_mentioned_stocks", "price_history", "sentiment_calendar_wide"]
)
def test_date_and_ticker_options_are_required(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "any folder"])
    assert "required" in capsys.readouterr().err


def test_missing_table_error_includes_table_name(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["avg_stock_price", str(tmp_path)], spark)
    assert "no table company" in capsys.readouterr().err
