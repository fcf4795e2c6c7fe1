"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from patronage.cli import main
from patronage.models.fitting import Fit
from patronage.models.parameters import PUBLISHED_MODELS
from patronage.models.storage import save_fit
from patronage.sources.ledger import LEDGER_HEADERS
from tests.comparing import read_csv_rows


@pytest.fixture(autouse=True)
def session(spark):
    return spark


def test_segment_exports_csv(small_dir, folder):
    ledger_path = f"{small_dir}/ledger_2010.parquet"
    assert (
        main(
            [
                "segment",
                "--ledger",
                ledger_path,
                "--as-of",
                "2010-12-11",
                "--output",
                folder,
            ]
        )
        == 0
    )
    assert list(read_csv_rows(folder)[0]) == [
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "segment",
    ]


def test_saved_models_predict_higher_clv_for_longer_horizons(small_dir, tmp_path):
    common_args = [
        "--ledger",
        f"{small_dir}/ledger_2011.parquet",
        "--as-of",
        "2011-12-11",
        "--output",
    ]
    assert main(["train", *common_args, f"{tmp_path}/models"]) == 0
    totals = []
    for months in ("3", "12"):
        options = [
            f"{tmp_path}/values",
            "--models",
            f"{tmp_path}/models",
            "--months",
            months,
        ]
        assert main(["predicted-value", *common_args, *options]) == 0
        totals.append(
            sum(float(row["clv"]) for row in read_csv_rows(tmp_path / "values"))
        )
    assert totals[0] < totals[1] < 4 * totals[0]


def test_report_prints_to_stdout(small_dir, capsys):
    assert main(["report", "--name", "repeat_churn_rate", "--data", small_dir]) == 0
    assert "churn_rate" in capsys.readouterr().out


def test_stream_ingests_available_data(spark, small_dir, folder):
    feed_path = f"{small_dir}/ledger_feed.parquet"
    assert (
        main(["stream", "--job", "ingest", "--feed", feed_path, "--output", folder])
        == 0
    )
    assert not spark.read.parquet(f"{folder}/ledger").isEmpty()


def test_reports_errors_without_traceback(small_dir, folder, capsys):
    assert (
        main(
            [
                "historical-value",
                "--ledger",
                f"{small_dir}/nation.parquet",
                "--output",
                folder,
            ]
        )
        == 1
    )
    assert "lacks these columns: invoice_id" in capsys.readouterr().err
    assert (
        main(["stream", "--job", "winback", "--feed", small_dir, "--output", folder])
        == 1
    )
    assert "needs --ledger and --as-of" in capsys.readouterr().err
    assert (
        main(["historical-value", "--ledger", f"{folder}/nowhere", "--output", folder])
        == 1
    )
    assert "Path does not exist" in capsys.readouterr().err


@pytest.fixture(scope="module")
def inputs(spark, small_dir, medium_dir, tmp_path_factory):
    """Create the input files and return CLI option values keyed by option name."""
    input_dir = tmp_path_factory.mktemp("inputs")
    (input_dir / "workbooks").mkdir()
    for upload in spark.read.parquet(
        f"{medium_dir}/ledger_workbooks.parquet"
    ).collect():
        (input_dir / "workbooks" / f"{upload.workbook_id}.xlsx").write_bytes(
            upload.xlsx_bytes
        )
    (input_dir / "counter.csv").write_text(
        ",".join(LEDGER_HEADERS) + "\n1,P,MUG,2,2011-03-04 09:15:00,1.5,7,UK\n"
    )
    for model in PUBLISHED_MODELS:
        save_fit(spark, Fit(model, 0.0, 1, 1, True), f"{input_dir}/models")
    return {
        "ledger": f"{small_dir}/ledger_2011.parquet",
        "old-ledger": f"{small_dir}/ledger_2010.parquet",
        "feed": f"{small_dir}/ledger_feed.parquet",
        "as-of": "2011-12-11",
        "old-as-of": "2010-12-11",
        "prediction-as-of": "2011-12-11",
        "workbooks": f"{input_dir}/workbooks",
        "csv": f"{input_dir}/counter.csv",
        "models": f"{input_dir}/models",
        "discount-rate": "0.02",
        "spend-penalty": "0.001",
        "purchase-penalty": "0.01",
    }


@pytest.mark.parametrize(
    ("command", "options", "written"),
    [
        ("score", "ledger as-of", "*.csv"),
        ("new-customers", "ledger as-of", "*.csv"),
        ("segment-changes", "ledger as-of old-ledger old-as-of", "new_segment=*/*.csv"),
        ("backfill", "ledger as-of", "history/*/*.parquet"),
        ("historical-value", "ledger", "*.csv"),
        (
            "value-reports",
            "ledger as-of discount-rate spend-penalty purchase-penalty",
            "top_buyers/*.csv",
        ),
        ("overview", "ledger as-of models", "customer_overview/*.parquet"),
        ("refit", "ledger feed as-of spend-penalty", "as_of=2011-12-11/*.parquet"),
        (
            "refresh",
            "workbooks as-of prediction-as-of discount-rate",
            "export=predicted_value/*.csv",
        ),
        ("segment-workbooks", "workbooks as-of", "segments/*.csv"),
        ("check-workbooks", "workbooks", "*.csv"),
        ("load-workbooks", "workbooks", "area=ledger/*.parquet"),
        ("load-csv", "csv", "area=ledger/*.parquet"),
        ("export-ledger", "ledger", "*.csv"),
        ("merge-sheet", "ledger", "part=*/*.parquet"),
        ("net-sales", "ledger", "area=unmatched/*.parquet"),
        ("update-totals", "ledger feed", "customers/changes/*/*.parquet"),
    ],
)
def test_each_command_writes_its_output(inputs, folder, command, options, written):
    assert (
        main(
            [
                command,
                "--output",
                folder,
                *(f"--{name}={inputs[name]}" for name in options.split()),
            ]
        )
        == 0
    )
    assert list(Path(folder).rglob(written))


@pytest.mark.parametrize(
    "option", ["--spend-penalty=-1", "--purchase-penalty=nan", "--discount-rate=inf"]
)
def test_rejects_invalid_option_values(inputs, folder, capsys, option):
    assert (
        main(
            [
                "value-reports",
                "--ledger",
                inputs["ledger"],
                "--as-of=2011-12-11",
                "--output",
                folder,
                option,
            ]
        )
        == 1
    )
    assert "finite" in capsys.readouterr().err
