"""End-to-end tests for the CLI commands, run in typical order. Malformed input files are synthetic."""

import pytest

from tests.support import day, collect_sorted
from tillcast.cli import main
from tillcast.sources.files import read_table


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@`` to the test's temporary directory."""
    reports = "".join(f"2024-01-0{n},A,North,{10 * n},{n}\n" for n in (1, 2, 3))
    header = "dt,atm_id,region,total_withdrawn_amount_kwd,total_withdraw_txn_count\n"
    (tmp_path / "feed.csv").write_text(header + reports)
    (tmp_path / "requests.csv").write_text("dt,atm_id\n2024-01-04,A\n2024-01-04,B\n")
    (tmp_path / "actuals.csv").write_text(
        "dt,atm_id,withdrawn_kwd,withdraw_count\n2024-01-04,A,31.475,3\n"
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def parse_printed_scores(capsys) -> list[float]:
    return [
        float(cell)
        for cell in capsys.readouterr().out.splitlines()[3].strip("|").split("|")
    ]


def test_train_predict_publish_evaluate(spark, run, tmp_path, capsys):
    assert run("train --input @feed.csv --output @trained --format csv") == 0
    assert (
        run(
            "predict --requests @requests.csv --models @trained/models --output @forecasts"
        )
        == 0
    )
    assert run("publish --forecasts @forecasts/naive --output @published") == 0
    assert (
        run(
            "evaluate --actuals @actuals.csv --forecasts @forecasts/final --grid always"
        )
        == 0
    )
    assert collect_sorted(read_table(spark, str(tmp_path / "published"))) == [
        (day(4), "A", 30, 3),
        (day(4), "B", 0, 0),
    ]
    assert parse_printed_scores(capsys) == pytest.approx([1, 2, 0, 0, 0])


def test_clean_with_custom_weekend_and_no_imputation(spark, run, tmp_path):
    assert (
        run(
            "clean --input @feed.csv --out-clean @panel --out-features @features --weekend 0,9 --no-impute"
        )
        == 0
    )
    features = collect_sorted(
        read_table(spark, str(tmp_path / "features")),
        "dow",
        "is_weekend",
        "withdrawn_kwd_lag1",
    )
    assert features == [(0, 1, None), (1, 0, 10), (2, 0, 20)]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "Input not found"),
        ("\n", "dt, atm_id"),
        ("day,terminal\n1,2\n", "dt, atm_id"),
        ("dt,atm_id\nsoon,A\n", "None of the 1 reports"),
    ],
)
def test_invalid_input_logs_error_and_writes_no_output(
    run, tmp_path, caplog, content, complaint
):
    if content:
        (tmp_path / "bad.csv").write_text(content)
    assert run("clean --input @bad.csv --out-clean @panel") == 1
    assert complaint in caplog.text and not (tmp_path / "panel").exists()


def test_clean_fails_when_directory_has_no_valid_files(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.csv").write_text("dt;atm_id\n2024-01-01;A\n")
    assert run("clean --input @inbox --mixed-headers --out-clean @panel") == 1


def test_clean_parses_inbox_files_with_custom_date_format(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.csv").write_text("atm_id,dt\nA,02/01/2024\n")
    assert (
        run(
            "clean --input @inbox --mixed-headers --day-format dd/MM/yyyy --out-clean @panel"
        )
        == 0
    )
    assert collect_sorted(
        read_table(spark, str(tmp_path / "panel")), "dt", "atm_id"
    ) == [(day(2), "A")]


def test_predict_from_csv_params_and_evaluate_against_clean_panel(
    spark, run, tmp_path, capsys
):
    (tmp_path / "params.csv").write_text(
        "atm_id,last_withdrawn_kwd,last_withdraw_count\nA,17,2\n"
    )
    assert (
        run(
            "predict --model naive --models @params.csv --requests @feed.csv --output @forecasts"
        )
        == 0
    )
    assert run("clean --input @feed.csv --out-clean @panel --format csv") == 0
    assert run("evaluate --actuals @panel --forecasts @forecasts/naive") == 0
    assert not (tmp_path / "forecasts/final").exists()
    assert parse_printed_scores(capsys)[:2] == pytest.approx(
        [3, ((7**2 + 3**2 + 12.9**2) / 3) ** 0.5]
    )


def test_stored_count_just_above_half_rounds_up(spark, run, tmp_path):
    (tmp_path / "params.csv").write_text(
        "atm_id,last_withdrawn_kwd,last_withdraw_count\nA,1,32.5000000005\nB,1,32.5\n"
    )
    assert (
        run(
            "predict --model naive --models @params.csv --requests @requests.csv --output @forecasts"
        )
        == 0
    )
    assert collect_sorted(read_table(spark, str(tmp_path / "forecasts/naive"))) == [
        (day(4), "A", 1, 33),
        (day(4), "B", 1, 32),
    ]


def test_clean_logs_input_diagnostics(spark, run, tmp_path, caplog):
    misspelled_header = "dt,atm_id,withdrawn_kdw,withdraw_count"
    (tmp_path / "odd.csv").write_text(
        f"{misspelled_header}\n2024-01-05,A,5,1\n2024-01-05,A,1,234.5,7\n"
    )
    assert (
        run(
            "clean --input @odd.csv --out-clean @panel --out-features @features --weekend fri,sat"
        )
        == 0
    )
    for message in (
        "'fri,sat' is not a list",
        "ignoring withdrawn_kdw",
        "2024-01-05, A, 5, 1",
        "left out 1 records",
    ):
        assert message in caplog.text
    assert collect_sorted(
        read_table(spark, str(tmp_path / "features")), "is_weekend", "withdraw_count"
    ) == [(1, 1)]
    assert read_table(spark, str(tmp_path / "panel_overlong_input")).count() == 1


def test_cash_commands_on_csv_files(spark, run, tmp_path):
    (tmp_path / "loads.csv").write_text(
        "seq,atm_id,load_dt,loaded_kwd\n1,A,2024-01-01,65\n"
    )
    (tmp_path / "cassettes.csv").write_text(
        "atm_id,capacity_kwd,recycles\nA,100,true\n"
    )
    (tmp_path / "register.csv").write_text("atm_id,decommissioned_date\nA,\n")
    (tmp_path / "flows.csv").write_text(
        "dt,atm_id,withdrawn_kwd,deposited_kwd\n2024-01-01,A,60,1\n"
    )
    common_args = "--input @flows.csv --cassettes @cassettes.csv"
    assert run(f"stockouts {common_args} --loads @loads.csv --output @days") == 0
    assert run(f"net-cash {common_args} --requests @requests.csv --output @net") == 0
    refill_args = (
        "--loads @loads.csv --register @register.csv --first-day 2024-01-02 --days 1"
    )
    assert run(f"refills {common_args} {refill_args} --output @plan") == 0
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "days/stockouts")), "balance_kwd"
    ) == [(6,)]
    assert collect_sorted(
        spark.read.csv(str(tmp_path / "net/needs"), header=True), "net_kwd"
    ) == [("0.0",), ("59.0",)]
    assert collect_sorted(
        spark.read.csv(str(tmp_path / "plan"), header=True), "refill", "load_kwd"
    ) == [("true", "60.0")]


def test_profile_reports_unrecognized_columns(spark, run, tmp_path, caplog):
    (tmp_path / "odd.csv").write_text(
        "dt,atm_id, Withdrawn_KDW\n2024-01-01,A,5\n2024-01-02,A\n2024-01-03,A,1,2\n"
    )
    assert (
        run("profile --inbox @odd.csv --output @profile") == 0
        and "['withdrawn_kdw']" in caplog.text
    )
    column_profile = collect_sorted(
        read_table(spark, str(tmp_path / "profile")).drop("file_id")
    )[-1]
    assert column_profile == (3, "withdrawn_kdw", None, 1, 1, 1, ["5", None])


def test_stream_fails_when_inbox_is_missing(run):
    assert run("stream spells --inbox @nowhere --output @live") == 1
    assert run("stream files --inbox @nowhere --output @live") == 1
