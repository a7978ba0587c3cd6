"""Tests for readers and writers. Edge-case strings and malformed files are synthetic."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_ATM_IDS
from tests.support import create_amounts_df, day, create_df, collect_sorted
from tillcast.models.baselines import fit_naive
from tillcast.models.catalog import MOVING_AVERAGE, NAIVE, SES
from tillcast.operators.panel import clean_panel
from tillcast.operators.standardize import MissingColumnsError, training_history
from tillcast.session import setting
from tillcast.sources.exports import HeaderMismatchError, read_feed
from tillcast.sources.files import ColumnTypeError, read_table, write_table
from tillcast.sources.model_store import validate_model_schema, load_model
from tillcast.sources.replay import replay_rows

HEADER = "dt,atm_id,withdrawn_kwd,withdraw_count\n"


def test_read_feed_handles_bom_and_quoted_newlines(spark, tmp_path):
    text = '\ufeff DT ,Atm_Id,Withdrawn_KWD,withdraw_count\r\n2024-01-01,"a,""b""\nc",5,1\r\n2024-01-01,NA,6,1\r\n'
    (tmp_path / "feed.csv").write_bytes(text.encode())
    history_df = training_history(read_feed(spark, str(tmp_path / "feed.csv")))
    assert collect_sorted(history_df, "atm_id", "dt", "withdrawn_kwd") == [
        ('a,"b"\nc', day(1), 5)
    ]


def test_read_feed_handles_unnamed_and_duplicate_columns(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        ",dt,atm_id,region,Region\n0,2024-01-01,A,first,second\n"
    )
    assert collect_sorted(clean_panel(read_feed(spark, str(tmp_path)))) == [
        (day(1), "A", "first")
    ]


def test_read_feed_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("dt,atm_id\n2024-01-01,A\n")
    (tmp_path / "b.csv").write_text("atm_id,dt\nB,2024-01-01\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_feed(spark, str(tmp_path)).collect()
    (tmp_path / "c.csv").write_text('dt,atm_id\n2024-01-01,"C\nD"\n')
    with pytest.raises(HeaderMismatchError):
        read_feed(spark, str(tmp_path))


@pytest.mark.parametrize("machine", ["B,C", "B\nC"])
def test_record_with_extra_fields_is_quarantined_and_counted(
    spark, tmp_path, caplog, machine
):
    records = f'2024-01-01,A,1,234.5,7\n2024-01-01,"{machine}",NA,2\n2024-01-01,null\n'
    (tmp_path / "feed.csv").write_text(HEADER + records)
    feed_df = read_feed(
        spark, str(tmp_path / "feed.csv"), quarantine=str(tmp_path / "aside")
    )
    assert (
        collect_sorted(feed_df, "atm_id", "withdrawn_kwd")
        == [(None, None), (machine, None)]
        and feed_df.count() == 2
    )
    assert collect_sorted(read_table(spark, str(tmp_path / "aside")), "text") == [
        ("2024-01-01,A,1,234.5,7",)
    ]
    assert "left out 1 records" in caplog.text


def write_edge_case_csv(path: Path, line_end: str) -> list[tuple]:
    """Write CSV fields with quotes, commas, newlines and blank lines, some longer than a split; return the expected IDs."""
    rng = random.Random(1)
    atm_ids = [
        "x" + "".join(rng.choices('a",\n\n\r ', k=rng.choice([0, 3, 9, 900])))
        for _ in range(120)
    ]
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        file.write(
            f'{line_end}"dt",atm_id{line_end}2024-01-01,a 5" disk{line_end}{line_end}'
        )
        csv.writer(file, lineterminator=line_end).writerows(
            ("2024-01-01", atm_id) for atm_id in atm_ids
        )
    return [(atm_id,) for atm_id in ['a 5" disk', *atm_ids]]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_feed_handles_quoted_newlines_across_splits(spark, tmp_path, line_end):
    expected = write_edge_case_csv(tmp_path / "feed.csv", line_end)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 700):
        assert (
            read_feed(spark, str(tmp_path)).orderBy("seq").select("atm_id").collect()
            == expected
        )


def test_read_feed_preserves_row_order_across_files_and_splits(spark, tmp_path):
    for name, amounts in {"a.csv": range(10), "b.csv": range(10, 900)}.items():
        (tmp_path / name).write_text(
            HEADER + "".join(f"2024-01-01,A,{amount},1\n" for amount in amounts)
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 3000):
        history_df = training_history(read_feed(spark, str(tmp_path)))
        assert history_df.select(F.spark_partition_id()).distinct().count() > 4
        assert [
            row.withdrawn_kwd for row in history_df.orderBy("seq").collect()
        ] == list(range(900))
        assert fit_naive(history_df).first().last_withdrawn_kwd == 899


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    atm_ids = [
        *EDGE_CASE_ATM_IDS,
        "\r",
        "end\r",
        "\n",
        '"',
        '""',
        "\t",
        "a\x00b",
        "\\N",
        "x" * 100_000,
    ]
    rows = [(atm_id, i, 0.1 * i + 1e-9) for i, atm_id in enumerate(atm_ids)]
    amounts_df = create_amounts_df(spark, [*rows, ("A", 1, None)])
    assert collect_sorted(
        write_table(amounts_df, str(tmp_path), "csv")
    ) == collect_sorted(amounts_df)


def test_load_model_reads_plain_csv_params(spark, tmp_path):
    (tmp_path / "ma.csv").write_text(
        "atm_id,ma_kwd,ma_cnt,window,n_used\nA,1.5,nan,14,12\n"
    )
    (tmp_path / "ses.csv").write_text(
        ",".join(SES.columns) + "\nA,1,2,0.05,0.1,3,3.0,2024-01-14\n"
    )
    assert collect_sorted(
        load_model(spark, str(tmp_path / "ma.csv"), MOVING_AVERAGE)
    ) == [("A", 1.5, None, 14, 12)]
    assert collect_sorted(load_model(spark, str(tmp_path / "ses.csv"), SES)) == [
        ("A", 1, 2, 0.05, 0.1, 3, 3, day(14))
    ]


def test_validate_model_schema_rejects_missing_columns_and_wrong_types(spark):
    with pytest.raises(
        MissingColumnsError, match="last_withdrawn_kwd, last_withdraw_count"
    ):
        validate_model_schema(create_df(spark, "atm_id string", [("A",)]), NAIVE)
    with pytest.raises(ColumnTypeError, match="last_withdraw_count is date"):
        validate_model_schema(
            create_df(
                spark,
                "atm_id string, last_withdrawn_kwd int, last_withdraw_count date",
                [("A",)],
            ),
            NAIVE,
        )


def test_replay_delivers_rows_exactly_once_and_in_order(spark, tmp_path):
    row_counts = []
    for inbox in replay_rows(spark.range(-50, 250), str(tmp_path), "id"):
        delivered_rows = collect_sorted(
            spark.read.parquet(*map(str, Path(inbox).iterdir()))
        )
        assert delivered_rows == [(i - 50,) for i in range(len(delivered_rows))]
        row_counts.append(len(delivered_rows))
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2] == 300
