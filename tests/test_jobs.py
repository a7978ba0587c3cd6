"""Tests for batch job outputs, logging and rerun behavior. Malformed input is synthetic."""

import csv
import logging
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tests.support import crash_before_commit, collect_sorted
from tillcast.operators.panel import clean_panel
from tillcast.operators.standardize import MissingColumnsError
from tillcast.plans import ingest
from tillcast.sources.files import read_table


def read_output_keys(path: Path) -> list[tuple[str, str]]:
    """Return the ``(atm_id, dt)`` key of each row in a CSV table, in part-file order."""
    keys = []
    for part_file in sorted(path.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            keys += [(row["atm_id"], row["dt"]) for row in csv.DictReader(file)]
    return keys


def count_commits(folder: Path) -> dict[str, int]:
    """Return the number of commits for each output under ``folder``."""
    archived_counts = {
        archive_dir.parents[1] / archive_dir.name: len([*archive_dir.glob("earlier-*")])
        for archive_dir in folder.rglob("_versions/*")
    }
    return {
        str(path.relative_to(folder)): n_archived + path.exists()
        for path, n_archived in archived_counts.items()
    }


def test_ingest_loads_each_file_exactly_once_after_crash(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")
    inbox.mkdir()
    (inbox / "a.csv").write_text("dt,atm_id\n2024-01-01,A\n2024-01-01,B,extra\n")
    (inbox / "b.csv").write_text("day,atm_id\n2024-01-01,C\n")
    with crash_before_commit("reports"):
        ingest.ingest(spark, str(inbox), output)
    ingest.ingest(spark, str(inbox), output)
    (inbox / "c.csv").write_text("atm_id,dt\nD,2024-01-02\n")
    assert collect_sorted(ingest.ingest(spark, str(inbox), output), "atm_id") == [
        ("A",),
        ("D",),
    ]
    assert collect_sorted(
        read_table(spark, f"{output}/quarantine"), "reason", "missing_required", "text"
    ) == [
        ("overlong", [], "2024-01-01,B,extra"),
        ("unusable_file", ["dt"], "2024-01-01,C"),
    ]


def test_ingest_tracks_all_files_and_reads_only_new_or_modified(spark, tmp_path):
    inbox = tmp_path / "in box"
    output = str(tmp_path / "out")
    inbox.mkdir()
    (inbox / "a.csv").write_text("dt,atm_id\n2024-01-01,A\n")
    (inbox / "_b.csv").write_text("dt,atm_id\n2024-01-01,B\n")
    (inbox / "empty.csv").touch()
    ingest.ingest(spark, str(inbox), output)
    (inbox / "a.csv").write_text("dt,atm_id\n2024-01-02,Again\n")
    assert collect_sorted(ingest.ingest(spark, str(inbox), output), "atm_id") == [
        ("A",),
        ("Again",),
    ]
    with patch.object(
        DataFrameReader, "text", side_effect=AssertionError("opened a known file")
    ):
        assert ingest.ingest(spark, str(inbox), output).count() == 2
    quarantined = collect_sorted(
        read_table(spark, f"{output}/quarantine"),
        F.substring_index("path", "/", -1),
        "reason",
    )
    assert quarantined == [("_b.csv", "hidden_file"), ("empty.csv", "unusable_file")]
