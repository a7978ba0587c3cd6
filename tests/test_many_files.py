"""Tests that per-file overhead stays low for an inbox with many small files."""

from unittest.mock import Mock

from tests.support import create_df
from tillcast.sources.folders import Folder
from tillcast.sources.replay import deliver_files

ARCHIVE_SCHEMA = "file_id bigint, content string"


def test_deliver_files_writes_exactly_one_file_per_row(spark, tmp_path):
    inbox = tmp_path / "in box%"
    contents = {1: "dt,atm_id\r\n2024-01-01,é", 2: None, -3: ""}
    deliver_files(create_df(spark, ARCHIVE_SCHEMA, contents.items()), f"file://{inbox}")
    files = sorted(
        (path.parent.name, path.read_bytes())
        for path in inbox.rglob("*")
        if path.is_file()
    )
    assert files == sorted(
        (f"file_id={file_id}", f"{text or ''}\n".encode())
        for file_id, text in contents.items()
    )


def test_file_listing_stops_at_deepest_level(spark, tmp_path):
    (tmp_path / "day").mkdir()
    for name in ("a.csv", "day/b.csv"):
        (tmp_path / name).touch()
    folder = Folder(spark, str(tmp_path))
    folder._fs = Mock(
        makeQualified=folder._fs.makeQualified,
        globStatus=Mock(side_effect=folder._fs.globStatus),
    )
    assert folder.files()["name"].to_pylist() == ["/a.csv", "/day/b.csv"]
    assert folder._fs.globStatus.call_count == 3
