"""Tests for line deduplication against hand-computed results."""

import pytest

from tests.llm.support import create_documents_df
from tests.support import collect_sorted
from tillcast.llm.line_dedup import drop_frequent_lines, strip_frequent_lines
from tillcast.session import setting

BANNER = "é" + "b" * 39


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_frequent_line_in_document_with_largest_id(spark, broadcast_limit):
    short, rare = BANNER[:-1], "r" * 40
    rows = [
        (
            1,
            f"{BANNER}\nown\n\n \t{BANNER[0]}{BANNER[1:].upper()}\r\n{short}\n{rare}\n{rare}",
        ),
        (2, f"{short}\n{BANNER}\n{rare}\n"),
        (3, f"{BANNER}\n{short}\n{rare}"),
        (3, f"{BANNER}\n{short}\n{rare}"),
        (3, BANNER),
        (4, f"{BANNER.upper()}\n\u00a0{BANNER}\n{BANNER}\n{short}\n{rare}"),
        (5, f"{BANNER}\n{short}\n{BANNER}"),
        (6, None),
        (7, ""),
        (None, f"{rare}\n{BANNER}"),
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        actual = collect_sorted(
            drop_frequent_lines(create_documents_df(spark, rows)),
            "doc_id",
            "n_lines",
            "n_dropped",
            "kept_text",
        )
    assert actual == [
        (None, 2, 1, rare),
        (1, 7, 2, f"own\n\n{short}\n{rare}\n{rare}"),
        (2, 4, 1, f"{short}\n{rare}\n"),
        (3, 1, 1, ""),
        (3, 3, 1, f"{short}\n{rare}"),
        (3, 3, 1, f"{short}\n{rare}"),
        (4, 5, 1, f"{BANNER.upper()}\n\u00a0{BANNER}\n{short}\n{rare}"),
        (5, 3, 0, rows[6][1]),
        (6, 1, 0, None),
        (7, 1, 0, ""),
    ]


def test_preserves_line_order_in_long_document(spark):
    unique_lines = [str(i) for i in range(50_000)]
    docs = create_documents_df(
        spark, [(1, f"\n{BANNER}\n".join(unique_lines)), (2, BANNER)]
    )
    cleaned_df = strip_frequent_lines(docs, min_documents=2)
    assert cleaned_df.columns == docs.columns
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (1, "\n".join(unique_lines)),
        (2, BANNER),
    ]
