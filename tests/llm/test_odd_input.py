"""Contract tests for all operators: edge-case rows, column name conflicts, empty input and executor loss."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, get_tokenizer_path
from tests.support import (
    assert_same_rows,
    create_df,
    simulate_executor_loss,
    collect_sorted,
)
from tillcast.llm.html_extraction import extract_text
from tillcast.llm.language_id import fit_dictionaries, identify_language
from tillcast.llm.line_dedup import drop_frequent_lines
from tillcast.llm.mixing import cyclic_weights, plan_mix
from tillcast.llm.quality_classifier import fit_quality_classifier, score_quality
from tillcast.llm.quality_rules import apply_policy, evaluate_rules
from tillcast.llm.simhash import near_duplicate_groups
from tillcast.llm.substring_dedup import remove_repeats
from tillcast.llm.tokenization import encode_texts

# The operators' output and intermediate column names, plus names that require quoting.
CONFLICTING_COLUMNS = (
    "Score accepted fingerprint document dropped dropped_key line position spans spans_key quota quota_key salt "
    "turn rank draw target size n_words kept kept_text failures token_ids title margin a.b a`b"
).split()


def classify(docs):
    labels = create_df(
        docs.sparkSession,
        "doc_id bigint, quality int",
        [(1, 1), (3, 0), (7, 0), (9, 1), (None, 1), (2,)],
    )
    return score_quality(docs, fit_quality_classifier(docs, labels, steps=5))


OPERATORS = {
    "quality classifier": classify,
    "simhash": near_duplicate_groups,
    "quality rules": lambda docs: apply_policy(evaluate_rules(docs)),
    "bpe": lambda docs: encode_texts(docs, get_tokenizer_path(), round_trip=True),
    "substring dedup": remove_repeats,
    "line dedup": lambda docs: drop_frequent_lines(docs, min_documents=2),
    "html": lambda docs: extract_text(docs.withColumn("html", F.col("text"))),
    "language": lambda docs: identify_language(docs, fit_dictionaries(docs)),
    "mixing": lambda docs: plan_mix(docs, cyclic_weights([5, 2, 1])),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(spark, name):
    operator = OPERATORS[name]
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    result_df = operator(docs)
    assert collect_sorted(result_df, "doc_id") == collect_sorted(docs, "doc_id")
    expected = result_df.toArrow()

    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)

    with_conflicts = operator(
        docs.repartition(3).select(
            "*", *(F.lit("mine").alias(col_name) for col_name in CONFLICTING_COLUMNS)
        )
    ).toArrow()
    assert_same_rows(with_conflicts.select(expected.column_names), expected)
    passthrough = with_conflicts.drop_columns(expected.column_names)
    assert all(
        column.unique().to_pylist() == ["mine"] for column in passthrough.columns
    )
    if name != "simhash":
        assert passthrough.column_names == [
            col_name
            for col_name in CONFLICTING_COLUMNS
            if col_name.lower() not in expected.column_names
        ]

    empty_df = operator(create_documents_df(spark, []))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
