"""Tests for quality rule evaluation, filtering policies and rule ablations."""

import random
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import create_df, collect_sorted
from tillcast.llm.quality_rules import (
    POLICIES,
    Policy,
    apply_policy,
    compute_rule_ablations,
    evaluate_rules,
    rule_mask,
    save_rule_results,
)


def reference_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a", "b", "é#", " ", " ", "\n", "\r"], k=length))
        for length in range(120)
    ]
    rule_results = evaluate_rules(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                *enumerate([*random_texts, "a a a", "a a a a", "x\n \n \nx\nx "]),
            ],
        )
    )
    for text, *actual in collect_sorted(
        rule_results,
        "text",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ):
        assert tuple(actual) == reference_metrics(text)


def test_applies_policies_to_saved_rule_results(spark, tmp_path):
    # Synthetic texts: a clean baseline, then one kind of defect per text.
    clean = generate_text(1, 100)
    numbers = " ".join(str(10**14 + n) for n in range(60))
    texts = [
        clean,
        None,
        "ka lo mi " * 30,
        clean.replace(" ", "# "),
        clean.upper(),
        clean + " " + "z" * 2000,
        numbers,
    ]
    rule_results = save_rule_results(
        create_documents_df(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    assert "text" not in rule_results.columns
    assert collect_sorted(
        apply_policy(rule_results), "doc_id", "kept", "failed_rules"
    ) == [
        (0, True, []),
        (1, False, ["too_few_words"]),
        (2, False, ["repeated_phrases"]),
        (3, False, ["too_many_symbols"]),
        (4, False, ["shouting"]),
        (5, True, ["words_too_long"]),
        (6, False, ["words_too_long", "too_few_letters"]),
    ]
    assert collect_sorted(
        apply_policy(rule_results, POLICIES[0]).filter("NOT kept"),
        "doc_id",
        "policy_version",
    ) == [(1, 1), (2, 1)]


def test_ablations_match_hand_computed_values(spark):
    few_mask, short_mask, long_mask = (
        rule_mask([name])
        for name in ("too_few_words", "words_too_short", "words_too_long")
    )
    rows = [
        (0, 100),
        (few_mask, 1),
        (few_mask, 2),
        (few_mask | short_mask, 4),
        (short_mask, 8),
        (short_mask | long_mask, 16),
        (few_mask | short_mask | long_mask, 32),
    ]
    policy = Policy(9, fatal=few_mask, minor=short_mask | long_mask, tolerance=1)
    rule_results = create_df(spark, "failures long, n_words long", rows)
    ablations = {
        row[1]: row[2:]
        for row in collect_sorted(compute_rule_ablations(rule_results, [policy]))
    }
    assert ablations["too_few_words"] == (4, 2, 3, 7, 0, few_mask)
    assert ablations["words_too_short"] == (4, 2, 1, 16, 1, short_mask)
    assert ablations["words_too_long"] == (2, 2, 1, 16, 0, short_mask | long_mask)
    assert ablations["shouting"] == (0, 2, 0, 0, 0, None)


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(
    spark, sample_dir, capsys
):
    apply_policy(
        evaluate_rules(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ).filter("kept").explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("[#*$%&|<>]") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )
