"""Heuristic quality rules, kept as a ledger.

Reading the texts is the expensive part, so it happens once: ``rule_ledger`` records every measurement and one
failure bit per rule. Policies and ablations are then bit operations on that ledger, and trying another policy
never touches a text again.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.expressions import (
    WORD_PATTERN,
    let,
    lines,
    text_or_empty,
    extract_words,
)
from tillcast.llm.frames import with_struct_fields

_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``fails`` takes the metrics struct. Saved results depend on ``bit``, so never reuse one."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule(0, "too_few_words", lambda m: m.n_words < 50),
    Rule(1, "repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule(2, "too_many_symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule(3, "words_too_short", lambda m: m.word_chars < 2 * m.n_words),
    Rule(4, "words_too_long", lambda m: m.word_chars > 12 * m.n_words),
    Rule(5, "repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule(6, "shouting", lambda m: 100 * m.n_capitals > 50 * m.n_letters),
    Rule(7, "too_few_letters", lambda m: 100 * m.n_letters < 60 * m.word_chars),
)


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return sum(bits[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Reject a document that fails any rule in ``fatal``, or more than ``tolerance`` rules in ``minor``."""

    version: int
    fatal: int
    minor: int = 0
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        return (failures.bitwiseAND(self.fatal) == 0) & (
            F.bit_count(failures.bitwiseAND(self.minor)) <= self.tolerance
        )


BASE_RULES = rule_mask(["too_few_words", "repeated_phrases"])

# Published policies are immutable; add a new version to change the rule set.
POLICIES = (
    Policy(1, fatal=BASE_RULES),
    Policy(
        2,
        fatal=BASE_RULES | rule_mask(["too_many_symbols", "shouting"]),
        minor=rule_mask(
            ["words_too_short", "words_too_long", "repeated_lines", "too_few_letters"]
        ),
        tolerance=1,
    ),
)
LATEST_POLICY = POLICIES[-1]


def _find_repeated_ngram_starts(windows: Column) -> Column:
    """Return the sorted start positions of repeated n-grams, given a sorted (``phrase``, ``start``) array."""

    def is_duplicate(ngram: Column, index: Column) -> Column:
        return (ngram.phrase == F.get(windows, index - 1).phrase) | (
            ngram.phrase == F.get(windows, index + 1).phrase
        )

    return F.sort_array(F.filter(windows, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ``starts``, which must be in ascending order."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(_NGRAM_SIZE)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(word: Column, start: Column) -> Column:
        phrase = F.concat_ws(
            " ", word, *(words[start + offset] for offset in range(1, _NGRAM_SIZE))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    )
    return let(
        let(
            F.sort_array(F.transform(first_words, build_ngram)),
            _find_repeated_ngram_starts,
        ),
        _count_covered_words,
    )


def _compute_metrics(text: Column) -> Column:
    def build_struct(words: Column, nonblank_lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(nonblank_lines),
            "n_dup_lines": F.size(nonblank_lines)
            - F.size(F.array_distinct(nonblank_lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    nonblank = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(
            nonblank, lambda nonblank_lines: build_struct(words, nonblank_lines)
        ),
    )


def _with_failures(measurements: Column) -> Column:
    bits = (
        F.shiftleft(rule.fails(measurements).cast("long"), rule.bit) for rule in RULES
    )
    return measurements.withField(
        "failures", reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    )


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add metrics for each full text and ``failures``, a bitmask of the failed ``RULES``. Does not shuffle.

    ``n_words``         words
    ``word_chars``      code points in words
    ``n_symbols``       characters among ``# * $ % & | < >``
    ``n_letters``       letters and combining marks
    ``n_capitals``      upper-case letters
    ``n_lines``         non-blank lines
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by trigrams that occur more than once in the text

    Null text is treated as empty: all metrics are zero and only ``too_few_words`` fails. Rows are independent.
    """
    return with_struct_fields(
        docs, let(_compute_metrics(text_or_empty()), _with_failures)
    )


def save_rule_results(docs: DataFrame, path: str) -> DataFrame:
    """Write ``doc_id`` and the rule results, without the text, to the new directory ``path`` and read them back."""
    rule_results = evaluate_rules(docs.select("doc_id", "text")).drop("text")
    rule_results.write.parquet(path)
    return docs.sparkSession.read.schema(rule_results.schema).parquet(path)


def apply_policy(rule_results: DataFrame, policy: Policy = LATEST_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules``, which lists every failed rule, enforced or not."""
    failures = F.col("failures")
    failed = F.array_compact(
        F.array(
            *(
                F.when(failures.bitwiseAND(1 << rule.bit) != 0, rule.name)
                for rule in RULES
            )
        )
    )
    return rule_results.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy_version": F.lit(policy.version),
            "failed_rules": failed,
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact on each policy, with one row per ``policy_version`` and ``rule``.

    ``n_failed``         documents that fail the rule
    ``n_kept``           documents that the policy keeps
    ``n_regained``       rejected documents that would be kept without this rule
    ``words_regained``   total words in those documents
    ``n_at_stake``       kept documents that would be rejected if this rule were fatal
    ``fails_with``       bitmask of the rules failed by every document that fails this one; null if none fails it

    Results are pre-aggregated to one row per failure bitmask. Empty input returns no rows.
    """
    failures = F.col("failures")
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            (failures.bitwiseAND(1 << rule.bit) != 0).alias("failed"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~(1 << rule.bit))).alias("kept_without"),
        )
        for policy in policies
        for rule in RULES
    ]
    failed, kept = F.col("failed"), F.col("kept")
    regained = F.col("kept_without") & ~kept

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        rule_results.groupBy("failures")
        .agg(F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words"))
        .select("*", F.inline(F.array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("n_documents", failed).alias("n_failed"),
            sum_if("n_documents", kept).alias("n_kept"),
            sum_if("n_documents", regained).alias("n_regained"),
            sum_if("n_words", regained).alias("words_regained"),
            sum_if("n_documents", kept & failed).alias("n_at_stake"),
            F.bit_and(F.when(failed, failures)).alias("fails_with"),
        )
    )
