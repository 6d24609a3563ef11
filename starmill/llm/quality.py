"""Rule-based quality filtering that scans the texts once, however often the policy changes.

``with_quality_metrics`` computes each text's metrics and a bitmask of the rules it fails. Persist
that narrow table. A ``Policy`` is then a predicate on the bitmask, and policy and rule reports are
aggregations over the small number of distinct bitmasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    when,
)

from starmill.llm.arrays import TokenizedBatch
from starmill.llm.frames import to_valid_text, with_computed_columns

# Each of these metrics counts the words or lines that match its pattern.
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_broken_words": r"[\x00-\x08\x0E-\x1F\x{FFFD}]",
}
_LINE_PATTERNS = {
    "n_bullet_lines": r"^\s*[-*•·]\s",
    "n_ellipsis_lines": r"(\.\.\.|…)\s*$",
}
METRICS = (
    *(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_upper_words",
        "n_repeat_words",
        *_WORD_PATTERNS,
    ),
    *("n_lines", "line_chars", "n_dup_lines", "dup_line_chars", *_LINE_PATTERNS),
)


@dataclass(frozen=True)
class Rule:
    """A SQL failure condition on ``METRICS``. Never reuse a bit: stored bitmasks depend on it."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "n_symbols > 0.1 * n_words"),
    Rule(3, "few_letters", "n_letter_words < 0.7 * n_words"),
    Rule(4, "shouting", "n_upper_words > 0.5 * n_words"),
    Rule(5, "broken_encoding", "n_broken_words > 0.05 * n_words"),
    Rule(6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        7,
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines AND dup_line_chars > 0.2 * line_chars",
    ),
    Rule(8, "mostly_bullets", "n_bullet_lines > 0.9 * n_lines"),
    Rule(9, "trailing_off", "n_ellipsis_lines > 0.3 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no ``fatal`` rules and at most ``tolerance`` ``minor`` rules."""

    version: int
    fatal: Sequence[Rule]
    minor: Sequence[Rule] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        n_minor = bit_count(failures.bitwiseAND(rules_to_bitmask(self.minor)))
        return (failures.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            n_minor <= self.tolerance
        )


BASE = Policy(1, fatal=RULES[:2])
STRICT = Policy(2, fatal=RULES)
# Lists, refrains and long compounds also occur in good prose, so allow one minor failure.
CURRENT = Policy(3, fatal=RULES[:6], minor=RULES[6:], tolerance=1)
POLICIES = (BASE, STRICT, CURRENT)


def rules_to_bitmask(rules: Iterable[Rule]) -> int:
    """Return a bitmask with each given rule's bit set."""
    return sum({1 << rule.bit for rule in rules})


def with_quality_metrics(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add the ``METRICS`` columns and ``failures`` bitmask for each full text, without a shuffle.

    Returns one row per input row, including duplicates. A null text is treated as empty: its
    metrics are all 0 and it fails ``too_short``. Other columns pass through, including nulls,
    unless replaced by a new column of the same name.

    Words are split on ASCII whitespace. Lines are split on ``\\n`` and counted only if they contain
    a word; a duplicate line equals an earlier one. Repeat words are those in a word trigram that
    occurs more than once in the text.
    """
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    metrics_df = with_computed_columns(
        docs, _compute_metrics, schema, to_valid_text(text), in_parts=True
    )
    return with_failures(metrics_df, rules)


def with_failures(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute the ``failures`` bitmask from stored metrics, e.g. to backfill a new rule."""
    if len({rule.bit for rule in rules} & set(range(63))) != len(rules):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    bits = [when(expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules]
    return metrics_df.withColumn(
        "failures", reduce(Column.bitwiseOR, bits, lit(0).cast("bigint"))
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Add each document's ``kept`` flag and the ``policy_version`` that determined it."""
    policy_columns = {
        "kept": policy.keeps(col("failures")),
        "policy_version": lit(policy.version),
    }
    return metrics_df.withColumns(policy_columns)


def ablations(metrics_df: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Report each policy rule's failure count and the documents and words regained without it.

    Empty input returns no rows.
    """
    rule_masks = {rule.name: 1 << rule.bit for rule in (*policy.fatal, *policy.minor)}
    mask_map = create_map(*[lit(item) for pair in rule_masks.items() for item in pair])
    is_regained = policy.keeps(expr("failures & ~bit")) & ~policy.keeps(col("failures"))
    return (
        _aggregate_by_failure_mask(metrics_df)
        .select("*", explode(mask_map).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            _sum_if(expr("failures & bit != 0"), "n_docs").alias("n_failed"),
            _sum_if(is_regained, "n_docs").alias("docs_regained"),
            _sum_if(is_regained, "n_words").alias("words_regained"),
        )
    )


def policy_yields(
    metrics_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Report the documents and words each policy keeps, and their combined failure bitmask.

    Empty input returns no rows.
    """
    map_args = [
        item for p in policies for item in (lit(p.version), p.keeps(col("failures")))
    ]
    return (
        _aggregate_by_failure_mask(metrics_df)
        .select("*", explode(create_map(*map_args)).alias("policy_version", "kept"))
        .groupBy("policy_version")
        .agg(
            _sum_if(col("kept"), "n_docs").alias("docs_kept"),
            _sum_if(col("kept"), "n_words").alias("words_kept"),
            expr("bit_or(IF(kept, failures, 0)) AS failures_kept"),
        )
    )


def _aggregate_by_failure_mask(metrics_df: DataFrame) -> DataFrame:
    totals = count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return metrics_df.groupBy("failures").agg(*totals)


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    metrics = _compute_word_metrics(TokenizedBatch.of(texts)) | _compute_line_metrics(
        texts
    )
    return [metrics[name] for name in METRICS]


def _compute_word_metrics(words: TokenizedBatch) -> dict[str, np.ndarray]:
    vocab_metrics = {
        "word_chars": pc.utf8_length(words.spellings),
        "n_symbols": pc.count_substring_regex(words.spellings, "[#*$%&|<>]"),
        "n_upper_words": pc.utf8_is_upper(words.spellings),
        **{
            name: pc.match_substring_regex(words.spellings, p)
            for name, p in _WORD_PATTERNS.items()
        },
    }
    counts = {
        "n_words": words.count(),
        "n_repeat_words": words.count(_in_repeated_window(words)),
    }
    return counts | {
        name: words.total(values) for name, values in vocab_metrics.items()
    }


def _in_repeated_window(words: TokenizedBatch) -> np.ndarray:
    is_same_doc = words.owners[:-2] == words.owners[2:]
    columns = words.owners[2:], words.codes[:-2], words.codes[1:-1], words.codes[2:]
    trigrams = pd.DataFrame(
        {i: column[is_same_doc] for i, column in enumerate(columns)}
    )
    starts = np.flatnonzero(is_same_doc)[trigrams.duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return is_repeated


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines_by_doc.flatten(), r"[^\x20\x09-\x0D]")
    lines = lines_by_doc.flatten().filter(has_word)
    doc_indices = pc.list_parent_indices(lines_by_doc).filter(has_word).to_numpy()
    codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = (
        pd.DataFrame({"text": doc_indices, "line": codes}).duplicated().to_numpy()
    )
    line_lengths = pc.utf8_length(lines).to_numpy()
    line_metrics = {
        "n_lines": np.ones(len(lines)),
        "line_chars": line_lengths,
        "n_dup_lines": is_duplicate,
        "dup_line_chars": line_lengths * is_duplicate,
        **{
            name: pc.match_substring_regex(lines, p)
            for name, p in _LINE_PATTERNS.items()
        },
    }
    return {
        name: np.bincount(doc_indices, np.asarray(values), len(texts)).astype(np.int64)
        for name, values in line_metrics.items()
    }
