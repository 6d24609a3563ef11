"""Test quality metrics and filter policies against pure-Python reference implementations."""

from collections import Counter

import pytest

from starmill.llm import jobs, quality
from starmill.llm.quality import CURRENT, RULES, Policy, Rule
from starmill.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import to_multiset, get_physical_plan

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def keeps(policy: Policy, failures: int) -> bool:
    n_fatal, n_minor = (
        sum(failures >> r.bit & 1 for r in rules)
        for rules in (policy.fatal, policy.minor)
    )
    return not n_fatal and n_minor <= policy.tolerance


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "only null", "empty"]
)
def test_metrics_match_reference(spark, rows):
    metrics_df = quality.with_quality_metrics(
        documents(spark, rows, clashing=["N_WORDS", "failures", "kept"])
    )
    result_df = quality.apply_policy(metrics_df).select("doc_id", *BASE_METRICS)
    assert to_multiset(result_df) == to_multiset(
        (n, *compute_expected_metrics(text)) for n, text in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    words = split_words(generate_text(1))
    # Each synthetic text violates exactly one rule.
    text_by_rule = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 2),
        "many_symbols": "# ".join(words),
        "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(words, 1000)),
        "shouting": " ".join(words).upper(),
        "broken_encoding": "� ".join(words),
        "odd_word_length": " ".join(word * 4 for word in words),
        "repeated_lines": "\n".join(f"{word}\nrefrain" for word in sorted(set(words))),
        "mostly_bullets": "".join(
            f"- {a} {b} {c}\n" for a, b, c in zip(*[iter(words)] * 3)
        ),
        "trailing_off": "...\n".join(words),
    }
    rows = [
        (0, generate_text(1)),
        *[(1 << rule.bit, text_by_rule[rule.name]) for rule in RULES],
    ]
    result_df = quality.with_quality_metrics(documents(spark, rows)).select(
        "doc_id", "failures"
    )
    assert to_multiset(result_df) == to_multiset((mask, mask) for mask, _ in rows)


def test_ablations_and_yields_are_computed_from_failure_bitmasks(spark):
    masks = [*range(1 << len(RULES)), 0, 0, 4]
    metrics_df = create_local_dataframe(
        spark, [(mask, 10) for mask in masks], "failures bigint, n_words bigint"
    )

    def count_kept(policy: Policy, ignored_mask: int = 0) -> int:
        return sum(keeps(policy, mask & ~ignored_mask) for mask in masks)

    recovered_by_rule = {
        rule: count_kept(CURRENT, 1 << rule.bit) - count_kept(CURRENT) for rule in RULES
    }
    assert to_multiset(quality.ablations(metrics_df)) == to_multiset(
        (rule.name, sum(mask >> rule.bit & 1 for mask in masks), n, 10 * n)
        for rule, n in recovered_by_rule.items()
    )
    yields_df = quality.policy_yields(metrics_df).select("policy_version", "docs_kept")
    assert to_multiset(yields_df) == to_multiset(
        (policy.version, count_kept(policy)) for policy in quality.POLICIES
    )
    assert quality.ablations(metrics_df.limit(0)).isEmpty()


def test_new_rule_requires_only_stored_metrics(spark):
    metrics_df = create_local_dataframe(spark, [(5,), (500,)], "n_words bigint")
    rule = Rule(62, "too_long", "n_words > 100")
    result_df = quality.apply_policy(
        quality.with_failures(metrics_df, [rule]), Policy(4, fatal=[rule])
    )
    assert to_multiset(result_df) == to_multiset(
        [(5, 0, True, 4), (500, 1 << 62, False, 4)]
    )
    assert "Python" not in get_physical_plan(result_df)
    with pytest.raises(ValueError):
        quality.with_failures(metrics_df, [rule, rule])


def test_filter_decisions_match_sample_labels(spark, sample_dir):
    labels = jobs.read_table(spark, sample_dir, "labels")
    rows = jobs.quality_verdicts(spark, sample_dir).join(labels, "doc_id").collect()
    assert all(
        r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        for r in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(r.kept != r.quality for r in rows if not r.base_failed) < 0.01 * len(
        rows
    )
