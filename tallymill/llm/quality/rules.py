"""Quality rules with risk-controlled cutoffs, based on Angelopoulos et al., "Learn then Test" (2021).

1. Build a path of increasingly strict policies (one cutoff per rule) from all bad documents and 25% of the good ones.
2. Hold out the remaining good documents. In each stratum, test the policies in order until the exact binomial bound
   on the false rejection rate exceeds the limit. Fixed-sequence testing needs no multiple-testing correction within
   a stratum; the significance level is divided across strata (Bonferroni).
3. Evaluate each document against the last policy certified for its stratum.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.quality.risk import upper_bounds
from tallymill.llm.quality.signals import SIGNALS, text_signals
from tallymill.llm.rows import (
    ROW_KEY,
    ROW_COLUMN,
    unwrap_rows,
    sanitize_utf8,
    with_row_key,
)
from tallymill.scratch import materialize

BASE_REJECTION_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Each rule is a ratio computed from the signals. A document is rejected if the ratio exceeds the rule's cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "upper_case": "try_divide(n_upper_words, n_words)",
    "letterless": "try_divide(n_letterless_words, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
}

# Candidate cutoffs. No ratio can exceed the last one, so it disables the rule.
CUTOFFS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9, 1.0)

# One fold of good documents is used to tune the path. Rejecting one incurs this cost; rejecting a bad one gains 1.
_TUNING_FOLDS = 4
_FALSE_REJECTION_COST = 3 * _TUNING_FOLDS

_STRATUM_KEY = ["unnamed", "name"]


def _compute_cutoff_levels(rules: Mapping[str, str]) -> Column:
    """Return each rule's level: the number of ``CUTOFFS`` a document exceeds. A policy sets the maximum per rule."""
    level_exprs = (
        " + ".join(f"int(zeroifnull({ratio}) > {cutoff})" for cutoff in CUTOFFS)
        for ratio in rules.values()
    )
    return F.expr(f"array({', '.join(level_exprs)})")


def _build_policy_path(tuning: DataFrame, num_rules: int) -> list[list[int]]:
    """Build policies greedily: start with all rules off, then tighten one per step just enough to maximize gain."""
    # Collects one row per combination of levels, so driver memory is bounded regardless of document count.
    level_gains = (
        tuning.groupBy("levels")
        .agg(F.expr(f"sum(IF(good, -{_FALSE_REJECTION_COST}, 1)) AS gain"))
        .collect()
    )
    levels = np.array([row.levels for row in level_gains], int).reshape(-1, num_rules)
    gains = np.array([row.gain for row in level_gains], int)
    policy_path = [[len(CUTOFFS) - 1] * num_rules]
    while True:
        passing = (levels <= policy_path[-1]).all(axis=1)
        gain, level, rule_index = max(
            (gains[passing & (levels[:, rule_index] > level)].sum(), level, rule_index)
            for rule_index, max_level in enumerate(policy_path[-1])
            for level in range(max_level + 1)
        )
        if gain <= 0:
            return policy_path
        policy_path.append(
            [*policy_path[-1][:rule_index], level, *policy_path[-1][rule_index + 1 :]]
        )


def _path_literal(policy_path: Sequence[Sequence[int]]) -> Column:
    return F.array(*(F.lit(list(policy)) for policy in policy_path))


def _select_certified_policies(
    holdout: DataFrame,
    policy_path: list[list[int]],
    max_false_rejection: float,
    alpha: float,
) -> DataFrame:
    """Return each stratum's last ``policy`` before the first failed test, along with its ``rejection_bound``."""
    trials = holdout.select(
        "*", F.posexplode(_path_literal(policy_path)).alias("step", "policy")
    )
    num_rejected = F.expr(
        "count_if(array_contains(zip_with(levels, policy, (level, most) -> level > most), true))"
    )
    by_step = trials.groupBy(*_STRATUM_KEY, "step", "policy")
    counts = materialize(
        by_step.agg(num_rejected.alias("lost"), F.count("*").alias("tried"))
    )
    num_strata = max(counts.count() // len(policy_path), 1)
    cumulative_window = Window.partitionBy(*_STRATUM_KEY).orderBy("step")
    return materialize(
        counts.withColumn(
            "bound", upper_bounds(F.col("lost"), F.col("tried"), alpha / num_strata)
        )
        .withColumn("worst", F.max("bound").over(cumulative_window))
        .filter(F.col("worst") <= max_false_rejection)
        .groupBy(*_STRATUM_KEY)
        .agg(
            F.max_by("policy", "step").alias("policy"),
            F.max_by("bound", "step").alias("rejection_bound"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    alpha: float = 0.1,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Evaluate ``docs`` using cutoffs calibrated on ``labels``, a table of ``doc_id`` and ``quality`` (1 is good).

    With probability at least ``1 - alpha``, no ``stratum`` rejects more than ``max_false_rejection`` of the good
    documents that pass the base rule, assuming the labelled ones are a random sample. All labels are used. A stratum
    with too few to certify a policy (under about 100 good documents by default) falls back to the base rule only.

    Adds the ``SIGNALS``, ``base_failed``, the stratum's per-rule ``cutoffs`` and their certified ``rejection_bound``,
    ``failed_rules`` and ``kept``.

    Null text is treated as empty and fails the base rule. Null is a valid stratum. Duplicate rows count as one trial
    and get the same result. Null labels are ignored, and conflicting labels resolve to good. A ratio equal to its
    cutoff passes. Texts are never truncated. Empty input returns no rows.
    """
    stratum_col = F.col(ROW_COLUMN)[stratum].cast("string")
    rows = with_row_key(docs).withColumns(
        {"unnamed": stratum_col.isNull(), "name": F.coalesce(stratum_col, F.lit(""))}
    )
    join_keys = [*ROW_KEY, *_STRATUM_KEY]
    signals = rows.select(
        *join_keys, text_signals(sanitize_utf8(f"{ROW_COLUMN}.text")).alias("signals")
    ).select(*join_keys, "signals.*")
    derived_columns = {
        "base_failed": F.expr(BASE_REJECTION_CONDITION),
        "levels": _compute_cutoff_levels(rules),
    }
    metrics = materialize(signals.distinct().withColumns(derived_columns))

    doc_labels = labels.groupBy(F.col("doc_id").alias("doc")).agg(
        F.bool_or(F.col("quality") == 1).alias("good")
    )
    labelled = metrics.filter("NOT base_failed").join(
        doc_labels.filter("good IS NOT NULL"), "doc"
    )
    is_held_out = F.col("good") & (F.pmod("variant", F.lit(_TUNING_FOLDS)) > 0)
    policy_path = _build_policy_path(labelled.filter(~is_held_out), len(rules))
    policies = _select_certified_policies(
        labelled.filter(is_held_out), policy_path, max_false_rejection, alpha
    )

    metrics_with_policy = metrics.join(policies, _STRATUM_KEY, "left").withColumn(
        "policy", F.coalesce("policy", F.lit(policy_path[0]))
    )
    failed_rules = F.filter(
        F.lit(list(rules)), lambda _, i: F.col("levels")[i] > F.col("policy")[i]
    )
    return unwrap_rows(
        rows.join(metrics_with_policy, join_keys),
        **{name: F.col(name) for name in (*SIGNALS, "base_failed")},
        cutoffs=F.map_from_arrays(
            F.lit(list(rules)),
            F.transform("policy", lambda level: F.lit(list(CUTOFFS))[level]),
        ),
        rejection_bound=F.zeroifnull("rejection_bound"),
        failed_rules=failed_rules,
        kept=~F.col("base_failed") & (F.size(failed_rules) == 0),
    )
