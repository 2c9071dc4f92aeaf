"""Ordered quality rules learned from labelled documents.

Sequential covering: a rule is a conjunction of thresholds on document
statistics.  It grows on one part of the labelled rows by the condition with
the best information gain, is pruned on the other part, and the rows that it
covers leave before the next rule is learned.  The list becomes one Spark
conditional expression, whose first fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.doc_stats import RATIOS, document_stats
from sensorflow.llm.text_scan import stored

MAX_LABELLED = 50_000  # labelled rows that the rules are learned from at most, chosen by hash
MAX_RULES = 16
MAX_CONDITIONS = 4
CUTS = 64  # thresholds tried for each statistic
MIN_PRECISION = 0.9  # share of low-quality rows that a rule must reach on the pruning part
MIN_COVER = 3

MIN_WORDS = 20
MAX_REPEATED_PCT = 30


@dataclass
class Rule:
    """Documents fit when every ``(statistic, '>' or '<=', threshold)`` holds; they are of low quality."""

    conditions: list[tuple[str, str, float]] = field(default_factory=list)

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(x.values()))), bool)
        for name, side, at in self.conditions:
            out &= x[name] > at if side == ">" else x[name] <= at
        return out

    def condition(self) -> Column:
        out = F.lit(True)
        for name, side, at in self.conditions:
            out = out & F.expr(f"({RATIOS[name]}) {side} {at!r}D")
        return out

    def __str__(self) -> str:
        return " and ".join(f"{n} {s} {a:.4g}" for n, s, a in self.conditions)


def grow(x: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of the highest gain until no good row is covered."""
    rule, inside = Rule(), np.ones(len(bad), bool)
    while len(rule.conditions) < MAX_CONDITIONS and (~bad & inside).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        best, chosen = 1e-9, None
        for name, values in x.items():
            cuts = np.unique(np.quantile(values[inside], np.linspace(0, 1, CUTS)))
            cuts = (cuts[1:] + cuts[:-1]) / 2
            for side in (">", "<="):
                place = np.searchsorted(np.sort(values[inside & bad]), cuts, "right")
                other = np.searchsorted(np.sort(values[inside & ~bad]), cuts, "right")
                kept, wrong = (p - place, n - other) if side == ">" else (place, other)
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(kept > 0, kept * (np.log2(kept / (kept + wrong)) - np.log2(p / (p + n))), 0)
                if len(gain) and gain.max() > best:
                    best, chosen = gain.max(), (name, side, float(cuts[gain.argmax()]))
        if chosen is None:
            break
        rule.conditions.append(chosen)
        inside = rule.covers(x)
    return rule


def prune(rule: Rule, x: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """The shortest beginning of the rule that does best on rows it wasn't grown on; its precision and cover."""
    best = (Rule(), 0.0, 0)
    worth = -1.0
    for size in range(1, len(rule.conditions) + 1):
        short = Rule(rule.conditions[:size])
        hit = short.covers(x)
        p, n = int((hit & bad).sum()), int((hit & ~bad).sum())
        value = (p - n) / (p + n) if p + n else -1.0
        if value > worth + 1e-9:
            worth, best = value, (short, p / (p + n), p + n)
    return best


def learn(x: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules for low-quality rows, in the order in which they apply."""
    rules: list[Rule] = []
    part = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < MAX_RULES and (bad & left & ~part).sum() >= MIN_COVER:
        growing, pruning = left & ~part, left & part
        rule, precision, cover = prune(grow({k: v[growing] for k, v in x.items()}, bad[growing]),
                                       {k: v[pruning] for k, v in x.items()}, bad[pruning])
        if precision < MIN_PRECISION or cover < MIN_COVER:
            break
        rules.append(rule)
        left &= ~rule.covers(x)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: those that no rule fits."""
    out = F
    for rule in rules:
        out = out.when(rule.condition(), F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", max_labelled: int = MAX_LABELLED, carry: Sequence[str] = ()) -> DataFrame:
    """Statistics and verdict of each document, from its whole text.

    ``base_failed`` marks documents under ``MIN_WORDS`` words or with over
    ``MAX_REPEATED_PCT`` percent of their words in repeated windows; ``kept``
    is false for them, else what the learned rules say.  Null and empty texts
    have zeros and fail.  Rules are learned from at most ``max_labelled``
    labelled documents; without labels only the base applies.  Repeated rows
    are judged alike.  With ``carry`` each row keeps a struct ``row`` of those
    columns of its document, for which the texts are read a second time.
    """
    stats = stored(document_stats(docs, id_col, text_col), "rule-stats")
    marks = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
             .where("label in (0, 1) and doc_id is not null").distinct())
    n = marks.count()
    if n > max_labelled:
        marks = marks.where(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1_000_000)) < int(1_000_000 * max_labelled / n))
    base = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PCT} * n_words")
    # Rules are for what the base lets through.
    known = (stats.where(~base).join(marks, "doc_id")
             .select("doc_id", "label", *[F.expr(e).alias(k) for k, e in RATIOS.items()])
             .toPandas().sort_values(["doc_id", "label"]))
    rules = learn({k: known[k].to_numpy(float) for k in RATIOS}, known["label"].to_numpy() == 0) if len(known) else []
    judged = document_stats(docs, id_col, text_col, carry) if carry else stats
    return judged.withColumn("base_failed", base).withColumn("kept", ~base & verdict(rules))
