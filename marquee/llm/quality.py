"""Document quality rules, compiled from a threshold table into one projection.

Everything is a Column expression: no user functions, no shuffle, one pass
over the text.  Words are runs of characters other than ASCII white space.
A null text counts as empty: it has no words and is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for on was with as at by it "
    "le la les de des du et en un une que qui pour au "
    "der die das und zu den von mit im ein eine nicht ist "
    "el los las que por del con una para se su"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a document while ``100 * numerator / denominator`` lies in the range."""

    numerator: str
    denominator: str
    at_least: float | None = None
    at_most: float | None = None


# Rules every document must pass; the first two are the base rules.
MIN_WORDS = 50
BASE_RULES = (Rule("n_repeat_words", "n_words", at_most=50),)
RULES = (
    Rule("word_chars", "n_words", at_least=200, at_most=1500),
    Rule("n_symbols", "n_words", at_most=10),
    Rule("n_dup_lines", "n_lines", at_most=50),
    Rule("n_stop_words", "n_words", at_least=2),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body).getItem(0)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in ``words``."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")
        ),
    )

    def same(a: Column, b: Column) -> Column:
        # Equal hashes are confirmed on the words themselves.
        equal = a["hash"] == b["hash"]
        for k in range(3):
            equal = equal & (F.get(words, a["at"] + k) == F.get(words, b["at"] + k))
        return F.coalesce(equal, F.lit(False))

    def starts(ordered: Column) -> Column:
        # Equal windows are neighbours once sorted by hash.
        twice = F.filter(
            ordered,
            lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)),
        )
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return _let(_let(F.sort_array(windows), starts), covered)


def quality_metrics(text: Column) -> Column:
    """A struct of the counts that the rules compare."""
    text = F.coalesce(text, F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"

    def measure(words: Column) -> Column:
        return _let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word)),
            lambda lines: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _repeat_words(words).alias("n_repeat_words"),
                F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            ),
        )

    return _let(F.array_remove(F.split(text, WHITE_SPACE), ""), measure)


def _passes(metrics: Column, rules: Sequence[Rule]) -> Column:
    ok = F.lit(True)
    for rule in rules:
        # Multiplied out, so that an empty denominator needs no special case.
        value, base = 100 * metrics[rule.numerator], metrics[rule.denominator]
        if rule.at_least is not None:
            ok = ok & (value >= rule.at_least * base)
        if rule.at_most is not None:
            ok = ok & (value <= rule.at_most * base)
    return ok


def quality_verdict(
    text: Column,
    min_words: int = MIN_WORDS,
    base_rules: Sequence[Rule] = BASE_RULES,
    rules: Sequence[Rule] = RULES,
) -> Column:
    """A struct with ``metrics``, ``base_failed`` and ``kept`` for one text."""

    def judge(metrics: Column) -> Column:
        base_ok = (metrics["n_words"] >= min_words) & _passes(metrics, base_rules)
        return F.struct(
            metrics.alias("metrics"),
            (~base_ok).alias("base_failed"),
            (base_ok & _passes(metrics, rules)).alias("kept"),
        )

    return _let(quality_metrics(text), judge)


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    return docs.where(quality_verdict(docs[text])["kept"])
