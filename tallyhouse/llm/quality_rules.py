"""Weakly supervised quality filtering, using only DataFrame expressions.

Each rule is a labelling function that votes good or bad, or abstains. No ground truth is needed:
expectation-maximisation (EM) estimates each rule's per-class accuracy from the agreement between
rules (Dawid and Skene, 1979). Documents are scored by their posterior probability of being good,
so a single unreliable rule cannot reject a document, as it could if all rules had to pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count_distinct,
    exp,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tallyhouse.llm.frames import (
    with_columns_evaluated_once,
    document_key,
    sanitize_text,
    exclude_documents,
)
from tallyhouse.llm.stop_words import STOP_WORDS
from tallyhouse.llm.words import index_range, extract_matches, word_ngrams
from tallyhouse.storage.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard filter: reject texts that are too short or mostly repetition, regardless of the votes.
BASE_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates on the columns of ``measure``. Abstains if neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


def _make_ratio_rule(
    name: str, numerator: str, denominator: str, good_below: float, bad_above: float
) -> Rule:
    return Rule(
        name,
        f"{numerator} < {good_below} * {denominator}",
        f"{numerator} > {bad_above} * {denominator}",
    )


RULES = (
    _make_ratio_rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    _make_ratio_rule("punctuation", "n_marks", "n_words", 0.35, 0.7),
    _make_ratio_rule("punctuation_runs", "n_mark_runs", "n_words", 0.02, 0.1),
    _make_ratio_rule("letterless_words", "n_letterless_words", "n_words", 0.05, 0.2),
    _make_ratio_rule("shouting", "n_shouted_words", "n_words", 0.05, 0.3),
    _make_ratio_rule("repeated_phrases", "n_repeat_words", "n_words", 0.15, 0.5),
    _make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    Rule(
        "vocabulary",
        good="n_distinct_words > 4 * sqrt(n_words)",
        bad="n_words >= 20 AND n_distinct_words < 2.5 * sqrt(n_words)",
    ),
    Rule(
        "word_length",
        good="word_chars > 3 * n_words AND word_chars < 10 * n_words",
        bad="is_latin AND (word_chars < 2 * n_words OR word_chars > 14 * n_words)",
    ),
    Rule(
        "stop_words",
        good="n_stop_words > 0.08 * n_words",
        bad="is_latin AND n_words >= 20 AND n_stop_words < 0.03 * n_words",
    ),
)

# Priors, and their weight as a fraction of the corpus size. They make the two classes
# identifiable and prevent EM from assigning part of a clean corpus to the bad class.
_PRIOR_SHARE_GOOD = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.5
_PRIOR_WEIGHT, _LEAST_PRIOR_TEXTS = 0.02, 10
_EM_ITERATIONS = 50


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the fraction of good texts and each rule's per-class accuracy."""

    share_good: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def log_odds(self) -> tuple[float, list[dict[int, float]]]:
        """Return the prior log odds of a good text and log-likelihood ratios by rule and vote."""
        log_ratios = [
            {
                GOOD: math.log(acc_good / (1 - acc_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - acc_good) / acc_bad),
            }
            for acc_good, acc_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]
        return math.log(self.share_good / (1 - self.share_good)), log_ratios

    def probability_good(self, votes: Column) -> Column:
        """Return the posterior probability of a good text, given an array of one vote per rule."""
        prior, log_ratios = self.log_odds()
        logit = lit(prior)
        for rule_idx, weights in enumerate(log_ratios):
            logit += lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                votes[rule_idx] - BAD
            ]
        return 1 / (1 + exp(-logit))


def score_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    floor: str = BASE_REJECT_CONDITION,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``measure`` output plus ``votes``, ``quality``, ``base_failed`` and ``kept``.

    A document is kept if it does not match the ``floor`` reject predicate and its posterior
    ``quality`` is at least ``threshold``. Null and empty texts have no words, so the default
    predicate rejects them. Duplicate rows are preserved and get identical scores.
    Other columns of ``docs`` are ignored, and empty input produces an empty result.
    """
    votes = array(*(rule.vote() for rule in rules))
    votes_df = materialize(measure(docs), "quality-signals").withColumn("votes", votes)
    model = fit_label_model(votes_df, len(rules))
    return votes_df.withColumns(
        {"quality": model.probability_good(col("votes")), "base_failed": expr(floor)}
    ).withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``score_documents`` marks as kept, with all columns."""
    return exclude_documents(docs, score_documents(docs, **options).filter("NOT kept"))


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the join ``key`` and the rules' quality signals, without a shuffle.

    Words are delimited by ASCII whitespace. Blank lines are not counted.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = with_columns_evaluated_once(
        docs.select(
            "doc_id", document_key(docs).alias("key"), sanitize_text().alias("text")
        ),
        words=extract_matches(text, r"\S+"),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        marks=extract_matches(text, r"[^\s\p{L}\p{M}\p{N}]+"),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": length(
            regexp_replace(array_join("marks", ""), r"[^#*$%&|<>]+", "")
        ),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(col("triples")),
        "n_lines": size(lines),
        "n_marks": length(array_join("marks", "")),
        "n_mark_runs": size(F.filter("marks", lambda run: run.rlike(r"(.)\1"))),
        "n_letterless_words": regexp_count(text, lit(r"\s[^\s\p{L}]++(?!\S)")),
        "n_shouted_words": regexp_count(text, lit(r"\p{Lu}\p{Lu}+")),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(sorted(STOP_WORDS)))
        ),
    }
    return with_columns_evaluated_once(
        tokenized_df, triples=sort_array(word_ngrams(words, 3))
    ).select(
        "doc_id",
        "key",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        # Non-Latin scripts use at least two UTF-8 bytes per letter.
        (octet_length(text) < 1.4 * length(text)).alias("is_latin"),
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    """Count words covered by repeated trigrams. Input must be sorted so duplicates are adjacent."""

    def equals_next(idx: Column) -> Column:
        matches = [
            trigrams[idx][f"word{n}"] == trigrams[idx + 1][f"word{n}"] for n in range(3)
        ]
        return matches[2] & matches[1] & matches[0]

    def get_word_positions(idx: Column) -> Column:
        return array(
            *(
                trigrams[idx + offset]["start"] + n
                for offset in (0, 1)
                for n in range(3)
            )
        )

    duplicate_indices = F.filter(index_range(size(trigrams) - 1), equals_next)
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate the rules' accuracies from the ``votes`` on all documents.

    The likelihood depends only on the number of texts per vote pattern. Spark aggregates these
    counts, so at most ``3 ** n_rules`` rows are collected. Duplicate texts are counted once.
    """
    pattern_counts = sorted(
        votes_df.groupBy("votes").agg(count_distinct("key.text_hash")).collect()
    )
    model = LabelModel(
        _PRIOR_SHARE_GOOD, [_PRIOR_ON_GOOD] * n_rules, [_PRIOR_ON_BAD] * n_rules
    )
    for _ in range(_EM_ITERATIONS):
        model = _run_em_step(model, pattern_counts)
    return model


def _run_em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[Sequence[int], int]]
) -> LabelModel:
    """Compute expected class counts per pattern (E-step), then update the parameters (M-step)."""
    prior, log_ratios = model.log_odds()
    good_counts, bad_counts = [], []
    for votes, n_texts in pattern_counts:
        logit = prior + sum(weights[vote] for weights, vote in zip(log_ratios, votes))
        n_good = n_texts * (1 + math.tanh(logit / 2)) / 2
        good_counts.append((votes, n_good))
        bad_counts.append((votes, n_texts - n_good))

    n_total = sum(n_texts for _, n_texts in pattern_counts)
    n_prior = max(_PRIOR_WEIGHT * n_total, _LEAST_PRIOR_TEXTS)

    def estimate_accuracy(
        counts: list, rule_idx: int, correct_vote: int, prior_accuracy: float
    ) -> float:
        n_correct = sum(n for votes, n in counts if votes[rule_idx] == correct_vote)
        n_votes = sum(n for votes, n in counts if votes[rule_idx] != ABSTAIN)
        return (n_correct + n_prior * prior_accuracy) / (n_votes + n_prior)

    return LabelModel(
        (sum(n for _, n in good_counts) + n_prior * _PRIOR_SHARE_GOOD)
        / (n_total + n_prior),
        [
            estimate_accuracy(good_counts, i, GOOD, _PRIOR_ON_GOOD)
            for i in range(len(log_ratios))
        ],
        [
            estimate_accuracy(bad_counts, i, BAD, _PRIOR_ON_BAD)
            for i in range(len(log_ratios))
        ],
    )
