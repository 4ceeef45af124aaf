"""Document quality rules with a guaranteed bound on the false rejection rate, in pure Spark SQL.

Each rule has a nominal threshold, and a per-stratum ``leniency`` factor scales all thresholds. A
leniency is certified if an exact binomial test on a labelled holdout set shows that its false
rejection rate is within budget ("Learn then Test", Angelopoulos et al., 2021).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.errors import InvalidOptionError
from arpent.functions.binding import let
from arpent.llm.corpus import WORD, text_or_empty, split_words
from arpent.sources.workspace import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Rule name -> (numerator column, denominator column, nominal threshold for the ratio).
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", 0.3),
    "repeated_word_share": ("n_repeat_words", "n_words", 0.2),
    "capital_share": ("n_capitals", "word_chars", 0.2),
    "non_letter_share": ("n_non_letters", "word_chars", 0.2),
    "mean_word_length": ("word_chars", "n_words", 10.0),
}
LENIENCIES = tuple(2 ** (step / 8) for step in range(-8, 25))


@dataclass(frozen=True)
class RiskBudget:
    """Upper bound on the false rejection rate of the calibrated rules.

    With probability ``confidence``, the rules reject at most a ``false_rejection`` fraction of the
    good documents in every stratum. Strata with fewer than ``min_good`` good documents in the
    holdout set are pooled, and the guarantee then applies to the pool as a whole.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    min_good: int = 150

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise InvalidOptionError(
                "false_rejection must be in (0, 1), confidence in (0.5, 1)"
            )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window, given the sorted window start positions."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of duplicate windows. The input must be sorted by text."""

    def is_duplicate(window: Column, index: Column) -> Column:
        previous = F.get(windows, index - 1)
        following = F.get(windows, index + 1)
        return (window["text"] == previous["text"]) | (
            window["text"] == following["text"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate windows. A hash check short-circuits for most texts."""
    num_windows = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), num_windows)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        ),
    )
    return (
        F.when(num_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_windows, 0)
        .otherwise(
            let(
                let(F.sort_array(windows), _repeated_window_starts),
                _count_covered_words,
            )
        )
    )


def text_statistics(documents: DataFrame, stratum: Column) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the counts used by the rules and ``base_failed`` per row."""
    text = text_or_empty()
    lines = F.col("lines")
    characters = F.col("characters")

    def count_chars(character_class: str) -> Column:
        return F.length(F.regexp_replace(characters, f"[^{character_class}]+", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(characters),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size(lines),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": F.length(F.regexp_replace(characters, r"[\p{L}\p{M}]+", "")),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        documents.select(
            "doc_id",
            stratum.cast("string").alias("stratum"),
            split_words(text).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        )
        .withColumn("characters", F.concat_ws("", "words"))
        .select(
            "doc_id",
            "stratum",
            *(counts[name].cast("long").alias(name) for name in counts),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def _severities() -> dict[str, Column]:
    """Return the minimum leniency a document needs to pass each rule."""
    return {
        rule: F.col(numerator) / F.greatest(denominator, F.lit(1)) / threshold
        for rule, (numerator, denominator, threshold) in RULES.items()
    }


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF, ``P(X <= successes)``, by summing in log space."""
    log_odds = math.log(probability / (1 - probability))
    log_pmf_zero = trials * math.log1p(-probability)

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] + F.log((trials - count + 1) / count) + log_odds
        total = F.greatest(term, acc["total"]) + F.log1p(
            F.exp(-F.abs(term - acc["total"]))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    counts = F.slice(F.sequence(F.lit(0), successes), 2, successes.cast("int"))
    initial = F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return F.exp(F.aggregate(counts, initial, add_term)["total"])


def _holdout_counts(statistics: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count good, rejected good and rejected bad holdout documents per stratum and leniency."""
    labels = holdout.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    labels = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("is_good"))
    severity = F.greatest(*_severities().values())
    is_good = F.col("is_good")
    is_rejected = F.col("severity") > F.col("leniency")
    return (
        statistics.where(~F.col("base_failed"))
        .join(labels, "doc_id")
        .select("doc_id", "stratum", "is_good", severity.alias("severity"))
        .distinct()
        .withColumn("leniency", F.explode(F.lit(list(LENIENCIES))))
        .groupBy("stratum", "leniency")
        .agg(
            F.count_if(is_good).alias("good"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
    )


def calibrate(
    statistics: DataFrame, holdout: DataFrame, budget: RiskBudget
) -> DataFrame:
    """Select a ``leniency`` per ``stratum`` (null for pooled strata), with its counts and p-value.

    The significance level is Bonferroni-corrected across strata. Within a stratum, leniencies are
    tested in descending order until one fails. The p-values never decrease, so this fixed-sequence
    test needs no further correction. Among the certified leniencies with the fewest holdout
    errors, the median is selected. If none is certified, or none rejects more bad documents than
    good ones, the leniency is null and no calibrated rule applies.
    """
    effective_stratum = F.when(F.col("good") >= budget.min_good, F.col("stratum"))
    counts = stage(
        _holdout_counts(statistics, holdout)
        .groupBy(effective_stratum.alias("stratum"), "leniency")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("good", "good_rejected", "bad_rejected")
            )
        )
    )
    num_strata = counts.count() // len(LENIENCIES)
    alpha = (1 - budget.confidence) / max(num_strata, 1)

    n_good = F.col("good")
    n_rejected = F.col("good_rejected")
    p_value = binomial_tail(n_rejected, n_good, budget.false_rejection)
    gain = F.when(F.col("p_value") <= alpha, F.col("bad_rejected") - n_rejected)
    is_best = (gain > 0) & (gain == F.max(gain).over(Window.partitionBy("stratum")))
    candidate = F.struct("leniency", "good", "good_rejected", "bad_rejected", "p_value")
    return (
        counts.withColumn(
            "p_value", F.when(n_rejected < n_good * budget.false_rejection, p_value)
        )
        .select("stratum", F.when(is_best, candidate).alias("candidate"))
        .groupBy("stratum")
        .agg(F.sort_array(F.collect_list("candidate")).alias("best"))
        .select(
            "stratum", F.get("best", (F.size("best") / 2).cast("int")).alias("chosen")
        )
        .select("stratum", "chosen.*")
    )


def apply_quality_rules(
    documents: DataFrame,
    holdout: DataFrame,
    *,
    stratum: Column,
    budget: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Return ``text_statistics`` plus ``kept``, ``leniency`` and ``broken_rules`` for each row.

    Documents that are too short or too repetitive fail the base rules and are rejected. The rest
    are checked against the thresholds that ``calibrate`` certifies for their stratum. ``holdout``
    has the columns ``doc_id`` and ``quality`` (1 for good, 0 for bad), and must not have been used
    to choose the rules.

    Null or empty texts have no words and fail the base rules; long texts are not truncated. A
    ratio equal to its threshold passes. Null and unlabelled strata use the pooled leniency. Labels
    with nulls are ignored, and conflicting labels count as bad. Duplicate rows get identical
    results and count once in the holdout set. Without labels only the base rules apply. Empty
    input returns no rows.
    """
    statistics = stage(text_statistics(documents, stratum))
    leniencies = stage(
        calibrate(statistics, holdout, budget).select("stratum", "leniency")
    )
    pooled = leniencies.where(F.col("stratum").isNull()).first()
    leniency = F.when(F.col("calibrated"), F.col("leniency")).otherwise(
        pooled and pooled.leniency
    )
    failures = [
        F.when(value > F.col("leniency"), rule) for rule, value in _severities().items()
    ]
    return (
        statistics.join(
            leniencies.withColumn("calibrated", F.lit(True)), "stratum", "left"
        )
        .select(*statistics.columns, leniency.alias("leniency"))
        .withColumn("broken_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )
