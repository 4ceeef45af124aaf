"""Test text statistics against a Python reference and the risk bound of calibrated thresholds."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from arpent.llm import jobs
from arpent.llm.quality_rules import RiskBudget, apply_quality_rules, binomial_tail
from arpent.sources.tables import create_small_df
from tests.llm.support import (
    make_corpus,
    sort_rows,
    generate_prose,
    read_sample_table,
    split_words,
)
from tests.support import get_test_data_dir, collect_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_job_matches_reference_counts_and_filters_by_quality(spark):
    verdicts = jobs.quality_rule_verdicts(spark, get_test_data_dir("sf0.01")).toArrow()
    texts = collect_rows(read_sample_table("documents"), "doc_id", "text")
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in texts]
    assert sorted(collect_rows(verdicts, "doc_id", *COUNT_COLUMNS)) == sorted(expected)
    labeled_verdicts = verdicts.to_pandas().merge(
        read_sample_table("labels").to_pandas()
    )
    assert not labeled_verdicts.query("base_failed").kept.any()
    pass_rate = labeled_verdicts.query("not base_failed").groupby("quality").kept.mean()
    assert pass_rate[1] >= 0.95 and pass_rate[0] <= 0.1


def test_unlabeled_edge_case_rows_fall_back_to_base_rules(spark):
    ngram = "a b c d e f g h"
    texts = [
        None,
        "",
        " \n \n",
        ngram,
        "x " * 9,
        f"{ngram} i {ngram}",
        "a\r\na\na\n\n\n😀\xa0<b>",
        generate_prose(1, 19),
        generate_prose(1, 20),
        generate_prose(2, 20_000) + f" {ngram}\n" * 2,
        f"{ngram} i {generate_prose(3, 42)} {ngram} i",
        "ab c " + "d " * 6 + "a bc " + "d " * 6,
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, texts[8])]
    verdicts = apply_quality_rules(
        make_corpus(spark, rows), labels(spark, []), stratum=F.col("lang")
    )
    expected = [
        (doc_id, *reference_counts(text), not reference_counts(text)[-1])
        for doc_id, text in rows
    ]
    assert sort_rows(
        collect_rows(verdicts, "doc_id", *COUNT_COLUMNS, "kept")
    ) == sort_rows(expected)


def test_binomial_tail_is_accurate_even_when_terms_underflow(spark):
    cases = [(0, 59), (3, 100), (100, 100), (690, 15_000)]
    df = create_small_df(spark, cases, "k bigint, n bigint")
    actual = [
        tail for (tail,) in collect_rows(df.select(binomial_tail(df.k, df.n, 0.05)))
    ]
    expected = [
        float(
            Fraction(sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n)
        )
        for k, n in cases
    ]
    assert actual == pytest.approx(expected, rel=1e-9)


def test_calibrates_each_stratum_with_multiple_testing_correction(spark):
    # With no false rejections, 0.95 ** n <= 0.05 / 3 requires 80 good documents (59 uncorrected).
    clean_text, symbol_text = generate_prose(1, 40), generate_prose(1, 40).replace(
        " ", "# "
    )
    groups = [
        ("enough", clean_text, 1, 80),
        ("enough", symbol_text, 0, 5),
        ("too few", clean_text, 1, 79),
        ("too few", symbol_text, 0, 5),
        ("code", symbol_text, 1, 200),
        ("code", symbol_text.replace("#", "#$"), 0, 5),
    ]
    rows = [group[:3] for group in groups for _ in range(group[3])]
    df = create_small_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id bigint, kind string, text string, quality int",
    )
    holdout = df.select("doc_id", "quality").union(
        labels(spark, [(None, 1), (0, None)])
    )
    verdicts = apply_quality_rules(
        df.union(df), holdout, stratum=F.col("kind"), budget=RiskBudget(min_good=10)
    )
    rejected = collect_rows(verdicts.where("NOT kept"), "stratum", "broken_rules")
    assert rejected == [("enough", ["symbols_per_word"])] * 10


def test_empty_input_returns_no_rows(spark):
    holdout = labels(spark, [(1, 1)])
    verdicts = apply_quality_rules(
        make_corpus(spark, []), holdout, stratum=F.col("lang")
    )
    assert verdicts.isEmpty()
