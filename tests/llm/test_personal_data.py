"""Test PII patterns against reference regexes and the skip-chain tagger on unseen text.

All names, addresses, numbers and credentials are synthetic.
"""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.llm import jobs
from arpent.llm.corpus import read_corpus_table
from arpent.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_pattern_spans,
    train_tagger,
)
from arpent.llm.skip_chain import pass_messages
from arpent.llm.weak_labels import generate_synthetic_examples
from tests.llm.support import make_corpus, generate_prose, read_sample_table
from tests.support import assert_same_rows, get_test_data_dir, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
            return (
                13 <= len(digits) <= 19
                and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
            )
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        read_corpus_table(spark, get_test_data_dir("sf0.001"), "documents")
    )


FRAGMENTS = [
    *"a_.@+- ()01é٣",
    "255",
    "256",
    "1.2.",
    "b.c",
    "a@b.c",
    "4111 1111 1111 1111",
    "555-0100",
]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_character_runs_do_not_hang_or_overflow():
    assert find_pattern_spans("a" * 500_000 + " @ + " + "7" * 500_000 + ".1.1.1") == []


def test_job_preserves_pattern_spans_without_false_positives_on_prose(spark):
    report = jobs.personal_data_spans(spark, get_test_data_dir("sf0.01"))
    results_by_id = {row[0]: row[1:] for row in collect_rows(report)}
    for doc_id, text in collect_rows(read_sample_table("documents"), "doc_id", "text"):
        *counts, digest, reported_spans = results_by_id.pop(doc_id)
        spans = reference_spans(text)
        pattern_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(
            pattern_spans.encode()
        ).hexdigest() and reported_spans.startswith(pattern_spans)
        assert (reported_spans != pattern_spans) == ('token = "' in text.lower())
    assert not results_by_id


def test_belief_propagation_is_exact_on_tree_and_approximate_on_cycle():
    rng = np.random.default_rng(1)
    unary = rng.normal(size=(3, 4))
    tree = [(0, 1), (1, 2), (1, 3)]
    cycle = [(0, 1), (1, 2), (2, 3), (0, 3)]
    for edges, tolerance in ((tree, 1e-9), (cycle, 0.02)):
        potentials = np.exp(rng.normal(scale=0.5, size=(3, 3, len(edges))))
        exact = np.zeros_like(unary)
        for labels in product(range(3), repeat=4):
            factors = [
                potentials[labels[a], labels[b], i] for i, (a, b) in enumerate(edges)
            ]
            exact[labels, range(4)] += np.exp(unary[labels, range(4)].sum()) * np.prod(
                factors
            )
        beliefs, _ = pass_messages(unary, np.array(edges).T, potentials)
        assert beliefs == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions_within_document(
    tagger,
):
    text_without_cue = f"{generate_prose(1, 300)} then Quillon met Varnholt and {generate_prose(2, 300)} at Quillons house"
    texts = [f"a note from Dr. Ada Quillon says {text_without_cue}", text_without_cue]

    def extract_entities(model) -> list[list[str]]:
        tagged = zip(texts, model.tag(texts, [[], []]))
        return [[text[start:end] for _, start, end in spans] for text, spans in tagged]

    assert extract_entities(tagger) == [["Ada Quillon", "Quillon", "Quillons"], []]
    assert extract_entities(replace(tagger, pairwise=tagger.pairwise * [1, 0, 0])) == [
        ["Ada Quillon"],
        [],
    ]


def test_precision_and_recall_on_unseen_text_and_entities(spark, tagger):
    documents = read_corpus_table(spark, get_test_data_dir("sf0.01"), "documents")
    texts, expected = generate_synthetic_examples(documents, examples=200, seed=7)
    predicted = tagger.tag(texts, [[]] * len(texts))
    true_positives = sum(
        len(set(pred) & set(gold)) for pred, gold in zip(predicted, expected)
    )
    assert true_positives >= 0.9 * sum(
        map(len, predicted)
    ) and true_positives >= 0.85 * sum(map(len, expected))


def test_detects_and_masks_personal_data_in_edge_case_rows(spark, tagger):
    long_text = generate_prose(3, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 me@mail.example"),
        (3, "😀 me@mail.example"),
        (None, "at 10.0.0.1@mail.example now"),
        (4, f"{long_text} +1 (202) 555-0100"),
        (5, "plain words"),
    ]
    spans = dict(collect_rows(find_personal_data(make_corpus(spark, rows), tagger)))
    assert spans[1] == spans[2] == spans[5] == []
    assert spans[3] == [{"kind": "email", "start": 2, "end": 17}]
    assert [span["kind"] for span in spans[None]] == ["email", "ip"]
    masked = {3: "😀 [EMAIL]", None: "at [EMAIL] now", 4: f"{long_text} [PHONE]"}
    assert_same_rows(
        mask_personal_data(make_corpus(spark, rows), tagger, length_column="n_chars"),
        make_corpus(
            spark, [(doc_id, masked.get(doc_id, text)) for doc_id, text in rows]
        ),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_corpus(spark, [])
    assert find_personal_data(empty_df, train_tagger(empty_df, examples=20)).isEmpty()
