"""Test the attention model's gradients, attention weights and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from arpent.llm import jobs
from arpent.llm.quality_classifier import (
    AttentionModel,
    passage_features,
    score_quality,
    train_quality_model,
)
from arpent.sources.tables import create_small_df
from tests.llm.support import make_corpus, generate_prose, read_sample_table
from tests.support import assert_same_rows, get_test_data_dir, deliver, collect_rows


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def generate_corrupted_text(seed: int) -> str:
    """Generate one passage of deliberately corrupted text."""
    return generate_prose(seed, 64).upper().replace(" ", "$$ ")


def test_predicts_held_out_labels_without_leakage(spark, data_dir):
    scores = jobs.quality_scores(spark, get_test_data_dir("sf0.01")).toArrow()
    ground_truth = read_sample_table("labels").to_pandas()
    labeled_scores = scores.to_pandas().merge(ground_truth)
    assert len(scores) == len(read_sample_table("documents"))
    assert labeled_scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labeled_scores.doc_id
    ]
    recall = (
        labeled_scores.query("held_out")
        .eval("right = predicted == quality")
        .groupby("quality")
        .right
    )
    assert recall.mean()[1] >= 0.97 and recall.mean()[0] >= 0.9

    is_held_out = ground_truth.doc_id.isin(labeled_scores.query("held_out").doc_id)
    ground_truth.loc[is_held_out, "quality"] = 1 - ground_truth.quality
    deliver(data_dir, "labels", pa.Table.from_pandas(ground_truth))
    deliver(
        data_dir, "documents", read_sample_table("documents").select(["doc_id", "text"])
    )
    assert_same_rows(jobs.quality_scores(spark, data_dir), scores)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = AttentionModel.untrained(rng)
    model.classifier[:] = rng.normal(size=model.classifier.shape)
    bags = [
        pa.array([generate_prose(1, 64), generate_corrupted_text(2)]),
        pa.array([generate_prose(3, 9), "", "a a"]),
    ]
    targets = [0, 1]

    def compute_loss() -> float:
        outputs = [model.read(bag) for bag in bags]
        logits = [
            np.average(output.field("logit"), weights=output.field("weight"))
            for output in outputs
        ]
        return np.mean(np.logaddexp(0, logits) - np.multiply(targets, logits))

    gradients = model.gradients(
        [passage_features(bag) for bag in bags], np.array(targets)
    )
    for weights, gradient in zip(model, gradients, strict=True):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )


def test_attention_detects_corrupted_passage_at_end_of_long_document(spark):
    def make_text(seed: int, num_passages: int, is_good: bool) -> str:
        return f"{generate_prose(seed, 64 * num_passages)} {generate_prose(-seed, 64) if is_good else generate_corrupted_text(seed)}"

    train_df = make_corpus(
        spark,
        [(doc_id, make_text(doc_id, doc_id % 9, doc_id % 2)) for doc_id in range(120)],
    )
    model = train_quality_model(
        train_df, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(120)])
    )
    clean_weight, corrupted_weight = (
        model.read(pa.array([generate_prose(500, 64), generate_corrupted_text(501)]))
        .field("weight")
        .to_pylist()
    )
    assert corrupted_weight > 20 * clean_weight
    rows = [
        (0, make_text(600, 30, False)),
        (1, make_text(601, 2_000, True)),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    scores = collect_rows(
        score_quality(make_corpus(spark, [*rows, (None, " ")]), model)
    )
    assert len(scores) == 5 and dict(scores)[0] < 0.3 and dict(scores)[1] > 0.9
    assert 0 <= dict(scores)[2] == dict(scores)[3] == dict(scores)[None] <= 1


def test_handles_unusable_labels_and_empty_corpus(spark):
    documents = make_corpus(spark, [(1, "some words")])
    model = train_quality_model(
        documents, labels(spark, [(1, None), (None, 1), (99, 0)])
    )
    assert collect_rows(score_quality(documents, model)) == [(1, 0.5)]
    assert score_quality(make_corpus(spark, []), model).isEmpty()
