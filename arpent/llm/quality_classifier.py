"""Document quality scoring by multiple-instance learning with gated attention (Ilse et al., 2018).

Each document is a bag of passages with a single bag-level label. Passages are encoded and weighted
by gated attention, and a linear classifier scores their weighted mean. Passage splitting and
pooling run in Spark, so a long document never has to fit in a Python worker's memory.
"""

import string
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.errors import require_positive
from arpent.llm.characters import DIGIT, LETTER, OTHER, CharacterBuffer, combine_hashes
from arpent.llm.corpus import document_key, hash_sample, text_or_empty
from arpent.llm.optimisation import minimise_with_adam
from arpent.llm.workers import make_arrow_udf, list_array, lengths_to_offsets
from arpent.sources.workspace import stage

PASSAGE_WORDS = 64
_MARKS = string.punctuation + "\n"
_KINDS, _WORD_LENGTHS, _WORD_BUCKETS = 5, 12, 64
_FEATURES = len(_MARKS) + _KINDS + _WORD_LENGTHS + _WORD_BUCKETS + 3
_HIDDEN, _ATTENTION = 24, 12
_BAGS_PER_STEP = 64


def _explode_passages() -> Column:
    """Explode the full text into passages. Text without words yields one null passage."""
    pattern = rf"(?:\S++\s*+){{1,{PASSAGE_WORDS}}}+"
    return F.posexplode_outer(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0))


def passage_features(passages: pa.Array) -> np.ndarray:
    """Extract one feature vector per passage.

    Features are histograms of character classes, word lengths and hashed words, followed by
    unigram and bigram repetition ratios and the normalised word count.
    """
    texts = CharacterBuffer(passages.fill_null("").to_pylist())
    n_rows = len(passages)

    def histogram(rows: np.ndarray, values: np.ndarray, bins: int) -> np.ndarray:
        counts = np.bincount(rows * bins + values, minlength=n_rows * bins).reshape(
            n_rows, bins
        )
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    punct_ids = np.zeros(128, np.uint8)
    punct_ids[list(_MARKS.encode())] = _KINDS + np.arange(len(_MARKS))
    classes = np.maximum(
        punct_ids.take(texts.codes, mode="clip"), np.bitwise_count(texts.kinds - 1)
    )
    character_rows = np.repeat(
        np.arange(n_rows), np.diff(texts.starts, append=len(classes))
    )

    starts, ends = texts.runs(LETTER | DIGIT | OTHER)
    unigrams = texts.hashes(starts, ends)
    word_rows = texts.rows_at(starts)
    word_counts = np.bincount(word_rows, minlength=n_rows)

    def repetition_ratio(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        keys = np.sort(rows << 32 | (hashes >> 32).astype(np.int64))
        duplicate_rows = keys[1:][keys[1:] == keys[:-1]] >> 32
        return np.bincount(duplicate_rows, minlength=n_rows) / np.maximum(
            word_counts, 1
        )

    same_passage = word_rows[1:] == word_rows[:-1]
    bigrams = combine_hashes(unigrams[:-1], unigrams[1:])[same_passage]
    return np.column_stack(
        [
            histogram(character_rows, classes[1:], _KINDS + len(_MARKS)),
            histogram(
                word_rows, np.minimum(ends - starts, _WORD_LENGTHS) - 1, _WORD_LENGTHS
            ),
            histogram(
                word_rows, (unigrams % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
            )
            ** 2,
            repetition_ratio(unigrams, word_rows),
            repetition_ratio(bigrams, word_rows[1:][same_passage]),
            np.minimum(word_counts / PASSAGE_WORDS, 1),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class AttentionModel(NamedTuple):
    """The weights of the passage encoder, the gated attention and the classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "AttentionModel":
        """Initialise a model that scores every document 0.5."""

        def init(*shape: int) -> np.ndarray:
            return rng.normal(size=shape) / np.sqrt(shape[0])

        attention_params = (
            init(_HIDDEN, _ATTENTION),
            init(_HIDDEN, _ATTENTION),
            init(_ATTENTION),
        )
        encoder_params = init(_FEATURES, _HIDDEN), np.zeros(_HIDDEN)
        return cls(*encoder_params, *attention_params, np.zeros(_HIDDEN), np.zeros(1))

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        weight = np.exp((content * gate) @ self.attention)
        return (
            encoded,
            content,
            gate,
            weight,
            encoded @ self.classifier + self.classifier_bias,
        )

    def read(self, passages: pa.Array) -> pa.StructArray:
        """Return each passage's unnormalised attention ``weight`` and its ``logit``.

        The classifier is linear, so the weighted mean of the logits equals the logit of the
        weighted mean of the encoded passages.
        """
        *_, weight, logit = self._layers(passage_features(passages))
        return pa.StructArray.from_arrays([weight, logit], ["weight", "logit"])

    def gradients(self, bags: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss over ``bags`` for each parameter."""
        features = np.concatenate(bags, dtype=np.float64)
        bag_ids = np.repeat(np.arange(len(bags)), [len(passages) for passages in bags])
        encoded, content, gate, weight, logit = self._layers(features)
        normalised_weight = weight / np.bincount(bag_ids, weight)[bag_ids]
        bag_logits = np.bincount(bag_ids, normalised_weight * logit)

        grad_logit = (
            (_sigmoid(bag_logits) - labels)[bag_ids] / len(bags) * normalised_weight
        )
        grad_attention = grad_logit * (logit - bag_logits[bag_ids])
        grad_gated = np.outer(grad_attention, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = np.outer(grad_logit, self.classifier)
        grad_encoded += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return [
            features.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            encoded.T @ grad_content,
            encoded.T @ grad_gate,
            (content * gate).T @ grad_attention,
            encoded.T @ grad_logit,
            grad_logit.sum(keepdims=True),
        ]


def _sample_bags(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_passages: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sample whole documents by id hash and return their passage features and labels."""

    def extract_features(passages: pa.Array) -> pa.Array:
        features = passage_features(passages).astype(np.float32)
        return list_array(np.full(len(features), _FEATURES), features.ravel())

    features_udf = make_arrow_udf(
        documents.sparkSession, extract_features, "array<float>"
    )
    labelled = stage(
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = hash_sample(labelled, F.col("doc_id"), max_documents)
    passages = stage(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("draw", "quality", _explode_passages().alias("index", "passage"))
        .select("draw", "quality", "index", features_udf("passage").alias("features"))
    )
    sizes = sorted(passages.groupBy("draw").count().collect())
    sizes = [(bag, size) for bag, size in sizes if size <= max_passages]
    totals = accumulate(size for _, size in sizes)
    selected = {
        bag: size for (bag, size), total in zip(sizes, totals) if total <= max_passages
    }
    if not selected:
        return [], np.zeros(0)
    selected_ids = documents.sparkSession.createDataFrame(
        pa.table({"draw": list(selected)})
    )
    sample = passages.join(F.broadcast(selected_ids), "draw").toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("index", "ascending")])
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    )
    starts = lengths_to_offsets(np.array(list(selected.values())))[:-1]
    return np.split(features, starts[1:]), sample["quality"].to_numpy()[starts]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6_000,
    max_passages: int = 60_000,
    steps: int = 1_200,
    seed: int = 42,
) -> AttentionModel:
    """Train the model on ``labels``, a DataFrame of ``doc_id`` and ``quality`` (1 good, 0 bad).

    Training uses a sample of at most ``max_documents`` whole documents and ``max_passages``
    passages in total. Labels with nulls or no matching document are ignored, and conflicting
    labels resolve to 0. With no labels, the model scores every document 0.5.
    """
    require_positive(
        max_documents=max_documents, max_passages=max_passages, steps=steps
    )
    bags, targets = _sample_bags(documents, labels, max_documents, max_passages)
    rng = np.random.default_rng(seed)
    model = AttentionModel.untrained(rng)

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.choice(
            len(bags), min(len(bags), _BAGS_PER_STEP), replace=False
        )
        return model.gradients(
            [bags[index] for index in batch_indices], targets[batch_indices]
        )

    if bags:
        minimise_with_adam(
            model, compute_gradients, steps=steps, rate=0.02, penalty=1e-4
        )
    return model


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability that it is high quality.

    The score depends only on the text and uses every passage, without truncation. Null or empty
    text is scored as one empty passage. Null ids are preserved. Duplicate rows are treated as one
    document and produce one output row. Empty input returns no rows.
    """
    score_udf = make_arrow_udf(
        documents.sparkSession, model.read, "weight double, logit double"
    )
    weight = F.col("passage.weight")
    logit = F.sum(weight * F.col("passage.logit")) / F.sum(weight)
    return (
        documents.select(document_key().alias("key"), "text")
        .select("key", _explode_passages().alias("index", "passage"))
        .select("key", score_udf("passage").alias("passage"))
        .groupBy("key")
        .agg(F.round(1 / (1 + F.exp(-logit)), 9).alias("score"))
        .select("key.doc_id", "score")
    )
