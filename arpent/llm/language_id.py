"""Language identification by Bayesian fusion of text, declared language and host evidence.

The posterior is proportional to:

    P(text | language) * P(declared language | language) * P(language | host)

The text model uses character trigram counts. The host prior is estimated from the host's other
documents, with hierarchical smoothing towards its domain, its top-level domain (TLD) and the whole
corpus. The text likelihood dominates for long texts, while short texts rely more on the prior.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.errors import InvalidOptionError
from arpent.functions import html
from arpent.functions.binding import let
from arpent.llm.characters import LETTER, CharacterBuffer
from arpent.llm.corpus import ascii_lower, document_key, drop_documents, text_or_empty
from arpent.llm.salting import salted_lookup
from arpent.llm.workers import make_arrow_udf, list_array, map_batches
from arpent.operators.evaluation import evaluate_once
from arpent.sources.workspace import stage

UNDETERMINED = "und"
_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_NO_TRIGRAM = _BUCKETS
# Each letter appears in three trigrams, which would otherwise count as independent evidence.
_OVERLAP = 3
_MIN_UNSEEN_SHARE = 0.01
_EXCLUDED_LOG_ODDS = -1e3

# Primary language by country-code TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and acceptance criteria for language identification.

    ``declared_odds`` and ``suffix_odds`` are odds multipliers for the declared language and the
    country-code TLD's language. ``smoothing`` is the pseudo-count, in documents, given to the
    parent level of a host, domain or TLD. If ``languages`` is empty, any known language is accepted.
    """

    declared_odds: float = 30.0
    suffix_odds: float = 10.0
    smoothing: float = 10.0
    min_confidence: float = 0.6
    languages: Sequence[str] = ()

    def __post_init__(self) -> None:
        if min(self.declared_odds, self.suffix_odds) < 1 or self.smoothing <= 0:
            raise InvalidOptionError("Odds must be at least 1, and smoothing above 0")


def language_code(tag: Column) -> Column:
    """Extract the primary subtag of a language tag such as ``en-GB``; null if absent or ``und``."""
    code = F.regexp_extract(
        ascii_lower(tag.cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )
    return F.when(~code.isin("", UNDETERMINED), code)


def _trigram_buckets(characters: CharacterBuffer) -> np.ndarray:
    """Hash the trigram centred on each letter to a bucket, treating all non-letters as equal."""
    is_letter = (characters.kinds & LETTER) != 0
    letters = characters.lowered * is_letter
    hashes = np.zeros_like(letters)
    for shifted in (letters[:-2], letters[1:-1], letters[2:]):
        hashes[1:-1] += shifted
        hashes *= np.uint32(0x9E3779B1)
    return np.where(is_letter, hashes >> (32 - _BUCKET_BITS), _NO_TRIGRAM).astype(
        np.intp
    )


@dataclass(frozen=True)
class TextModel:
    """Trigram model holding log-odds per language and hash bucket against a uniform baseline.

    The baseline is the last language, ``und``, which is predicted for out-of-distribution text.
    """

    languages: list[str]
    log_odds: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's scores in ``languages`` order. Letterless texts score as ``und``."""
        characters = CharacterBuffer(texts.to_pylist())
        buckets = _trigram_buckets(characters)
        starts = characters.starts
        scores = np.zeros((len(texts), len(self.languages)))
        for index, log_odds in enumerate(self.log_odds):
            scores[:, index] = (
                np.add.reduceat(log_odds.take(buckets), starts) / _OVERLAP
            )
        scores[np.minimum.reduceat(buckets, starts) == _NO_TRIGRAM, :-1] = (
            _EXCLUDED_LOG_ODDS
        )
        return list_array(np.full(len(texts), len(self.languages)), scores.ravel())


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages * (_BUCKETS + 1), np.int64)
    for batch in batches:
        characters = CharacterBuffer(batch["text"].to_pylist())
        buckets = _trigram_buckets(characters)
        offsets = batch["language"].to_numpy() * (_BUCKETS + 1)
        cells = (
            np.repeat(offsets, np.diff(characters.starts, append=len(buckets)))
            + buckets[1:]
        )
        np.add.at(counts, cells, 1)
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})


def train_text_model(
    examples: DataFrame, label: Column, *, max_languages: int = 200
) -> TextModel:
    """Train a trigram model on the full ``text`` of each row labelled with a language code.

    Both the model and the counts collected to the driver are limited to one value per bucket for
    each of the ``max_languages`` most frequent labels. Unlabelled rows are ignored.
    """
    labelled = examples.select(
        language_code(label).alias("code"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    ).dropna()
    label_counts = labelled.groupBy("code").count().orderBy(F.desc("count"), "code")
    languages = sorted(row.code for row in label_counts.limit(max_languages).collect())
    index = F.array_position(F.lit([*languages, UNDETERMINED]), F.col("code")) - 1
    indexed = labelled.select(index.alias("language"), "text").where(
        F.col("language") >= 0
    )
    count_trigrams = partial(_count_trigrams, languages=len(languages))
    partial_counts = map_batches(indexed, count_trigrams, "cell long, count long")
    cell_counts = partial_counts.groupBy("cell").sum("count").toArrow()

    counts = np.zeros((len(languages), _BUCKETS + 1))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    counts[:, _NO_TRIGRAM] = 0
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    distinct_counts = np.count_nonzero(counts, axis=1, keepdims=True)
    unseen_mass = np.maximum(
        distinct_counts / (distinct_counts + totals), _MIN_UNSEEN_SHARE
    )
    log_odds = np.log((1 - unseen_mass) * counts / totals * _BUCKETS + unseen_mass)
    log_odds[:, _NO_TRIGRAM] = 0
    return TextModel([*languages, UNDETERMINED], log_odds.astype(np.float32))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return let(
            _total(values),
            lambda total: F.transform(values, lambda value: value / total),
        )

    return let(weights, divide_by_sum)


def _boost_language(
    weights: Column, languages: list[str], target: Column, odds: float
) -> Column:
    def boost(weight: Column, language: Column) -> Column:
        return F.when(language == target, weight * odds).otherwise(weight)

    return F.zip_with(weights, F.lit(languages), boost)


def normalize_host(host: Column) -> Column:
    """Lowercase the host and strip trailing dots. A null host becomes an empty string."""
    return F.coalesce(F.rtrim(ascii_lower(host.cast("string")), F.lit(".")), F.lit(""))


def host_levels(hostname: Column) -> dict[str, Column]:
    """Extract a host's ``domain`` and ``suffix``. An IP address is its own domain, with no suffix."""
    domain_pattern = (
        r"^[0-9.]+$|[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$|^[^.]*$"
    )
    return {
        "domain": F.regexp_extract(hostname, domain_pattern, 0),
        "suffix": F.regexp_extract(hostname, r"\.([^.0-9][^.]*)$", 1),
    }


def _text_evidence(
    documents: DataFrame, model: TextModel, declared: Column, host: Column
) -> DataFrame:
    """Return ``key``, ``declared``, ``host`` and ``by_text`` (likelihoods normalised to sum to 1)."""
    score_udf = make_arrow_udf(
        documents.sparkSession, model.log_likelihoods, "array<double>"
    )
    likelihoods = let(
        F.array_max("scores"),
        lambda maximum: F.transform("scores", lambda x: F.exp(x - maximum)),
    )
    return documents.select(
        document_key().alias("key"),
        language_code(declared).alias("declared"),
        normalize_host(host).alias("host"),
        score_udf(F.make_valid_utf8(text_or_empty())).alias("scores"),
    ).select(
        "key", "declared", "host", _normalise_weights(likelihoods).alias("by_text")
    )


def _aggregate_host_evidence(
    evidence: DataFrame, languages: int
) -> tuple[DataFrame, list[float]]:
    """Return each host's likelihood sums at host, domain and suffix level, plus corpus totals."""

    def sum_arrays(column: str) -> Column:
        return F.array(*(F.sum(F.col(column)[index]) for index in range(languages)))

    hosts = stage(
        evidence.groupBy("host")
        .agg(sum_arrays("by_text").alias("host_votes"))
        .withColumns(host_levels(F.col("host")))
    )
    domains = stage(
        hosts.groupBy("domain").agg(sum_arrays("host_votes").alias("domain_votes"))
    )
    suffixes = stage(
        hosts.groupBy("suffix").agg(sum_arrays("host_votes").alias("suffix_votes"))
    )
    totals = suffixes.agg(sum_arrays("suffix_votes")).first()[0]
    return hosts.join(domains, "domain").join(suffixes, "suffix"), [
        x or 0.0 for x in totals
    ]


def _smooth_distribution(votes: Column, parent: Column, weight: float) -> Column:
    """Return a level's leave-one-out distribution, smoothed towards its parent level."""
    other_votes = F.zip_with(
        votes, "by_text", lambda total, x: F.greatest(total - x, F.lit(0.0))
    )
    return _normalise_weights(
        F.zip_with(other_votes, parent, lambda vote, p: vote + weight * p)
    )


def identify_languages(
    documents: DataFrame,
    model: TextModel,
    *,
    declared: Column,
    host: Column,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return ``doc_id``, predicted ``language``, ``confidence``, ``accepted`` and ``key`` per row.

    A row is accepted if its language is known, is allowed and meets the confidence threshold. A
    model with no trained languages predicts ``und`` for every text and accepts all rows.

    Null, empty and letterless texts are ``und``; long texts are not truncated. A null or unknown
    declared language is ignored, and rows without a host are grouped as a single host. Ties are
    broken alphabetically. Duplicate rows get identical predictions, and empty input returns no
    rows.
    """
    languages = model.languages
    evidence = stage(_text_evidence(documents, model, declared, host))
    hosts, corpus_votes = _aggregate_host_evidence(evidence, len(languages))

    suffix_map = F.map_from_arrays(
        F.lit([*SUFFIX_LANGUAGES]), F.lit([*SUFFIX_LANGUAGES.values()])
    )
    prior = _smooth_distribution(
        F.lit(corpus_votes), F.lit([1.0] * len(languages)), 1.0
    )
    prior = _normalise_weights(
        _boost_language(prior, languages, F.col("national"), fusion.suffix_odds)
    )
    for level in ("suffix_votes", "domain_votes", "host_votes"):
        prior = _smooth_distribution(F.col(level), prior, fusion.smoothing)
    joint = F.zip_with(
        prior, "by_text", lambda prior_prob, likelihood: prior_prob * likelihood
    )
    posterior = _normalise_weights(
        _boost_language(joint, languages, F.col("declared"), fusion.declared_odds)
    )

    best_position = F.array_position("posterior", F.array_max("posterior")).cast("int")
    allowed = [
        code
        for code in languages[:-1]
        if not fusion.languages or code in fusion.languages
    ]
    accepted = F.col("language").isin(allowed) & (
        F.col("confidence") >= fusion.min_confidence
    )
    accepted |= F.lit(languages == [UNDETERMINED])
    hosts = hosts.withColumn("national", F.try_element_at(suffix_map, "suffix"))
    return (
        salted_lookup(evidence, hosts, "host", F.col("key"))
        .select("key", posterior.alias("posterior"))
        .select(
            "key",
            F.element_at(F.lit(languages), best_position).alias("language"),
            F.round(F.array_max("posterior"), 6).alias("confidence"),
        )
        .select(
            "key.doc_id", "language", "confidence", accepted.alias("accepted"), "key"
        )
    )


def drop_rejected(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Drop the documents rejected by ``identify_languages``, preserving all columns."""
    return drop_documents(documents, predictions.where(~F.col("accepted")))


def pages_as_documents(pages: DataFrame) -> DataFrame:
    """Extract ``doc_id``, visible ``text``, ``declared`` language and ``host`` from web pages."""
    markup = text_or_empty("html")
    lang_pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)"""
    return pages.select(
        F.col("page_id").alias("doc_id"),
        html.text_of(html.extract_visible_markup(markup)).alias("text"),
        F.regexp_extract(markup, lang_pattern, 1).alias("declared"),
        F.regexp_extract(text_or_empty("url"), r"//(?:[^/?#@]*@)?([^/?#:]+)", 1).alias(
            "host"
        ),
    ).transform(evaluate_once)
