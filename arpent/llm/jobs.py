"""Jobs that run the corpus operators on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.llm import bpe, language_id, packing
from arpent.llm.chat_format import format_conversations
from arpent.llm.corpus import (
    ascii_lower,
    read_corpus_table,
    text_or_empty,
    remove_whitespace,
)
from arpent.llm.exact_dedup import find_exact_duplicates
from arpent.llm.language_id import FusionConfig
from arpent.llm.line_dedup import drop_repeated_lines
from arpent.llm.personal_data import PATTERNS, find_personal_data, train_tagger
from arpent.llm.quality_classifier import score_quality, train_quality_model
from arpent.llm.quality_rules import RiskBudget, apply_quality_rules
from arpent.llm.simhash import find_near_duplicates

_FOLDS = 5


def near_duplicate_components(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    documents = read_corpus_table(spark, data_dir, "documents")
    components = find_near_duplicates(
        documents, shingle_words=shingle_words, radius=radius
    )
    fingerprint_hex = ascii_lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, *, examples: int = 1_000
) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    documents = read_corpus_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_personal_data(
        documents, train_tagger(documents, examples=examples)
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    content = remove_whitespace(text_or_empty())
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        content=content,
        priority=F.length(text_or_empty()),
        carry={"text_sha256": F.sha2(content, 256)},
    ).drop("key")


def documents_without_repeated_lines(
    spark: SparkSession, data_dir: str, *, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return drop_repeated_lines(documents, max_edits=max_edits, min_chars=min_chars)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, with a loss mask over the assistant's messages."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def sequence_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Assign each document piece to a training sequence and a position within it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return packing.plan_sequence_layout(
        documents, bpe.read_tokenizer(spark, tokenizer_path), capacity
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Tokenize and pack the documents, and return the token ids of each sequence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = bpe.encode(documents, bpe.read_tokenizer(spark, tokenizer_path))
    pieces = packing.split_into_pieces(encoded, capacity)
    return packing.assemble_sequences(packing.pack_sequences(pieces, capacity))


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Train a quality model with one of five folds held out, then score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scores = score_quality(documents, train_quality_model(documents, train_labels))
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def quality_rule_verdicts(
    spark: SparkSession, data_dir: str, *, budget: RiskBudget = RiskBudget()
) -> DataFrame:
    """Apply quality rules with a certified bound on false rejections in every language."""
    results = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
        stratum=F.col("lang"),
        budget=budget,
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "leniency", broken_rules
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    tokenizer = bpe.read_tokenizer(spark, tokenizer_path)
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        bpe.token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def language_verdicts(
    spark: SparkSession, data_dir: str, *, fusion: FusionConfig = FusionConfig()
) -> DataFrame:
    """Identify the language of every document and every web page.

    Each row has either a ``doc_id`` or a ``page_id``. The text model is trained on the documents.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    model = language_id.train_text_model(documents, F.col("lang"))
    doc_predictions = language_id.identify_languages(
        documents, model, declared=F.col("lang"), host=F.col("source"), fusion=fusion
    )
    pages = language_id.pages_as_documents(read_corpus_table(spark, data_dir, "pages"))
    page_predictions = language_id.identify_languages(
        pages, model, declared=F.col("declared"), host=F.col("host"), fusion=fusion
    ).withColumnRenamed("doc_id", "page_id")
    predictions = doc_predictions.unionByName(
        page_predictions, allowMissingColumns=True
    )
    return predictions.select("doc_id", "page_id", "language", "confidence", "accepted")
