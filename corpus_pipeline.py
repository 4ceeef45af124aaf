"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is
materialized as Parquet, so it isn't recomputed when a later stage loses an executor. All stages
but the last return full document rows, including any extra columns. Texts are never truncated,
and empty input produces empty output.

    python corpus_pipeline.py run --data DIR --output DIR
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent import cli
from arpent.llm import language_id
from arpent.llm.bpe import read_tokenizer
from arpent.llm.corpus import read_corpus_table, text_or_empty, remove_whitespace
from arpent.llm.exact_dedup import drop_exact_duplicates
from arpent.llm.packing import plan_sequence_layout
from arpent.llm.personal_data import mask_personal_data, train_tagger
from arpent.llm.simhash import drop_near_duplicates
from arpent.sources.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is uncertain or not one of the corpus languages.

    ``lang`` is both the declared language and the training label, and ``source`` is the host;
    either may be null. Null texts, empty texts and ties between languages are dropped. Duplicate
    rows are kept or dropped together. If no row has a ``lang``, all rows are kept.
    """
    model = language_id.train_text_model(docs, F.col("lang"))
    predictions = language_id.identify_languages(
        docs, model, declared=F.col("lang"), host=F.col("source")
    )
    return language_id.drop_rejected(docs, predictions)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, preferring the longest text, then the smallest id.

    Null, empty and blank texts form one group. Null ids sort last; identical rows are kept once.
    """
    text = text_or_empty()
    return drop_exact_duplicates(
        docs, content=remove_whitespace(text), priority=F.length(text)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Texts with no words form one cluster. Null ids sort last; identical rows are kept once.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and secrets, and update ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return mask_personal_data(docs, train_tagger(docs), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 2048 tokens.

    A null or empty text yields only the end token. Duplicate rows and null ids are also packed,
    and chunks of equal length are ordered by hash.
    """
    return plan_sequence_layout(docs, read_tokenizer(spark), capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_details),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the sequence layout."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    raise SystemExit(cli.main(jobs={"run": run}))
