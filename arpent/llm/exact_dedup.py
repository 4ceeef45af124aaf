"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.llm.corpus import (
    get_columns,
    document_key,
    first_row_per_group,
    text_or_empty,
    unique_column_name,
)
from arpent.llm.salting import salt_column, with_salt
from arpent.session import get_parallelism
from arpent.sources.workspace import stage

# Caps the hot digest broadcast regardless of corpus size. A group beyond the cap is compared in a
# single task, but holds less than 1 / _MAX_CROWDED_DIGESTS of all rows.
_MAX_CROWDED_DIGESTS = 10_000


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Collision resistance isn't needed, as matches are verified."""
    return F.unhex(F.md5(content))


def _content_or_text(content: Column | None) -> Column:
    return text_or_empty() if content is None else F.coalesce(content, F.lit(""))


def _dedup_sort_key(priority: Column | None) -> Column:
    """Build the sort key for a duplicate group; the row with the smallest key is kept."""
    priority = F.lit(0) if priority is None else priority
    return F.struct(
        priority.isNull().alias("unranked"),
        (-priority).alias("order"),
        document_key().alias("key"),
    )


def _find_duplicate_digests(hashed: DataFrame) -> DataFrame:
    """Return digests that occur more than once, with their salts and total count (``rows``)."""
    return (
        hashed.groupBy("digest", "salt")
        .count()
        .withColumn("rows", F.sum("count").over(Window.partitionBy("digest")))
        .where(F.col("rows") > 1)
        .select("digest", "salt", "rows")
    )


def _find_hot_digests(dup_digests: DataFrame) -> DataFrame:
    """Return the most frequent digests with more rows than salts; salting won't help the rest."""
    hot_digests = (
        dup_digests.where(F.col("rows") > get_parallelism(dup_digests.sparkSession))
        .drop("salt")
        .distinct()
    )
    return (
        hot_digests.orderBy(F.desc("rows"), "digest")
        .limit(_MAX_CROWDED_DIGESTS)
        .select("digest")
    )


def _salt_hot_digests(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Flag rows with a hot digest from ``crowded``. Others get salt 0 to keep groups together."""
    hot_flags = F.broadcast(crowded.withColumn("crowded", F.lit(True)))
    flagged = rows.join(hot_flags, "digest", "left").fillna({"crowded": False})
    return flagged.withColumn(
        "salt", F.when(F.col("crowded"), F.col("salt")).otherwise(0)
    )


def _compare_bytes(candidates: DataFrame) -> DataFrame:
    """Add the best rank and the size of each row's group of byte-identical content.

    Rows are first compared within each digest and salt, which resolves all but the hot digests.
    Those pass one representative per content and salt to a second aggregation, so no single task
    processes an entire large group.
    """
    salt_window = Window.partitionBy("digest", "salt", "content")
    # One task assigns ids to and stages all rows of a partial group, so retries stay consistent.
    partials = candidates.withColumn("row", F.monotonically_increasing_id()).select(
        "*",
        F.min("row").over(salt_window).alias("part"),
        F.min("rank").over(salt_window).alias("best"),
        F.count("*").over(salt_window).alias("group_size"),
    )
    is_representative = F.col("crowded") & (F.col("row") == F.col("part"))
    partials = stage(
        partials.withColumn("content", F.when(is_representative, F.col("content")))
    )

    content_window = Window.partitionBy("digest", "content")
    group_stats = partials.where(F.col("content").isNotNull()).select(
        "part",
        F.min("best").over(content_window).alias("best"),
        F.sum("group_size").over(content_window).alias("group_size"),
    )
    unsalted = partials.where(~F.col("crowded")).select(
        "rank", "carried", "best", "group_size"
    )
    salted = partials.where("crowded").select("part", "rank", "carried")
    return unsalted.unionByName(
        salted.join(group_stats.hint("shuffle_hash"), "part").drop("part")
    )


def find_exact_duplicates(
    documents: DataFrame,
    *,
    content: Column | None = None,
    priority: Column | None = None,
    carry: Mapping[str, Column] | None = None,
    digest: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``key`` for every input row.

    Rows are duplicates if their ``content`` (the text by default) is byte-identical. Each group
    keeps the document with the highest ``priority``, if given, with ties broken by smallest id.
    ``carry`` maps names to extra expressions to return. Hashes only select candidates for byte
    comparison, so a collision never merges different texts.

    Null content is treated as empty, and texts of any length are compared in full. Null priorities
    and null ids rank last. Repeated rows each count towards ``group_size`` and get the same
    result. Empty input returns no rows.
    """
    passthrough_cols = [column.alias(name) for name, column in (carry or {}).items()]
    rows = documents.select(
        _content_or_text(content).alias("content"),
        _dedup_sort_key(priority).alias("rank"),
        F.struct(*passthrough_cols, document_key().alias("key")).alias("carried"),
    )
    # Make the digest non-nullable so it isn't recomputed for the join's null check.
    non_null_digest = F.coalesce(digest(F.col("content")), F.lit(b""))
    rows = with_salt(rows, F.col("rank.key")).withColumn("digest", non_null_digest)

    hashed = stage(rows.drop("content"))
    # The duplicate digests grow with the corpus, so they are never broadcast.
    dup_digests = stage(_find_duplicate_digests(hashed))
    unique_rows = hashed.join(
        dup_digests.hint("shuffle_hash"), ["digest", "salt"], "left_anti"
    ).select(
        "rank",
        "carried",
        F.col("rank").alias("best"),
        F.lit(1).cast("long").alias("group_size"),
    )
    hot_digests = _find_hot_digests(dup_digests)
    candidate_keys = _salt_hot_digests(dup_digests, hot_digests).hint("shuffle_hash")
    candidates = _salt_hot_digests(rows, hot_digests).join(
        candidate_keys, ["digest", "salt"], "left_semi"
    )
    return unique_rows.unionByName(_compare_bytes(candidates)).select(
        "rank.key.doc_id",
        F.col("best.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("best")).alias("kept"),
        "carried.*",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    content: Column | None = None,
    priority: Column | None = None,
    digest: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Keep exactly one full row per ``find_exact_duplicates`` group, even if rows are repeated.

    Rows are shuffled once, by digest and salt, and those with a unique digest skip the sort. The
    rest are deduplicated within each salt, so only its best row per distinct content reaches the
    final pass. Ties on id, text and priority are broken by the remaining columns.
    """
    content = _content_or_text(content)
    digest_col, salt_col, candidate_col = (
        unique_column_name(documents, name) for name in ("digest", "salt", "suspect")
    )
    # Non-nullable join keys get no null filter, so both branches below reuse the same shuffle.
    join_keys = {
        digest_col: F.coalesce(digest(content), F.lit(b"")),
        salt_col: F.coalesce(salt_column(documents, document_key()), F.lit(0)),
    }
    rows = documents.withColumns(join_keys)
    dup_digests = _find_duplicate_digests(
        rows.select(*join_keys).toDF("digest", "salt")
    )
    dup_digests = stage(dup_digests.drop("rows")).toDF(*join_keys)
    candidate_flags = dup_digests.withColumn(candidate_col, F.lit(True)).hint(
        "shuffle_hash"
    )
    flagged = rows.join(candidate_flags, list(join_keys), "left")

    tiebreaker = F.struct(*get_columns(documents, without="text")).cast("string")
    dedup_window = Window.orderBy(_dedup_sort_key(priority), tiebreaker)
    best_rows = flagged.where(F.col(candidate_col).isNotNull())
    for group_cols in ([digest_col, salt_col], [digest_col]):
        best_rows = first_row_per_group(
            best_rows, dedup_window.partitionBy(*group_cols, content)
        )
    return (
        flagged.where(F.col(candidate_col).isNull())
        .union(best_rows)
        .select(*get_columns(documents))
    )
