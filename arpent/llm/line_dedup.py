"""Exact and near-duplicate line removal using a deletion-neighbourhood join in Spark SQL.

A variant of a line has one gap per allowed edit. A gap deletes one character, or none where the
other line has an insertion. Two lines are within the maximum edit distance if and only if they
share a variant, including its gap positions. Lines that share a variant are therefore all
near-duplicates, so each is compared only with the earliest, avoiding an all-pairs comparison.

Most variants are unique to one line. Two lossless filters prune those before they are generated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.errors import InvalidOptionError
from arpent.llm.corpus import WORD, document_key, align_key_type, text_or_empty
from arpent.operators.evaluation import evaluate_once
from arpent.sources.workspace import stage

# Round segment widths down to a multiple of this, so lines of similar length usually share a width.
_SEGMENT_STEP = 8


def _is_eligible_line(line: Column, min_chars: int) -> Column:
    return (F.substring(line, min_chars, 1) != "") & line.rlike(WORD)


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two lines within ``max_edits`` share at least one.

    By the pigeonhole principle, one of ``max_edits + 1`` disjoint segments is unchanged: the
    prefix, the suffix, or an inner segment shifted by at most the number of edits.
    """

    def segment_width(deletions: int) -> Column:
        width = F.floor(
            F.greatest(length - deletions, F.lit(0)) / (max_edits + 1)
        ).cast("int")
        return F.when(width < _SEGMENT_STEP, width).otherwise(
            width - width % _SEGMENT_STEP
        )

    def hash_segments(width: Column) -> Column:
        inner_segments = [
            (index, line.substr(width * index + shift + 1, width))
            for index in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        prefix = F.left(line, width)
        suffix = line.substr(length - width + 1, width)
        segments = [(0, prefix), *inner_segments, (max_edits, suffix)]
        return F.array(
            *(F.xxhash64(F.lit(index), segment) for index, segment in segments)
        )

    widths = F.array_distinct(F.array(*map(segment_width, range(max_edits + 1))))
    return F.array_distinct(F.flatten(F.transform(widths, hash_segments)))


def _filter_duplicated(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` value occurs more than once. Spark splits skewed join partitions."""
    duplicate_keys = df.groupBy(column).count().where(F.col("count") > 1).select(column)
    return df.join(stage(duplicate_keys), column, "left_semi")


def _first_occurrences(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each distinct line's first location (``place``) and blocking keys (``segments``)."""
    line = F.col("line")
    return (
        texts.select("key", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .where(_is_eligible_line(line, min_chars))
        .withColumn("length", F.length(line))
        .select(
            F.unhex(F.md5(line)).alias("digest"),
            F.struct("key", "number").alias("place"),
            _segment_keys(line, F.col("length"), max_edits).alias("segments"),
        )
        .groupBy("digest")
        .agg(F.min("place").alias("place"), F.first("segments").alias("segments"))
        .drop("digest")
    )


def _line_numbers_by_document(locations: DataFrame) -> DataFrame:
    line_numbers = F.sort_array(F.collect_set("place.number"))
    return locations.groupBy(F.col("place.key").alias("key")).agg(
        line_numbers.alias("numbers")
    )


def _lookup_lines(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up the text at each location, returning ``place`` and ``line``."""
    # Use a shuffle hash join: the locations grow with the corpus, so they must not be broadcast,
    # and the texts don't need sorting.
    return (
        texts.join(
            stage(_line_numbers_by_document(locations)).hint("shuffle_hash"), "key"
        )
        .select("key", "numbers", F.split("text", "\n").alias("lines"))
        .select("key", "lines", F.explode("numbers").alias("number"))
        .select(
            F.struct("key", "number").alias("place"),
            F.get("lines", "number").alias("line"),
        )
        .distinct()
    )


def _candidate_edit_blocks(lines: DataFrame) -> DataFrame:
    """Find blocks that may contain a single edit because another line matches outside the block.

    ``rest`` is the block and ``variant`` is a hash of the surrounding text. Block width grows with
    line length, which keeps the cost for very long lines well below quadratic.
    """
    line = F.col("line")
    surplus = F.col("surplus")
    width = F.col("width")
    start = F.col("block") * width
    blocks = (
        lines.withColumn("surplus", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("common", F.length(line) - surplus)
        .withColumn("width", F.ceil(F.pow(F.col("common") + 1, 2 / 3)).cast("int"))
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), (F.col("common") / width).cast("int"))),
        )
        .select(
            "place",
            F.xxhash64(
                "common",
                "block",
                F.left(line, start),
                F.substr(line, start + width + surplus + 1),
            ).alias("variant"),
            line.substr(start + 1, width + surplus).alias("rest"),
            F.array(surplus).alias("deletions"),
        )
    )
    return stage(_filter_duplicated(blocks, "variant"))


def _expand_deletions(partial_variants: DataFrame) -> DataFrame:
    """Emit a row per possible next gap in ``rest``, hashing the preceding text into ``variant``."""
    rest = F.col("rest")
    position = F.col("at")
    num_deleted = F.col("deleted")
    return (
        partial_variants.withColumn("deleted", F.explode("deletions"))
        .where(F.length(rest) >= num_deleted)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(rest) - num_deleted)))
        .select(
            "place",
            F.xxhash64("variant", position, F.left(rest, position)).alias("variant"),
            F.substr(rest, position + num_deleted + 1).alias("rest"),
            "deletions",
        )
    )


def _deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate each line's deletion neighbourhood as ``place`` and hashed ``variant`` rows."""
    if max_edits == 1:
        partial_variants = _candidate_edit_blocks(lines)
    else:
        partial_variants = lines.select(
            "place",
            F.lit(0).alias("variant"),
            F.col("line").alias("rest"),
            F.array(F.lit(0), F.lit(1)).alias("deletions"),
        )
    for _ in range(max_edits):
        partial_variants = _expand_deletions(partial_variants)
    return partial_variants.select(
        "place", F.xxhash64("variant", "rest").alias("variant")
    )


def _strip_common_prefix(pairs: DataFrame) -> DataFrame:
    """Strip the common prefix of ``line`` and ``original`` by binary search, then reverse both."""

    def extend_prefix(acc: Column, step: Column) -> Column:
        is_match = F.left("line", acc + step) == F.left("original", acc + step)
        return F.when((step <= F.col("length") - acc) & is_match, acc + step).otherwise(
            acc
        )

    steps = F.lit([2**power for power in reversed(range(31))])
    start = F.col("same") + 1
    remainders = (
        F.reverse(F.substr(name, start)).alias(name) for name in ("line", "original")
    )
    return (
        pairs.withColumn("length", F.length("line"))
        .transform(evaluate_once)
        .withColumn("same", F.aggregate(steps, F.lit(0), extend_prefix))
        .select("place", *remainders)
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each distinct line within ``max_edits`` of an earlier line."""
    variants = _deletion_variants(lines, max_edits)
    shared_variants = stage(_filter_duplicated(variants, "variant"))
    earliest = stage(
        shared_variants.groupBy("variant").agg(F.min("place").alias("earliest"))
    )
    candidates = (
        shared_variants.join(earliest, "variant")
        .where(F.col("earliest") < F.col("place"))
        .select("place", "earliest")
        .distinct()
    )
    originals = lines.select(
        F.col("place").alias("earliest"), F.col("line").alias("original")
    )
    return (
        candidates.join(lines, "place")
        .join(originals, "earliest")
        # Levenshtein is quadratic in length; stripping common affixes doesn't change the distance.
        .transform(_strip_common_prefix)
        .transform(_strip_common_prefix)
        .transform(evaluate_once)
        .where(F.levenshtein("line", "original", max_edits) >= 0)
        .select("place")
    )


def _rebuild_texts(texts: DataFrame, retained: DataFrame, min_chars: int) -> DataFrame:
    lines = F.col("lines")
    exempt = F.transform(
        lines, lambda line, index: F.when(~_is_eligible_line(line, min_chars), index)
    )
    line_numbers = F.sort_array(
        F.concat(F.array_compact(exempt), F.coalesce("numbers", F.array()))
    )
    retained_by_document = stage(_line_numbers_by_document(retained))
    return (
        align_key_type(texts, retained_by_document)
        .dropDuplicates(["key"])
        .join(retained_by_document, "key", "left")
        .select("key", "numbers", F.split("text", "\n").alias("lines"))
        .select("key", "lines", line_numbers.alias("numbers"))
        .select(
            "key.doc_id",
            F.array_join(
                F.transform("numbers", lambda index: lines[index]), "\n"
            ).alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size("numbers")).cast("long").alias("n_removed"),
        )
    )


def drop_repeated_lines(
    documents: DataFrame, *, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_removed`` for each document.

    A line is removed if it is within Levenshtein distance ``max_edits`` of any earlier line in the
    corpus, ordered by id and line number. Blank lines and lines shorter than ``min_chars`` are
    always kept. When ``max_edits`` exceeds 1, a line that shares a segment with another generates
    roughly ``length ** max_edits`` variants.

    Null text is treated as one empty line, and a document with all lines removed has empty text.
    Lines are never truncated for comparison. Null ids sort last. Duplicate rows are treated as one
    document and produce one output row. Empty input returns no rows.
    """
    if max_edits < 0 or min_chars < 1:
        raise InvalidOptionError(
            "max_edits must be at least 0 and min_chars at least 1"
        )
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    retained = stage(_first_occurrences(texts, max_edits, min_chars))
    if max_edits:
        candidates = _filter_duplicated(
            retained.select("place", F.explode("segments").alias("segment")), "segment"
        )
        duplicates = stage(
            _find_near_duplicate_lines(
                stage(_lookup_lines(texts, candidates)), max_edits
            )
        )
        retained = retained.join(duplicates, "place", "left_anti")
    return _rebuild_texts(texts, retained, min_chars)
