"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Pieces are hash-partitioned into shards, so each shard has a representative length distribution and
packs about as efficiently as the full dataset. Tasks pack one shard at a time using bin completion.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arpent.errors import InvalidOptionError, require_positive
from arpent.llm.bin_completion import complete_bins
from arpent.llm.bpe import ID_TYPE, encode, token_count
from arpent.llm.workers import lengths_to_offsets, prepare_workers
from arpent.session import get_parallelism
from arpent.sources.workspace import stage

_SEQUENCE_BITS = 32


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int = 0) -> DataFrame:
    """Split documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    The EOS token ``end_id`` is appended first, so an empty document yields a one-token piece. Every
    piece except a document's last has ``capacity`` tokens.
    """
    eos = F.lit(np.array(end_id, ID_TYPE).tobytes())
    ids, start = F.col("token_ids"), F.col("start")
    starts = F.sequence(
        F.lit(0).cast("long"), token_count(ids) - 1, F.lit(capacity).cast("long")
    )
    first_byte = (start * ID_TYPE.itemsize + 1).cast("int")
    return (
        encoded.select(
            "doc_id", F.concat(F.coalesce(ids, F.lit(b"")), eos).alias("token_ids")
        )
        .select("*", F.posexplode(starts).alias("piece", "start"))
        .withColumn(
            "token_ids", F.substring(ids, first_byte, capacity * ID_TYPE.itemsize)
        )
        .select("doc_id", "piece", start, token_count(ids).alias("length"), ids)
    )


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    shard = shard.sort_by([("length", "ascending"), ("order", "ascending")])
    bins = complete_bins(
        shard["length"].to_pylist(), capacity, steps_per_piece * len(shard)
    )
    counts = np.array([len(items) for items in bins])
    lengths = np.concatenate(bins)
    bin_ids = np.repeat(np.arange(len(bins)), counts)
    positions = lengths_to_offsets(lengths)
    offsets = positions[:-1] - positions[lengths_to_offsets(counts)[bin_ids]]
    length_order = np.argsort(lengths, kind="stable")
    base_id = shard["shard"][0].as_py() << _SEQUENCE_BITS
    columns = [shard["row"], base_id + bin_ids[length_order], offsets[length_order]]
    return pa.table(columns, names=["row", "sequence_id", "offset"])


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    *,
    shard_pieces: int = 8192,
    steps_per_piece: int = 4,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Every row is packed contiguously into a sequence of at most ``capacity`` tokens. Each shard has
    about ``shard_pieces`` rows. Its search stops once the packing is proven optimal or after
    ``steps_per_piece`` steps per row, and returns the best packing found, never worse than best fit.

    The result is independent of input order: length ties are broken by row hash. Duplicate rows
    and null ids are packed normally. A length that is null or outside 1 to ``capacity`` raises
    ``InvalidOptionError``. Empty input returns no rows.
    """
    require_positive(capacity=capacity, shard_pieces=shard_pieces)
    spark = pieces.sparkSession
    pieces = stage(pieces.drop("sequence_id", "offset"))
    is_valid_length = F.col("length").between(1, capacity)
    row_count, valid_count = pieces.agg(
        F.count("*"), F.count_if(is_valid_length)
    ).first()
    if valid_count < row_count:
        raise InvalidOptionError(f"Every length must be between 1 and {capacity}")

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, steps_per_piece)

    prepare_workers(spark)
    num_shards = max(math.ceil(row_count / shard_pieces), 1)
    schema = (
        StructType()
        .add("row", pieces.schema)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        pieces.select(F.struct("*").alias("row"), "length")
        .withColumn("order", F.xxhash64("row"))
        .withColumn("shard", F.pmod("order", F.lit(num_shards)))
        # The search is CPU-heavy despite its small input, so stop Spark from coalescing partitions.
        .repartition(get_parallelism(spark), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("row.*", "sequence_id", "offset")
    )


def plan_sequence_layout(
    documents: DataFrame, tokenizer: str, capacity: int = 2048
) -> DataFrame:
    """Assign each piece a sequence and offset, replacing its tokens with an ``ids_crc32`` checksum.

    This avoids shuffling the tokens. Null or empty text yields one piece with only the EOS token.
    """
    pieces = split_into_pieces(encode(documents, tokenizer), capacity)
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id``, listing piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
