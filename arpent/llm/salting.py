"""Key salting for joins and aggregations on skewed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.session import get_parallelism


def salt_column(df: DataFrame, row_id: Column) -> Column:
    """Return a salt in ``[0, parallelism)`` that spreads the rows of each key across tasks."""
    return F.pmod(F.xxhash64(row_id), get_parallelism(df.sparkSession))


def with_salt(df: DataFrame, row_id: Column) -> DataFrame:
    """Add a ``salt`` column derived from the hash of ``row_id``."""
    return df.withColumn("salt", salt_column(df, row_id))


def salted_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, row_id: Column
) -> DataFrame:
    """Run a salted left join against a lookup table with one row per join key.

    Each lookup row is replicated only for the salts that occur with its key, so a rare key needs
    one copy while a hot key is spread across all tasks. ``df`` is read twice and should be staged.
    """
    salted_df = with_salt(df, row_id)
    replicated_lookup = (
        salted_df.select(join_key, "salt").distinct().join(lookup, join_key)
    )
    return salted_df.join(replicated_lookup, [join_key, "salt"], "left").drop("salt")
