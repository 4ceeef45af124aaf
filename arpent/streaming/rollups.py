"""Rollup tables, updated incrementally by merging each batch's partial aggregates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.evaluation import cached
from arpent.sources.store import Transaction


@dataclass(frozen=True)
class Rollup:
    """An aggregate table unique on ``keys``, partitioned by a ``period`` derived from them.

    Rows with the same key are merged by summing their non-key columns, unless ``combine``
    specifies another aggregate function (``min`` or ``max``) for a column.
    """

    table: str
    keys: Sequence[str]
    period: str
    combine: Mapping[str, str] = field(default_factory=dict)

    def _write(self, txn: Transaction, df: DataFrame) -> None:
        with_period = df.withColumn("period", F.expr(self.period))
        txn.replace_partitions(self.table, with_period, "period")

    def absorb(self, txn: Transaction, partial_agg: DataFrame) -> None:
        """Merge a batch's partial aggregates (one row per key) into the affected partitions."""
        if not txn.has(self.table):
            self._write(txn, partial_agg)
            return
        agg_exprs = (
            F.expr(f"{self.combine.get(name, 'sum')}({name}) AS {name}")
            for name in partial_agg.columns
            if name not in self.keys
        )
        with cached(partial_agg):
            periods = [
                row[0]
                for row in partial_agg.selectExpr(self.period).distinct().collect()
            ]
            combined = txn.read(self.table, periods).unionByName(partial_agg)
            self._write(txn, combined.groupBy(*self.keys).agg(*agg_exprs))
