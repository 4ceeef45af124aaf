"""Optional filters for the market statistics.

Unset fields are ignored, bounds are inclusive, and predicates are combined with AND. Each predicate
compares a stored column with a literal, so it can be pushed down to the Parquet scan.
"""

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import and_, eq, ge, le

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.districts import postal_code


def _apply_filters(df: DataFrame, filters: list[tuple]) -> DataFrame:
    """Apply all (column, operator, value) filters, skipping those whose value is None."""
    # A float literal would make Spark cast the decimal column, preventing predicate pushdown.
    predicates = [
        op(F.col(column), Decimal(str(value)) if isinstance(value, float) else value)
        for column, op, value in filters
        if value is not None
    ]
    return df.where(reduce(and_, predicates)) if predicates else df


@dataclass(frozen=True)
class SalesFilter:
    """Filter criteria for stored sales."""

    district: int | None = None
    postal_code: str | None = None
    year: int | None = None
    month: int | None = None
    rooms: int | None = None
    min_year: int | None = None
    max_year: int | None = None
    min_price: float | None = None
    max_price: float | None = None
    min_price_m2: float | None = None
    max_price_m2: float | None = None
    min_area: float | None = None
    max_area: float | None = None
    min_latitude: float | None = None
    max_latitude: float | None = None
    min_longitude: float | None = None
    max_longitude: float | None = None

    def apply(self, sales: DataFrame) -> DataFrame:
        """Return the sales that match this filter."""
        return _apply_filters(
            sales,
            [
                ("arrondissement", eq, self.district),
                ("code_postal", eq, self.postal_code),
                ("annee_vente", eq, self.year),
                ("mois_vente", eq, self.month),
                ("nombre_pieces_principales", eq, self.rooms),
                ("annee_vente", ge, self.min_year),
                ("annee_vente", le, self.max_year),
                ("valeur_fonciere", ge, self.min_price),
                ("valeur_fonciere", le, self.max_price),
                ("prix_m2", ge, self.min_price_m2),
                ("prix_m2", le, self.max_price_m2),
                ("surface_reelle_bati", ge, self.min_area),
                ("surface_reelle_bati", le, self.max_area),
                ("latitude", ge, self.min_latitude),
                ("latitude", le, self.max_latitude),
                ("longitude", ge, self.min_longitude),
                ("longitude", le, self.max_longitude),
            ],
        )


@dataclass(frozen=True)
class ListingsFilter:
    """Filter criteria for published listings."""

    district: int | None = None
    rooms: int | None = None
    source: str | None = None
    min_area: float | None = None
    max_area: float | None = None

    def apply(self, listings: DataFrame) -> DataFrame:
        """Return the listings that match this filter."""
        return _apply_filters(
            listings,
            [
                (
                    "localisation",
                    eq,
                    None if self.district is None else postal_code(self.district),
                ),
                ("nb_pieces", eq, self.rooms),
                ("source", eq, self.source),
                ("surface", ge, self.min_area),
                ("surface", le, self.max_area),
            ],
        )

    def comparable_sales(self, year: int) -> SalesFilter:
        """Build the equivalent sales filter for ``year``, omitting ``source`` as sales have none."""
        return SalesFilter(
            year=year,
            district=self.district,
            rooms=self.rooms,
            min_area=self.min_area,
            max_area=self.max_area,
        )
