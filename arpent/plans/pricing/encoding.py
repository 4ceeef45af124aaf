"""Feature encoding and correlation matrix for exploratory analysis of the sales data."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

SCALED_COLUMNS = (
    "valeur_fonciere",
    "prix_m2",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "annee_vente",
    "longitude",
    "latitude",
)
SCALED_NAMES = tuple(f"{name}_norm" for name in SCALED_COLUMNS)


def _select_geolocated_sales(sales: DataFrame) -> DataFrame:
    return sales.where("longitude IS NOT NULL AND latitude IS NOT NULL").selectExpr(
        "id",
        "arrondissement",
        *(f"CAST({name} AS double) AS {name}" for name in SCALED_COLUMNS),
    )


def _build_agg_array_sql(agg_func: str) -> str:
    return f"array({', '.join(f'{agg_func}({name})' for name in SCALED_COLUMNS)})"


def _collect_district_summaries(sales: DataFrame, *agg_exprs: str) -> list[Row]:
    """Collect each column's min and max plus ``agg_exprs``, grouped and sorted by district."""
    min_max_exprs = (
        f"{_build_agg_array_sql('min')} AS lowest",
        f"{_build_agg_array_sql('max')} AS highest",
    )
    summaries = sales.groupBy("arrondissement").agg(
        *map(F.expr, (*min_max_exprs, *agg_exprs))
    )
    return summaries.orderBy("arrondissement").collect()


def _get_min_max(districts: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    if not districts:
        return np.zeros(len(SCALED_COLUMNS)), np.zeros(len(SCALED_COLUMNS))
    min_values = np.min([district.lowest for district in districts], axis=0)
    return min_values, np.max([district.highest for district in districts], axis=0)


def _get_indicator_names(districts: list[Row]) -> list[str]:
    return [f"arrondissement_{district.arrondissement}" for district in districts]


def encode(sales: DataFrame) -> DataFrame:
    """Encode geolocated sales as ``id``, seven min-max scaled columns and one-hot districts."""
    geolocated_sales = _select_geolocated_sales(sales)
    districts = _collect_district_summaries(geolocated_sales)
    scaled_exprs = (
        (
            f"({column} - {low}D) / {high - low}D AS {name}"
            if high > low
            else f"0D AS {name}"
        )
        for column, name, low, high in zip(
            SCALED_COLUMNS, SCALED_NAMES, *_get_min_max(districts), strict=True
        )
    )
    indicator_exprs = (
        f"CAST(arrondissement = {district.arrondissement} AS int) AS `{name}`"
        for district, name in zip(
            districts, _get_indicator_names(districts), strict=True
        )
    )
    return geolocated_sales.selectExpr("id", *scaled_exprs, *indicator_exprs)


def with_indicator_array(df: DataFrame) -> DataFrame:
    """Collapse the one-hot district columns into the ``arrondissement_flags`` array."""
    base_cols = ["id", *SCALED_NAMES]
    flags = ", ".join(f"`{name}`" for name in df.columns if name not in base_cols)
    return df.selectExpr(
        *base_cols, f"CAST(array({flags}) AS array<int>) AS arrondissement_flags"
    )


def _shift_by_first_sale(sales: DataFrame) -> DataFrame:
    """Subtract the first row's values so that small variances stay numerically stable."""
    first_row = sales.first()
    shifted = {
        name: F.expr(f"{name} - {first_row[name]}D")
        for name in SCALED_COLUMNS
        if first_row
    }
    return sales.withColumns(shifted)


def compute_correlation_matrix(sales: DataFrame) -> pd.DataFrame:
    """Compute Pearson correlations between the ``encode`` features (NaN for constant columns).

    Correlation is invariant to scaling and shifting, and indicators are constant within a district.
    A single pass therefore sums only the seven numeric columns and their pairwise products per
    district, and the full matrix is derived from those aggregates.
    """
    pairs = combinations_with_replacement(SCALED_COLUMNS, 2)
    districts = _collect_district_summaries(
        _shift_by_first_sale(_select_geolocated_sales(sales)),
        "count(*) AS rows",
        f"{_build_agg_array_sql('sum')} AS sums",
        f"array({', '.join(f'sum({a} * {b})' for a, b in pairs)}) AS products",
    )
    names = [*SCALED_NAMES, *_get_indicator_names(districts)]
    if not districts:
        return pd.DataFrame(np.nan, index=names, columns=names)

    row_counts = np.array([district.rows for district in districts])
    sums = np.array([district.sums for district in districts])
    products = np.zeros((len(SCALED_COLUMNS), len(SCALED_COLUMNS)))
    upper_idx = np.triu_indices_from(products)
    products[upper_idx] = products.T[upper_idx] = np.sum(
        [row.products for row in districts], axis=0
    )
    mean_products = (
        np.block([[products, sums.T], [sums, np.diag(row_counts)]]) / row_counts.sum()
    )
    means = np.concatenate([sums.sum(axis=0), row_counts]) / row_counts.sum()
    covariance = mean_products - np.outer(means, means)

    min_values, max_values = _get_min_max(districts)
    has_variance = [*(max_values > min_values), *[len(districts) > 1] * len(districts)]
    variance = np.where(has_variance, np.diag(covariance), np.nan)
    matrix = np.clip(covariance / np.sqrt(np.outer(variance, variance)), -1, 1)
    return pd.DataFrame(matrix, index=names, columns=names)
