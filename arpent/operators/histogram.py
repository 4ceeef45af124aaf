"""Histograms with equal-width bins starting at zero."""

from pyspark.sql import DataFrame


def bin_counts(
    df: DataFrame, column: str, width: int, num_bins: int, open_top: bool = False
) -> DataFrame:
    """Count the rows in each bin, including empty bins.

    Returns the zero-based bin index (``band``), its count (``rows``) and the total ``input_rows``.
    Bins include their lower bound and exclude their upper bound. Negative values are not binned.
    Neither are values above the last bin, unless ``open_top`` makes that bin unbounded.
    """
    cap = num_bins - 1 if open_top else num_bins
    bin_expr = f"if(`{column}` >= 0, least(floor(CAST(`{column}` AS double) / {width}), {cap}), -1)"
    return (
        df.selectExpr(f"CAST({bin_expr} AS int) AS band")
        .groupBy("band")
        .count()
        .selectExpr(
            "map_from_entries(collect_list(struct(band, count))) AS counts",
            "coalesce(sum(count), 0) AS input_rows",
        )
        .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS band")
        .selectExpr("band", "coalesce(counts[band], 0) AS rows", "input_rows")
    )
