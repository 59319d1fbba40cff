"""Keyed and global aggregation with explicit semantics.

All aggregates here are Spark declarative or typed-imperative aggregates, so
Catalyst plans them as partial (map-side) plus final aggregation: a hot key
is pre-reduced inside every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Exact row count as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_approx(
    df: DataFrame,
    fraction: float = 1.0,
    seed: int = 17,
    z: float = 4.0,
) -> DataFrame:
    """Estimated row count with lower and upper bounds, as ``(estimate, low, high)``.

    Each row is kept with probability ``fraction`` (Bernoulli sampling on a
    seeded random column). The estimate is ``k / p`` and the half-width of the
    interval ``z * sqrt(k * (1 - p)) / p``. With ``fraction=1`` the count is
    exact and the bounds collapse onto it; on Parquet that count is served
    from file metadata without reading any column.
    """
    if fraction >= 1.0:
        n = F.count(F.lit(1)).cast("double")
        return df.agg(n.alias("estimate"), n.alias("low"), n.alias("high"))
    flagged = df.select((F.rand(seed) < F.lit(fraction)).alias("_kept"))
    counted = flagged.agg(F.count_if("_kept").cast("double").alias("k"))
    k, p = F.col("k"), F.lit(float(fraction))
    half = F.lit(z) * F.sqrt(k * (F.lit(1.0) - p)) / p
    return counted.select((k / p).alias("estimate"), (k / p - half).alias("low"), (k / p + half).alias("high"))


def max_row(df: DataFrame, order: Column | str) -> DataFrame:
    """The whole row with the largest ``order`` value; no row if all are NULL.

    Ties are broken arbitrarily, as an ordering on one field allows. Uses
    ``max_by``, which aggregates partially per partition, so no sort happens.
    """
    o = _col(order)
    best = df.where(o.isNotNull()).agg(F.max_by(F.struct(*df.columns), o).alias("row"))
    return best.where(F.col("row").isNotNull()).select("row.*")


def keyed_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Row count, non-null count, sum, min and max of a value per key, in one pass."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_values"),
        F.sum(v).alias("total"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Name positional columns after a DDL schema and cast them to its types.

    ``schema`` lists ``name type`` pairs in column order; casts are ANSI, so a
    value that does not fit fails the job rather than turning NULL.
    """
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    if len(fields) != len(df.columns):
        raise ValueError(f"schema has {len(fields)} fields, frame has {len(df.columns)} columns")
    return df.select(*[F.col(c).cast(t.strip()).alias(n) for c, (n, t) in zip(df.columns, fields)])


# Columns count as linearly dependent if one explains all but this share of the other's variance.
DEPENDENT = 1e-12


def linear_fit(df: DataFrame, y: str, a: str, b: str) -> DataFrame:
    """Least squares of ``y`` on two columns: ``n, intercept, slope_a, slope_b, r_squared`` in one row.

    Everything comes from means, variances and covariances, which merge across
    tasks, so the data are read once and only those few numbers are moved. The
    coefficients are null if they are not unique: fewer than three rows, or a column
    that is constant or a linear function of the other. ``r_squared`` is
    also null if all ``y`` are equal. Rows with a null in any of the columns are left out.
    """
    full = df.select(*[F.col(c).cast("double").alias(n) for c, n in ((y, "y"), (a, "a"), (b, "b"))]).dropna()
    moments = full.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"mean_{c}") for c in "yab"],
        *[F.covar_pop(c, d).alias(f"{c}{d}") for c, d in ("yy", "aa", "bb", "ab", "ay", "by")],
    )
    unique = F.expr(f"n >= 3 and aa * bb - ab * ab > {DEPENDENT} * aa * bb")
    slopes = moments.select(
        "*",
        F.when(unique, F.expr("(ay * bb - by * ab) / (aa * bb - ab * ab)")).alias("slope_a"),
        F.when(unique, F.expr("(by * aa - ay * ab) / (aa * bb - ab * ab)")).alias("slope_b"),
    )
    return slopes.select(
        "n",
        F.expr("mean_y - slope_a * mean_a - slope_b * mean_b").alias("intercept"),
        "slope_a",
        "slope_b",
        F.when(F.col("yy") > 0, F.expr("(slope_a * ay + slope_b * by) / yy")).alias("r_squared"),
    )
