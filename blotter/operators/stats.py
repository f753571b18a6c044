"""Statistics over aggregated panels: pairwise correlation and chi-square tests."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def centered_vectors(vectors: DataFrame, key: str, counts: str = "counts") -> DataFrame:
    """Add the mean-centred vector ``_c`` and its sum of squares ``_ss`` to each key's vector."""
    arr = F.col(counts)
    mean = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)
    centred = F.transform(arr, lambda x: x - mean)
    return (vectors.select(key, centred.alias("_c"))
            .select(key, "_c", F.aggregate("_c", F.lit(0.0), lambda acc, x: acc + x * x).alias("_ss")))


def pair_correlations(vectors: DataFrame, key: str, counts: str = "counts",
                      tiles: int = 8, left: str = "key_a", right: str = "key_b") -> DataFrame:
    """Sample Pearson coefficient for every ordered pair of keys, diagonal included.

    Each key carries its vector of per-period counts; the periods are the
    observations. ``r`` is NULL when either vector is constant.

    Pairs are formed by a tiled equi-join instead of a cross join: every key
    falls in one of ``tiles`` hash tiles and is replicated once per tile on
    each side, so the join on (tile_a, tile_b) meets each ordered pair exactly
    once and spreads the quadratic work over ``tiles ** 2`` join groups.
    """
    c = centered_vectors(vectors, key, counts)
    tile = F.pmod(F.xxhash64(F.col(key)), F.lit(tiles)).cast("int")
    every_tile = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    a = c.select(F.col(key).alias(left), F.col("_c").alias("_ca"), F.col("_ss").alias("_sa"),
                 tile.alias("_ta"), every_tile.alias("_tb"))
    b = c.select(F.col(key).alias(right), F.col("_c").alias("_cb"), F.col("_ss").alias("_sb"),
                 tile.alias("_tb"), every_tile.alias("_ta"))
    joined = a.join(b, ["_ta", "_tb"])
    dot = F.aggregate(F.zip_with("_ca", "_cb", lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    defined = (F.col("_sa") > 0) & (F.col("_sb") > 0)
    r = F.when(defined, dot / F.sqrt(F.col("_sa") * F.col("_sb")))
    return joined.select(left, right, r.alias("r"))


def ranked_pairs(corr: DataFrame, left: str = "key_a", right: str = "key_b",
                 order_key: callable | None = None) -> DataFrame:
    """Each unordered pair once (left < right), undefined coefficients dropped."""
    ok = order_key or (lambda c: c)
    la, ra = ok(F.col(left)), ok(F.col(right))
    smaller = (la < ra) | ((la == ra) & (F.col(left) < F.col(right)))
    return corr.where(smaller & F.col("r").isNotNull())


def chi2_upper_tail(statistic: float, dof: float) -> float:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom, in plain Python.

    The same regularised upper incomplete gamma as :func:`chi2_p_value`, for
    values already on the driver (and as a cross-check of the expression).
    """
    if statistic is None or dof is None or (isinstance(statistic, float) and math.isnan(statistic)):
        return None
    if dof <= 0:
        return None
    a, x = dof / 2.0, statistic / 2.0
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        lower = total * math.exp(-x + a * math.log(x) - gln)
        return max(0.0, 1.0 - lower)
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


# Lanczos approximation of log-gamma (g = 7, nine coefficients), the standard published set.
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = (
    0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
    -176.61502916214059, 12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6,
    1.5056327351493116e-7,
)
# Steps of the series and the fraction: a fixed part, and a part times the square root of dof / 2.
GAMMA_STEPS = (600, 12)


def log_gamma(a: Column) -> Column:
    """ln(Gamma(a)) for a > 0.5 by the Lanczos approximation (relative error ~1e-15)."""
    z = a - 1.0
    series = F.lit(LANCZOS_COEFFICIENTS[0])
    for i, coef in enumerate(LANCZOS_COEFFICIENTS[1:], start=1):
        series = series + F.lit(coef) / (z + float(i))
    t = z + LANCZOS_G + 0.5
    return F.lit(0.5 * math.log(2 * math.pi)) + (z + 0.5) * F.log(t) - t + F.log(series)


def chi2_p_value(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom, as a Spark expression.

    The regularised upper incomplete gamma Q(dof/2, statistic/2): below
    a + 1 by the power series of P = 1 - Q, above by the continued fraction
    for Q (modified Lentz). Both need steps in proportion to the square root
    of ``dof``; they run with ``aggregate`` over a sequence, so they stay in the JVM. NULL for a
    NULL input or dof < 1; 1 for a statistic of 0.
    """
    a = dof.cast("double") / 2.0
    x = statistic.cast("double") / 2.0
    steps = F.sequence(F.lit(1), (GAMMA_STEPS[0] + GAMMA_STEPS[1] * F.sqrt(F.greatest(a, F.lit(0.0)))).cast("int"))
    prefix = F.exp(-x + a * F.log(x) - log_gamma(a))
    series_state = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    series = F.aggregate(
        steps, series_state,
        lambda acc, n: F.struct((acc["term"] * x / (a + n)).alias("term"),
                                (acc["total"] + acc["term"] * x / (a + n)).alias("total")),
        lambda acc: acc["total"] / a)
    lower = series * prefix
    tiny = F.lit(1e-300)
    b0 = x + 1.0 - a
    fraction_state = F.struct(b0.alias("b"), (1.0 / tiny).alias("c"), (1.0 / b0).alias("d"), (1.0 / b0).alias("h"))

    def lentz(acc, i):
        an = -i * (i - a)
        b = acc["b"] + 2.0
        d = an * acc["d"] + b
        d = F.when(F.abs(d) < tiny, tiny).otherwise(d)
        c = b + an / acc["c"]
        c = F.when(F.abs(c) < tiny, tiny).otherwise(c)
        d = 1.0 / d
        return F.struct(b.alias("b"), c.alias("c"), d.alias("d"), (acc["h"] * d * c).alias("h"))

    upper = F.aggregate(steps, fraction_state, lentz, lambda acc: acc["h"]) * prefix
    q = F.when(x < a + 1.0, F.greatest(F.lit(0.0), 1.0 - lower)).otherwise(upper)
    return (F.when(statistic.isNull() | dof.isNull() | (dof < 1), F.lit(None).cast("double"))
            .when(x <= 0, F.lit(1.0))
            .otherwise(q))


def chi_square_uniform(counts: DataFrame, n: str = "n") -> DataFrame:
    """Goodness of fit of the counts against equal expected counts.

    Adds ``statistic`` = sum (n - m)^2 / m with m the mean count,
    ``dof`` = number of counts - 1 and the chi-square ``p_value`` to every row.
    The window has no partition key, so ``counts`` must be an aggregated
    table (one row per cell of the test), never raw events.
    """
    every = Window.partitionBy()
    with_mean = counts.withColumn("_m", F.avg(F.col(n).cast("double")).over(every))
    with_stat = (with_mean
                 .withColumn("statistic", F.sum((F.col(n) - F.col("_m")) ** 2 / F.col("_m")).over(every))
                 .withColumn("dof", (F.count(F.lit(1)).over(every) - 1).cast("int")))
    return (with_stat.drop("_m")
            .withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof"))))


def chi_square_homogeneity(table: DataFrame, row: str, column: str, n: str = "n") -> DataFrame:
    """Pearson test of homogeneity on a long-form contingency table (one row per cell).

    Expected cell = row total * column total / grand total; cells with a
    positive expected count enter the statistic, and
    dof = (rows - 1) * (columns with a positive total - 1).
    Returns one row (statistic, dof, p_value).
    """
    by_row = Window.partitionBy(row)
    by_col = Window.partitionBy(column)
    every = Window.partitionBy()
    cells = (table
             .withColumn("_rt", F.sum(n).over(by_row))
             .withColumn("_ct", F.sum(n).over(by_col))
             .withColumn("_gt", F.sum(n).over(every)))
    cells = cells.withColumn("_e", F.try_divide(F.col("_rt") * F.col("_ct"), F.col("_gt")))
    contrib = F.when(F.col("_e") > 0, (F.col(n) - F.col("_e")) ** 2 / F.col("_e"))
    summary = cells.agg(
        F.coalesce(F.sum(contrib), F.lit(0.0)).alias("statistic"),
        F.count_distinct(F.when(F.col("_rt") > 0, F.col(row))).alias("_rows"),
        F.count_distinct(F.when(F.col("_ct") > 0, F.col(column))).alias("_cols"),
        F.count_distinct(F.col(row)).alias("_all_rows"),
    )
    dof = ((F.col("_all_rows") - 1) * (F.col("_cols") - 1)).cast("int")
    return (summary.select("statistic", dof.alias("dof"))
            .withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof"))))


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson coefficient as an aggregate; NULL when either side is constant.

    Built from sums rather than ``corr`` so a constant column gives NULL
    instead of an error under ANSI mode.
    """
    cov = F.covar_samp(x, y)
    return F.try_divide(cov, F.stddev_samp(x) * F.stddev_samp(y))
