"""Pairwise association between the columns of a statistics frame.

* Two numeric columns: Pearson r over the rows where both are finite
  (pairwise deletion), from mean-shifted moments of each pair, in one pass.
* A numeric column against a nominal one: the correlation ratio
  η = sqrt(between-group SS / total SS), from per-group counts, means and
  variances (one aggregate with one row per group).

A constant column gives NULL, never a division error.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchscope.functions.derived import add_derived_scores
from matchscope.functions.features import BOOST_NUMERIC
from matchscope.operators.cohorts import ELIGIBLE_PREDICATE_SQL
from matchscope.operators.profiles import finite


def pearson_pairs(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Pearson r of every unordered pair of numeric columns (pairwise deletion).

    Every batch of rows gives, for each pair of columns, the moments over the
    rows that have both, as products of whole matrices; these are added up by
    pair. Values are shifted by their column's mean first, which removes the
    cancellation of raw moments. A column that is constant over the pair's
    rows has no correlation (NULL).
    """
    if len(numeric) < 2:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, measure string, value double")
    means = df.agg(*[F.avg(finite(c)) for c in numeric]).first()
    shifted = df.select(*[(finite(c) - F.lit(float(m or 0.0))).alias(f"x{i}")
                          for i, (c, m) in enumerate(zip(numeric, means))])
    a, b = np.triu_indices(len(numeric), 1)
    names = ["n", "sum_a", "sum_b", "sq_a", "sq_b", "product", "min_a", "max_a", "min_b", "max_b"]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns])
            here = ~np.isnan(x)
            z, one = np.where(here, x, 0.0), here.astype(float)
            total, square = z.T @ one, (z * z).T @ one
            # Extremes of every column over the rows that have column j.
            least = np.stack([np.where(here & here[:, [j]], x, np.inf).min(axis=0) for j in range(x.shape[1])], axis=1)
            most = np.stack([np.where(here & here[:, [j]], x, -np.inf).max(axis=0) for j in range(x.shape[1])], axis=1)
            values = [(one.T @ one)[a, b], total[a, b], total[b, a], square[a, b], square[b, a], (z.T @ z)[a, b],
                      least[a, b], most[a, b], least[b, a], most[b, a]]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(a))), *map(pa.array, values)], ["pair", *names])

    merge = {"min": F.min, "max": F.max}
    sums = shifted.mapInArrow(moments, "pair long, " + ", ".join(f"{c} double" for c in names)).groupBy("pair").agg(
        *[merge.get(c[:3], F.sum)(c).alias(c) for c in names]
    )
    n = F.col("n")
    var_a, var_b = (F.col(f"sq_{x}") / n - F.pow(F.col(f"sum_{x}") / n, 2) for x in "ab")
    cov = F.col("product") / n - F.col("sum_a") / n * F.col("sum_b") / n
    varies = (n > 0) & (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    r = F.when(varies, F.try_divide(cov, F.sqrt(F.greatest(var_a * var_b, F.lit(0.0)))))
    pairs = df.sparkSession.createDataFrame(
        [(k, *sorted([numeric[i], numeric[j]])) for k, (i, j) in enumerate(zip(a.tolist(), b.tolist()))],
        "pair long, col_a string, col_b string",
    )
    return pairs.join(sums, "pair", "left").select(
        "col_a", "col_b", F.lit("pearson").alias("measure"),
        F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))).alias("value"),
    )


def correlation_ratios(df: DataFrame, numeric: list[str], nominal: str) -> DataFrame:
    """η of each numeric column against a nominal column (NULL group excluded)."""
    aggs = []
    for i, c in enumerate(numeric):
        x = finite(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    per_group = df.where(F.col(nominal).isNotNull()).groupBy(nominal).agg(*aggs)
    long = per_group.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("double").alias("n"),
                 F.col(f"m{i}").alias("mean"), F.col(f"v{i}").alias("var"))
        for i, c in enumerate(numeric)
    ]))).where(F.col("n") > 0)
    w = Window.partitionBy("column")
    grand = F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w)
    parts = long.withColumn("ssb", F.col("n") * (F.col("mean") - grand) ** 2) \
        .withColumn("ssw", F.col("n") * F.col("var"))
    per_col = parts.groupBy("column").agg(F.sum("ssb").alias("ssb"), F.sum("ssw").alias("ssw"))
    total = F.col("ssb") + F.col("ssw")
    eta = F.when(total > 0, F.sqrt(F.col("ssb") / total))
    names = df.sparkSession.createDataFrame([(c,) for c in numeric], "column string")
    joined = names.join(per_col, "column", "left")
    col_a = F.when(F.col("column") < F.lit(nominal), F.col("column")).otherwise(F.lit(nominal))
    col_b = F.when(F.col("column") < F.lit(nominal), F.lit(nominal)).otherwise(F.col("column"))
    return joined.select(col_a.alias("col_a"), col_b.alias("col_b"),
                         F.lit("correlation_ratio").alias("measure"), eta.alias("value"))


def cramers_v(df: DataFrame, a: str, b: str) -> DataFrame:
    """Cramér's V (uncorrected) between two nominal columns, over rows where both are present.

    V = sqrt(chi² / (n · min(r - 1, c - 1))), with chi² = Σ O²/E − n over the
    observed cells of the contingency table (empty cells add nothing to the
    sum, which makes the identity exact). Only the contingency counts and
    their margins are aggregated. NULL when either column has one category.
    """
    cells = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(
        F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy(a).agg(F.sum("o").alias("row_total"))
    cols = cells.groupBy(b).agg(F.sum("o").alias("col_total"))
    n = F.sum("o").over(Window.partitionBy())
    joined = cells.join(rows, a).join(cols, b).withColumn("n", n)
    observed = F.col("o").cast("double")
    ratio = observed * observed * F.col("n") / (F.col("row_total").cast("double") * F.col("col_total"))
    summary = joined.agg(
        (F.sum(ratio) - F.max("n")).alias("chi2"), F.max("n").alias("n"),
        F.countDistinct(a).alias("r"), F.countDistinct(b).alias("c"),
    )
    k = F.least(F.col("r"), F.col("c")) - 1
    return summary.select(
        F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.lit("cramers_v").alias("measure"),
        F.when(k > 0, F.sqrt(F.greatest(F.col("chi2"), F.lit(0.0)) / (F.col("n") * k))).alias("value"),
    )


def associations(df: DataFrame, numeric: list[str], nominal: str | None = None) -> DataFrame:
    out = pearson_pairs(df, numeric)
    if nominal:
        out = out.unionByName(correlation_ratios(df, numeric, nominal))
    return out


def reduced_frame_associations(eligible: DataFrame) -> DataFrame:
    """Associations over the boosted-trees statistics frame before scaling: derived scores,
    reduced columns, and ``hero_name`` as the nominal column."""
    frame = add_derived_scores(eligible).select(*BOOST_NUMERIC, "hero_name")
    return associations(frame, BOOST_NUMERIC, "hero_name")


# Equivalent SQL (DuckDB dialect).

def _nn(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _reduced_select() -> str:
    derived = (
        "ability_manacost * (1.0 - manacost_reduction / 100.0) AS result_ability_manacost, "
        "average_cooldown * (1.0 - cooldown_reduction / 100.0) AS result_cooldown, "
        "average_damage + bonus_damage AS result_damage, "
        "ability_damage + ability_adds + ability_debuff AS result_ability_offensive, "
        "ability_stun + ability_silence + ability_other_cc + ability_slow AS result_ability_crowd_control, "
        "ability_healing + ability_buff + ability_evasion AS result_ability_support, "
        "CAST(observer_wards_placed AS BIGINT) + sentry_wards_placed + wards_purchased + wards_destroyed "
        "AS result_sentries"
    )
    return f"SELECT *, {derived} FROM snapshots WHERE {ELIGIBLE_PREDICATE_SQL}"


def _pearson_sql(a: str, b: str) -> str:
    xa, xb = _nn(a), _nn(b)
    pa = f"CASE WHEN ({xb}) IS NOT NULL THEN {xa} END"
    pb = f"CASE WHEN ({xa}) IS NOT NULL THEN {xb} END"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, 'pearson' AS measure, "
        f"CASE WHEN var_pop({pa}) > 0 AND var_pop({pb}) > 0 "
        f"THEN covar_pop({pa}, {pb}) / sqrt(var_pop({pa}) * var_pop({pb})) END AS value FROM r"
    )


def _eta_sql(c: str) -> str:
    a, b = sorted([c, "hero_name"])
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, 'correlation_ratio' AS measure, "
        f"(SELECT CASE WHEN sum(n * (m - g) ^ 2) + sum(n * v) > 0 "
        f"THEN sqrt(sum(n * (m - g) ^ 2) / (sum(n * (m - g) ^ 2) + sum(n * v))) END "
        f"FROM (SELECT count(x) AS n, avg(x) AS m, var_pop(x) AS v FROM "
        f"(SELECT hero_name, {_nn(c)} AS x FROM r WHERE hero_name IS NOT NULL) WHERE x IS NOT NULL "
        f"GROUP BY hero_name), (SELECT avg({_nn(c)}) AS g FROM r WHERE hero_name IS NOT NULL)) AS value"
    )


_PAIRS = [tuple(sorted(p)) for p in combinations(BOOST_NUMERIC, 2)]
ASSOCIATION_MATRIX_SQL = (
    f"WITH r AS ({_reduced_select()}) "
    + " UNION ALL ".join([_pearson_sql(a, b) for a, b in _PAIRS] + [_eta_sql(c) for c in BOOST_NUMERIC])
)

HERO_PATCH_ASSOCIATION_SQL = (
    "WITH r AS (SELECT hero_name AS a, patch AS b FROM snapshots WHERE " + ELIGIBLE_PREDICATE_SQL
    + " AND hero_name IS NOT NULL AND patch IS NOT NULL), "
    "cells AS (SELECT a, b, count(*) AS o FROM r GROUP BY a, b), "
    "ra AS (SELECT a, sum(o) AS t FROM cells GROUP BY a), cb AS (SELECT b, sum(o) AS t FROM cells GROUP BY b), "
    "n AS (SELECT sum(o) AS n FROM cells), "
    "s AS (SELECT sum(CAST(c.o AS DOUBLE) * c.o * n.n / (ra.t * cb.t)) - max(n.n) AS chi2, max(n.n) AS n, "
    "(SELECT count(*) FROM ra) AS r, (SELECT count(*) FROM cb) AS k "
    "FROM cells c JOIN ra USING (a) JOIN cb USING (b), n) "
    "SELECT 'hero_name' AS col_a, 'patch' AS col_b, 'cramers_v' AS measure, "
    "CASE WHEN least(r, k) - 1 > 0 THEN sqrt(greatest(chi2, 0.0) / (n * (least(r, k) - 1))) END AS value FROM s"
)
