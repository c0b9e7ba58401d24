"""Principal components of standardised columns, per group.

The covariance of the z-scores of each group comes from the one-pass pairwise
co-moments of the complete rows (`curvecast.operators.moments`).  Only the
small k x k matrix per group goes to NumPy for the eigen-decomposition, in a
grouped pandas UDF whose groups are single pre-aggregated rows; the data rows
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvecast.operators.moments import pairwise_comoments


def covariance_stats(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per group: row count, means, population deviations and the covariance matrix (flattened, row-major).

    Expects complete rows (every column non-null), so every pair counts the same rows.
    """
    cols, keys = list(cols), list(keys)
    k = len(cols)
    mom = pairwise_comoments(df, cols, keys)
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in mom.schema.fields if f.name in keys)

    def matrices(pdf: pd.DataFrame) -> pd.DataFrame:
        n = float(pdf["n"].max())
        i, j = pdf["i"].to_numpy(), pdf["j"].to_numpy()
        cov = np.zeros((k, k))
        cov[i, j] = pdf["c"].to_numpy() / n
        cov[j, i] = cov[i, j]
        diag = pdf[i == j].sort_values("i")
        means = diag["mean_i"].to_numpy()
        sds = np.sqrt(np.maximum(diag["m2_i"].to_numpy() / n, 0.0))
        return pd.DataFrame({**{kk: [pdf[kk].iloc[0]] for kk in keys}, "n": [int(n)], "means": [means.tolist()],
                             "sds": [sds.tolist()], "cov": [cov.ravel().tolist()]})

    schema = f"{key_fields}, n long, means array<double>, sds array<double>, cov array<double>"
    return mom.groupBy(*keys).applyInPandas(matrices, schema)


def _eigen(cols: Sequence[str], keys: Sequence[str]):
    k = len(cols)

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            if r["n"] < 2:
                continue
            sds = np.array(r["sds"], dtype=float)
            scale = np.where(sds > 0, sds, 1.0)
            cov = np.array(r["cov"], dtype=float).reshape(k, k)
            cz = cov / np.outer(scale, scale)
            vals, vecs = np.linalg.eigh(cz)
            order = np.argsort(vals)[::-1]
            vals, vecs = vals[order], vecs[:, order]
            vals = np.where(vals < 0, 0.0, vals)
            total = vals.sum()
            if total <= 0:
                continue
            for c in range(k):
                v = vecs[:, c]
                if v[np.argmax(np.abs(v))] < 0:
                    v = -v
                rows.append({**{kk: r[kk] for kk in keys}, "component": c + 1, "eigenvalue": float(vals[c]),
                             "ratio": float(vals[c] / total), "vector": v.tolist(),
                             "means": list(r["means"]), "scale": scale.tolist()})
        cols_out = [*keys, "component", "eigenvalue", "ratio", "vector", "means", "scale"]
        return pd.DataFrame(rows, columns=cols_out)

    return per_group


def principal_components(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per group and component: eigenvalue, explained ratio, unit eigenvector and the z-score statistics.

    Only rows where every column is non-null count.  Each eigenvector is
    signed so that its entry of largest absolute value is positive.  Groups
    with fewer than two rows or only constant columns give no rows.
    """
    complete = df.dropna(subset=list(cols))
    stats = covariance_stats(complete, cols, keys)
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema.fields if f.name in keys)
    schema = (f"{key_fields}, component int, eigenvalue double, ratio double, vector array<double>, "
              "means array<double>, scale array<double>")
    return stats.groupBy(*keys).applyInPandas(_eigen(list(cols), list(keys)), schema)


def project(df: DataFrame, components: DataFrame, cols: Sequence[str], keys: Sequence[str],
            n_components: int = 2) -> DataFrame:
    """Dot products of each complete row's z-score vector (not re-centred) with the first components."""
    cols = list(cols)
    comp = components.filter(F.col("component") <= n_components)
    wide = comp.groupBy(*keys).agg(
        F.first("means").alias("_means"), F.first("scale").alias("_scale"),
        *[F.max(F.when(F.col("component") == c, F.col("vector"))).alias(f"_v{c}") for c in range(1, n_components + 1)])
    rows = df.dropna(subset=cols).join(wide, list(keys), "inner")
    out = rows
    for c in range(1, n_components + 1):
        expr = None
        for i, name in enumerate(cols):
            z = (F.col(name).cast("double") - F.col("_means")[i]) / F.col("_scale")[i]
            term = z * F.col(f"_v{c}")[i]
            expr = term if expr is None else expr + term
        out = out.withColumn(f"pc{c}", expr)
    return out.drop("_means", "_scale", *[f"_v{c}" for c in range(1, n_components + 1)])
