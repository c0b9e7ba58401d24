"""Column expressions on weekly curves: fixed-length arrays sampled on a grid.

A working week is a curve of five values on the grid 0, 0.25, 0.5, 0.75, 1.
Integrals use the trapezoid rule.  The five-point sums are unrolled into plain
arithmetic so that they compile inside whole-stage codegen instead of running
through interpreted higher-order functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CURVE_LEN = 5
GRID = [0.0, 0.25, 0.5, 0.75, 1.0]


def trapezoid_weights(grid: Sequence[float] = GRID) -> list[float]:
    """Weights w_j with sum_j w_j f_j equal to the trapezoid integral of f."""
    n = len(grid)
    w = [0.0] * n
    for j in range(n - 1):
        h = grid[j + 1] - grid[j]
        w[j] += h / 2
        w[j + 1] += h / 2
    return w


WEIGHTS = trapezoid_weights()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item(c: Column | str, j: int) -> Column:
    return _col(c).getItem(j)


def inner_product(f: Column | str, g: Column | str, grid: Sequence[float] = GRID) -> Column:
    """Trapezoid integral of f * g on the grid."""
    w = trapezoid_weights(grid)
    terms = [F.lit(w[j]) * item(f, j) * item(g, j) for j in range(len(w))]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def l1_norm(f: Column | str, grid: Sequence[float] = GRID) -> Column:
    w = trapezoid_weights(grid)
    terms = [F.lit(w[j]) * F.abs(item(f, j)) for j in range(len(w))]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def l2_norm(f: Column | str, grid: Sequence[float] = GRID) -> Column:
    return F.sqrt(inner_product(f, f, grid))


def divide_curve(f: Column | str, divisor: float, n: int = CURVE_LEN) -> Column:
    return F.array(*[item(f, j) / F.lit(float(divisor)) for j in range(n)])


def normalize_curve(f: Column | str, eps: float = 1e-6, grid: Sequence[float] = GRID) -> Column:
    """f / (L2 norm + eps): unit length, and an all-zero curve stays zero."""
    return F.array(*[item(f, j) / (l2_norm(f, grid) + F.lit(eps)) for j in range(len(grid))])


def second_differences(f: Column | str, n: int = CURVE_LEN) -> list[Column]:
    return [item(f, j + 1) - F.lit(2.0) * item(f, j) + item(f, j - 1) for j in range(1, n - 1)]


def roughness(f: Column | str, grid: Sequence[float] = GRID) -> Column:
    """Trapezoid L2 norm of the second differences over the inner grid points.

    The differences are not divided by the squared step, so adding a straight
    line to f leaves the value unchanged.
    """
    inner_grid = list(grid[1:-1])
    w = trapezoid_weights(inner_grid)
    s = second_differences(f, len(grid))
    terms = [F.lit(w[j]) * s[j] * s[j] for j in range(len(s))]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return F.sqrt(out)


def round_half_even(f: Column | str, digits: int = 1, n: int = CURVE_LEN) -> Column:
    return F.array(*[F.bround(item(f, j), digits) for j in range(n)])


def curve_has_no_null(f: Column | str, n: int = CURVE_LEN) -> Column:
    out = item(f, 0).isNotNull()
    for j in range(1, n):
        out = out & item(f, j).isNotNull()
    return out


def curve_min(f: Column | str, n: int = CURVE_LEN) -> Column:
    return F.least(*[item(f, j) for j in range(n)])


def transpose(matrix: Column | str, rows: int, cols: int) -> Column:
    """rows x cols nested array to cols x rows."""
    m = _col(matrix)
    return F.array(*[F.array(*[m.getItem(r).getItem(c) for r in range(rows)]) for c in range(cols)])
