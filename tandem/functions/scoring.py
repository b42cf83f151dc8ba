"""Association scores as Spark column arithmetic (no Python UDFs).

G2 is Dunning's log-likelihood ratio for a 2x2 contingency table (Dunning,
"Accurate Methods for the Statistics of Surprise and Coincidence", 1993):

    G2 = 2 * sum(cell * ln(cell * N / (R * C)))

over the non-zero cells, where R and C are the cell's row and column sums and
N the table total.  This ratio form keeps results reproducible to 8 decimals
across engines; the algebraically equal entropy form subtracts large, nearly
equal numbers and is not.  Every operand is cast to double before it is
multiplied, so tables whose products exceed 64 bits still score correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def contingency_cells(
    k: str | Column, h: str | Column, t: str | Column, n: str | Column
) -> tuple[Column, Column, Column, Column]:
    """The four cells of a pair's table from its count, marginals and total.

    ``k11`` pair count, ``k12`` source without the target, ``k21`` target
    without the source, ``k22`` neither.
    """
    k, h, t, n = (F.col(x) if isinstance(x, str) else x for x in (k, h, t, n))
    return k, h - k, t - k, n - h - t + k


def _term(cell: Column, row: Column, col: Column, n: Column) -> Column:
    cell = cell.cast("double")
    return F.when(cell == 0, F.lit(0.0)).otherwise(cell * F.ln(cell * n / (row * col)))


def g2_score(
    k11: str | Column,
    k12: str | Column,
    k21: str | Column,
    k22: str | Column,
    *,
    scale: int | None = 8,
) -> Column:
    """G2 of a 2x2 table, floored at 0 and rounded half up to ``scale`` decimals.

    The floor only absorbs floating-point noise.  A null cell gives null; the
    caller decides how to treat negative cells.  ``scale=None`` skips rounding.
    """
    a, b, c, d = (_d(x) for x in (k11, k12, k21, k22))
    n = a + b + c + d
    r1, r2 = a + b, c + d
    c1, c2 = a + c, b + d
    raw = F.lit(2.0) * (
        _term(a, r1, c1, n) + _term(b, r1, c2, n) + _term(c, r2, c1, n) + _term(d, r2, c2, n)
    )
    score = F.greatest(raw, F.lit(0.0))
    return score if scale is None else F.round(score, scale)


def relative_frequency(count: str | Column, total: str | Column) -> Column:
    """Share of the total as an unrounded double."""
    return _d(count) / _d(total)
