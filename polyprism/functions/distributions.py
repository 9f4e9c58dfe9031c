"""Standard normal quantile as a built-in column expression.

Wichura's algorithm AS241 (PPND16, Applied Statistics 37, 1988): a rational
approximation in three regions of p, accurate to about 1e-16. Written with
``when`` and arithmetic only, so it stays inside whole-stage code generation
instead of running per row in Python. The same polynomial is also rendered as
DuckDB text for checking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AS241 coefficients, lowest power first: numerator a0..a7 and denominator
# 1, b1..b7 for the central region |p - 0.5| <= 0.425 (in r = 0.180625 - q^2).
CENTRAL_NUM = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
               13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
               33430.575583588128105, 2509.0809287301226727]
CENTRAL_DEN = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
               21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
               5226.495278852854561]
# Intermediate tail, r = sqrt(-ln(min(p, 1 - p))) - 1.6 for r <= 5 before the shift.
MIDDLE_NUM = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
              3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
              0.0227238449892691845833, 7.7454501427834140764e-4]
MIDDLE_DEN = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
              0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
              1.05075007164441684324e-9]
# Far tail, r = sqrt(-ln(min(p, 1 - p))) - 5.
FAR_NUM = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
           0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
           2.71155556874348757815e-5, 2.01033439929228813265e-7]
FAR_DEN = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
           7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
           2.04426310338993978564e-15]


def _poly(coeffs: list[float], x: Column) -> Column:
    out = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        out = out * x + F.lit(c)
    return out


def normal_quantile(p) -> Column:
    """Standard normal quantile of ``p`` in (0, 1); null outside it."""
    p = F.col(p) if isinstance(p, str) else p
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(CENTRAL_NUM, r_c) / _poly(CENTRAL_DEN, r_c)
    r = F.sqrt(-F.ln(F.least(p, F.lit(1.0) - p)))
    mid = _poly(MIDDLE_NUM, r - 1.6) / _poly(MIDDLE_DEN, r - 1.6)
    far = _poly(FAR_NUM, r - 5.0) / _poly(FAR_DEN, r - 5.0)
    tail = F.when(r <= 5.0, mid).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when((p > 0) & (p < 1), F.when(F.abs(q) <= 0.425, central).otherwise(tail))


def _sql_poly(coeffs: list[float], x: str) -> str:
    out = repr(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        out = f"({out}) * ({x}) + {c!r}"
    return out


def sql_normal_quantile(p: str) -> str:
    """DuckDB text of the same approximation for expression ``p``."""
    q = f"(({p}) - 0.5)"
    rc = f"(0.180625 - {q} * {q})"
    r = f"sqrt(-ln(least({p}, 1.0 - ({p}))))"
    central = f"{q} * ({_sql_poly(CENTRAL_NUM, rc)}) / ({_sql_poly(CENTRAL_DEN, rc)})"
    mid = f"({_sql_poly(MIDDLE_NUM, r + ' - 1.6')}) / ({_sql_poly(MIDDLE_DEN, r + ' - 1.6')})"
    far = f"({_sql_poly(FAR_NUM, r + ' - 5.0')}) / ({_sql_poly(FAR_DEN, r + ' - 5.0')})"
    tail = f"(CASE WHEN {r} <= 5.0 THEN {mid} ELSE {far} END)"
    return (f"(CASE WHEN ({p}) > 0 AND ({p}) < 1 THEN CASE WHEN abs({q}) <= 0.425 THEN {central} "
            f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END END)")
