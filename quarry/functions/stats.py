"""Distribution tails and resampling weights.

The p-value functions are Arrow-batched pandas UDFs.  They only ever run on
the few summary rows a test produces, never on fact rows.  Their bodies are
built inside factories and import nothing from this package, so Python
workers can run them without the package installed.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _normal_two_sided_udf():
    import pandas as pd

    def normal_two_sided(z: pd.Series) -> pd.Series:
        import math as _m
        return z.map(lambda v: None if v is None or v != v else _m.erfc(abs(v) / _m.sqrt(2.0))).astype("float64")

    return F.pandas_udf(normal_two_sided, "double")


def _student_two_sided_udf():
    import pandas as pd

    def student_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
        import math as _m

        def fraction(a, b, x):
            # 1/(1 + d1/(1 + d2/(1 + ...))) with the coefficients of DLMF 8.17.23,
            # worked out from the innermost term for a doubling number of terms.
            def coefficient(n):
                m = n // 2
                top = -(a + m) * (a + b + m) if n % 2 else m * (b - m)
                return top * x / ((a + n - 1) * (a + n))

            terms, before = 32, None
            while True:
                value = 1.0
                for n in range(terms, 0, -1):
                    value = 1.0 + coefficient(n) / value
                if before is not None and abs(value - before) <= 1e-15 * abs(value) or terms > 1_000_000:
                    return 1.0 / value
                terms, before = 2 * terms, value

        def reg_inc_beta(a, b, x):
            if x <= 0.0:
                return 0.0
            if x >= 1.0:
                return 1.0
            ln_front = (_m.lgamma(a + b) - _m.lgamma(a) - _m.lgamma(b)
                        + a * _m.log(x) + b * _m.log1p(-x))
            front = _m.exp(ln_front)
            if x < (a + 1.0) / (a + b + 2.0):
                return front * fraction(a, b, x) / a
            return 1.0 - front * fraction(b, a, 1.0 - x) / b

        def p_value(tv, dfv):
            if tv is None or dfv is None or tv != tv or dfv != dfv or dfv <= 0:
                return None
            if _m.isinf(tv):
                return 0.0
            x = dfv / (dfv + tv * tv)
            return min(1.0, max(0.0, reg_inc_beta(dfv / 2.0, 0.5, x)))

        return pd.Series([p_value(a, b) for a, b in zip(t, df)], dtype="float64")

    return F.pandas_udf(student_two_sided, "double")


_NORMAL = None
_STUDENT = None


def normal_p_two_sided(z) -> Column:
    """Two-sided standard normal tail 2*Q(|z|) = erfc(|z|/sqrt 2); NULL for NULL z."""
    global _NORMAL
    if _NORMAL is None:
        _NORMAL = _normal_two_sided_udf()
    col = F.col(z) if isinstance(z, str) else z
    return F.when(col.isNotNull(), _NORMAL(col.cast("double")))


def student_p_two_sided(t, df) -> Column:
    """Two-sided Student's t tail, I_x(df/2, 1/2) at x = df / (df + t^2)."""
    global _STUDENT
    if _STUDENT is None:
        _STUDENT = _student_two_sided_udf()
    tc = F.col(t) if isinstance(t, str) else t
    dc = F.col(df) if isinstance(df, str) else df
    return F.when(tc.isNotNull() & dc.isNotNull(), _STUDENT(tc.cast("double"), dc.cast("double")))


# Poisson(1) cumulative probabilities P(X <= k) for k = 0..11, used to turn a
# uniform draw into a bootstrap weight capped at 12.
POISSON1_CDF = [math.exp(-1.0) * sum(1.0 / math.factorial(j) for j in range(k + 1))
                for k in range(12)]


def poisson_weight(u) -> Column:
    """Smallest w >= 0 whose Poisson(1) CDF exceeds ``u``, capped at 12."""
    col = F.col(u) if isinstance(u, str) else u
    terms = [F.when(col >= F.lit(c), 1).otherwise(0) for c in POISSON1_CDF]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def safe_div(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


Z_975 = 1.959964
Z_80 = 0.841621
