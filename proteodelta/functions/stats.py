"""Distribution tails as Spark column expressions.

Spark has no Student-t CDF, log-gamma or hypergeometric function. The
expressions here stay on the JVM:

* Two-sided Student-t p-values use closed forms for 1 and 2 degrees of
  freedom (three paired replicates with gaps never need more) and the
  regularized incomplete beta of the commons-math3 library bundled with Spark
  for any other, possibly fractional, degrees of freedom.
* Hypergeometric upper tails start from the point probability, computed from
  logarithms of factorials by Stirling's series, and walk the tail with the exact
  term ratio, so no factorial ever overflows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a Student-t statistic ``t`` on ``df`` degrees of freedom.

    NULL when either input is NULL or ``df`` is not positive; 0 for infinite ``t``.
    """
    t = _lit(t)
    df = _lit(df).cast("double")
    at = F.abs(t)
    s = F.sqrt(F.lit(2.0) + t * t)
    x = df / (df + t * t)
    incomplete_beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        df / 2.0,
        F.lit(0.5),
    ).try_cast("double")
    return (
        F.when(t.isNull() | df.isNull() | (df <= 0), F.lit(None).cast("double"))
        .when(F.isnan(t), F.lit(None).cast("double"))
        .when(at == _INF, F.lit(0.0))
        .when(df == 1.0, F.lit(2.0 / math.pi) * F.atan2(F.lit(1.0), at))
        .when(df == 2.0, F.lit(2.0) / (s * (s + at)))
        .otherwise(F.least(F.lit(1.0), incomplete_beta))
    )


def _factorial_rest(x: Column) -> Column:
    """ln x! - (x ln x - x) for whole ``x`` >= 0: by table for small ``x``, else by Stirling's series."""
    table = [0.0] + [math.lgamma(i + 1) - i * math.log(i) + i for i in range(1, 16)]
    d = x.cast("double")
    series = F.log(d * (2 * math.pi)) / 2 + (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (d * d)) / (d * d)) / (d * d)) / d
    return F.when(x < len(table), F.get(F.array(*map(F.lit, table)), x.cast("int"))).otherwise(series)


def ln_hypergeom(k: Column, N: Column, K: Column, n: Column) -> Column:
    """ln P(X = k) for X hypergeometric as in :func:`hypergeom_upper_tail`; ``k`` must be possible.

    The great terms of the nine factorials cancel, but for what the four groups of
    items differ from their expected sizes. So the cost is the same for all sizes, and
    no digits are lost.
    """
    excess = (k.cast("double") * N - K.cast("double") * n) / N
    groups = [(k, -excess), (K - k, excess), (n - k, excess), (N - K - n + k, -excess)]
    total = _factorial_rest(K) + _factorial_rest(N - K) + _factorial_rest(n) + _factorial_rest(N - n) - _factorial_rest(N)
    for size, missing in groups:
        total = total + F.when(size > 0, size * F.log1p(missing / size)).otherwise(F.lit(0.0)) - _factorial_rest(size)
    return total


def hypergeom_two_sided(k: Column, population: Column, marked: Column, drawn: Column) -> Column:
    """Chance of an outcome no more probable than ``k``, for X hypergeometric as in :func:`hypergeom_upper_tail`.

    Probabilities are followed from ``k`` to both ends as logarithms relative to that of
    ``k``, so none overflows; those that differ from it by rounding only count as equal.
    """
    k, N, K, n = (_lit(x).cast("long") for x in (k, population, marked, drawn))
    lo, hi = F.greatest(F.lit(0).cast("long"), n + K - N), F.least(K, n)

    def side(end: Column, step: int, ratio) -> Column:
        """Sum of the probabilities beyond ``k``, in units of that of ``k``; ratio(i) leads to i."""
        return F.when(k == end, F.lit(0.0)).otherwise(F.aggregate(
            F.sequence(k + step, end, F.lit(step).cast("long")),
            F.struct(F.lit(0.0).alias("log"), F.lit(0.0).alias("total")),
            lambda acc, i: F.struct(
                (acc["log"] + F.log(ratio(i))).alias("log"),
                (acc["total"] + F.when(acc["log"] + F.log(ratio(i)) <= 1e-7, F.exp(acc["log"] + F.log(ratio(i)))).otherwise(F.lit(0.0))).alias("total"),
            ),
            lambda acc: acc["total"],
        ))

    up = side(hi, 1, lambda i: ((K - i + 1) * (n - i + 1)).cast("double") / (i * (N - K - n + i)).cast("double"))
    down = side(lo, -1, lambda i: ((i + 1) * (N - K - n + i + 1)).cast("double") / ((K - i) * (n - i)).cast("double"))
    own = F.exp(ln_hypergeom(k, N, K, n))
    return F.when((k >= lo) & (k <= hi), F.least(F.lit(1.0), own * (1.0 + up + down)))


def hypergeom_upper_tail(k: Column, population: Column, marked: Column, drawn: Column) -> Column:
    """P(X >= k) for X hypergeometric: ``drawn`` items from ``population`` with ``marked`` marked."""
    k = _lit(k).cast("long")
    N = _lit(population).cast("long")
    K = _lit(marked).cast("long")
    n = _lit(drawn).cast("long")
    hi = F.least(K, n)
    lo = F.greatest(F.lit(0).cast("long"), n + K - N)

    def tail(start: Column, stop: Column, step: int, ratio) -> Column:
        """Sum of the probabilities from ``start`` to ``stop``; ratio(i) leads from i to the next.

        Ratios fall along a tail, so after this many steps a term is below 2**-54 of the
        first one, and neither it nor any later one changes the sum.
        """
        first = ratio(start)
        needed = F.when((first > 0) & (first < 1), F.ceil(F.try_divide(F.lit(-54 * math.log(2)), F.log(first))) + 1)
        nearer = F.least if step > 0 else F.greatest
        return F.aggregate(
            F.sequence(start, nearer(stop, start + needed * step), F.lit(step).cast("long")),
            F.struct(F.exp(ln_hypergeom(start, N, K, n)).alias("term"), F.lit(0.0).alias("total")),
            lambda acc, i: F.struct((acc["term"] * ratio(i)).alias("term"), (acc["total"] + acc["term"]).alias("total")),
            lambda acc: acc["total"],
        )

    upper = tail(
        k, F.greatest(hi, k), 1, lambda i: ((K - i) * (n - i)).cast("double") / ((i + 1) * (N - K - n + i + 1)).cast("double")
    )
    # Up to the mean the upper tail is nearly all, and its first term may be too small
    # for a double; the lower tail is then the short one.
    lower = tail(
        k - 1,
        F.least(lo, k - 1),
        -1,
        lambda i: (i * (N - K - n + i)).cast("double") / ((K - i + 1) * (n - i + 1)).cast("double"),
    )
    walk = F.when(k.cast("double") * N <= K.cast("double") * n, F.greatest(F.lit(0.0), 1.0 - lower)).otherwise(upper)
    return (
        F.when(k.isNull() | N.isNull() | K.isNull() | n.isNull(), F.lit(None).cast("double"))
        .when(k <= lo, F.lit(1.0))
        .when(k > hi, F.lit(0.0))
        .otherwise(F.least(F.lit(1.0), walk))
    )
