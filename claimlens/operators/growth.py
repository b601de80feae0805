"""Period-over-period growth on a period index.

The prior value is looked up at ``period - step`` for the same group, so a missing period is
a gap (NULL growth), never silently skipped as a plain ``lag`` would. Periods are any whole
number index: years, or months as ``year * 12 + month``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.numeric import ratio


def period_growth(
    totals: DataFrame, period: str, value: str, by: Sequence[str] = (), step: int = 1
) -> DataFrame:
    """Add ``prior_<value>`` and ``growth`` to per-(group, period) ``totals``.

    ``growth`` is (value - prior) / prior as a double; NULL when the prior period is missing,
    its value is NULL or zero, or the current value is NULL. Group columns match NULL-safely.
    """
    prior_name = f"prior_{value}"
    prior = totals.select(
        *[F.col(c).alias(f"_p_{c}") for c in by],
        (F.col(period) + step).alias("_p_period"),
        F.col(value).alias(prior_name),
    )
    cond = F.col(period) == F.col("_p_period")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    joined = totals.join(prior, cond, "left")
    growth = F.when(F.col(prior_name) != 0, ratio(F.col(value) - F.col(prior_name), F.col(prior_name)))
    return joined.select(*totals.columns, prior_name, growth.alias("growth"))
