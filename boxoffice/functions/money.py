"""Money measures of a sale, in exact decimal arithmetic.

``pricepaid`` is already the total of a sale, yet the sale amount multiplies
it by the quantity again; the reports have always done so and keep doing it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_AMOUNT_TYPE = "decimal(15,2)"
PERCENT_TYPE = "decimal(15,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_amount(price="pricepaid", qty="qtysold") -> Column:
    """``round(price * qty, 2)``, half up, as decimal(15,2); null if either is null."""
    return F.round(_col(price) * _col(qty), 2).cast(SALE_AMOUNT_TYPE)


def commission_percent(commission="commission", price="pricepaid", qty="qtysold") -> Column:
    """Commission as a percentage of the sale amount, rounded once to two places.

    The quotient is taken in decimal arithmetic (Spark keeps 17 fractional
    digits here, far more than the two kept), multiplied by 100 and rounded
    half up. A zero or null divisor gives null instead of an error.
    """
    divisor = _col(price) * _col(qty)
    return F.round(F.try_divide(_col(commission), divisor) * F.lit(100), 2).cast(PERCENT_TYPE)
