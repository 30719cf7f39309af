"""Money expressions.  Money stays ``decimal(38,9)`` end to end, never double."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def monthly_revenue(plan_type="plan_type", amount="amount") -> Column:
    """Revenue of one month of a subscription.

    An annual price is divided by twelve and rounded to cents, halves away
    from zero; any other plan's amount is kept with all nine decimals.  The
    divisor is an integer literal so that the quotient keeps nine decimals,
    and the rounded branch is widened back to ``decimal(38,9)`` inside the
    conditional so that neither branch loses a digit.
    """
    amt = _c(amount)
    annual = F.round(amt / F.lit(12), 2).cast(MONEY)
    return F.when(_c(plan_type) == F.lit("Annual"), annual).otherwise(amt).cast(MONEY)


def money_times(money, count) -> Column:
    """Exact ``money * count`` as ``decimal(38,9)``.

    Multiplying a ``decimal(38,9)`` by a ``bigint`` would drop to six
    decimals; narrowing the operands to ``decimal(27,9)`` and ``decimal(10,0)``
    keeps all nine.  Out-of-range operands raise under ANSI mode rather than
    losing digits silently.
    """
    return (_c(money).cast("decimal(27,9)") * _c(count).cast("decimal(10,0)")).cast(MONEY)


def money_minus(a, b) -> Column:
    """Exact ``a - b`` as ``decimal(38,9)``.

    ``decimal(38,9) - decimal(38,9)`` would widen to 39 digits and be cut
    back to eight decimals; operands narrowed to ``decimal(37,9)`` keep all
    nine (values beyond 28 integer digits raise under ANSI mode).
    """
    return (_c(a).cast("decimal(37,9)") - _c(b).cast("decimal(37,9)")).cast(MONEY)
