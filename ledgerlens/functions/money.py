"""Money columns: exact decimals, NULL read as zero, half-up rounding."""

from pyspark.sql import Column, functions as F, types as T

MONEY = T.DecimalType(28, 2)
IN_MONEY = T.DecimalType(18, 2)
def zero() -> Column:
    """0 as decimal(28,2)."""
    return F.lit(0).cast(MONEY)


def amount(col: str | Column) -> Column:
    """A posted amount with NULL read as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast(IN_MONEY))


def money(col: str | Column) -> Column:
    """Cast to the sum type decimal(28,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_sum(col: str | Column) -> Column:
    """Exact sum in decimal(28,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY)


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Half away from zero, the rule for statutory rounding (``F.round`` on decimals)."""
    return F.round(col, scale)


def translated(amount: Column, rate: Column) -> Column:
    """An amount in another currency, rounded half up once.

    The operand types keep all eight decimal places of the product within 38 digits.
    """
    product = amount.cast("decimal(19,2)") * rate.cast("decimal(18,6)")
    return F.round(product, 2).cast(MONEY)


def percent_change(now: Column, before: Column) -> Column:
    """Change from ``before`` to ``now`` in percent of ``before``, rounded half up once.

    Worked out in whole cents, since a decimal quotient would already be rounded. NULL on
    a zero base.
    """
    cents = F.abs(before * 100).cast("decimal(28,0)")
    change = ((now - before) * 100).cast("decimal(28,0)")
    doubled = F.abs(change) * 20000 + cents
    steps = F.try_divide(doubled - F.try_mod(doubled, cents * 2), cents * 2)
    return (F.signum(change).cast("decimal(1,0)") * steps.cast("decimal(30,0)") / 100).cast("decimal(38,2)")


def natural_sign(root_type: str | Column) -> Column:
    """+1 for the debit side (Asset), -1 for the credit side (everything else)."""
    c = F.col(root_type) if isinstance(root_type, str) else root_type
    return F.when(c == "Asset", F.lit(1)).otherwise(F.lit(-1))
