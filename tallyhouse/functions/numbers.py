"""Numeric parsing for raw text, and ratio helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, lit, when
from pyspark.sql.types import DataType

from tallyhouse.schemas import AMOUNT_TYPE, TOTAL_TYPE

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?0*[0-9]{1,4})? *\z"
# Zeros and underflows that a cast mishandles: it rejects 0e50, and hangs or throws on 1e-999999999.
_SCIENTIFIC_ZERO_PATTERN = r"\A *[+-]?(?:0+(?:\.0+)?[eE]\+?[0-9]+|[0-9]+(?:\.[0-9]+)?[eE]-0*[1-9][0-9]{4,}) *\z"


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse digits with an optional sign. Return null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DataType | str = AMOUNT_TYPE) -> Column:
    """Parse a number with an optional fraction and exponent. ``1,250`` and ``(340)`` give null."""
    zero = when(text.rlike(_SCIENTIFIC_ZERO_PATTERN), lit(0).cast(data_type))
    return coalesce(when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type)), zero)


def parse_sic_code(text: Column) -> Column:
    """Parse a SIC code, truncating any fraction: ``0140`` is 140, ``2615.0`` is 2615, ``x`` null."""
    return parse_decimal(text, "decimal(38,28)").try_cast("int")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def growth_rate(value: Column, previous: Column) -> Column:
    """Return the change relative to ``abs(previous)``, so a smaller loss counts as growth."""
    return safe_ratio(value - previous, F.abs(previous))


def clip(value: Column, limit: float = 1.0) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def sum_where(condition: Column, amount: Column) -> Column:
    """Compute the exact sum of ``amount`` over rows matching ``condition``, or 0 if none match."""
    return coalesce(F.sum(when(condition, amount)), lit(0).cast(TOTAL_TYPE))


def quantile_position(percent: int, size: Column) -> Column:
    """Return the 1-based rank of a quantile among ``size`` values: ceil(percent / 100 * size)."""
    return ceil(size.cast("decimal(20,0)") * percent / 100).cast("bigint")
