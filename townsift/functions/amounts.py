"""Parse monetary amounts from strings into exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(28, 6)
TOTAL_TYPE = DecimalType(38, 6)

_MANTISSA = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
PLAIN_NUMBER = _MANTISSA + r"\s*+\z"
EXPONENT_NUMBER = _MANTISSA + r"[eE][+-]?[0-9]++\s*+\z"


def to_amount(
    text: Column,
    precision: int = AMOUNT_TYPE.precision,
    scale: int = AMOUNT_TYPE.scale,
    strict: bool = False,
) -> Column:
    """Parse a decimal with optional padding, sign and exponent, rounding half away from zero.

    Malformed input and values that overflow the type return null, or fail the job if ``strict``.
    """
    decimal_type = DecimalType(precision, scale)
    # Check the magnitude first so the decimal cast never expands an extreme exponent into all its digits.
    magnitude = F.abs(text.try_cast("double"))
    scientific_amount = F.when(
        magnitude < 10.0 ** -(scale + 1), F.lit(0).cast(decimal_type)
    ).when(magnitude <= 10.0**precision, text.try_cast(decimal_type))
    amount = F.when(text.rlike(PLAIN_NUMBER), text.try_cast(decimal_type)).when(
        text.rlike(EXPONENT_NUMBER), scientific_amount
    )
    if not strict:
        return amount
    parse_error = F.raise_error(F.format_string("not a usable amount: '%s'", text))
    return F.coalesce(amount, F.when(text.isNotNull(), parse_error))


def amount_problem(text: Column) -> Column:
    """Return the parse failure reason (``malformed`` or ``too_large``), or null for valid or null input."""
    is_number = text.rlike(PLAIN_NUMBER) | text.rlike(EXPONENT_NUMBER)
    return F.when(~is_number, "malformed").when(
        is_number & to_amount(text).isNull(), "too_large"
    )
