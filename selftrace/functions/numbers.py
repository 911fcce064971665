"""Numeric columns: tolerant number parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A finite decimal number, optionally signed, with optional exponent and surrounding
# white space.  NaN, infinities and texts such as '1d' do not match.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c, default: float | None = None) -> Column:
    """Read text as a finite double; anything else (NULL, '', NaN, 'n/a') gives ``default``.

    With ``default=1.0`` a sum over categorical samples counts them.
    """
    text = _col(c).cast("string")
    value = F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))
    finite = F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return finite if default is None else F.coalesce(finite, F.lit(float(default)))


def round_half_even(c, scale: int = 2) -> Column:
    """Round a double as NumPy does: ties to even on the binary value (``rint(x * 10^s) / 10^s``)."""
    factor = float(10 ** scale)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def round_half_up(c, scale: int = 2) -> Column:
    """Round half away from zero on the decimal value."""
    return F.round(_col(c), scale)


def round_floats(df: DataFrame, scale: int = 2, half_even: bool = True) -> DataFrame:
    """Round every top-level double column of ``df``."""
    fn = round_half_even if half_even else round_half_up
    return df.select(*[
        (fn(F.col(f.name), scale).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
         else F.col(f.name))
        for f in df.schema.fields
    ])


def nan_to_null(c) -> Column:
    column = _col(c)
    return F.when(~F.isnan(column), column)
