"""Number parsing and arithmetic helpers that are safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z, since $ also matches before a last line feed.
DIGITS = r"\A[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: Column | str) -> Column:
    """True when the string is one or more decimal digits and nothing else."""
    return F.coalesce(_col(c).rlike(DIGITS), F.lit(False))


def whole_number(c: Column | str, dtype: str = "bigint", trim: bool = False) -> Column:
    """The string read as a whole number, or null when it is not all digits."""
    s = F.trim(_col(c)) if trim else _col(c)
    return F.when(s.rlike(DIGITS), s.try_cast(dtype))


def decimal_number(c: Column | str, dtype: str = "double") -> Column:
    """A plain decimal number such as ``12``, ``12.0`` or ``-3.5``; null otherwise."""
    s = _col(c)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast(dtype))


def parse_number(c: Column | str, strip: str = ",$ ") -> Column:
    """Number from text like ``1,234`` or ``$12.50``: strip characters, then parse."""
    return decimal_number(F.translate(_col(c), strip, ""))


def comma_count(c: Column | str, dtype: str = "bigint") -> Column:
    """A count written with thousands commas (``12,345``); null if anything else."""
    s = _col(c)
    return F.when(s.rlike(r"\A[0-9,]+\z") & s.rlike("[0-9]"), F.regexp_replace(s, ",", "").try_cast(dtype))


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double, null when the denominator is 0 or null."""
    r = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return r * F.lit(scale) if scale != 1.0 else r


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero through an exact decimal, returned as a double."""
    return F.round(_col(c).cast("decimal(38,18)"), places).cast("double")


def round_ratio(num: Column | str, den: Column | str, places: int, scale: int = 1, dtype: str | None = None) -> Column:
    """``scale * num / den`` rounded half up in exact decimal arithmetic.

    Counts are integers, so the division is done on decimals and only the
    rounded value is converted; ties round the same way on every engine.
    """
    n = (_col(num).cast("decimal(20,0)") * F.lit(scale)).cast("decimal(20,0)")
    d = _col(den).cast("decimal(20,0)")
    # decimal(20,0) / decimal(20,0) keeps 18 fractional digits, so the
    # half-up rounding below sees the exact quotient to well past ``places``.
    q = F.round(F.try_divide(n, d), places)
    return q.cast(dtype or f"decimal(10,{places})")


def range_ends(c: Column | str) -> tuple[Column, Column]:
    """Low and high end of text ``lo-hi``; both null unless it is two whole numbers, the lower first."""
    ends = [F.regexp_extract(_col(c), r"^([0-9]+)-([0-9]+)\z", i).try_cast("bigint") for i in (1, 2)]
    return tuple(F.when(ends[0] <= ends[1], end) for end in ends)


def impute_range(c: Column | str, key: Column | str, seed: int = 0) -> Column:
    """From text ``lo-hi``, a reproducible whole number in [lo, hi] chosen by hashing (seed, key)."""
    low, high = range_ends(c)
    return low + F.pmod(F.xxhash64(F.lit(int(seed)), _col(key)), high - low + 1)


def cast_columns(df, types: dict[str, str]):
    """Cast columns by name; values that do not convert become null (ANSI-safe)."""
    return df.withColumns({c: F.col(f"`{c}`").try_cast(t) for c, t in types.items()})
