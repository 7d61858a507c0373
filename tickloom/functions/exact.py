"""Exact sums of prices and volumes.

Floating-point sums depend on the order of their terms, so ranks and ties would change with the partitioning,
and streaming results would differ from a backfill. Inputs are therefore rounded to six decimals and summed
as integer millionths in the decimal column ``NAME_micros``. Inputs of magnitude 1e18 or more are too large for
integer sums and are summed separately as doubles in ``NAME_excess``. This covers every finite value without overflow.

Summing decimals row by row is several times slower than summing integers. Each value is instead split
into billions, units and millionths, which are summed as 64-bit integers and combined once per group.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

_EXACT_LIMIT = 1e18

# The excess is scaled down by this power of two so that even a sum of the largest doubles stays finite.
_EXCESS_UNIT = 2.0**64

_PARTS = ("billions", "units", "millionths", "excess")


@dataclass(frozen=True)
class Amount:
    """A sum represented by SQL expressions for its micros and excess components. Arithmetic applies to both."""

    micros: str
    excess: str

    @classmethod
    def named(cls, name: str) -> Amount:
        return cls(*columns(name))

    @classmethod
    def of(cls, value: str) -> Amount:
        """Build an amount from a single value, rounded to six decimals."""
        return cls(
            f"CAST(CAST({_exact_value_sql(value)} AS DECIMAL(25, 6)) * 1000000 AS DECIMAL(25, 0))",
            _excess(value),
        )

    def each(self, func: Callable[[str], str]) -> Amount:
        return Amount(func(self.micros), func(self.excess))

    def __add__(self, other: Amount) -> Amount:
        return Amount(
            f"({self.micros} + {other.micros})", f"({self.excess} + {other.excess})"
        )

    def __sub__(self, other: Amount) -> Amount:
        return Amount(
            f"({self.micros} - {other.micros})", f"({self.excess} - {other.excess})"
        )

    def __neg__(self) -> Amount:
        return self.each(lambda part: f"(-{part})")

    def __mul__(self, count: str | int) -> Amount:
        return self.each(lambda part: f"({part} * ({count}))")

    def summed(self, where: str = "true") -> Amount:
        """Return the aggregate sum over the rows matching `where`."""
        return self.each(lambda part: f"sum(IF({where}, {part}, 0))")

    def as_columns(self, name: str) -> dict[str, Column]:
        """Return a column mapping for ``withColumns``. Use `named` to reference the resulting amount."""
        return dict(zip(columns(name), (expr(self.micros), expr(self.excess))))

    @property
    def sign(self) -> str:
        return f"signum(CAST({self.micros} AS DOUBLE) + {self.excess} * {_EXCESS_UNIT * 1e6})"

    def to_double(self) -> Column:
        return expr(
            f"CAST({self.micros} AS DOUBLE) / 1e6 + {self.excess} * {_EXCESS_UNIT}"
        )

    def mean(self, count: str = "n") -> Column:
        """Return the mean, or null if the count is 0. Divides only once, so a constant price averages to itself."""
        exact_mean = f"try_divide(CAST({self.micros} AS DOUBLE), ({count}) * 1e6)"
        return expr(
            f"{exact_mean} + try_divide({self.excess}, {count}) * {_EXCESS_UNIT}"
        )

    def order(self, count: str | None = None) -> list[Column]:
        """Return sort keys for the amount, or its mean given `count`, that distinguish values equal as doubles."""
        approx = self.mean(count) if count else self.to_double()
        large_value_key = when(F.abs(approx) >= _EXACT_LIMIT, approx).otherwise(0.0)
        excess_micros = f"nvl(try_cast({self.excess} * {_EXCESS_UNIT} AS DECIMAL(30, 0)), 0) * 1000000"
        total_micros = (
            f"IF({self.excess} = 0, {self.micros}, {self.micros} + {excess_micros})"
        )
        if not count:
            return [large_value_key, expr(total_micros)]
        remainder = f"{total_micros} % {count}"
        quotient = expr(f"try_divide({total_micros} - {remainder}, {count})")
        return [
            large_value_key,
            quotient,
            expr(f"CAST({remainder} AS DOUBLE) / {count}"),
        ]


def columns(*names: str) -> list[str]:
    """Return the micros and excess column names for the given amounts."""
    return [f"{name}_{part}" for name in names for part in ("micros", "excess")]


def schema(*names: str) -> str:
    return ", ".join(
        f"{name}_micros DECIMAL(38, 0), {name}_excess DOUBLE" for name in names
    )


def _exact_value_sql(value: str) -> str:
    return f"IF(abs({value}) >= {_EXACT_LIMIT}, 0D, {value})"


def _excess(value: str) -> str:
    return f"IF(abs({value}) < {_EXACT_LIMIT}, 0D, ({value}) / {_EXCESS_UNIT})"


def _part_sums_sql(value: str, where: str | None) -> list[str]:
    """Return the SQL sum of each part. Millionths match a decimal cast, but only ambiguous values incur the cast."""
    int_part = f"CAST({_exact_value_sql(value)} AS BIGINT)"
    scaled = f"(({value}) - CAST({value} AS BIGINT)) * 1e6"
    millionths = f"""
        CASE WHEN abs({value}) >= {_EXACT_LIMIT} THEN 0
             WHEN abs({value}) < 1e9 AND abs({scaled} - rint({scaled})) < 0.25 THEN CAST(rint({scaled}) AS BIGINT)
             ELSE CAST((CAST({value} AS DECIMAL(25, 6)) - {int_part}) * 1000000 AS BIGINT) END"""
    parts = (
        f"{int_part} DIV 1000000000",
        f"{int_part} % 1000000000",
        millionths,
        _excess(value),
    )
    return [
        f"sum({part})" + (f" FILTER (WHERE {where})" if where else "") for part in parts
    ]


def _amount_from_parts(
    billions: str, units: str, millionths: str, excess: str
) -> Amount:
    return Amount(
        f"((CAST({billions} AS DECIMAL(19, 0)) * 1000000000 + {units}) * 1000000 + {millionths})",
        excess,
    )


def total(value: str, where: str | None = None) -> Amount:
    """Return the aggregate sum over the rows matching `where`, or null if none match."""
    return _amount_from_parts(*_part_sums_sql(value, where))


def totals(value: str, name: str, where: str | None = None) -> list[Column]:
    """Return the components of `total` as aliased aggregate columns."""
    return [
        part.alias(column)
        for column, part in total(value, where).as_columns(name).items()
    ]


def part_columns(name: str) -> list[str]:
    return [f"{name}_{part}" for part in _PARTS]


def part_totals(value: str, name: str, where: str | None = None) -> list[Column]:
    """Return the per-part aggregate sums underlying `total`, as stored in streaming state."""
    return [
        expr(f"{part} AS {column}")
        for part, column in zip(_part_sums_sql(value, where), part_columns(name))
    ]


def combine_parts(df: DataFrame) -> DataFrame:
    """Replace each set of `part_totals` columns with the columns of an amount."""
    for name in (
        column.removesuffix("_billions")
        for column in df.columns
        if column.endswith("_billions")
    ):
        parts = part_columns(name)
        df = df.withColumns(_amount_from_parts(*parts).as_columns(name)).drop(
            *parts[:-1]
        )
    return df
