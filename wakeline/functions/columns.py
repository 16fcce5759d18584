"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, floor, lit, sequence, struct

Operand = Column | str | float


def as_column(value: Operand) -> Column:
    """Convert ``value`` to a Column, treating strings as column names and numbers as literals."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def record(**fields: Operand) -> Column:
    """Build a struct from the named fields, preserving their order."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_cell_range(low: Column, high: Column, width: float) -> Column:
    """Explode ``[low, high]`` into the indices of the cells of size ``width`` that it overlaps."""
    return explode(sequence(floor(low / width), floor(high / width)))


def to_scaled_integer(value: Operand, decimals: int) -> Column:
    """Scale ``value`` by ``10**decimals`` and round to an integer, with ties toward positive infinity."""
    return floor(as_column(value) * float(10**decimals) + 0.5)
