"""Human-readable formatting of byte counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbook.functions.numeric import ColumnOrName, column

# Units in powers of 1024, and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
UNIT_LIMIT = 10 * 1024


def format_size(size: ColumnOrName) -> Column:
    """Format a byte count, e.g. ``10239 bytes`` or ``10 kB``, rounding half away from zero."""
    decimal_size = column(size).cast("decimal(20, 0)")
    candidates = []
    for power, unit in enumerate(SIZE_UNITS):
        amount = F.round(decimal_size / F.lit(1024**power)).cast("long")
        text = F.concat(amount.cast("string"), F.lit(f" {unit}"))
        is_largest = unit == SIZE_UNITS[-1]
        candidates.append(
            text if is_largest else F.when(F.abs(amount) < UNIT_LIMIT, text)
        )
    return F.coalesce(*candidates)
