"""Hilbert curve index of a grid cell, as a Spark SQL expression.

Bits are processed from most to least significant, as in Hamilton, "Compact Hilbert Indices"
(2006). The state tracks the corner at which the curve enters the current hypercube and the
rotation of its axes.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbook.llm.columns import let, long_array

MAX_DIMENSIONS = 8
MAX_INDEX_BITS = 62


def _gray_code(number: int) -> int:
    return number ^ (number >> 1)


def _entry_corner(step: int) -> int:
    return _gray_code((step - 1) & ~1) if step else 0


def _exit_axis(step: int) -> int:
    odd_step = (step - 1) | 1
    return (odd_step ^ (odd_step + 1)).bit_length() - 1 if step else 0


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell whose coordinates are integers below ``2**bits``."""
    dimensions = len(coordinates)
    if not (
        1 <= dimensions <= MAX_DIMENSIONS and 1 <= bits * dimensions <= MAX_INDEX_BITS
    ):
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions, in {MAX_INDEX_BITS} bits"
        )
    num_corners = 1 << dimensions
    step_by_corner = long_array(sorted(range(num_corners), key=_gray_code))
    entry_by_step = long_array(map(_entry_corner, range(num_corners)))
    axis_by_step = long_array(map(_exit_axis, range(num_corners)))

    def rotate_right(corner: Column, rotation: Column) -> Column:
        repeated_bits = corner * (num_corners + 1)
        return (
            F.call_function("shiftright", repeated_bits, rotation.cast("int"))
            % num_corners
        )

    def build_state(index: Column, entry: Column, rotation: Column) -> Column:
        fields = {"index": index, "entry": entry, "turn": rotation}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def encode_point(point: Column) -> Column:
        def update_state(state: Column, bit: Column) -> Column:
            corner = sum(
                F.getbit(point[axis], bit) * (1 << axis) for axis in range(dimensions)
            )
            step = step_by_corner[
                rotate_right(corner.bitwiseXOR(state["entry"]), state["turn"])
            ]
            entry = rotate_right(entry_by_step[step], dimensions - state["turn"])
            return build_state(
                state["index"] * num_corners + step,
                state["entry"].bitwiseXOR(entry),
                (state["turn"] + axis_by_step[step] + 1) % dimensions,
            )

        levels = F.sequence(F.lit(bits - 1), F.lit(0))
        return F.aggregate(
            levels, build_state(F.lit(0), F.lit(0), F.lit(0)), update_state
        )["index"]

    return let(F.array(*coordinates), encode_point)
