"""Order-independent, bitwise reproducible sums of doubles.

Floating-point addition rounds at every step, so a plain sum depends on partitioning and batching.
Here each value is split exactly into three integer multiples of fixed powers of two. These parts
are summed as integers and rounded only when recombined.

This covers zero and all magnitudes from 2**-10 to 2**10. Anything the integers cannot represent,
such as the low bits of a smaller value, a larger value or NaN, is summed as a double residual
rather than discarded. Values up to 1 can be added four trillion times without overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point scale factor for each integer part.
UNITS = {"coarse": 2.0**20, "middle": 2.0**41, "fine": 2.0**62}
MAX_SPLIT_VALUE = 2.0**10


def part_types(name: str) -> dict[str, str]:
    """Return the column names and types for a sum. Column ``name`` holds the residual."""
    return {name: "double"} | {f"{name}_{part}": "long" for part in UNITS}


def split_for_sum(name: str, value: Column, weight: Column) -> dict[str, Column]:
    """Split ``value`` into parts to sum separately, each multiplied by an integer ``weight``."""
    in_range = F.abs(value) <= MAX_SPLIT_VALUE
    residual = F.when(in_range, value).otherwise(0.0)
    parts = {}
    for part, scale in UNITS.items():
        quantized = (residual * scale).cast("long")
        parts[f"{name}_{part}"] = quantized * weight
        residual = residual - quantized * (1 / scale)
    return {name: F.when(in_range, residual).otherwise(value) * weight} | parts


def combine_sum_parts(name: str) -> Column:
    """Combine the aggregated parts into the final sum, which is null if all values were null."""
    total = F.col(name)
    for part, scale in reversed(UNITS.items()):
        total = total + F.zeroifnull(f"{name}_{part}") * (1 / scale)
    return total
