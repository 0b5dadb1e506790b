"""Fixed-size data sketches that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 kB per sketch, with a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _LOG2_REGISTERS
    )
