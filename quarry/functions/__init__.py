"""Column expressions built from Spark's native functions (no Python UDFs)."""

from quarry.functions.columns import (
    array_pick,
    bucketize,
    capitalize,
    full_name,
    money,
    ratio,
    round_half_up_div,
    sorted_join,
)

__all__ = ["array_pick", "bucketize", "capitalize", "full_name", "money", "ratio", "round_half_up_div", "sorted_join"]
