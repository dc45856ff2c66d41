"""Column-level helpers built from Spark's own expressions."""

from ledgerscope.functions.numeric import (
    null_safe_equal_all,
    numpy_lerp,
    rint_round,
    safe_ratio,
)
from ledgerscope.functions.formatting import fixed_decimal_label

__all__ = [
    "fixed_decimal_label",
    "null_safe_equal_all",
    "numpy_lerp",
    "rint_round",
    "safe_ratio",
]
