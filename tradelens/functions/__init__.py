"""Column expressions shared by the analyses."""

from tradelens.functions.columns import (
    clamp_scale,
    min_upper,
    positive_log10,
    ratio,
    rounded_ratio,
    starts_with_any,
)

__all__ = ["clamp_scale", "min_upper", "positive_log10", "ratio",
           "rounded_ratio", "starts_with_any"]
