"""Column-level helpers: pure `Column -> Column` expressions that stay inside codegen."""

from bookline.functions.columns import (
    event_time,
    is_finite,
    minute_of,
    off_grid,
    epoch_seconds,
)

__all__ = ["event_time", "is_finite", "minute_of", "off_grid", "epoch_seconds"]
