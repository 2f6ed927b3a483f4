"""Column expressions: local calendar, rounding and JSON helpers."""

from gridlens.functions.numeric import stable_round, zero_safe_divide
from gridlens.functions.time import (
    date_to_epoch_ms, day_hours, epoch_ms_to_instant, local_date, local_hour,
    local_wall_clock, utc_offset_minutes,
)

__all__ = [
    "date_to_epoch_ms", "day_hours", "epoch_ms_to_instant", "local_date", "local_hour",
    "local_wall_clock", "stable_round", "utc_offset_minutes", "zero_safe_divide",
]
