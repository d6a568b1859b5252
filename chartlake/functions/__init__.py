"""Column functions: zone-free time formatting, text parsing, JSON checks, units."""

from chartlake.functions.numeric import duration_minutes, duration_hundredths
from chartlake.functions.time import (
    day_label, snapshot_date, stamp_text, text_to_stamp, week_start,
)

__all__ = [
    "day_label", "duration_hundredths",
    "duration_minutes",
     "snapshot_date",
    "stamp_text", "text_to_stamp", "week_start",
]
