"""Column expressions shared by the jobs; all are JVM built-ins, no Python UDFs."""

from wreckyard.functions.formats import (
    character_list,
    elapsed_days,
    isk_label,
    month_label,
    parse_event_time,
    period_label,
    round_half_up,
    wall_clock,
)

__all__ = [
    "character_list",
    "elapsed_days",
    "isk_label",
    "month_label",
    "parse_event_time",
    "period_label",
    "round_half_up",
    "wall_clock",
]
