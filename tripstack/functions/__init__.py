"""Column expressions shared by the operators (all built-in Spark functions)."""

from tripstack.functions.columns import (
    cents,
    date_parts,
    dollars,
    duration_minutes,
    format_grouped,
    instant_wall_clock,
    round_half_even_2,
    seconds_between,
    wall_clock_instant,
)

__all__ = [
    "cents",
    "date_parts",
    "dollars",
    "duration_minutes",
    "format_grouped",
    "instant_wall_clock",
    "round_half_even_2",
    "seconds_between",
    "wall_clock_instant",
]
