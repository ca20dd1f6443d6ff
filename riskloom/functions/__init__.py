"""Column expressions used by the operators."""

from riskloom.functions.scalars import (
    as_money, cycle_position, date_parts, haversine_km, in_positions, outcome_text,
    percent, ratio_or_zero, round_half_up, utc_date, utc_timestamp,
)

__all__ = ["as_money", "cycle_position", "date_parts", "haversine_km", "in_positions", "outcome_text",
           "percent", "ratio_or_zero", "round_half_up", "utc_date", "utc_timestamp"]
