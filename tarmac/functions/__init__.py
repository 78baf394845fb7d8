"""Column expressions shared by the jobs; all of them run inside the JVM."""

from tarmac.functions.columns import (
    completed,
    departure_hour,
    integer_text,
    is_all_digits,
    description_part,
    trim_blank,
)
from tarmac.functions.delay import (
    DELAY_STAT_COLUMNS,
    delay_stat_aggs,
    mean_delay,
    sd_delay,
    score,
)
from tarmac.functions.text import carrier_report_line, route_report_line, airport_report_line

__all__ = [
    "completed", "departure_hour", "integer_text", "is_all_digits", "description_part", "trim_blank",
    "DELAY_STAT_COLUMNS", "delay_stat_aggs", "mean_delay", "sd_delay", "score",
    "carrier_report_line", "route_report_line", "airport_report_line",
]
