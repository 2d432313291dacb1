"""Structured Streaming jobs over extract files arriving in a landing folder."""

from crashlens.streaming.condition_overlap import read_conditions, read_overlap, update_summaries
from crashlens.streaming.current_answers import read_all_arriving, read_current_answers, update_answers
from crashlens.streaming.report_log import (
    count_crash_hours,
    count_weekly_states,
    read_crash_hours,
    read_register,
    read_weekly_states,
    update_register,
)

__all__ = [
    "count_crash_hours",
    "count_weekly_states",
    "read_all_arriving",
    "read_conditions",
    "read_crash_hours",
    "read_current_answers",
    "read_overlap",
    "read_register",
    "read_weekly_states",
    "update_answers",
    "update_register",
    "update_summaries",
]
