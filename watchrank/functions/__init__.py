"""Column expressions shared by the operators: Sunday-based weeks, watch
ratios and ages in whole days. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from watchrank.functions.measures import age_days, watch_ratio
from watchrank.functions.weeks import sunday_week, week_upto, week_equals

__all__ = ["age_days", "watch_ratio", "sunday_week", "week_upto", "week_equals"]
