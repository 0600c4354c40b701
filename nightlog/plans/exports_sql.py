"""Expected-result SQL (DuckDB dialect) for the exports: the rows written."""

from nightlog.plans.sky_sql import MONDAY_WEEKS, MONDAY_WEEKS_LITERAL

WEEKLY_EXPORT = MONDAY_WEEKS
YEARLY_EXPORT = MONDAY_WEEKS
WEEKLY_EXPORT_NAMED = f"SELECT *, adjusted_week AS week FROM ({MONDAY_WEEKS_LITERAL})"
