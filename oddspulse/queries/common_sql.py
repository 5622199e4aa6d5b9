"""DuckDB SQL fragments shared by the `*_sql` modules."""

NOW = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
RANK = (
    "row_number() OVER (PARTITION BY run_at ORDER BY trend_score DESC, market_uid)::INT"
)
QUESTION_WORDS = r"regexp_extract_all(lower(question), '[\pL\pN]+')"


def utc_date(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_midnight(timestamp: str) -> str:
    return f"({utc_date(timestamp)}::TIMESTAMP AT TIME ZONE 'UTC')"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def clamp(value: str, low: str, high: str) -> str:
    return f"least(greatest(coalesce({finite_or_null(value)}, 0), {low}), {high})"


def ratio_change(current: str, baseline: str) -> str:
    return f"nullif({current}, 0) / nullif({baseline}, 0) - 1"
