"""Maintain the daily category rollup and the momentum index.

Both tables have one row per day and category. They stay small, so they are not partitioned.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.time import (
    DAY,
    HOUR,
    MICROSECOND,
    as_utc,
    dates_between,
    timestamp_literal,
    midnight,
    is_on_dates,
)
from oddspulse.operators.rollups import (
    AVERAGED_COLUMNS,
    category_daily,
    category_index,
    momentum_start_date,
)
from oddspulse.operators.serving import (
    DEFAULT_DAYS,
    MAX_DAYS,
    get_category_momentum,
    require_range,
)
from oddspulse.schemas import TableSpec
from oddspulse.sources.store import Store

REFRESH_LOOKBACK = 7 * DAY
REFRESH_LAG = HOUR

CATEGORY_DAILY = TableSpec(
    "category_daily",
    {
        "day": "timestamp",
        "category": "string",
        **{f"avg_{column}": "double" for column in AVERAGED_COLUMNS},
    },
    key=("day", "category"),
    time="day",
)

CATEGORY_INDEX = TableSpec(
    "category_index",
    {
        "category": "string",
        "date": "date",
        **dict.fromkeys(("momentum_7d", "avg_dvol_24h", "avg_dprice_24h"), "double"),
    },
    key=("category", "date"),
)


def get_refresh_dates(now: datetime) -> list[date]:
    """Return the complete UTC days between seven days and one hour before `now`."""
    now = as_utc(now)
    start_date = (now - REFRESH_LOOKBACK - MICROSECOND).date() + DAY
    return dates_between(start_date, (now - REFRESH_LAG).date() - DAY)


def refresh_days(
    store: Store, scores: DataFrame, markets: DataFrame, days: Collection[date]
) -> None:
    """Recompute the rollup for `days`, dropping groups that no longer exist. Other days are unchanged."""
    if not days:
        return
    # The range predicate is pushed down to the Parquet scan, which the date list filter cannot be.
    in_range = (F.col("run_at") >= timestamp_literal(midnight(min(days)))) & (
        F.col("run_at") < timestamp_literal(midnight(max(days)) + DAY)
    )
    filtered_scores = scores.filter(in_range & is_on_dates("run_at", days))
    store.table(CATEGORY_DAILY).replace_dates(
        days, category_daily(filtered_scores, markets)
    )
    store.bookmark(CATEGORY_DAILY.name).set(
        max(_get_rollup_watermark(store), *days).isoformat()
    )


def refresh_rollups(store: Store, now: datetime) -> None:
    """Refresh the last week of the rollup, backfill missing complete days, and rebuild the index."""
    window = get_refresh_dates(now)
    existing_dates = set(store.table(CATEGORY_DAILY).dates())
    days = {
        *window,
        *(
            day
            for day in store.scores.dates()
            if day <= window[-1] and day not in existing_dates
        ),
    }
    refresh_days(store, store.scores.read(days), store.markets.read(), days)
    store.table(CATEGORY_INDEX).overwrite(
        category_index(store.table(CATEGORY_DAILY).read())
    )


def read_category_momentum(
    store: Store, today: date, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Compute category momentum from the rollup and the scores after its watermark. Nothing is written."""
    require_range("days", days, MAX_DAYS)
    start_date = momentum_start_date(today, days)
    watermark = _get_rollup_watermark(store)
    rollup = store.table(CATEGORY_DAILY).read(dates_between(start_date, watermark))
    recent_scores = store.scores.read(
        [day for day in store.scores.dates() if day > watermark and day >= start_date]
    )
    return get_category_momentum(
        category_index(
            rollup.union(category_daily(recent_scores, store.markets.read()))
        ),
        today,
        days,
    )


def _get_rollup_watermark(store: Store) -> date:
    return date.fromisoformat(
        store.bookmark(CATEGORY_DAILY.name).get(date.min.isoformat())
    )
