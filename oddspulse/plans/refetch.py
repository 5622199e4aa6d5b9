"""Find markets and ticks to refetch because regular polling no longer returns them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from oddspulse.functions.time import DAY
from oddspulse.operators import confirmations
from oddspulse.operators.payloads import DEFAULT_VENDOR
from oddspulse.plans.changes import confirmation_spec
from oddspulse.plans.listings import MARKET_CONFIRMATION
from oddspulse.sources.store import Store

REFETCH_LOOKBACK = 7 * DAY


def unlisted_markets(
    store: Store,
    now: datetime,
    vendor: str = DEFAULT_VENDOR.name,
    stale_after: timedelta = DAY,
) -> DataFrame:
    """Return the vendor's open markets not received for longer than `stale_after`, each with its last delivery."""
    markets = store.markets.snapshot()
    market_confirmations = markets.companion(MARKET_CONFIRMATION).read()
    return confirmations.unlisted_markets(
        markets.read(), market_confirmations, vendor, now, stale_after
    )


def provisional_ticks(
    store: Store, now: datetime, lookback: timedelta = REFETCH_LOOKBACK
) -> DataFrame:
    """Return the ticks in the `lookback` window before `now` that were last received before their hour ended."""
    ticks = store.ticks.snapshot()
    packed_confirmations = ticks.companion(confirmation_spec(ticks.spec)).read_range(
        now - lookback - DAY, now
    )
    return confirmations.provisional_ticks(
        ticks.read_range(now - lookback, now),
        confirmations.unpack_hours(packed_confirmations),
        now,
    )
