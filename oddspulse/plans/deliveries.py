"""Incoming rows are checked and written to the shared folder once, and counted while they are written.

The counts tell the later steps which dates and buckets to read, whether a join side is small enough to
broadcast, and whether there is anything to quarantine. None of that takes a job of its own.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from oddspulse.functions.time import DAY, EPOCH, utc_date
from oddspulse.sources.layout import market_slot
from oddspulse.sources.scratch import materialize_observed


@dataclass(frozen=True)
class Footprint:
    """How many rows there are, and on which UTC dates and market slots. Both sets are bounded."""

    row_count: int
    dates: set[date]
    slots: set[int]

    @staticmethod
    def aggregate(time: str, counted: Column) -> Column:
        """What `of` needs to know about the rows that are `counted`."""
        return F.struct(
            F.count_if(counted),
            _collect_epoch_days(time, counted),
            F.collect_set(F.when(counted, market_slot())),
        )

    @classmethod
    def of(cls, aggregated: Row) -> "Footprint":
        row_count, days, slots = aggregated
        return cls(row_count, _epoch_days_to_dates(days), set(slots))


@dataclass(frozen=True)
class Delivery:
    """Checked `rows`, where the accepted ones lie, how many were refused for each reason, and when those arrived."""

    rows: DataFrame
    accepted: Footprint
    rejects: Counter[str]
    reject_dates: set[date]

    def without(self, reason: str) -> "Delivery":
        """The delivery without the rows that were refused for one reason."""
        rejects = Counter(
            {other: count for other, count in self.rejects.items() if other != reason}
        )
        return replace(
            self,
            rows=self.rows.filter(~F.col("reason").eqNullSafe(reason)),
            rejects=rejects,
        )

    def with_rejects_of(self, other: "Delivery") -> "Delivery":
        """The delivery together with the refused rows of another."""
        rows = self.rows.unionByName(
            other.rows.filter(F.col("reason").isNotNull()), allowMissingColumns=True
        )
        return Delivery(
            rows,
            self.accepted,
            self.rejects + other.rejects,
            self.reject_dates | other.reject_dates,
        )

    def counts(self, name: str) -> Counter[str]:
        """The number of accepted rows under `name`, and of refused ones under their reasons."""
        return Counter({name: self.accepted.row_count}) + self.rejects


def stage_delivery(
    checked: DataFrame, reasons: Sequence[str], time: str, arrived: str
) -> Delivery:
    """Materialise rows that have a `reason`. Accepted ones are dated by `time`, and refused ones by `arrived`."""
    reason = F.col("reason")
    rows, seen = materialize_observed(
        checked,
        accepted=Footprint.aggregate(time, reason.isNull()),
        rejects=F.array(*(F.count_if(reason == name) for name in reasons)),
        reject_days=_collect_epoch_days(arrived, reason.isNotNull()),
    )
    rejects = Counter(
        {name: count for name, count in zip(reasons, seen.rejects) if count}
    )
    return Delivery(
        rows,
        Footprint.of(seen.accepted),
        rejects,
        _epoch_days_to_dates(seen.reject_days),
    )


def _collect_epoch_days(time: str, counted: Column) -> Column:
    return F.collect_set(F.when(counted, F.unix_date(utc_date(time))))


def _epoch_days_to_dates(days: Iterable[int]) -> set[date]:
    return {EPOCH.date() + day * DAY for day in days}
