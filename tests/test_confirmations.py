"""Test that packed confirmations identify exactly which ticks were and were not confirmed."""

import random
from datetime import timedelta

from pyspark.sql import functions as F
from oddspulse.functions.time import EPOCH, HOUR
from oddspulse.operators.confirmations import pack_hours, unpack_hours
from oddspulse.operators.merge import with_update_arrival
from oddspulse.schemas import TICK_UPDATE
from tests.support import NOW, assert_same, at, frame, market, rows, tick, update


def make_confirmations(spark, records):
    updates = [
        update(update_id, update_id, {"market_uid": uid, "ts": ts})
        for uid, ts, update_id in records
    ]
    return with_update_arrival(frame(spark, TICK_UPDATE, updates))


def test_pack_hours_round_trips_unaligned_cross_midnight_and_pre_epoch_timestamps(
    spark,
):
    rng = random.Random(1)
    offsets = [timedelta(0), timedelta(microseconds=1), timedelta(minutes=59)]
    times = [
        start + hour * HOUR + offset
        for start in (NOW, EPOCH)
        for hour in range(-30, 30)
        for offset in offsets
    ]
    records = [
        (uid, ts, update_id)
        for uid in "ab"
        for update_id in (1, 2)
        for ts in rng.sample(times, 250)
    ]
    packed_df = pack_hours(make_confirmations(spark, records))
    assert_same(
        rows(unpack_hours(packed_df).select("market_uid", "ts", "arrival.id")), records
    )
    assert packed_df.count() == len(
        {(uid, ts.replace(hour=0), update_id) for uid, ts, update_id in records}
    )


def test_row_with_null_hours_unpacks_to_its_own_timestamp(spark):
    null_hours_df = make_confirmations(spark, [("a", at(5), 1)]).withColumn(
        "hours", F.lit(None).cast("int")
    )
    assert rows(unpack_hours(null_hours_df), "ts") == [(at(5),)]
