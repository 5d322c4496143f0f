"""Sensors that fall silent while the readings of others show that time has moved on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordered import OrderedScan
from tidewater.session import materialized

_END = 2**63 - 1


def silence_alerts(batch: DataFrame, known: DataFrame, timeout: int = 21_600, delay: int = 3) -> tuple[DataFrame, DataFrame]:
    """Alerts of one batch of readings, and what to know about each sensor before the next.

    ``batch`` has ``seq, sensor_id, ts, arrival_time``, all after earlier batches (copies change nothing); ``known`` has the
    result for earlier ones: ``sensor_id, last_ts, alerted``. A sensor is silent once the latest event time of all sensors
    less ``delay`` seconds exceeds its own latest, ``last_ts``, by more than ``timeout``. It is reported once for each
    ``last_ts``, at the reading (``alert_seq, alerted_at``) that showed it. The second result may hold several rows a
    sensor; the greatest ``last_ts`` counts, alerted if any row of it is.
    """
    # What was known comes before the batch, and before readings of the same event time.
    rows = batch.select("sensor_id", "ts", "seq", "arrival_time", F.lit(False).alias("alerted")).unionByName(known.select(
        "sensor_id", F.col("last_ts").alias("ts"), F.lit(-1).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("arrival_time"), "alerted"))
    latest = F.struct("ts", (-F.col("seq")).alias("before"), "arrival_time", "alerted")

    # A sensor's latest event time holds until a reading with a greater one; the last holds on.
    scan = OrderedScan(rows, ["sensor_id"], ["seq"])
    placed = scan.attach(scan.prior_totals(latest=(F.max(latest), "max")))
    held = placed.select("sensor_id", F.col("seq").alias("until"), "ts", F.greatest(
        F.max(latest).over(scan.before()), F.col("prior_latest")).alias("last")).where("ts > last.ts").drop("ts")
    last = rows.groupBy("sensor_id").agg(F.max(latest).alias("last"))
    held = held.unionByName(last.withColumn("until", F.lit(_END))).where("not last.alerted")

    # Whole hours tell of nearly all that nothing went far enough ahead of them in that time.
    ahead = Window.orderBy(F.desc("hour")).rangeBetween(Window.unboundedPreceding, -((timeout + delay) // 3600))
    hours = rows.groupBy(F.floor(F.col("ts") / 3600).alias("hour")).agg(F.min("seq").alias("first"))
    hours = hours.select("hour", F.min("first").over(ahead).alias("passed"))
    maybe = held.join(hours, F.floor(F.col("last.ts") / 3600) == F.col("hour")).where("passed < until")
    maybe = materialized(maybe.select("sensor_id", "last", "until"), "silent")

    # For the others: the first reading of all that are later than the limit.
    seconds = rows.groupBy("ts").agg(F.min("seq").alias("seq"), F.min_by("arrival_time", "seq").alias("at"))
    limits = maybe.select((F.col("last.ts") + timeout + delay).alias("ts"), F.lit(1).alias("limit"), F.struct(*maybe.columns).alias("sensor"))
    line = seconds.select("ts", F.lit(0).alias("limit"), F.struct("seq", "at").alias("reading")).unionByName(limits, allowMissingColumns=True)
    scan = OrderedScan(line, [], ["ts", "limit"], position="ts")
    placed = scan.attach(scan.prior_totals(following=True, reading=(F.min("reading"), "min")))
    shown = placed.select("limit", "sensor", F.least(F.min("reading").over(scan.after()), F.col("prior_reading")).alias("shown")).where(
        "limit = 1 and shown is not null")
    # A reading that arrives long after its time shows the silence itself.
    own = F.struct((-F.col("sensor.last.before")).alias("seq"), F.col("sensor.last.arrival_time").alias("at"))
    alerts = shown.select("sensor", F.greatest("shown", own).alias("shown")).where("shown.seq < sensor.until").select(
        "sensor.sensor_id", F.col("sensor.last.ts").alias("last_ts"), F.col("shown.seq").alias("alert_seq"), F.col("shown.at").alias("alerted_at"))
    alerts = materialized(alerts, "alerts")
    state = last.select("sensor_id", F.col("last.ts").alias("last_ts"), F.col("last.alerted").alias("alerted"))
    return alerts, state.unionByName(alerts.select("sensor_id", "last_ts", F.lit(True).alias("alerted")))
