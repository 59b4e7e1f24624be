"""Sessions of one account that are open at the same time.

Starts and ends are sorted as events over all accounts and cut into ranges, so the events
of a very busy account spread over many tasks. Running counts start anew in each range;
an account that began in an earlier range gets that range's totals added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wayfarer.session import materialize


def running_counts(events: DataFrame, key: str, order: list[str], counts: dict[str, F.Column]) -> DataFrame:
    """Add running totals of ``counts`` per ``key`` in the given order.

    Events that tie in ``order`` must be alike in ``counts``; they share a range.
    """
    ranged = materialize(events.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()), "ranged-events")
    totals = ranged.groupBy(key, "_range").agg(*[F.sum(c).alias(f"_{name}") for name, c in counts.items()])
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_range", *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in counts])
    # Only the first key of a range can have begun before it: one row per range at most.
    carried = F.broadcast(carried.where(F.greatest(*[F.col(f"_{name}") for name in counts]).isNotNull()))
    inside = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({name: F.sum(c).over(inside) for name, c in counts.items()})
    return local.join(carried, [key, "_range"], "left").withColumns(
        {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in counts}).drop("_range", *[f"_{n}" for n in counts])


def simultaneous_sessions(sessions: DataFrame) -> DataFrame:
    """Accounts with at least two sessions open at one moment.

    ``sessions`` has user_id, session_id, start and end. Rows of one session are merged from
    their earliest start to their latest end, which no longer counts as open. Returns
    user_id, sessions, overlapping_sessions, peak_sessions and peak_start.
    """
    merged = (sessions.where("user_id is not null and session_id is not null and end > start")
              .groupBy("user_id", "session_id").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    # Ends sort before starts of the same moment.
    events = merged.select("user_id", "session_id", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("opens")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("opens")))))
    counted = running_counts(events, "user_id", ["at", "opens"],
                             {"started": F.col("opens"), "ended": 1 - F.col("opens")})
    # More have started before this one's end than had ended by its start: itself and others.
    started, ended = F.max(F.when(F.col("opens") == 0, F.col("started"))), F.max(F.when(F.col("opens") == 1, F.col("ended")))
    fullest = F.struct((F.col("ended") - F.col("started")).alias("minus_open"), F.col("at"))
    per_session = counted.groupBy("user_id", "session_id").agg(
        (started - ended > 1).alias("overlaps"), F.min(F.when(F.col("opens") == 1, fullest)).alias("fullest"))
    return (per_session.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("overlaps").alias("overlapping_sessions"),
        F.min("fullest").alias("fullest")).where("overlapping_sessions > 0")
        .select("user_id", "sessions", "overlapping_sessions",
                (-F.col("fullest.minus_open")).cast("long").alias("peak_sessions"), F.col("fullest.at").alias("peak_start")))
