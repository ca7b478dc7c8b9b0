"""The correction feed: deciding messages, merging into daily, lateness.

Every message names one observation key (id, date, element). A key's
deciding message is the one with the latest ``published_at``, ties broken
by the larger ``update_id``. Taking a maximum is associative, commutative
and idempotent, so delivery order, redelivered copies and re-running a
merge never change the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.columns import observation_date
from stationlab.operators.key_sets import among
from stationlab.session import materialize
from stationlab.sources.daily import RAW_COLUMNS

KEY = ["id", "date", "element"]
PAYLOAD = ["value", "measurement_flag", "quality_flag", "source_flag", "observation_time"]
MESSAGE_COLUMNS = KEY + ["update_id", "published_at", "action"] + PAYLOAD

def deciding_messages(updates: DataFrame) -> DataFrame:
    """One row per key holding its deciding message.

    The maximum of a struct led by (published_at, update_id) aggregates
    partially on each task, so a key with many messages never gathers them
    in one place.
    """
    latest = F.max(F.struct("published_at", "update_id", "action", *PAYLOAD)).alias("m")
    return (updates.groupBy(*KEY).agg(latest)
            .select(*KEY, "m.update_id", "m.published_at", "m.action", *[f"m.{c}" for c in PAYLOAD]))


def merge_decisions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine two tables of deciding messages into one (the later message wins)."""
    return deciding_messages(current.select(*MESSAGE_COLUMNS).unionByName(incoming.select(*MESSAGE_COLUMNS)))


def _by_correction(daily_raw: DataFrame, corrected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily rows that may have a key in ``corrected``, and all others, which need no shuffle to meet it."""
    return among(daily_raw.select(*RAW_COLUMNS), corrected, KEY)


def apply_decisions(daily_raw: DataFrame, decisions: DataFrame) -> DataFrame:
    """Daily rows with each decided key replaced by its message, or removed on delete.

    Keys without a message keep their rows unchanged, repeats included. ``decisions``
    should be a stored table, since it is read several times.
    """
    touched, untouched = _by_correction(daily_raw, decisions)
    replaced = decisions.where(F.col("action") != "delete").select(*RAW_COLUMNS)
    return untouched.unionByName(touched.join(decisions.select(*KEY), KEY, "left_anti")).unionByName(replaced)


def apply_daily_updates(daily_raw: DataFrame, updates: DataFrame) -> DataFrame:
    return apply_decisions(daily_raw, materialize(deciding_messages(updates), "deciding-messages"))


def observation_history(daily_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every observation, valid from ``valid_from`` until just before ``valid_to``.

    Rows of the uncorrected table have a null ``valid_from``, current ones a null
    ``valid_to``. Of a key's messages with the same time, the one with the largest
    ``update_id`` counts; redelivered copies count once.
    """
    moment = F.max(F.struct("update_id", "action", *PAYLOAD)).alias("m")
    messages = updates.groupBy(*KEY, "published_at").agg(moment).select(*KEY, "published_at", "m.*")
    following = F.lead("published_at").over(Window.partitionBy(*KEY).orderBy("published_at"))
    corrected = (messages.withColumn("valid_to", following).where(F.col("action") != "delete")
                 .select(*RAW_COLUMNS, "update_id", F.col("published_at").alias("valid_from"), "valid_to"))
    first = materialize(updates.groupBy(*KEY).agg(F.min("published_at").alias("valid_to")), "first-corrections")
    touched, untouched = _by_correction(daily_raw, first)
    original = touched.join(first, KEY, "left").unionByName(untouched, allowMissingColumns=True).select(
        *RAW_COLUMNS, F.lit(None).cast("long").alias("update_id"), F.lit(None).cast("timestamp").alias("valid_from"),
        "valid_to")
    return original.unionByName(corrected)


def daily_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The raw daily table as it stood at ``moment``, corrections of that moment included."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))
    return history.where(begun & lasting).select(*RAW_COLUMNS)


def update_feed_lateness(updates: DataFrame, late_days: int = 30) -> DataFrame:
    """Messages per UTC publication month, how many are late, and the worst lateness.

    The UTC calendar day comes from epoch seconds, so the result does not
    depend on the session time zone.
    """
    unique = updates.dropDuplicates(["update_id"])
    published_day = F.date_from_unix_date(F.floor(F.unix_seconds("published_at") / 86400).cast("int"))
    lateness = F.datediff(published_day, observation_date("date"))
    rows = unique.select(F.date_format(published_day, "yyyy-MM").alias("month"),
                         lateness.alias("lateness_days"))
    return (rows.groupBy("month")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("lateness_days") > late_days).alias("late_messages"),
                 F.max("lateness_days").alias("max_lateness_days")))
