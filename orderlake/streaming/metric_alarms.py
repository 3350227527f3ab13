"""Threshold alarms evaluated continuously over a stream of metric points.

Spark's own event-time watermark decides when a period is over: it trails the
latest point seen by the allowed lateness.  A first windowed aggregation closes
each rule's statistic per period, a second one gathers the periods that an alarm
looks back on, and each state is emitted once, when the watermark passes its
period's end.  A point counts as long as its period is open, in whatever order
points arrive, so ``lateness`` must cover the disorder of the source; Spark drops
later points and counts them in the query's progress.

Periods whose whole look-back holds no point of any series are not emitted, since
nothing can alarm there; ``read_states`` fills them in.  When a bounded source is
exhausted, ``finish`` evaluates the periods still open in the state store, up to
the one holding the latest point, and the states then equal the batch evaluation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import monitoring
from orderlake.operators.joins import broadcast_if_small
from orderlake.session import quick_checkpoints
from orderlake.sources.tables import read_if_there
from orderlake.streaming.changes import TRIGGER_INTERVAL

STATE_COLUMNS = ["rule_name", "period_start", "value", "state"]
EMITTED_SCHEMA = ("rule_name string, period_s int, treat_missing_data string, period_start timestamp, "
                  "value double, state string")
#: How far points may trail the latest one unless the caller states the disorder of the source.
LATENESS = dt.timedelta(hours=1)
#: Parts of the state store.  Points are summed up before they are dealt out, so the state holds a few rows per rule.
STATE_PARTITIONS = 8
PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class AlarmPaths:
    root: str

    @property
    def states(self) -> str:
        return f"{self.root}/states"

    @property
    def closing(self) -> str:
        return f"{self.root}/closing-states"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _micros(seconds: Column) -> Column:
    return seconds.cast("bigint") * 1_000_000


def period_parts(points: DataFrame, rules: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Sum, count and maximum per rule and closed period; rows without a rule stand for the points of all series."""
    timed = points.withWatermark("ts", f"{int(lateness.total_seconds() * 1000)} milliseconds")
    wanted = monitoring.keyed_rules(rules).select("rule_name", *monitoring.SERIES_KEYS, "period_s")
    own = (monitoring.with_series(timed).join(broadcast_if_small(wanted), monitoring.SERIES_KEYS)
           .select("rule_name", "period_s", "ts", "value"))
    every = (timed.crossJoin(broadcast_if_small(rules.select("period_s").distinct()))
             .select(F.lit(None).cast("string").alias("rule_name"), "period_s", "ts", F.lit(None).cast("double").alias("value")))
    end = monitoring.period_start(F.col("ts"), F.col("period_s")) + F.make_dt_interval(secs=F.col("period_s"))
    # The period's end takes over the event-time mark of ``ts``, so a period closes once the watermark passes it.
    mark = timed.schema["ts"].metadata
    return (own.unionByName(every).select("rule_name", "period_s", end.alias("period_end", metadata=mark), "value")
            .groupBy("rule_name", "period_s", "period_end")
            .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"), F.max("value").alias("_max")))


def period_states(parts: DataFrame, rules: DataFrame, mark: dict) -> DataFrame:
    """The state of each period from the closed periods it looks back on (``mark``: the event-time mark)."""
    own = broadcast_if_small(rules.select("rule_name", F.col("period_s").alias("_step"), "statistic", "evaluation_periods",
                                          "threshold", "treat_missing_data"))
    parts = parts.withColumnRenamed("rule_name", "_of")
    seen = parts.join(own, (F.col("period_s") == F.col("_step")) & (F.col("_of").isNull() | (F.col("_of") == F.col("rule_name"))))
    value = F.when(F.col("_of").isNotNull(), monitoring.statistic_value(F.col("statistic")))
    looking = seen.withColumn("_v", value).withColumn(
        "_back", F.explode(F.sequence(F.lit(0), F.col("evaluation_periods") - 1)))
    target = F.col("period_end") + F.make_dt_interval(secs=F.col("_back") * F.col("period_s"))
    settings = ["rule_name", "period_s", "evaluation_periods", "treat_missing_data"]
    return (looking.select(*settings, "threshold", "_back", "_v", target.alias("target_end", metadata=mark))
            .groupBy(*settings, "target_end")
            .agg(F.count("_v").alias("_present"), F.count_if(F.col("_v") > F.col("threshold")).alias("_breaching"),
                 F.max(F.when(F.col("_back") == 0, F.col("_v"))).alias("value"))
            .select("rule_name", "period_s", "treat_missing_data",
                    (F.col("target_end") - F.make_dt_interval(secs=F.col("period_s"))).alias("period_start"), "value",
                    monitoring.alarm_state(F.col("_present"), F.col("_breaching")).alias("state")))


def start_metric_alarms(stream: DataFrame, rules: DataFrame, root: str, lateness: dt.timedelta = LATENESS,
                        available_now: bool = False):
    """Start the streaming alarm evaluation over metric points; returns the running query."""
    paths = AlarmPaths(root.rstrip("/"))
    rules = rules.cache()
    parts = period_parts(stream, rules, lateness)
    states = period_states(parts, rules, parts.schema["period_end"].metadata)
    # A batch closes few periods, so one file holds them.
    writer = (states.repartition(1).writeStream.format("parquet").outputMode("append")
              .option("path", paths.states).option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER_INTERVAL)
    # A query keeps the settings that its session had at the start.
    conf = stream.sparkSession.conf
    before = conf.get(PARTITIONS_CONF)
    conf.set(PARTITIONS_CONF, STATE_PARTITIONS)
    try:
        with quick_checkpoints(stream.sparkSession, paths.checkpoint):
            return writer.start()
    finally:
        conf.set(PARTITIONS_CONF, before)


def _open_parts(spark: SparkSession, paths: AlarmPaths) -> DataFrame:
    """The parts of periods that are still open, from the state store of the first aggregation."""
    for operator in (0, 1):
        state = spark.read.format("statestore").option("operatorId", operator).load(paths.checkpoint)
        if "period_end" in state.schema["key"].dataType.names:
            break
    start = F.unix_micros("key.period_end") - _micros(F.col("key.period_s"))
    return state.select("key.rule_name", "key.period_s", start.alias("_p"), F.col("value.sum").alias("_sum"),
                        F.col("value.count").alias("_n"), F.col("value.max").alias("_max"))


def finish(spark: SparkSession, root: str, rules: DataFrame) -> None:
    """After a bounded source is exhausted: evaluate every remaining period up to the one holding the latest point."""
    paths = AlarmPaths(root.rstrip("/"))
    if read_if_there(spark, paths.states, EMITTED_SCHEMA) is None:
        return
    parts = _open_parts(spark, paths)
    emitted = spark.read.schema(EMITTED_SCHEMA).parquet(paths.states).withColumn("_p", F.unix_micros("period_start"))
    values = (monitoring.rule_period_values(parts.where("rule_name IS NOT NULL"), rules)
              .unionByName(emitted.where("value IS NOT NULL").select("rule_name", "_p", "value")))
    span = parts.where("rule_name IS NULL").groupBy("period_s").agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    last = emitted.groupBy("rule_name").agg(F.max("_p").alias("_last"))
    step = _micros(F.col("period_s"))
    begin = F.coalesce(F.col("_last") + step, F.col("_lo"))
    grid = (rules.join(span, "period_s").join(last, "rule_name", "left")
            .select("rule_name", "period_s", "evaluation_periods", "threshold", "treat_missing_data",
                    F.explode(F.sequence(begin, F.col("_hi"), step)).alias("_p")))
    states = monitoring.alarm_states(values, grid)
    states.select("rule_name", "period_s", "treat_missing_data", "period_start", "value", "state").write.mode(
        "overwrite").parquet(paths.closing)


def read_states(spark: SparkSession, root: str) -> DataFrame:
    """The states of all periods up to the last one evaluated of each rule."""
    paths = AlarmPaths(root.rstrip("/"))
    emitted = spark.read.schema(EMITTED_SCHEMA).parquet(paths.states)
    closing = read_if_there(spark, paths.closing, EMITTED_SCHEMA)
    if closing is not None:
        emitted = emitted.unionByName(closing)
    step = F.make_dt_interval(secs=F.col("period_s"))
    every = (emitted.groupBy("rule_name", "period_s")
             .agg(F.min("period_start").alias("_lo"), F.max("period_start").alias("_hi"),
                  F.max("treat_missing_data").alias("_missing"))
             .select("rule_name", "_missing", F.explode(F.sequence("_lo", "_hi", step)).alias("period_start")))
    silent = F.when(F.col("_missing") == "notBreaching", "OK").otherwise("INSUFFICIENT_DATA")
    return (every.join(emitted, ["rule_name", "period_start"], "left")
            .withColumn("state", F.coalesce("state", silent)).select(*STATE_COLUMNS))
