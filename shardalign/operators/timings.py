"""Operators over the timing log of the download, inference and reorder runs.

``stage_log`` has one row per stage event (``run_id, stage, item, attempt,
worker, seconds, message, started_at, logged_at``); ``runs`` has one row per job
run with its wall-clock span.  Exact repeats of a log row count once.  Every
operator is a grouped aggregate with map-side combining; ``runs`` is joined
last and left to the optimizer, which broadcasts it from its file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILE_ACCURACY = 10_000
# A log event that reaches the log more than this many seconds after its stage
# ended is late.
LATE_SECONDS = 3600
# The stage that ends a successful reorder of one input pair.
FINAL_STAGE = "upload"


def distinct_events(log: DataFrame) -> DataFrame:
    """The log with exact repeats removed."""
    return log.distinct()


def seconds_between(start: str, end: str) -> F.Column:
    """Seconds from ``start`` to ``end``, exact to the microsecond and free of time-zone rules."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1_000_000.0)


def _wall(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", seconds_between("started_at", "ended_at").alias("wall_seconds"))


def stage_timings(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and stage: events, total and mean seconds, and share of the run's wall time.

    Only events with a duration count.  The share divides by wall time, so
    parallel workers can push it above 1; it is null for a stopped or unknown run.
    """
    ev = distinct_events(log).filter(F.col("seconds").isNotNull())
    s = ev.groupBy("run_id", "stage").agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("total_seconds"))
    s = s.join(_wall(runs), "run_id", "left")
    return s.select(
        "run_id",
        "stage",
        F.col("n").cast("bigint"),
        "total_seconds",
        (F.col("total_seconds") / F.col("n")).alias("mean_seconds"),
        (F.col("total_seconds") / F.col("wall_seconds")).alias("fraction"),
    )


def run_wall_times(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: wall time, busy time, items handled, failed attempts and events cut short."""
    ev = distinct_events(log)
    failed = F.when(F.col("message").isNotNull(), F.struct("item", "attempt"))
    s = ev.groupBy("run_id").agg(
        F.sum("seconds").alias("busy"),
        F.countDistinct("item").alias("n_items"),
        F.countDistinct(failed).alias("n_failed_attempts"),
        F.count(F.when(F.col("seconds").isNull(), 1)).alias("n_cut"),
    )
    r = runs.select("run_id", "job", "status").join(_wall(runs), "run_id")
    j = r.join(s, "run_id", "left")
    return j.select(
        "run_id",
        "job",
        "status",
        "wall_seconds",
        F.coalesce("busy", F.lit(0.0)).alias("busy_seconds"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("n_failed_attempts", F.lit(0)).cast("bigint").alias("n_failed_attempts"),
        F.coalesce("n_cut", F.lit(0)).cast("bigint").alias("n_cut"),
    )


def reorder_events(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct log events of reorder runs (the run ids are few, so the join is a broadcast)."""
    ids = runs.filter(F.col("job") == "reorder").select("run_id")
    return distinct_events(log).join(ids, "run_id", "left_semi")


def _succeeded() -> F.Column:
    return (F.col("stage") == FINAL_STAGE) & F.col("seconds").isNotNull() & F.col("message").isNull()


def retry_stats(log: DataFrame, runs: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per reorder run and input pair: attempts, success, whether it gave up, and the last error."""
    ev = reorder_events(log, runs)
    last = F.max(F.when(F.col("message").isNotNull(), F.struct("attempt", "started_at", "message")))
    s = ev.groupBy("run_id", "item").agg(
        F.max("attempt").alias("n_attempts"),
        F.coalesce(F.max(_succeeded()), F.lit(False)).alias("succeeded"),
        last.alias("_last"),
    )
    return s.select(
        "run_id",
        "item",
        F.col("n_attempts").cast("int"),
        "succeeded",
        (~F.col("succeeded") & (F.col("n_attempts") >= int(max_attempts))).alias("gave_up"),
        F.col("_last.message").alias("last_message"),
    )


def slowest_pairs(log: DataFrame, runs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` input pairs with the largest total seconds in each reorder run.

    Per-pair totals are a partial aggregate; the rank filter is planned as a
    per-group limit, so each task keeps at most ``k`` rows per run before the
    final shuffle.
    """
    ev = reorder_events(log, runs).filter(F.col("item").isNotNull() & F.col("seconds").isNotNull())
    s = ev.groupBy("run_id", "item").agg(F.sum("seconds").alias("total_seconds"), F.max("attempt").alias("n_attempts"))
    w = Window.partitionBy("run_id").orderBy(F.desc("total_seconds"), F.asc("item"))
    ranked = s.select("*", F.row_number().over(w).alias("rank")).filter(F.col("rank") <= int(k))
    return ranked.select("run_id", F.col("rank").cast("int"), "item", "total_seconds", F.col("n_attempts").cast("int"))


def stage_time_quantiles(log: DataFrame) -> DataFrame:
    """Per stage: exact count and approximate median, 95th and 99th percentile of seconds."""
    ev = distinct_events(log).filter(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    s = ev.groupBy("stage").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return s.select(
        "stage", F.col("n").cast("bigint"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def worker_busy_time(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and worker: events, busy seconds and busy share of the run's wall time."""
    ev = distinct_events(log).filter(F.col("worker").isNotNull())
    s = ev.groupBy("run_id", "worker").agg(
        F.count(F.lit(1)).alias("n_stages"), F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("busy_seconds")
    )
    s = s.join(_wall(runs), "run_id", "left")
    return s.select(
        "run_id",
        "worker",
        F.col("n_stages").cast("bigint"),
        "busy_seconds",
        (F.col("busy_seconds") / F.col("wall_seconds")).alias("utilization"),
    )


def late_log_events(log: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per run: events, events logged more than ``late_seconds`` after their stage ended, and the worst delay."""
    ev = distinct_events(log)
    delay = seconds_between("started_at", "logged_at") - F.coalesce("seconds", F.lit(0.0))
    s = ev.select("run_id", delay.alias("delay")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("delay") > int(late_seconds), 1)).alias("n_late"),
        F.max("delay").alias("max_delay_seconds"),
    )
    return s.select(
        "run_id",
        F.col("n_events").cast("bigint"),
        F.col("n_late").cast("bigint"),
        "max_delay_seconds",
        (F.col("n_late") / F.col("n_events")).alias("share_late"),
    )


def resume_plan(log: DataFrame, runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Input pairs a stopped reorder run did not finish, with the last stage it reached.

    ``pairs`` has ``src_shard`` (one row per input pair).  A pair is done when
    the stopped run logged a successful final stage for ``img_emb_<src_shard>.npy``.
    """
    stopped = runs.filter((F.col("job") == "reorder") & F.col("ended_at").isNull()).select("run_id")
    ev = distinct_events(log).join(stopped, "run_id", "left_semi")
    per_item = ev.groupBy("item").agg(
        F.coalesce(F.max(_succeeded()), F.lit(False)).alias("done"),
        F.max(F.struct("started_at", F.col("seconds").isNull().alias("cut"), "stage")).alias("_last"),
    )
    p = pairs.select("src_shard", F.format_string("img_emb_%d.npy", "src_shard").alias("item"))
    j = p.join(per_item, "item", "left").filter(~F.coalesce("done", F.lit(False)))
    return j.select("src_shard", F.col("_last.stage").alias("last_stage"), F.col("_last.cut").alias("cut"))
