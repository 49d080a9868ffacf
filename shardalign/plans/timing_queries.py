"""Named queries over the timing log of the jobs, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardalign.operators import timings as T
from shardalign.plans.dataset import InferenceOutput
from shardalign.operators.pairs import pair_numbers
from shardalign.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stage_log")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "runs")


def stage_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Total, mean and wall-time share of every stage of every run."""
    return T.stage_timings(_log(spark, folder), _runs(spark, folder))


def run_wall_times(spark: SparkSession, folder: str) -> DataFrame:
    """Wall time, busy time, items and failed attempts per run."""
    return T.run_wall_times(_log(spark, folder), _runs(spark, folder))


def retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and final outcome per reorder run and input pair."""
    return T.retry_stats(_log(spark, folder), _runs(spark, folder))


def slowest_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The five slowest input pairs of each reorder run."""
    return T.slowest_pairs(_log(spark, folder), _runs(spark, folder))


def stage_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tail duration per stage."""
    return T.stage_time_quantiles(_log(spark, folder))


def worker_busy_time(spark: SparkSession, folder: str) -> DataFrame:
    """Busy time per worker and run as a share of the run's wall time."""
    return T.worker_busy_time(_log(spark, folder), _runs(spark, folder))


def late_log_events(spark: SparkSession, folder: str) -> DataFrame:
    """How late timing events reach the log, per run."""
    return T.late_log_events(_log(spark, folder))


def resume_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Input pairs the stopped reorder run still has to do, and how far each got."""
    listed = InferenceOutput.from_tables(spark, folder).listed()
    pairs = pair_numbers(listed)
    return T.resume_plan(_log(spark, folder), _runs(spark, folder), pairs)
