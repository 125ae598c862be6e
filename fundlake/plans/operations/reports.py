"""Reports over a task run log (the scheduler's or the lakehouse's own) with one row per table load attempt.

The log may contain exact duplicates of an attempt, so each report first selects the columns it needs and
deduplicates the rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.days import truncate_to_hour, seconds_between
from fundlake.operators.asof import asof_join
from fundlake.operators.dedup import get_earliest_rows
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import TASK_RUNS

TARGET_TABLE_KEYS = ["usernumber", "layer", "table_name"]

_SUCCEEDED_FILTER = "FILTER (WHERE status = 'SUCCEEDED')"
_ROWS_WRITTEN = f"zeroifnull(sum(rows_written) {_SUCCEEDED_FILTER}) AS rows_written"
_FAILED_CNT = "count_if(status = 'FAILED') AS failed_cnt"


def _distinct_attempts(log: DataFrame, *columns: str) -> DataFrame:
    return log.selectExpr("task_run_id", *columns).distinct()


def table_loads(log: DataFrame) -> DataFrame:
    """Aggregate attempt counts per user and table, with the volume, duration and latest time of successful loads."""
    return (
        _distinct_attempts(
            log, *TARGET_TABLE_KEYS, "status", "start_ts", "end_ts", "rows_written"
        )
        .withColumn("seconds", seconds_between(F.col("start_ts"), F.col("end_ts")))
        .groupBy(*TARGET_TABLE_KEYS)
        .agg(
            F.expr("count(*) AS attempt_cnt"),
            F.expr("count_if(status = 'SUCCEEDED') AS succeeded_cnt"),
            F.expr(_FAILED_CNT),
            F.expr(_ROWS_WRITTEN),
            F.expr(f"avg(seconds) {_SUCCEEDED_FILTER} AS avg_seconds"),
            F.expr(f"max(seconds) {_SUCCEEDED_FILTER} AS max_seconds"),
            F.expr(f"max(end_ts) {_SUCCEEDED_FILTER} AS last_update_ts"),
        )
    )


def runs(log: DataFrame) -> DataFrame:
    """Summarize each run's timing, tasks, retries and rows written, with a status based on its final attempts."""
    tasks = (
        _distinct_attempts(
            log,
            "run_id",
            "layer",
            "table_name",
            "attempt",
            "status",
            "start_ts",
            "end_ts",
            "rows_written",
        )
        .groupBy("run_id", "layer", "table_name")
        .agg(
            F.expr("min(start_ts) AS start_ts"),
            F.expr("if(count(end_ts) = count(*), max(end_ts), NULL) AS end_ts"),
            F.expr("count(*) - 1 AS retries"),
            F.expr(_ROWS_WRITTEN),
            F.expr("max_by(status, struct(attempt, task_run_id)) AS outcome"),
        )
    )
    status_sql = """
        CASE WHEN every(outcome = 'SUCCEEDED') THEN 'SUCCEEDED'
             WHEN some(outcome = 'FAILED') THEN 'FAILED'
             ELSE 'INCOMPLETE' END AS run_status"""
    totals = tasks.groupBy("run_id").agg(
        F.expr("min(start_ts) AS started_ts"),
        F.expr("if(count(end_ts) = count(*), max(end_ts), NULL) AS ended_ts"),
        F.expr("count(*) AS task_cnt"),
        F.expr("sum(retries) AS retry_cnt"),
        F.expr("sum(rows_written) AS rows_written"),
        F.expr(status_sql),
    )
    duration = seconds_between(F.col("started_ts"), F.col("ended_ts")).alias(
        "duration_seconds"
    )
    return totals.select(
        "run_id",
        "started_ts",
        "ended_ts",
        duration,
        "task_cnt",
        "retry_cnt",
        "rows_written",
        "run_status",
    )


def get_failed_attempts(log: DataFrame) -> DataFrame:
    """Return each failed attempt with the first line of its error and the next successful load of the same table."""
    join_keys = [*TARGET_TABLE_KEYS, "start_ts"]
    error_line = r"substring_index(failure.message, '\n', 1) AS error_line"
    failures = _distinct_attempts(
        log.where("status = 'FAILED'"),
        "run_id",
        *join_keys,
        "failure.error_class",
        error_line,
    )
    successes = log.where("status = 'SUCCEEDED'").selectExpr(
        *join_keys, "task_run_id AS recovered_by", "end_ts AS recovered_ts"
    )
    recoveries = asof_join(
        failures.select(*join_keys).distinct(),
        get_earliest_rows(successes, join_keys),
        TARGET_TABLE_KEYS,
        "start_ts",
        forward=True,
        strict=True,
        period=truncate_to_hour("start_ts"),
    )
    return failures.join(recoveries, join_keys).select(
        *failures.columns, "recovered_by", "recovered_ts"
    )


def hourly_health(log: DataFrame) -> DataFrame:
    """Aggregate attempts, failures and rows written per UTC hour and layer."""
    return (
        _distinct_attempts(log, "start_ts", "layer", "status", "rows_written")
        .groupBy(truncate_to_hour("start_ts").alias("window_start"), "layer")
        .agg(
            F.expr("count(*) AS attempt_cnt"),
            F.expr(_FAILED_CNT),
            F.expr(_ROWS_WRITTEN),
        )
    )


def task_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load durations, rows, last update and failures for every table of every user."""
    return table_loads(LandingZone(spark, data_dir).read(TASK_RUNS))


def job_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration, volume, retries and outcome of every lakehouse run."""
    return runs(LandingZone(spark, data_dir).read(TASK_RUNS))


def failed_task_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every failed load with its error and when that table was next loaded."""
    return get_failed_attempts(LandingZone(spark, data_dir).read(TASK_RUNS))
