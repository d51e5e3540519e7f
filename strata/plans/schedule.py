"""Schedule jobs: which recurring steps are due, today and over a range."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.schedule import due_counts_by_day, due_on, frequency, schedule_number
from strata.plans.inputs import Inputs

# Default run day and planning range: the schedule table holds no dates, so
# these are parameters; the defaults cover the spring 2026 release season.
DEFAULT_RUN_DATE = _dt.date(2026, 4, 26)
DEFAULT_PLAN_START = _dt.date(2026, 3, 1)
DEFAULT_PLAN_END = _dt.date(2026, 4, 30)


def due_steps_today(spark: SparkSession, data_dir: str,
                    run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Active steps due on ``run_date``, with the NULL defaults applied, by step id."""
    steps = Inputs(spark, data_dir).job_schedule
    return (steps.where(due_on(run_date))
            .select("step_id", "notebook_path", "description",
                    frequency().alias("job_frequency"),
                    schedule_number().cast("int").alias("schedule_number"))
            .orderBy("step_id"))


def due_steps_by_day(spark: SparkSession, data_dir: str, start: _dt.date = DEFAULT_PLAN_START,
                     end: _dt.date = DEFAULT_PLAN_END) -> DataFrame:
    """Number of due steps on every day of the range, days with none included."""
    return due_counts_by_day(Inputs(spark, data_dir).job_schedule, start, end).orderBy(
        F.col("run_date"))


def _due_sql(day: str) -> str:
    freq = "upper(coalesce(job_frequency, 'DAILY'))"
    num = "coalesce(schedule_number, 0)"
    return (f"coalesce(is_active, false) AND ({freq} = 'DAILY' "
            f"OR ({freq} = 'WEEKLY' AND {num} = isodow({day})) "
            f"OR ({freq} = 'MONTHLY' AND {num} = day({day})))")


DUE_STEPS_TODAY_SQL = f"""
SELECT step_id, notebook_path, description, coalesce(job_frequency, 'DAILY') AS job_frequency,
       CAST(coalesce(schedule_number, 0) AS INTEGER) AS schedule_number
FROM job_schedule WHERE {_due_sql("DATE '2026-04-26'")} ORDER BY step_id
"""

DUE_STEPS_BY_DAY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS run_date
              FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-30',
                                   INTERVAL 1 DAY) t(d))
SELECT run_date, CAST(count(step_id) AS BIGINT) AS due_count
FROM days LEFT JOIN job_schedule ON {_due_sql("run_date")}
GROUP BY run_date ORDER BY run_date
"""
