"""The run calendar: which dates count as run dates, and which attempt's
responses stand for each of them.

A date is a run date when at least one of its attempts succeeded.  The final
attempt is the successful one with the highest try number (then the highest
attempt id).  Every later step reads only responses of final attempts, and
"the previous run date" always means the previous entry of this calendar:
a date without a run breaks nothing, it is simply not in the calendar.

The calendar grows with the number of days only (one row per day), so it is
safe to broadcast into joins with the response tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartkeep.schemas import RUN_CALENDAR


def run_calendar(run_attempts: DataFrame) -> DataFrame:
    success = F.col("state") == "success"
    per_day = run_attempts.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(
            F.struct("attempt_id", "started_at"),
            F.when(success, F.struct("try_number", "attempt_id")),
        ).alias("final"),
        F.max(success.cast("int")).alias("has_success"),
    )
    runs = per_day.where(F.col("has_success") == 1)
    # One row per day: an unpartitioned window over the calendar is bounded.
    seq = F.row_number().over(Window.orderBy("run_date"))
    return runs.select(
        "run_date",
        F.col("final.attempt_id").alias("final_attempt_id"),
        F.col("attempts").cast("long").alias("attempts"),
        seq.cast("int").alias("run_seq"),
        (F.to_date(F.col("final.started_at")) > F.col("run_date")).alias("late"),
    ).select([f.name for f in RUN_CALENDAR.fields])


def final_responses(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """Responses fetched by the final attempt of their run date."""
    finals = F.broadcast(calendar.select(F.col("final_attempt_id").alias("attempt_id")))
    return responses.join(finals, "attempt_id", "left_semi")
