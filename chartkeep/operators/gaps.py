"""What a run should have staged but could not: charts and artists' answers that
are missing, and single list elements that staging rejects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartkeep.operators.responses import ALBUMS, ARTIST, CHART, METHODS, TRACKS, Method
from chartkeep.operators.staging import classified_final

# Why an element is rejected, in the order in which its fields are looked at.
_FAULTS = {
    CHART: {"name": "no_name"},
    TRACKS: {"name": "no_name", "playcount": "bad_playcount", "listeners": "bad_listeners", "rank": "bad_rank"},
    ALBUMS: {"name": "no_name", "playcount": "bad_playcount"},
}


def _faulty_elements(method: Method) -> Column:
    """The rejected elements of a response's list, with position and reason."""
    fault = "struct<position:int,reason:string,element_name:string>"
    if method is ARTIST:  # one object, no list
        return F.array().cast(f"array<{fault}>")

    def describe(element: Column, i: Column) -> Column:
        reasons = [F.when(element[field].isNull(), reason) for field, reason in _FAULTS[method].items()]
        return F.struct((i + 1).alias("position"), F.coalesce(*reasons).alias("reason"), element["name"].alias("element_name"))

    return F.filter(F.transform("payload", describe), lambda e: e["reason"].isNotNull()).cast(f"array<{fault}>")


def _method_gaps(method: Method, responses: DataFrame, expected: DataFrame, calendar: DataFrame) -> DataFrame:
    """The gaps of one method, given the requests that should have an answer."""
    key = method.request_key
    order = F.when(F.col("usable"), F.struct("fetched_at", "response_id"))
    # Only faults are shuffled, not the lists.
    found = classified_final(method.name, responses, calendar).withColumn("used", F.struct(_faulty_elements(method).alias("faults")))
    answers = found.groupBy(*key).agg(F.max_by("used", order).alias("used"), F.lit(True).alias("answered"))
    both = expected.select(*key, F.lit(True).alias("expected")).distinct().join(answers, key, "full_outer")
    # An artist's answer counts only if the artist is on the chart; a chart always does.
    counts = F.lit(True) if method is CHART else F.col("expected").isNotNull()
    missing = F.array(F.struct(
        F.lit(0).alias("position"),
        F.when(F.col("answered").isNull(), "no_answer").otherwise("unusable_answer").alias("reason"),
        F.lit(None).cast("string").alias("element_name"),
    ))
    gaps = F.when(F.col("used").isNotNull() & counts, F.col("used.faults")).when(F.col("used").isNull() & F.col("expected").isNotNull(), missing)
    artist = F.lit(None).cast("string") if method is CHART else F.col("artist")
    return both.select(
        "stats_date", F.lit(method.name).alias("method"), "tag", artist.alias("artist"), F.inline(gaps)
    )


def staging_gaps(responses: dict[str, DataFrame], chart: DataFrame, chart_tags: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per gap; ``responses`` maps method names to response tables.

    Position 0 stands for a whole answer: no usable chart for an enabled tag, or no
    usable answer for an artist on a chart.  Other positions are those of rejected
    elements in the list that staging uses.
    """
    days = [row["run_date"] for row in calendar.select("run_date").collect()]  # one row per day
    every_day = F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias("stats_date")
    tags = chart_tags.where("enabled and tag is not null").select("tag", every_day)
    listed = chart.select("stats_date", "tag", F.col("name").alias("artist"))
    frames = [_method_gaps(METHODS[name], table, tags if name == "chart" else listed, calendar) for name, table in responses.items()]
    return reduce(DataFrame.unionByName, frames)
