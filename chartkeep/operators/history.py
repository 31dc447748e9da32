"""Tables derived from the type 2 history for users outside the warehouse: a
change feed, a compacted album history, unbroken play series, and how far an
artist depends on a few tracks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartkeep.functions.ids import assign_dense_ids, max_or
from chartkeep.operators.scd2 import ALBUMS, DimSpec, open_end


def inserted_versions(dim: DataFrame) -> DataFrame:
    """Every version as it was first written: open, under its run date."""
    return dim.withColumns(
        {"run_date": F.col("effective_date"), "expiration_date": open_end(), "last_known": F.lit("Yes")}
    )


def closed_versions(spec: DimSpec, dim: DataFrame) -> DataFrame:
    """The closing columns of every version with a successor, under the run
    date on which the successor took effect."""
    return dim.where(F.col("last_known") == "No").select(
        F.col("expiration_date").alias("run_date"),
        F.lit(spec.name).alias("dimension"),
        "id",
        F.col(spec.entity_id).alias("entity_id"),
        "expiration_date",
        "last_known",
    )


def album_changes(observed: DataFrame, ids: DataFrame) -> DataFrame:
    """The staged albums whose play count differs from the one staged before.

    They hold the whole album dimension: until its next change, an album has the same
    count and no new plays on every run date.  So the table grows with the changes,
    not with albums times run dates.
    """
    before = F.lag("playcount").over(Window.partitionBy("artist_id", "album_name").orderBy("effective_date"))
    changed = observed.withColumn("new_plays", F.col("playcount") - F.coalesce(before, F.lit(0))).withColumn("before", before)
    changed = changed.where("before is null or before <> playcount")
    keyed = changed.join(ids.select("artist_id", "album_name", "album_id"), ["artist_id", "album_name"])
    return keyed.select("album_id", "artist_id", "album_name", "playcount", "new_plays", "effective_date")


def expand_album_changes(changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """The album dimension, with a version for every run date, from its changes."""
    # The calendar has one row per day: broadcasting it is bounded.
    starts = calendar.select(F.col("run_date").alias("effective_date"), "run_seq")
    days = calendar.select("run_date", F.col("run_seq").alias("day"), F.lead("run_date").over(Window.orderBy("run_seq")).alias("next_date"))
    following = F.lead("run_seq").over(Window.partitionBy("album_id").orderBy("run_seq"))
    until = F.coalesce(following, F.lit(max_or(calendar, "run_seq", 0) + 1)) - 1
    stretches = changes.join(F.broadcast(starts), "effective_date").withColumn("until", until).drop("effective_date")
    versions = stretches.withColumn("day", F.explode(F.sequence("run_seq", "until"))).join(F.broadcast(days), "day")
    versions = versions.select(
        "album_id", "artist_id", "album_name", "playcount",
        F.when(F.col("day") == F.col("run_seq"), F.col("new_plays")).otherwise(0).cast("long").alias("new_plays"),
        F.col("run_date").alias("effective_date"),
        F.coalesce("next_date", open_end()).alias("expiration_date"),
        F.when(F.col("next_date").isNull(), "Yes").otherwise("No").alias("last_known"),
    )
    numbered = assign_dense_ids(versions, ["effective_date", "artist_id", "album_name"], "id", start=1)
    return numbered.select(*ALBUMS.columns)


def compact_albums(dim_albums: DataFrame) -> DataFrame:
    """Merge successive versions of an album with an equal play count.

    The merged row keeps the id, the plays gained and the start of its first
    version and the end of its last, so it shows the same albums and play
    counts on every date.  A count that changes and returns starts a new row.
    """
    album = Window.partitionBy("album_id").orderBy("effective_date")
    changed = ~F.col("playcount").eqNullSafe(F.lag("playcount").over(album)) | (F.row_number().over(album) == 1)
    series = dim_albums.withColumn("changed", changed.cast("long"))
    series = series.withColumn("series", F.sum("changed").over(album))
    first, last = (lambda c: F.min_by(c, "effective_date").alias(c)), (lambda c: F.max_by(c, "effective_date").alias(c))
    return series.groupBy("album_id", "series").agg(
        *map(first, ["id", "artist_id", "album_name", "playcount", "new_plays"]),
        F.min("effective_date").alias("effective_date"),
        *map(last, ["expiration_date", "last_known"]),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "id", "album_id", "artist_id", "album_name", "playcount", "new_plays",
        "effective_date", "expiration_date", "last_known", "versions",
    )


def daily_play_series(staged_artists: DataFrame) -> DataFrame:
    """One row per name and calendar day from its first to its last staged date.

    Days without data lie on the straight line between the staged dates around
    them.  ``gained`` is the daily gain over that stretch; it is null on the
    first day and negative where the counter fell.
    """
    staged = staged_artists.groupBy("name", "stats_date").agg(F.max("playcount").alias("playcount"))
    by_name = Window.partitionBy("name").orderBy("stats_date")
    steps = staged.select(
        "name",
        "stats_date",
        "playcount",
        F.lag("stats_date").over(by_name).alias("since"),
        F.lag("playcount").over(by_name).alias("before"),
    )
    start = F.coalesce(F.date_add("since", 1), F.col("stats_date"))
    days = steps.withColumn("day", F.explode(F.sequence(start, F.col("stats_date"))))
    observed = F.col("day") == F.col("stats_date")
    length, risen = F.datediff("stats_date", "since"), F.col("playcount") - F.col("before")
    between = F.col("before") + risen * F.datediff("day", "since") / length
    return days.select(
        "name",
        "day",
        observed.alias("observed"),
        F.when(observed, F.col("playcount").cast("double")).otherwise(between).alias("plays"),
        (risen / length).alias("gained"),
    )


def forecast_plays(staged_artists: DataFrame, cutoff: dt.date, days: int = 7) -> DataFrame:
    """name, day, last_plays, plays: the expected play count of every name on each of
    the ``days`` after ``cutoff``, from rows up to then only.

    A name goes on from its latest count at its median daily gain, which a corrected
    counter hardly moves.  Names staged once gain the same share of their plays as
    all others together.
    """
    known = staged_artists.where(F.col("stats_date") <= F.lit(cutoff))
    staged = known.groupBy("name", "stats_date").agg(F.max("playcount").alias("playcount"))
    by_name = Window.partitionBy("name").orderBy("stats_date")
    since = F.datediff("stats_date", F.lag("stats_date").over(by_name))
    steps = staged.withColumn("gain", (F.col("playcount") - F.lag("playcount").over(by_name)) / since)
    names = steps.groupBy("name").agg(
        F.median("gain").alias("gain"),
        F.max("stats_date").alias("last_date"),
        F.max_by("playcount", "stats_date").alias("last_plays"),
        (F.max_by("playcount", "stats_date") - F.min_by("playcount", "stats_date")).alias("risen"),
        F.datediff(F.max("stats_date"), F.min("stats_date")).alias("length"),
    )
    # Whole numbers, so that the sums do not depend on the order of the rows.
    exact = lambda c: F.sum(c.cast("decimal(38,0)")).cast("double")
    share = exact(F.col("risen")) / F.nullif(exact(F.col("last_plays") * F.col("length")), F.lit(0.0))
    gain = F.coalesce("gain", F.col("last_plays") * F.lit(names.agg(share).first()[0] or 0.0))
    ahead = names.withColumn("day", F.explode(F.sequence(F.lit(cutoff + dt.timedelta(1)), F.lit(cutoff + dt.timedelta(days)))))
    plays = F.col("last_plays") + gain * F.datediff("day", "last_date")
    return ahead.select("name", "day", "last_plays", plays.alias("plays"))


def catalogue_concentration(fact_tracks: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """Per run date and artist: the share of the most played track, and the
    least number of tracks that make up half of the plays."""
    artist = ["stats_date", "artist_id"]
    ranked = Window.partitionBy(*artist).orderBy(F.col("playcount").desc())
    above = F.coalesce(F.sum("playcount").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("playcount").over(Window.partitionBy(*artist))
    tracks = fact_tracks.select(*artist, "playcount", above.alias("above"), total.alias("total"))
    plays = F.sum("playcount")
    names = dim_artists.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    return (
        tracks.groupBy(*artist)
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            plays.alias("track_plays"),
            F.when(plays > 0, F.max("playcount") / plays).alias("top_share"),
            F.when(plays > 0, F.count_if(F.col("above") * 2 < F.col("total"))).alias("tracks_for_half"),
        )
        .join(names, "artist_id", "left")
        .select(*artist, "artist_name", "tracks", "track_plays", "top_share", "tracks_for_half")
    )
