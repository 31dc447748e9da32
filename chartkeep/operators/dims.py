"""Feeding staging tables into the generic type 2 operator.

Artists are versioned per (name, tag label) and identified per name, so an
artist charted under two tags has two version rows and one ``artist_id``.
Tracks and albums are keyed on (artist_id, name); a child row gets the id of
its artist's name if that name has an artist version effective on or before
the child's date, and is otherwise an orphan, kept out of the dimension and
the facts and listed separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartkeep.operators import scd2


def observed_artists(staged_artists: DataFrame) -> DataFrame:
    return staged_artists.select(
        F.col("name").alias("artist_name"),
        F.col("tag").alias("artist_tag"),
        "listeners",
        "playcount",
        F.col("rank").alias("current_rank"),
        F.col("stats_date").alias("effective_date"),
    )


def artist_id_map(dim_artists: DataFrame) -> DataFrame:
    """One row per artist name: its id and first effective date, read from a
    stored dimension (a map-side combined aggregate)."""
    return dim_artists.groupBy("artist_name").agg(
        F.min("artist_id").alias("artist_id"), F.min("effective_date").alias("first_date")
    )


def artist_ids(observed: DataFrame) -> DataFrame:
    """Artist ids straight from observed artists: (artist_name, artist_id,
    first_date).  The first version of a name is its first staged date, so
    this equals ``artist_id_map`` of the rebuilt dimension."""
    return scd2.entity_ids(scd2.ARTISTS, observed)


def resolve_artist(children: DataFrame, id_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged child rows into (resolved rows with ``artist_id``,
    orphans).  The join runs on the artist name; adaptive execution
    broadcasts the id map when it is small and splits the skewed name when
    it is not."""
    cond = (F.col("c.artist") == F.col("m.artist_name")) & (F.col("m.first_date") <= F.col("c.stats_date"))
    resolved = children.alias("c").join(id_map.alias("m"), cond, "inner").select("c.*", "m.artist_id")
    orphans = children.alias("c").join(id_map.alias("m"), cond, "left_anti")
    return resolved, orphans


def observed_tracks(resolved_tracks: DataFrame) -> DataFrame:
    return resolved_tracks.select(
        "artist_id",
        F.col("name").alias("track_name"),
        "listeners",
        "playcount",
        F.col("rank").alias("current_rank"),
        F.col("stats_date").alias("effective_date"),
    )


def observed_albums(resolved_albums: DataFrame) -> DataFrame:
    return resolved_albums.select(
        "artist_id",
        F.col("name").alias("album_name"),
        "playcount",
        F.col("stats_date").alias("effective_date"),
    )
