"""Daily fact tables: staged rows with surrogate ids in place of names.

Counters in facts are cumulative snapshots; they must never be summed across
days.  Every id map has one row per key, so the joins never multiply rows,
also for an artist charted under several tags.  Adaptive execution picks the
join strategy from the measured size of each map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartkeep import schemas
from chartkeep.operators.dims import resolve_artist


def key_id_map(dim: DataFrame, entity_id: str, name_col: str) -> DataFrame:
    """(artist_id, name) -> entity id, read from a stored dimension."""
    return dim.groupBy("artist_id", name_col).agg(F.min(entity_id).alias(entity_id))


def load_fact_tracks(staged_tracks: DataFrame, artist_ids: DataFrame, track_ids: DataFrame) -> DataFrame:
    """``artist_ids``: (artist_name, artist_id, first_date);
    ``track_ids``: (artist_id, track_name, track_id)."""
    resolved, _ = resolve_artist(staged_tracks, artist_ids)
    ids = track_ids.select("artist_id", F.col("track_name").alias("name"), "track_id")
    return resolved.join(ids, ["artist_id", "name"]).select([f.name for f in schemas.FACT_TRACKS.fields])


def load_fact_albums(staged_albums: DataFrame, artist_ids: DataFrame, album_ids: DataFrame) -> DataFrame:
    resolved, _ = resolve_artist(staged_albums, artist_ids)
    ids = album_ids.select("artist_id", F.col("album_name").alias("name"), "album_id")
    return resolved.join(ids, ["artist_id", "name"]).select([f.name for f in schemas.FACT_ALBUMS.fields])


def load_fact_artists(staged_artists: DataFrame, artist_ids: DataFrame) -> DataFrame:
    """Daily artist ranking fact: one row per staged (date, name, tag)."""
    ids = artist_ids.select(F.col("artist_name").alias("name"), "artist_id")
    return staged_artists.join(ids, "name").select(
        "stats_date", "artist_id", F.col("tag").alias("artist_tag"), "rank", "listeners", "playcount"
    )


def fact_tracks_from_observed(observed_tracks: DataFrame, track_ids: DataFrame) -> DataFrame:
    """Track facts from resolved, observed track rows (artist_id, track_name,
    counters, current_rank, effective_date) and the track id map."""
    return observed_tracks.join(track_ids.select("artist_id", "track_name", "track_id"), ["artist_id", "track_name"]).select(
        F.col("effective_date").alias("stats_date"),
        "track_id",
        "artist_id",
        "playcount",
        "listeners",
        F.col("current_rank").alias("rank"),
    )


def fact_albums_from_observed(observed_albums: DataFrame, album_ids: DataFrame) -> DataFrame:
    return observed_albums.join(album_ids.select("artist_id", "album_name", "album_id"), ["artist_id", "album_name"]).select(
        F.col("effective_date").alias("stats_date"), "album_id", "artist_id", "playcount"
    )
