"""The warehouse as lazily built DataFrames over one folder of raw tables.

``Warehouse`` wires the operators together: calendar -> charts -> staging ->
dimensions -> facts.  Every property returns a plan that Catalyst optimises as
a whole, so a report that needs only artist staging never touches the track or
album responses.  What several tables need, such as the charts, is worked out
once, when it is first asked for, and kept in the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartkeep import schemas
from chartkeep.operators import dims as dimops
from chartkeep.operators import facts as factops
from chartkeep.operators import gaps, scd2
from chartkeep.operators import staging
from chartkeep.operators.calendar import run_calendar
from chartkeep.session import apply_conf
from chartkeep.sources import warehouse as store
from chartkeep.sources.raw import RESPONSE_TABLES, RawTables


class Warehouse:
    """Derived tables of the warehouse, computed from the raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        paths: dict[str, str] | None = None,
        stored: str | None = None,
        days: Iterable[dt.date] | None = None,
    ):
        """``stored`` is what stands before the names of stored staging tables, such as
        ``/warehouse/``: their dates are read from them, and responses are parsed for
        the other dates only.  ``days`` limits the warehouse to these run dates, as if
        there had been no others."""
        apply_conf(spark)
        self.spark = spark
        self.raw = RawTables(spark, raw_dir, paths)
        self.stored = stored
        self.days = None if days is None else set(days)
        self._classified: dict[str, DataFrame] = {}

    # ------------------------------------------------------------- inputs
    @cached_property
    def calendar(self) -> DataFrame:
        """The run calendar, computed once and kept as a small local table:
        it has one row per day, and every staging plan broadcasts it."""
        rows = run_calendar(self.raw.run_attempts).orderBy("run_date").collect()
        kept = [row.asDict() for row in rows if self.days is None or row["run_date"] in self.days]
        numbered = [{**row, "run_seq": seq} for seq, row in enumerate(kept, 1)]
        return self.spark.createDataFrame(numbered, schemas.RUN_CALENDAR)

    def responses(self, table: str) -> DataFrame:
        """A table of responses, classified if ``classify_once`` was called."""
        return self._classified.get(table) or self.raw.table(table)

    def classify_once(self) -> None:
        """Parse all responses now, for staging and the rejected responses alike."""
        for method, table in RESPONSE_TABLES.items():
            self._classified[table] = staging.classified_final(method, self.raw.table(table), self.calendar).checkpoint()

    @cached_property
    def chart(self) -> DataFrame:
        return staging.extract_tag_charts(self.responses("chart_responses"), self.calendar)

    def _staged(self, table: str, schema: T.StructType, stage: Callable, responses: str) -> DataFrame:
        """A staging table: stored dates as stored, the others from responses."""
        if self.stored is None:
            return stage(self.responses(responses), self.chart, self.calendar)
        path = self.stored + table
        wanted = set(self.run_dates())
        known = wanted & set(store.partition_days(self.spark, path, "stats_date"))
        rows = store.read_table(self.spark, path, schema).where(F.col("stats_date").isin(sorted(known)))
        if known == wanted:
            return rows
        rest = self.calendar.where(F.col("run_date").isin(sorted(wanted - known)))
        chart = staging.extract_tag_charts(self.raw.chart_responses, rest)
        return rows.unionByName(stage(self.raw.table(responses), chart, rest))

    @cached_property
    def staged_artists(self) -> DataFrame:
        return self._staged("staging_artists_daily", schemas.STAGING_ARTISTS, staging.stage_artists, "artist_responses")

    @cached_property
    def staged_tracks(self) -> DataFrame:
        return self._staged("staging_tracks_daily", schemas.STAGING_TRACKS, staging.stage_tracks, "track_responses")

    @cached_property
    def staged_albums(self) -> DataFrame:
        return self._staged("staging_albums_daily", schemas.STAGING_ALBUMS, staging.stage_albums, "album_responses")

    @cached_property
    def track_candidates(self) -> DataFrame:
        return staging.track_candidates(self.raw.track_responses, self.chart, self.calendar)

    @cached_property
    def quarantine(self) -> DataFrame:
        return staging.quarantine(*map(self.responses, RESPONSE_TABLES.values()), self.chart, self.calendar)

    @cached_property
    def staging_gaps(self) -> DataFrame:
        responses = {
            "chart": self.raw.chart_responses,
            "artist": self.raw.artist_responses,
            "tracks": self.raw.track_responses,
            "albums": self.raw.album_responses,
        }
        return gaps.staging_gaps(responses, self.chart, self.raw.chart_tags, self.calendar)

    # --------------------------------------------------------- dimensions
    @cached_property
    def observed_artists(self) -> DataFrame:
        if self.stored is None:  # tracks and albums need the same charts
            self.chart = self.chart.checkpoint()
        return dimops.observed_artists(self.staged_artists).checkpoint()

    @cached_property
    def artist_ids(self) -> DataFrame:
        """(artist_name, artist_id, first_date), one row per name."""
        return dimops.artist_ids(self.observed_artists)

    @cached_property
    def dim_artists(self) -> DataFrame:
        return scd2.rebuild(scd2.ARTISTS, self.observed_artists, self.calendar, self.artist_ids)

    def _resolved(self, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
        return dimops.resolve_artist(staged, self.artist_ids)

    @cached_property
    def observed_tracks(self) -> DataFrame:
        return dimops.observed_tracks(self._resolved(self.staged_tracks)[0]).checkpoint()

    @cached_property
    def track_ids(self) -> DataFrame:
        return scd2.entity_ids(scd2.TRACKS, self.observed_tracks)

    @cached_property
    def dim_tracks(self) -> DataFrame:
        return scd2.rebuild(scd2.TRACKS, self.observed_tracks, self.calendar, self.track_ids)

    @cached_property
    def observed_albums(self) -> DataFrame:
        return dimops.observed_albums(self._resolved(self.staged_albums)[0]).checkpoint()

    @cached_property
    def album_ids(self) -> DataFrame:
        return scd2.entity_ids(scd2.ALBUMS, self.observed_albums)

    @cached_property
    def dim_albums(self) -> DataFrame:
        return scd2.rebuild(scd2.ALBUMS, self.observed_albums, self.calendar, self.album_ids)

    @cached_property
    def orphan_tracks(self) -> DataFrame:
        return self._resolved(self.staged_tracks)[1]

    @cached_property
    def orphan_albums(self) -> DataFrame:
        return self._resolved(self.staged_albums)[1]

    # --------------------------------------------------------------- facts
    @cached_property
    def fact_tracks(self) -> DataFrame:
        return factops.fact_tracks_from_observed(self.observed_tracks, self.track_ids)

    @cached_property
    def fact_albums(self) -> DataFrame:
        return factops.fact_albums_from_observed(self.observed_albums, self.album_ids)

    @cached_property
    def fact_artists(self) -> DataFrame:
        return factops.load_fact_artists(self.staged_artists, self.artist_ids)

    def run_dates(self) -> list:
        """The run dates in order (one small row per day)."""
        return [r[0] for r in self.calendar.orderBy("run_seq").select("run_date").collect()]

    def latest_run_date(self):
        return self.calendar.agg(F.max("run_date")).first()[0]
