"""Named queries over one folder of raw tables.

Each function takes ``(spark, raw_dir)`` and returns a lazy DataFrame built
from the raw tables.  Parameterised queries take their parameters as keyword
arguments; without them, defaults are derived from the data (one small value
each), such as the latest run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartkeep.operators import dims as dimops
from chartkeep.operators import history, invariants, monitoring, reports, scd2, staging
from chartkeep.functions.ids import assign_dense_ids
from chartkeep.plans import follower
from chartkeep.session import scratch_dir
from chartkeep.sources import snapshots
from chartkeep.plans.warehouse import Warehouse


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse(spark, raw_dir)


# ------------------------------------------------------------------ staging


def run_calendar(spark, raw_dir):
    return _wh(spark, raw_dir).calendar


def extract_tag_charts(spark, raw_dir):
    return _wh(spark, raw_dir).chart


def stage_artists_daily(spark, raw_dir):
    return _wh(spark, raw_dir).staged_artists


def stage_tracks_daily(spark, raw_dir):
    return _wh(spark, raw_dir).staged_tracks


def stage_albums_daily(spark, raw_dir):
    return _wh(spark, raw_dir).staged_albums


def quarantine_rejected_responses(spark, raw_dir):
    return _wh(spark, raw_dir).quarantine


# --------------------------------------------------------------- dimensions


def rebuild_dim_artists(spark, raw_dir):
    return _wh(spark, raw_dir).dim_artists


def rebuild_dim_tracks(spark, raw_dir):
    return _wh(spark, raw_dir).dim_tracks


def rebuild_dim_albums(spark, raw_dir):
    return _wh(spark, raw_dir).dim_albums


def load_fact_tracks(spark, raw_dir):
    return _wh(spark, raw_dir).fact_tracks


def load_fact_albums(spark, raw_dir):
    return _wh(spark, raw_dir).fact_albums


def artist_ranking_fact(spark, raw_dir):
    return _wh(spark, raw_dir).fact_artists


def named_track_facts(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.named_track_facts(wh.fact_tracks, wh.artist_ids, wh.track_ids)


def current_dimension_rows(spark, raw_dir):
    return reports.current_rows(_wh(spark, raw_dir).dim_artists)


def current_chart_leaders(spark, raw_dir):
    return reports.current_chart_leaders(_wh(spark, raw_dir).dim_artists)


def middle_run_date(wh: Warehouse):
    """Default 'as of' date: the run date halfway through the calendar."""
    n = wh.calendar.count()
    return wh.calendar.where(F.col("run_seq") == (n + 1) // 2).first()["run_date"]


def dimension_as_of(spark, raw_dir, day=None):
    wh = _wh(spark, raw_dir)
    return reports.dimension_as_of(wh.dim_artists, day if day is not None else middle_run_date(wh))


def most_versioned_artist(wh: Warehouse) -> str:
    """Default lookup name: the name with the most staged rows (ties to the
    smallest name)."""
    row = (
        wh.staged_artists.groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("name"))
        .first()
    )
    return row["name"]


def artist_history_lookup(spark, raw_dir, name: str | None = None):
    wh = _wh(spark, raw_dir)
    return reports.history_of(wh.dim_artists, name if name is not None else most_versioned_artist(wh))


def run_change_summary(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    observed = {scd2.ARTISTS: wh.observed_artists, scd2.TRACKS: wh.observed_tracks, scd2.ALBUMS: wh.observed_albums}
    return reports.run_change_summary(
        {spec.name: scd2.change_counts(spec, rows, wh.calendar) for spec, rows in observed.items()}
    )


def album_carry_growth(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.album_carry_growth(scd2.change_counts(scd2.ALBUMS, wh.observed_albums, wh.calendar), wh.calendar)


def negative_delta_report(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.negative_delta_report(
        {
            "artists": (wh.dim_artists, "artist_id"),
            "tracks": (wh.dim_tracks, "track_id"),
            "albums": (wh.dim_albums, "album_id"),
        }
    )


def orphan_children(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.orphan_children(wh.orphan_tracks, wh.orphan_albums, wh.artist_ids)


# ------------------------------------------------------------------ reports


def artist_days_on_chart(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.artist_days_on_chart(wh.staged_artists, wh.calendar)


def chart_movements_daily(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.chart_movements_daily(wh.staged_artists, wh.calendar)


def top_gainers_by_tag(spark, raw_dir):
    return reports.top_gainers_by_tag(_wh(spark, raw_dir).staged_artists)


def rank_volatility(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.rank_volatility(wh.staged_artists, wh.calendar)


def tag_chart_overlap(spark, raw_dir):
    return reports.tag_chart_overlap(_wh(spark, raw_dir).chart)


def tag_daily_summary(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.tag_daily_summary(wh.staged_artists, wh.staged_tracks)


def artist_top_track_album(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.artist_top_track_album(wh.staged_tracks, wh.staged_albums)


def debut_artists(spark, raw_dir):
    return reports.debut_artists(_wh(spark, raw_dir).staged_artists)


def weekly_play_growth(spark, raw_dir):
    return reports.weekly_play_growth(_wh(spark, raw_dir).staged_artists)


def track_longevity(spark, raw_dir):
    return reports.track_longevity(_wh(spark, raw_dir).staged_tracks)


def multi_tag_artists(spark, raw_dir):
    return reports.multi_tag_artists(_wh(spark, raw_dir).staged_artists)


def tag_switches(spark, raw_dir):
    return reports.tag_switches(_wh(spark, raw_dir).staged_artists)


def last_two_run_dates(wh: Warehouse):
    rows = wh.calendar.orderBy(F.col("run_seq").desc()).select("run_date").limit(2).collect()
    return rows[-1][0], rows[0][0]


def snapshot_counter_diff(spark, raw_dir, a=None, b=None):
    wh = _wh(spark, raw_dir)
    if a is None or b is None:
        a, b = last_two_run_dates(wh)
    return reports.snapshot_counter_diff(wh.staged_artists, a, b)


def busiest_label_on(wh: Warehouse, day) -> str:
    """Default label: the one with the most staged rows on ``day`` (ties to
    the smallest label)."""
    row = (
        wh.staged_artists.where(F.col("stats_date") == F.lit(day).cast("date"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("tag"))
        .first()
    )
    return row["tag"] if row else ""


def chart_rank_slice(spark, raw_dir, day=None, tag=None, first: int = 29, count: int = 5):
    wh = _wh(spark, raw_dir)
    day = day if day is not None else wh.latest_run_date()
    tag = tag if tag is not None else busiest_label_on(wh, day)
    return reports.chart_rank_slice(wh.staged_artists, day, tag, first, count)


def approx_distinct_artists_by_tag_month(spark, raw_dir):
    chart = _wh(spark, raw_dir).chart
    return chart.groupBy("tag", F.trunc("stats_date", "month").alias("month")).agg(
        F.approx_count_distinct("name", rsd=0.01).cast("long").alias("approx_artists")
    )


def approx_track_playcount_quantiles(spark, raw_dir):
    tracks = _wh(spark, raw_dir).staged_tracks
    q = F.percentile_approx("playcount", [0.5, 0.9, 0.99], 10000)
    return tracks.groupBy("stats_date").agg(F.count(F.lit(1)).cast("long").alias("tracks"), q.alias("q")).select(
        "stats_date",
        "tracks",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def rebuild_dim_tags(spark, raw_dir):
    summary = tag_daily_summary(spark, raw_dir)
    return tag_dimension(summary)


def tag_dimension(summary: DataFrame) -> DataFrame:
    """Type 2 tag dimension from the daily tag summary: one version per
    (tag, stats_date), closed by the next version of the tag."""
    first = summary.groupBy("tag").agg(F.min("stats_date").alias("first_date"))
    ids = assign_dense_ids(first, ["first_date", "tag"], "tag_id", start=0).select("tag", "tag_id")
    versions = summary.join(ids, "tag").withColumnRenamed("stats_date", "effective_date")
    w = Window.partitionBy("tag").orderBy("effective_date")
    nxt = F.lead("effective_date").over(w)
    return versions.select(
        "tag_id",
        "tag",
        "artists",
        "total_plays",
        "mean_listeners",
        "top_artist",
        "top_track",
        "effective_date",
        F.coalesce(nxt, scd2.open_end()).alias("expiration_date"),
        F.when(nxt.isNull(), F.lit("Yes")).otherwise(F.lit("No")).alias("last_known"),
    )


# ------------------------------------------------------------- data quality


def tag_request_list(spark, raw_dir):
    return reports.tag_request_list(_wh(spark, raw_dir).raw.chart_tags)


def request_arg_check(spark, raw_dir):
    raw = _wh(spark, raw_dir).raw
    return reports.request_arg_check([raw.artist_responses, raw.track_responses, raw.album_responses])


def truncated_track_names(spark, raw_dir):
    return reports.truncated_track_names(_wh(spark, raw_dir).track_candidates)


def concatenated_key_collisions(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.concatenated_key_collisions(wh.staged_tracks, wh.staged_albums)


def empty_day_guard(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.empty_day_guard(wh.calendar, wh.chart, wh.staged_artists, wh.raw.chart_tags)


# ----------------------------------------------------------- API monitoring


def _response_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {m: wh.raw.responses(m) for m in ("chart", "artist", "tracks", "albums")}


def response_status_summary(spark, raw_dir):
    return monitoring.response_status_summary(_response_tables(_wh(spark, raw_dir)))


def duplicate_delivery_report(spark, raw_dir):
    return monitoring.duplicate_delivery_report(_response_tables(_wh(spark, raw_dir)))


def late_responses(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return monitoring.late_responses(_response_tables(wh), wh.calendar)


def artist_name_mismatches(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return monitoring.artist_name_mismatches(staging.used_artist_info(wh.raw.artist_responses, wh.chart, wh.calendar))


def plan_api_requests(spark, raw_dir):
    return monitoring.plan_api_requests(_wh(spark, raw_dir).chart)


# ------------------------------------------------------------ daily steps


def _on(df: DataFrame, col: str, day) -> DataFrame:
    return df.where(F.col(col) == F.lit(day).cast("date"))


def daily_dim_artists_step(spark, raw_dir, day=None, allow_empty: bool = False):
    """Versions of run date ``day`` (default: the latest) appended to the
    artist dimension of the earlier run dates."""
    wh = _wh(spark, raw_dir)
    day = day if day is not None else wh.latest_run_date()
    prior = wh.dim_artists.where(F.col("effective_date") < F.lit(day).cast("date"))
    observed = dimops.observed_artists(_on(wh.staged_artists, "stats_date", day))
    return scd2.daily_step(scd2.ARTISTS, prior, observed, day, allow_empty=allow_empty)


def daily_dim_tracks_step(spark, raw_dir, day=None, allow_empty: bool = False):
    wh = _wh(spark, raw_dir)
    day = day if day is not None else wh.latest_run_date()
    prior = wh.dim_tracks.where(F.col("effective_date") < F.lit(day).cast("date"))
    resolved, _ = dimops.resolve_artist(_on(wh.staged_tracks, "stats_date", day), wh.artist_ids)
    return scd2.daily_step(scd2.TRACKS, prior, dimops.observed_tracks(resolved), day, allow_empty=allow_empty)


def daily_dim_albums_step(spark, raw_dir, day=None, allow_empty: bool = False):
    wh = _wh(spark, raw_dir)
    day = day if day is not None else wh.latest_run_date()
    prior = wh.dim_albums.where(F.col("effective_date") < F.lit(day).cast("date"))
    resolved, _ = dimops.resolve_artist(_on(wh.staged_albums, "stats_date", day), wh.artist_ids)
    return scd2.daily_step(scd2.ALBUMS, prior, dimops.observed_albums(resolved), day, allow_empty=allow_empty)


def first_load_dim_artists(spark, raw_dir):
    """First versions of every artist staged on the first run date, with no
    prior dimension."""
    wh = _wh(spark, raw_dir)
    first = wh.calendar.where(F.col("run_seq") == 1).first()["run_date"]
    empty = spark.createDataFrame([], scd2.ARTISTS.schema)
    observed = dimops.observed_artists(_on(wh.staged_artists, "stats_date", first))
    return scd2.daily_step(scd2.ARTISTS, empty, observed, first)


def name_only_dim_artists(spark, raw_dir):
    """Prototype dimension keyed on the artist name alone (no tag), with a
    departure version on every run date the name is absent."""
    wh = _wh(spark, raw_dir)
    per_name = wh.staged_artists.groupBy("name", "stats_date").agg(
        F.max("listeners").alias("listeners"), F.max("playcount").alias("playcount"), F.min("rank").alias("rank")
    )
    observed = per_name.select(
        F.col("name").alias("artist_name"),
        "listeners",
        "playcount",
        F.col("rank").alias("current_rank"),
        F.col("stats_date").alias("effective_date"),
    ).checkpoint()
    return scd2.rebuild(scd2.NAME_ONLY_ARTISTS, observed, wh.calendar)


# -------------------------------------------------------------------- jobs


def forecast_artist_plays(spark, raw_dir, cutoff=None):
    """Play counts expected in the week after ``cutoff``; by default four fifths of the
    run dates lie up to then, so the others can test the forecast."""
    wh = _wh(spark, raw_dir)
    days = wh.run_dates()
    return history.forecast_plays(wh.staged_artists, cutoff or days[-(-4 * len(days) // 5) - 1])


def daily_play_series(spark, raw_dir):
    return history.daily_play_series(_wh(spark, raw_dir).staged_artists)


# ------------------------------------------------------------- validation


def dimension_invariant_check(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    # Numbered versions lie in the checkpoint folder already; facts are read by two checks.
    dim_a, dim_t, dim_b = wh.dim_artists, wh.dim_tracks, wh.dim_albums
    fact_t = wh.fact_tracks.select("stats_date", "track_id", "artist_id").checkpoint()
    fact_b = wh.fact_albums.select("stats_date", "album_id", "artist_id").checkpoint()
    dims = {
        "artists": (scd2.ARTISTS, dim_a),
        "tracks": (scd2.TRACKS, dim_t),
        "albums": (scd2.ALBUMS, dim_b),
    }
    facts = [
        (fact_t, dim_t, "track_id", "tracks"),
        (fact_t, dim_a, "artist_id", "artists"),
        (fact_b, dim_b, "album_id", "albums"),
        (fact_b, dim_a, "artist_id", "artists"),
    ]
    return invariants.dimension_invariant_check(dims, facts)


# ----------------------------------------------------------- CSV snapshots


def busiest_label(wh: Warehouse) -> str:
    """Default label: the one with the most staged rows overall (ties to the
    smallest label)."""
    row = (
        wh.staged_artists.groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("tag"))
        .first()
    )
    return row["tag"] if row else ""


def export_chart_csv(spark, raw_dir, tag: str | None = None, out_dir: str | None = None):
    """Write one CSV snapshot per run date for ``tag`` and return the files'
    rows as read back."""
    wh = _wh(spark, raw_dir)
    tag = tag if tag is not None else busiest_label(wh)
    out_dir = out_dir or scratch_dir(spark, "snapshots")
    snapshots.write_snapshots(wh.staged_artists, tag, out_dir)
    return snapshots.read_all_snapshots(spark, out_dir)


def compare_csv_snapshots(spark, raw_dir, tag: str | None = None, a=None, b=None, out_dir: str | None = None):
    """Diff two dated CSV snapshots of ``tag`` (default: its last two run
    dates), matching artists by name."""
    wh = _wh(spark, raw_dir)
    tag = tag if tag is not None else busiest_label(wh)
    if a is None or b is None:
        days = [
            r[0]
            for r in wh.staged_artists.where(F.col("tag") == tag)
            .select("stats_date")
            .distinct()
            .orderBy(F.col("stats_date").desc())
            .limit(2)
            .collect()
        ]
        b, a = days[0], days[-1]
    if out_dir is None:
        out_dir = scratch_dir(spark, "snapshots")
        snapshots.write_snapshots(wh.staged_artists.where(F.col("stats_date").isin(a, b)), tag, out_dir)
    return snapshots.compare_snapshots(
        snapshots.read_snapshot(spark, out_dir, a), snapshots.read_snapshot(spark, out_dir, b)
    )


# ---------------------------------------------------------- added queries


def current_artist_profile(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.current_artist_profile(wh.dim_artists, wh.staged_tracks, wh.staged_albums)


def request_savings(spark, raw_dir):
    return reports.request_savings(monitoring.plan_api_requests(_wh(spark, raw_dir).chart))


def number_one_streaks(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return reports.number_one_streaks(wh.staged_artists, wh.calendar)
