"""Reports over staging, charts and dimensions.

Every report is a function from DataFrames to a DataFrame built from
built-in expressions, grouped aggregates (combined map-side before the
shuffle) and windows partitioned by a key.  Top-k reports use
``row_number() <= k``, which Spark plans as a group limit applied before and
after the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartkeep.functions.text import form_url_encode, legacy_request_arg, tag_label, TRACK_NAME_LIMIT


def _with_seq(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Staged rows with the run_seq of their date (broadcast calendar: one
    row per day)."""
    cal = F.broadcast(calendar.select(F.col("run_date").alias("stats_date"), "run_seq"))
    return staged.join(cal, "stats_date")


# ------------------------------------------------------------- chart history


def artist_days_on_chart(staged_artists: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (name, tag): days charted, longest streak of consecutive run dates,
    number of returns, and first and last dates.  Streaks are islands of
    ``run_seq - row_number``."""
    s = _with_seq(staged_artists.select("name", "tag", "stats_date"), calendar)
    w = Window.partitionBy("name", "tag").orderBy("run_seq")
    islands = s.withColumn("island", F.col("run_seq") - F.row_number().over(w))
    streaks = islands.groupBy("name", "tag", "island").agg(
        F.count(F.lit(1)).alias("len"), F.min("stats_date").alias("first"), F.max("stats_date").alias("last")
    )
    return streaks.groupBy("name", "tag").agg(
        F.sum("len").cast("long").alias("days"),
        F.max("len").cast("long").alias("longest_streak"),
        (F.count(F.lit(1)) - 1).cast("long").alias("returns"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def chart_movements_daily(staged_artists: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (run date, tag label): names entering for the first time, staying
    from the previous run date, returning after an absence, and leaving."""
    s = _with_seq(staged_artists.select("name", "tag", "stats_date").distinct(), calendar)
    w = Window.partitionBy("name", "tag").orderBy("run_seq")
    s = s.withColumns({"prev": F.lag("run_seq").over(w), "next": F.lead("run_seq").over(w)})
    arrivals = s.select(
        F.col("run_seq"),
        "tag",
        F.when(F.col("prev").isNull(), "entered")
        .when(F.col("prev") == F.col("run_seq") - 1, "stayed")
        .otherwise("returned")
        .alias("move"),
    )
    departures = s.where(F.col("next").isNull() | (F.col("next") > F.col("run_seq") + 1)).select(
        (F.col("run_seq") + 1).alias("run_seq"), "tag", F.lit("left").alias("move")
    )
    moves = arrivals.unionByName(departures)
    cal = F.broadcast(calendar.select("run_seq", "run_date"))
    counts = moves.join(cal, "run_seq").groupBy("run_date", "tag").agg(
        *[F.count(F.when(F.col("move") == m, 1)).cast("long").alias(m) for m in ("entered", "stayed", "returned", "left")]
    )
    return counts


def top_gainers_by_tag(staged_artists: DataFrame, k: int = 10) -> DataFrame:
    """Per tag label, the ``k`` names with the largest play-count growth
    between their first and last staged days under it."""
    growth = staged_artists.groupBy("tag", "name").agg(
        (F.max_by("playcount", "stats_date") - F.min_by("playcount", "stats_date")).alias("growth")
    )
    w = Window.partitionBy("tag").orderBy(F.col("growth").desc(), F.col("name").asc())
    return (
        growth.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("tag", "position", "name", F.col("growth").cast("long").alias("growth"))
    )


def rank_volatility(staged_artists: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (name, tag): moves between adjacent run dates and the mean
    absolute rank change over them."""
    s = _with_seq(staged_artists.select("name", "tag", "stats_date", "rank"), calendar)
    w = Window.partitionBy("name", "tag").orderBy("run_seq")
    s = s.withColumns({"prev_seq": F.lag("run_seq").over(w), "prev_rank": F.lag("rank").over(w)})
    moves = s.where(F.col("prev_seq") == F.col("run_seq") - 1)
    return moves.groupBy("name", "tag").agg(
        F.count(F.lit(1)).cast("long").alias("moves"),
        F.avg(F.abs(F.col("rank") - F.col("prev_rank"))).cast("double").alias("mean_abs_change"),
    )


def tag_chart_overlap(chart: DataFrame) -> DataFrame:
    """Jaccard overlap of the sets of names ever charted under each pair of
    tags.

    Names are first folded by the sorted set of tags they charted under, so
    every name with the same set adds one weighted contribution instead of
    its own copy of the pairs; both folds combine map-side, so a name on
    every chart or a set shared by most names stays one small group.  Each
    (set, tag_a) row then goes to tag_a's partition and pairs it with the later
    tags of the set there, so one large set is expanded by many tasks."""
    names = chart.where(F.col("name").isNotNull()).select("tag", "name").distinct()
    sizes = names.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    tag_sets = names.groupBy("name").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    weighted = tag_sets.groupBy("tags").agg(F.count(F.lit(1)).alias("w"))
    shared = (
        weighted.select(F.explode("tags").alias("tag_a"), "tags", "w")
        .select("tag_a", F.filter("tags", lambda t: t > F.col("tag_a")).alias("later"), "w")
        .repartition("tag_a")
        .select("tag_a", F.explode("later").alias("tag_b"), "w")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("w").alias("shared"))
    )
    sa = sizes.select(F.col("tag").alias("tag_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("tag").alias("tag_b"), F.col("n").alias("nb"))
    return shared.join(sa, "tag_a").join(sb, "tag_b").select(
        "tag_a",
        "tag_b",
        F.col("shared").cast("long").alias("shared"),
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).cast("double").alias("jaccard"),
    )


def best_track_per_artist_day(staged_tracks: DataFrame) -> DataFrame:
    """The most-played staged track of each (stats_date, artist): highest
    playcount, then lowest rank, then name."""
    return staged_tracks.groupBy("stats_date", "artist").agg(
        F.min_by(
            F.struct(F.col("name"), F.col("playcount")),
            F.struct((-F.col("playcount")).alias("p"), F.col("rank"), F.col("name")),
        ).alias("t")
    )


def tag_daily_summary(staged_artists: DataFrame, staged_tracks: DataFrame) -> DataFrame:
    """Per (stats_date, tag label): artists, total plays, mean listeners, the
    top artist, and the most-played track among the tag's artists."""
    per_tag = staged_artists.groupBy("stats_date", "tag").agg(
        F.count(F.lit(1)).cast("long").alias("artists"),
        F.sum("playcount").cast("long").alias("total_plays"),
        F.avg("listeners").cast("double").alias("mean_listeners"),
        F.min_by("name", F.struct((-F.col("playcount")).alias("p"), F.col("rank"), F.col("name"))).alias("top_artist"),
    )
    # Reduce tracks to one candidate per artist and day before joining to tags:
    # the best of the tag is the best of its artists' bests.
    per_artist = staged_tracks.groupBy("stats_date", "artist").agg(
        F.min_by(
            F.struct("name", "artist"),
            F.struct((-F.col("playcount")).alias("p"), F.col("artist"), F.col("name")),
        ).alias("t"),
        F.max("playcount").alias("best_plays"),
    )
    members = staged_artists.select("stats_date", "tag", F.col("name").alias("artist")).distinct()
    top_tracks = (
        members.join(per_artist, ["stats_date", "artist"])
        .groupBy("stats_date", "tag")
        .agg(
            F.min_by("t", F.struct((-F.col("best_plays")).alias("p"), F.col("t.artist"), F.col("t.name"))).alias("tt")
        )
    )
    return per_tag.join(top_tracks, ["stats_date", "tag"], "left").select(
        "stats_date",
        "tag",
        "artists",
        "total_plays",
        "mean_listeners",
        "top_artist",
        F.col("tt.name").alias("top_track"),
        F.col("tt.artist").alias("top_track_artist"),
    )


def artist_top_track_album(staged_tracks: DataFrame, staged_albums: DataFrame) -> DataFrame:
    """Per (stats_date, artist): the most-played track (ties to the lowest
    rank, then the name) and album (ties to the name)."""
    tracks = best_track_per_artist_day(staged_tracks)
    albums = staged_albums.groupBy("stats_date", "artist").agg(
        F.min_by(
            F.struct("name", "playcount"), F.struct((-F.col("playcount")).alias("p"), F.col("name"))
        ).alias("a")
    )
    return tracks.join(albums, ["stats_date", "artist"], "full_outer").select(
        "stats_date",
        "artist",
        F.col("t.name").alias("top_track"),
        F.col("t.playcount").alias("top_track_plays"),
        F.col("a.name").alias("top_album"),
        F.col("a.playcount").alias("top_album_plays"),
    )


def debut_artists(staged_artists: DataFrame) -> DataFrame:
    """Per name: its first staged date, the lowest rank that day, the label
    of that rank (ties to the label) and the number of labels that day."""
    per_day = staged_artists.groupBy("name", "stats_date").agg(
        F.min_by(F.struct("rank", "tag"), F.struct("rank", "tag")).alias("best"),
        F.countDistinct("tag").alias("tags_that_day"),
    )
    first = per_day.groupBy("name").agg(
        F.min_by(F.struct("stats_date", "best", "tags_that_day"), F.col("stats_date")).alias("d")
    )
    return first.select(
        "name",
        F.col("d.stats_date").alias("stats_date"),
        F.col("d.best.tag").alias("debut_tag"),
        F.col("d.best.rank").cast("int").alias("debut_rank"),
        F.col("d.tags_that_day").cast("long").alias("tags_that_day"),
    )


def weekly_play_growth(staged_artists: DataFrame) -> DataFrame:
    """Per (name, ISO week): plays gained during the week, from the largest
    daily playcount of the name (one row per tag)."""
    daily = staged_artists.groupBy("name", "stats_date").agg(F.max("playcount").alias("plays"))
    weekly = daily.groupBy("name", F.date_trunc("week", "stats_date").cast("date").alias("week_start")).agg(
        F.max_by("plays", "stats_date").alias("end_plays")
    )
    w = Window.partitionBy("name").orderBy("week_start")
    prior = F.lag("end_plays").over(w)
    return weekly.select(
        "name",
        "week_start",
        F.col("end_plays").cast("long").alias("end_plays"),
        prior.cast("long").alias("prior_plays"),
        (F.col("end_plays") - prior).cast("long").alias("gained"),
    )


def track_longevity(staged_tracks: DataFrame) -> DataFrame:
    """Per (artist, track): days staged, best rank, days at rank 1, and the
    playcount on its latest staged date."""
    return staged_tracks.groupBy("artist", "name").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.min("rank").cast("int").alias("best_rank"),
        F.count(F.when(F.col("rank") == 1, 1)).cast("long").alias("days_at_top"),
        F.max_by("playcount", "stats_date").cast("long").alias("last_plays"),
    )


def multi_tag_artists(staged_artists: DataFrame) -> DataFrame:
    """Names staged under two or more labels on the same date."""
    return (
        staged_artists.groupBy("stats_date", "name")
        .agg(F.array_sort(F.collect_set("tag")).alias("tags"), F.min("rank").cast("int").alias("best_rank"))
        .where(F.size("tags") >= 2)
        .select("stats_date", "name", "tags", "best_rank")
    )


def tag_switches(staged_artists: DataFrame) -> DataFrame:
    """Dates on which a name's set of labels differs from the set on its
    previous staged date, with the labels added and removed."""
    sets = staged_artists.groupBy("name", "stats_date").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    w = Window.partitionBy("name").orderBy("stats_date")
    sets = sets.withColumns({"prev_tags": F.lag("tags").over(w), "previous_date": F.lag("stats_date").over(w)})
    return sets.where(F.col("prev_tags").isNotNull() & (F.col("tags") != F.col("prev_tags"))).select(
        "name",
        "stats_date",
        "previous_date",
        F.array_sort(F.array_except("tags", "prev_tags")).alias("added"),
        F.array_sort(F.array_except("prev_tags", "tags")).alias("removed"),
    )


def snapshot_counter_diff(staged_artists: DataFrame, a, b) -> DataFrame:
    """Counter and rank differences (B minus A) of keys staged on both dates,
    matched by (name, tag), never by position."""
    def day(d):
        return staged_artists.where(F.col("stats_date") == F.lit(d).cast("date"))

    old = day(a).select("name", "tag", F.col("listeners").alias("l0"), F.col("playcount").alias("p0"), F.col("rank").alias("r0"))
    new = day(b).select("name", "tag", "listeners", "playcount", "rank")
    return new.join(old, ["name", "tag"]).select(
        "name",
        "tag",
        (F.col("listeners") - F.col("l0")).cast("long").alias("listeners_diff"),
        (F.col("playcount") - F.col("p0")).cast("long").alias("playcount_diff"),
        (F.col("rank") - F.col("r0")).cast("int").alias("rank_diff"),
    )


def chart_rank_slice(staged_artists: DataFrame, day, tag: str, first: int = 29, count: int = 5) -> DataFrame:
    """Positions ``first`` .. ``first + count - 1`` of one label's snapshot on
    one date, in rank order (a slice is the feature here)."""
    snap = staged_artists.where((F.col("stats_date") == F.lit(day).cast("date")) & (F.col("tag") == tag))
    w = Window.partitionBy("stats_date", "tag").orderBy("rank", "name")
    return (
        snap.withColumn("position", F.row_number().over(w).cast("int"))
        .where((F.col("position") >= first) & (F.col("position") < first + count))
        .select("position", "name", "rank", "listeners", "playcount")
    )


# -------------------------------------------------------- dimension views


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("last_known") == "Yes")


def current_chart_leaders(dim_artists: DataFrame) -> DataFrame:
    return dim_artists.where((F.col("last_known") == "Yes") & F.col("current_rank").isNotNull()).select(
        "artist_tag",
        "artist_name",
        "current_rank",
        "max_rank",
        "new_plays",
        F.col("effective_date").alias("chart_date"),
    )


def dimension_as_of(dim: DataFrame, day) -> DataFrame:
    """Versions valid on ``day``: effective_date <= day < expiration_date."""
    d = F.lit(day).cast("date")
    return dim.where((F.col("effective_date") <= d) & (d < F.col("expiration_date")))


def history_of(dim_artists: DataFrame, name: str) -> DataFrame:
    return dim_artists.where(F.col("artist_name") == F.lit(name))


def run_change_summary(counts: dict[str, DataFrame]) -> DataFrame:
    """Versions per (run date, dimension, change class); ``counts`` maps a
    dimension name to its ``scd2.change_counts``."""
    frames = [df.select("run_date", F.lit(name).alias("dimension"), "change", "versions") for name, df in counts.items()]
    return reduce(DataFrame.unionByName, frames)


def album_carry_growth(album_counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per run date: album versions of staged keys, carried versions, the
    carried share and the cumulative number of versions."""
    carried = F.col("change") == "absent"
    per_day = album_counts.groupBy("run_date").agg(
        F.sum(F.when(~carried, F.col("versions")).otherwise(0)).alias("staged"),
        F.sum(F.when(carried, F.col("versions")).otherwise(0)).alias("carried"),
    )
    days = calendar.select("run_date").join(per_day, "run_date", "left").fillna(0, ["staged", "carried"])
    # One row per run date: the unpartitioned running sum is bounded.
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("staged") + F.col("carried")
    return days.select(
        "run_date",
        F.col("staged").cast("long").alias("staged"),
        F.col("carried").cast("long").alias("carried"),
        F.when(total > 0, F.col("carried") / total).cast("double").alias("carried_share"),
        F.sum(total).over(w).cast("long").alias("cumulative_versions"),
    )


def negative_delta_report(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Versions whose listener or play delta is negative; ``dims`` maps a
    dimension name to (versions, entity id column)."""
    frames = []
    for name, (df, entity) in dims.items():
        listeners = F.col("new_listeners") if "new_listeners" in df.columns else F.lit(None).cast("long")
        frames.append(
            df.where((listeners < 0) | (F.col("new_plays") < 0)).select(
                F.lit(name).alias("dimension"),
                "id",
                F.col(entity).alias("entity_id"),
                "effective_date",
                listeners.alias("new_listeners"),
                "new_plays",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def named_track_facts(fact_tracks: DataFrame, artist_ids: DataFrame, track_ids: DataFrame) -> DataFrame:
    """Track facts with names recovered from the id maps (one name per id,
    so rows are never multiplied)."""
    names = artist_ids.select("artist_id", "artist_name")
    tracks = track_ids.select("track_id", "track_name")
    return fact_tracks.join(names, "artist_id").join(tracks, "track_id").select(
        "stats_date", "artist_name", "track_name", "playcount", "listeners", "rank"
    )


def orphan_children(orphan_tracks: DataFrame, orphan_albums: DataFrame, artist_ids: DataFrame) -> DataFrame:
    """Staged tracks and albums whose artist name has no artist version on or
    before their date; ``seen_later`` if the name gets one afterwards."""
    known = artist_ids.select(F.col("artist_name").alias("artist"), F.lit(True).alias("seen"))
    rows = orphan_tracks.select("stats_date", F.lit("track").alias("kind"), "artist", "name").unionByName(
        orphan_albums.select("stats_date", F.lit("album").alias("kind"), "artist", "name")
    )
    return rows.join(known, "artist", "left").select(
        "stats_date", "kind", "artist", "name", F.coalesce(F.col("seen"), F.lit(False)).alias("seen_later")
    )


# ------------------------------------------------------------ data quality


def tag_request_list(chart_tags: DataFrame) -> DataFrame:
    label = tag_label(F.col("tag"))
    return chart_tags.where(F.col("enabled")).select(
        "tag_id",
        "tag",
        label.alias("label"),
        F.when(F.col("display_name").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("display_name") == label)
        .alias("label_matches"),
    )


def request_arg_check(per_artist_responses: list[DataFrame]) -> DataFrame:
    pairs = per_artist_responses[0].select("artist", "request_arg")
    for df in per_artist_responses[1:]:
        pairs = pairs.unionByName(df.select("artist", "request_arg"))
    pairs = pairs.distinct()
    expected = form_url_encode(F.col("artist"))
    legacy = legacy_request_arg(F.col("artist"))
    return pairs.select(
        "artist",
        "request_arg",
        expected.alias("expected_arg"),
        (F.col("request_arg") == expected).alias("arg_ok"),
        legacy.alias("legacy_arg"),
        (legacy != expected).alias("legacy_differs"),
    )


def truncated_track_names(track_candidates: DataFrame) -> DataFrame:
    long_names = track_candidates.where(F.char_length("raw_name") > TRACK_NAME_LIMIT)
    return long_names.groupBy("artist", "name").agg(
        F.countDistinct("raw_name").cast("long").alias("raw_names"),
        (F.countDistinct("raw_name") > 1).alias("collided"),
        F.max(F.char_length("raw_name")).cast("int").alias("max_len"),
    )


def concatenated_key_collisions(staged_tracks: DataFrame, staged_albums: DataFrame) -> DataFrame:
    pairs = (
        staged_tracks.select(F.lit("track").alias("kind"), "artist", "name")
        .unionByName(staged_albums.select(F.lit("album").alias("kind"), "artist", "name"))
        .distinct()
    )
    return (
        pairs.groupBy("kind", F.concat("artist", "name").alias("joined"))
        .agg(F.count(F.lit(1)).cast("long").alias("pairs"))
        .where(F.col("pairs") >= 2)
    )


def empty_day_guard(calendar: DataFrame, chart: DataFrame, staged_artists: DataFrame, chart_tags: DataFrame) -> DataFrame:
    """Per run date: chart rows, staged artists, enabled tags without chart
    rows, and whether the day is empty."""
    chart_days = chart.groupBy(F.col("stats_date").alias("run_date")).agg(F.count(F.lit(1)).alias("chart_rows"))
    staged_days = staged_artists.groupBy(F.col("stats_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("staged_artists")
    )
    enabled = chart_tags.where(F.col("enabled")).select("tag").distinct()
    n_enabled = enabled.count()
    present = (
        chart.select(F.col("stats_date").alias("run_date"), "tag")
        .distinct()
        .join(enabled, "tag", "left_semi")
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("present"))
    )
    out = (
        calendar.select("run_date")
        .join(chart_days, "run_date", "left")
        .join(staged_days, "run_date", "left")
        .join(present, "run_date", "left")
        .fillna(0, ["chart_rows", "staged_artists", "present"])
    )
    return out.select(
        "run_date",
        F.col("chart_rows").cast("long").alias("chart_rows"),
        F.col("staged_artists").cast("long").alias("staged_artists"),
        (F.lit(n_enabled) - F.col("present")).cast("long").alias("tags_missing"),
        ((F.col("chart_rows") == 0) | (F.col("staged_artists") == 0)).alias("empty"),
    )


# ------------------------------------------------------------ added reports


def current_artist_profile(dim_artists: DataFrame, staged_tracks: DataFrame, staged_albums: DataFrame) -> DataFrame:
    """Current charted artist versions enriched with the artist's most-played
    track and album on the version's date (the top track and album of the
    artist dimension)."""
    current = dim_artists.where((F.col("last_known") == "Yes") & F.col("current_rank").isNotNull())
    tops = artist_top_track_album(staged_tracks, staged_albums).withColumnsRenamed(
        {"stats_date": "effective_date", "artist": "artist_name"}
    )
    return current.join(tops, ["effective_date", "artist_name"], "left").select(
        "artist_id",
        "artist_name",
        "artist_tag",
        "current_rank",
        "max_rank",
        "playcount",
        "effective_date",
        "top_track",
        "top_track_plays",
        "top_album",
        "top_album_plays",
    )


def request_savings(plan: DataFrame) -> DataFrame:
    """Per run date: per-artist requests if every chart row were fetched
    (once per chart row and method) against the planned requests (once per
    distinct name and method)."""
    return plan.groupBy("stats_date").agg(
        F.sum("n_chart_rows").cast("long").alias("per_chart_row_requests"),
        F.count(F.lit(1)).cast("long").alias("planned_requests"),
        (F.sum("n_chart_rows") - F.count(F.lit(1))).cast("long").alias("saved_requests"),
    )


def number_one_streaks(staged_artists: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per tag label: every unbroken run of consecutive run dates on which one
    name held rank 1, with its length."""
    tops = _with_seq(staged_artists.where(F.col("rank") == 1).select("tag", "name", "stats_date"), calendar)
    w = Window.partitionBy("tag", "name").orderBy("run_seq")
    runs = tops.withColumn("island", F.col("run_seq") - F.row_number().over(w))
    return runs.groupBy("tag", "name", "island").agg(
        F.min("stats_date").alias("first_date"),
        F.max("stats_date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("days"),
    ).drop("island")


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int, position: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (ties must be broken by
    the order), numbered from 1 in ``position``.  Planned as a group limit
    applied before and after the shuffle, so any ranked table can feed the
    warehouse as a chart."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= n)
