"""Type 2 slowly changing dimensions over daily ranked snapshots.

One generic operator serves artists, tracks and albums; a ``DimSpec`` says
what differs between them (version key, entity-id key, counters, rank,
appearance count, and what happens when a key is absent).

Rules, for run date D, a key's previous version ``old`` and its staged row:

* a staged key gets a version with the staged counters and rank; the deltas
  are the staged counters minus ``old``'s (the full value the first time, and
  possibly negative); the best rank (``max_rank``) is the lowest rank so far;
  the appearance count is ``old`` + 1 (or 1) and never resets;
* ``tombstone``: on the first run date after a staged date that lacks the key,
  it gets one departure version: old values, NULL rank, zero deltas;
* ``carry_forward``: on every run date the key is absent after it was first
  staged, it gets a version with old values and zero deltas;
* ``expiration_date`` is the next version's effective date, else 9999-12-31,
  and ``last_known`` is 'Yes' only on a key's latest version.  Both are
  derived, never updated in place;
* entity ids are dense from 0 by (first staged date, entity key); row ids are
  dense from 1 by (effective_date, version key).

Two forms give identical rows: ``rebuild`` runs over the whole history with
one window pass per key (no day-by-day loop), and ``daily_step`` appends one
run date to a stored dimension.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartkeep import schemas
from chartkeep.functions.ids import assign_dense_ids, max_or

# A run date with at most this many versions is numbered by one task.
_FEW_ROWS = 50_000

def open_end() -> Column:
    """The open end of a validity interval, as a DATE literal."""
    return F.lit(schemas.OPEN_END).cast("date")


class EmptyDayError(RuntimeError):
    """Raised when a run date has no staged rows and an empty day is not
    allowed: loading it would turn every ranked key into a departure."""


@dataclass(frozen=True)
class DimSpec:
    name: str
    key: tuple[str, ...]  # version key, in id order
    entity_id: str
    id_key: tuple[str, ...]  # what one entity id stands for
    counters: tuple[tuple[str, str], ...]  # (counter, delta column)
    ranked: bool
    appearance: str | None
    when_absent: str  # 'tombstone' or 'carry_forward'
    schema: T.StructType

    @property
    def stored(self) -> list[str]:
        return schemas.stored_columns(self.schema)

    @property
    def columns(self) -> list[str]:
        return schemas.column_names(self.schema)


ARTISTS = DimSpec(
    name="artists",
    key=("artist_name", "artist_tag"),
    entity_id="artist_id",
    id_key=("artist_name",),
    counters=(("listeners", "new_listeners"), ("playcount", "new_plays")),
    ranked=True,
    appearance="consecutive_times_in_top_50",
    when_absent="tombstone",
    schema=schemas.DIM_ARTISTS,
)

TRACKS = DimSpec(
    name="tracks",
    key=("artist_id", "track_name"),
    entity_id="track_id",
    id_key=("artist_id", "track_name"),
    counters=(("listeners", "new_listeners"), ("playcount", "new_plays")),
    ranked=True,
    appearance=None,
    when_absent="tombstone",
    schema=schemas.DIM_TRACKS,
)

ALBUMS = DimSpec(
    name="albums",
    key=("artist_id", "album_name"),
    entity_id="album_id",
    id_key=("artist_id", "album_name"),
    counters=(("playcount", "new_plays"),),
    ranked=False,
    appearance=None,
    when_absent="carry_forward",
    schema=schemas.DIM_ALBUMS,
)

# Prototype artist dimension keyed on the name alone, without a tag and with
# no departure guard: a departure version on every absent run date.
NAME_ONLY_ARTISTS = DimSpec(
    name="name_only_artists",
    key=("artist_name",),
    entity_id="artist_id",
    id_key=("artist_name",),
    counters=(("listeners", "new_listeners"), ("playcount", "new_plays")),
    ranked=True,
    appearance="consecutive_times_in_top_50",
    when_absent="carry_forward",
    schema=T.StructType([f for f in schemas.DIM_ARTISTS.fields if f.name != "artist_tag"]),
)



def _observed_columns(spec: DimSpec) -> list[str]:
    cols = list(dict.fromkeys([*spec.key, *spec.id_key]))
    cols += [c for c, _ in spec.counters]
    if spec.ranked:
        cols.append("current_rank")
    return cols + ["effective_date"]


def entity_ids(spec: DimSpec, observed: DataFrame, start: int = 0) -> DataFrame:
    """Dense entity ids by (first observed date, entity key), with that
    ``first_date``: one row per entity."""
    first = observed.groupBy(*spec.id_key).agg(F.min("effective_date").alias("first_date"))
    return assign_dense_ids(first, ["first_date", *spec.id_key], spec.entity_id, start=start)


def rebuild(
    spec: DimSpec,
    observed: DataFrame,
    calendar: DataFrame,
    ids: DataFrame | None = None,
    with_change: bool = False,
) -> DataFrame:
    """All versions of a dimension over the whole history.

    ``observed`` holds one row per key and run date it was staged, with the
    columns of ``_observed_columns`` (the staged date as ``effective_date``);
    pass it checkpointed when it is expensive to recompute, since the id
    assignment reads it more than once.  ``calendar`` is the run calendar
    (``run_date``, ``run_seq``).  ``ids`` are the entity ids from
    ``entity_ids`` if the caller has them already.  ``with_change`` adds
    the change class of each version: 'new' (first version of the key),
    'repeated' (staged, previous version staged), 'returning' (staged,
    previous version absent) or 'absent' (departure or carried version).
    """
    observed = observed.select(*_observed_columns(spec))
    # The calendar has one row per day: broadcasting it is bounded.
    cal = calendar.select("run_date", "run_seq")
    last_seq = max_or(calendar, "run_seq", 0)
    cal_next = cal.join(
        cal.select((F.col("run_seq") - 1).alias("run_seq"), F.col("run_date").alias("next_run_date")),
        "run_seq",
        "left",
    )

    if ids is None:
        ids = entity_ids(spec, observed)
    staged = (
        observed.join(ids.select(*spec.id_key, spec.entity_id), list(spec.id_key))
        .join(F.broadcast(cal.withColumnRenamed("run_date", "effective_date")), "effective_date")
    )

    w = Window.partitionBy(*spec.key).orderBy("run_seq")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = {}
    for counter, _ in spec.counters:
        extra[f"__prev_{counter}"] = F.lag(counter).over(w)
    if spec.ranked:
        extra["max_rank"] = F.min("current_rank").over(running)
    if spec.appearance:
        extra[spec.appearance] = F.row_number().over(w).cast("int")
    extra["__next_seq"] = F.lead("run_seq").over(w)
    extra["__prev_seq"] = F.lag("run_seq").over(w)
    extra["__next_date"] = F.lead("effective_date").over(w)
    staged = staged.withColumns(extra)

    following = F.coalesce(F.col("__next_seq"), F.lit(last_seq + 1))
    if spec.when_absent == "tombstone":
        end_seq = F.when(following > F.col("run_seq") + 1, F.col("run_seq") + 1).otherwise(F.col("run_seq"))
    else:
        end_seq = following - 1
    staged = staged.withColumn("__end", end_seq)
    gen = staged.withColumn("__gen", F.explode(F.sequence(F.col("run_seq"), F.col("__end"))))
    gen = gen.drop("effective_date").join(
        F.broadcast(cal_next.select(F.col("run_seq").alias("__gen"), F.col("run_date").alias("effective_date"), "next_run_date")),
        "__gen",
    )

    is_staged = F.col("__gen") == F.col("run_seq")
    out = {}
    for counter, delta in spec.counters:
        out[delta] = F.when(is_staged, F.col(counter) - F.coalesce(F.col(f"__prev_{counter}"), F.lit(0))).otherwise(
            F.lit(0)
        ).cast("long")
    if spec.ranked:
        out["current_rank"] = F.when(is_staged, F.col("current_rank")).cast("int")
    expiration = F.when(F.col("__gen") < F.col("__end"), F.col("next_run_date")).otherwise(
        F.coalesce(F.col("__next_date"), open_end())
    )
    out["expiration_date"] = expiration
    out["last_known"] = F.when(expiration == open_end(), F.lit("Yes")).otherwise(F.lit("No"))
    out["change"] = (
        F.when(~is_staged, F.lit("absent"))
        .when(F.col("__prev_seq").isNull(), F.lit("new"))
        .when(F.col("__prev_seq") == F.col("run_seq") - 1, F.lit("repeated"))
        .otherwise(F.lit("returning"))
    )
    versions = gen.withColumns(out)
    numbered = assign_dense_ids(
        versions.select(*[c for c in spec.columns if c != "id"], "change"),
        ["effective_date", *spec.key],
        "id",
        start=1,
    )
    cols = [F.col(f.name).cast(f.dataType) for f in spec.schema.fields]
    return numbered.select(*cols, "change") if with_change else numbered.select(*cols)


def change_counts(spec: DimSpec, observed: DataFrame, calendar: DataFrame) -> DataFrame:
    """run_date, change, versions: how many versions of each change class (see
    ``rebuild``) take effect on every run date, classes without versions left out.

    No version is made.  The absent versions that follow a staged one are a stretch
    of run dates: it counts +1 where it starts and -1 after its end, and the running
    sum over the run dates is the number of absent versions on each.
    """
    days = calendar.select(F.col("run_date").alias("effective_date"), "run_seq")  # one row per day
    by_key = Window.partitionBy(*spec.key).orderBy("run_seq")
    seq, before = F.col("run_seq"), F.lag("run_seq").over(by_key)
    following = F.coalesce(F.lead("run_seq").over(by_key), F.lit(max_or(calendar, "run_seq", 0) + 1))
    if spec.when_absent == "tombstone":
        following = F.least(following, seq + 2)
    change = F.when(before.isNull(), "new").when(before == seq - 1, "repeated").otherwise("returning")
    event = lambda at, kind, n: F.struct(at.alias("run_seq"), kind.alias("change"), F.lit(n).alias("n"))
    absent = F.lit("absent")
    staged = observed.select(*spec.key, "effective_date").join(F.broadcast(days), "effective_date")
    events = staged.select(F.array(event(seq, change, 1), event(seq + 1, absent, 1), event(following, absent, -1)).alias("e"))
    sums = events.select(F.explode("e").alias("e")).groupBy("e.run_seq", "e.change").agg(F.sum("e.n").alias("n"))
    classes = F.explode(F.array(*map(F.lit, ("new", "repeated", "returning", "absent")))).alias("change")
    grid = calendar.select("run_date", "run_seq", classes).join(sums, ["run_seq", "change"], "left")
    so_far = F.sum("n").over(Window.partitionBy("change").orderBy("run_seq"))  # one row per day and class
    versions = F.when(F.col("change") == "absent", so_far).otherwise(F.col("n")).cast("long")
    return grid.select("run_date", "change", versions.alias("versions")).where("versions > 0")


def current_versions(spec: DimSpec, prior: DataFrame) -> DataFrame:
    """The latest stored version of every key (a map-side combined max_by)."""
    cols = [c for c in spec.stored]
    return (
        prior.groupBy(*spec.key)
        .agg(F.max_by(F.struct(*cols), F.col("effective_date")).alias("v"))
        .select("v.*")
    )


def _prior_state(spec: DimSpec, prior: DataFrame, observed_day: DataFrame, last_day) -> tuple[DataFrame, DataFrame]:
    """What a daily step needs from the stored versions, without aggregating
    the whole history:

    * the previous run date's partition holds the latest version of every
      key that can depart or be carried (a still-ranked key was staged on the
      previous run date; a carried key has a version on every run date);
    * keys staged today that are not in it (returning after a departure)
      get their latest version from a semi join of the history with today's
      keys;
    * known entity ids are looked up for today's entity keys only.
    """
    last = prior.where(F.col("effective_date") == F.lit(last_day))
    if spec.when_absent == "tombstone":
        last = last.where(F.col("current_rank").isNotNull())
    today_keys = observed_day.select(*spec.key).distinct()
    others = prior.join(today_keys, list(spec.key), "left_semi").join(
        last.select(*spec.key), list(spec.key), "left_anti"
    )
    old = last.unionByName(current_versions(spec, others))
    today_ids = observed_day.select(*spec.id_key).distinct()
    known = (
        prior.select(*spec.id_key, F.col(spec.entity_id).alias("__known"))
        .join(today_ids, list(spec.id_key), "left_semi")
        .dropDuplicates(list(spec.id_key))
    )
    return old, known


def daily_step(
    spec: DimSpec,
    prior: DataFrame,
    observed_day: DataFrame,
    day,
    allow_empty: bool = False,
    latest_only: bool = False,
) -> DataFrame:
    """The versions of run date ``day``, given the stored versions effective
    before it (``prior``) and that day's observed rows.  ``latest_only`` says
    that ``prior`` holds the latest version of every key and no other.

    The output equals the rebuild's rows for ``day``: ids continue above the
    largest stored ids, and the closing columns are open ('9999-12-31', 'Yes').
    """
    observed_day = observed_day.select(*_observed_columns(spec))
    n_observed = observed_day.count()
    if not allow_empty and not n_observed:
        raise EmptyDayError(f"{spec.name}: no staged rows on {day}; pass allow_empty=True to load it")
    prior = prior.where(F.col("effective_date") < F.lit(day).cast("date")).select(*spec.stored)
    # Row ids are ordered by effective date.  Keys that are absent today get a version
    # if they are still ranked or carried forward.
    open_keys = F.count("current_rank") if spec.when_absent == "tombstone" else F.count(F.lit(1))
    last_day, max_id, max_entity, n_open = prior.agg(
        F.max("effective_date"), F.coalesce(F.max("id"), F.lit(0)), F.coalesce(F.max(spec.entity_id), F.lit(-1)), open_keys
    ).first()
    if latest_only or last_day is None:
        old = prior
        known = prior.select(*spec.id_key, F.col(spec.entity_id).alias("__known")).dropDuplicates(list(spec.id_key))
    else:
        old, known = _prior_state(spec, prior, observed_day, last_day)
    old_cols = {c: F.col(f"o.{c}") for c in spec.stored if c not in spec.key}
    new = observed_day.alias("n")
    joined = new.join(old.alias("o"), list(spec.key), "full_outer")
    staged = F.col("n.effective_date").isNotNull()
    has_old = F.col("o.effective_date").isNotNull()

    if spec.when_absent == "tombstone":
        joined = joined.where(staged | F.col("o.current_rank").isNotNull())

    out: dict[str, Column] = {}
    for counter, delta in spec.counters:
        out[counter] = F.when(staged, F.col(f"n.{counter}")).otherwise(old_cols[counter])
        out[delta] = F.when(
            staged, F.col(f"n.{counter}") - F.coalesce(old_cols[counter], F.lit(0))
        ).otherwise(F.lit(0))
    if spec.ranked:
        out["current_rank"] = F.when(staged, F.col("n.current_rank"))
        out["max_rank"] = F.when(
            staged & has_old, F.least(F.col("n.current_rank"), old_cols["max_rank"])
        ).when(staged, F.col("n.current_rank")).otherwise(old_cols["max_rank"])
    if spec.appearance:
        out[spec.appearance] = F.when(staged, F.coalesce(old_cols[spec.appearance], F.lit(0)) + 1).otherwise(
            old_cols[spec.appearance]
        )
    out["__old_entity"] = old_cols[spec.entity_id]
    extra_id_cols = [c for c in spec.id_key if c not in spec.key]
    for c in extra_id_cols:
        out[c] = F.coalesce(F.col(f"n.{c}"), old_cols[c])
    step = joined.select(*spec.key, *[v.alias(k) for k, v in out.items()])
    step = step.withColumn("effective_date", F.lit(day).cast("date"))

    # Entity ids: known entities keep theirs (looked up by the entity key, so a
    # known artist under a new tag reuses its id); new ones continue above the max.
    step = step.join(known, list(spec.id_key), "left")
    cols = [F.col(f.name).cast(f.dataType) for f in spec.schema.fields]
    closing = {"expiration_date": open_end(), "last_known": F.lit("Yes")}
    if n_observed + n_open <= _FEW_ROWS:
        # One task numbers a day of few rows in the same pass.
        is_new = F.col("__old_entity").isNull() & F.col("__known").isNull()
        named = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.id_key])
        nth = F.dense_rank().over(Window.partitionBy(is_new).orderBy(*spec.id_key))
        entity = F.coalesce("__old_entity", "__known", F.when(named, nth + max_entity))
        row = F.row_number().over(Window.partitionBy("effective_date").orderBy(*spec.key))
        return step.withColumn(spec.entity_id, entity).withColumns({"id": row + max_id, **closing}).select(*cols)
    fresh = (
        step.where(F.col("__old_entity").isNull() & F.col("__known").isNull())
        .select(*spec.id_key)
        .distinct()
    )
    fresh = assign_dense_ids(fresh, list(spec.id_key), "__fresh", start=max_entity + 1)
    step = step.join(fresh, list(spec.id_key), "left").withColumn(
        spec.entity_id, F.coalesce("__old_entity", "__known", "__fresh")
    )
    numbered = assign_dense_ids(
        step.select(*[c for c in spec.stored if c != "id"]), list(spec.key), "id", start=max_id + 1
    )
    return numbered.withColumns(closing).select(*cols)


def with_closing(spec: DimSpec, stored: DataFrame) -> DataFrame:
    """Derive the closing columns of stored versions (read side)."""
    w = Window.partitionBy(*spec.key).orderBy("effective_date")
    nxt = F.lead("effective_date").over(w)
    return stored.withColumns(
        {
            "expiration_date": F.coalesce(nxt, open_end()),
            "last_known": F.when(nxt.isNull(), F.lit("Yes")).otherwise(F.lit("No")),
        }
    ).select(*spec.columns)
