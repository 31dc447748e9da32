"""Invariant checks over the dimensions and facts.

One row per (dimension, entity_id, rule) violated, with the first offending
effective date as text.  On tables that satisfy their rules the result is
empty.  Rules:

``one_current``  exactly one version with last_known 'Yes' per version key
``intervals``    each expiration_date is the next version's effective_date
                 (the open end on the latest), so intervals never overlap
``delta_sum``    a key's play deltas sum to its latest playcount
``stable_id``    an entity key never changes its entity id
``fact_ids``     every fact id resolves to a dimension row
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartkeep.operators.scd2 import DimSpec, open_end

_OUT = ["dimension", "entity_id", "rule", "detail"]


def _violation(rule: str, entity: str, date: str) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.col(entity).alias("entity_id"), F.col(date).alias("date"))


def check_dimension(spec: DimSpec, dim: DataFrame, dimension: str) -> DataFrame:
    """(dimension, rule, entity_id, date) of every violation.

    The versions are dealt out by their key once; all rules are checked there.
    """
    entity = spec.entity_id
    successor = F.lead("effective_date").over(Window.partitionBy(*spec.key).orderBy("effective_date"))
    versions = dim.withColumn("wrong_end", F.col("expiration_date") != F.coalesce(successor, open_end()))
    per_key = versions.groupBy(*spec.key).agg(
        F.count_if(F.col("last_known") == "Yes").alias("current"),
        F.sum("new_plays").alias("plays_sum"),
        F.max_by("playcount", "effective_date").alias("latest_plays"),
        F.min(entity).alias("least"),
        F.max(entity).alias("greatest"),
        F.min("effective_date").alias("first"),
        F.collect_list(F.when(F.col("wrong_end"), _violation("intervals", entity, "effective_date"))).alias("wrong_ends"),
    )
    broken = F.array(
        F.when(F.col("current") != 1, _violation("one_current", "least", "first")),
        F.when(~F.col("plays_sum").eqNullSafe(F.col("latest_plays")), _violation("delta_sum", "least", "first")),
    )
    per_key = per_key.withColumn("broken", F.concat(F.array_compact(broken), "wrong_ends"))
    # An entity may have several version keys.
    per_entity = per_key.groupBy(*spec.id_key).agg(
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.min("first").alias("first"),
        F.flatten(F.collect_list("broken")).alias("broken"),
    )
    unstable = F.array_compact(F.array(F.when(F.col("least") != F.col("greatest"), _violation("stable_id", "least", "first"))))
    return per_entity.select(F.lit(dimension).alias("dimension"), F.inline(F.concat("broken", unstable)))


def check_fact_ids(fact: DataFrame, dim: DataFrame, entity: str, dimension: str) -> DataFrame:
    used = fact.groupBy(entity).agg(F.min("stats_date").alias("date"))
    missing = used.join(dim.select(entity).distinct(), entity, "left_anti")
    return missing.select(F.lit(dimension).alias("dimension"), F.inline(F.array(_violation("fact_ids", entity, "date"))))


def dimension_invariant_check(
    dims: dict[str, tuple[DimSpec, DataFrame]],
    facts: list[tuple[DataFrame, DataFrame, str, str]],
) -> DataFrame:
    """``dims``: name -> (spec, versions); ``facts``: (fact, dimension rows,
    id column, dimension name) for every id a fact carries."""
    frames = [check_dimension(spec, df, name) for name, (spec, df) in dims.items()]
    frames += [check_fact_ids(fact, dim, entity, name) for fact, dim, entity, name in facts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    # An entity may break a rule several times.
    first = F.min("date").cast("string").alias("detail")
    return out.groupBy("dimension", "entity_id", "rule").agg(first).select(*_OUT)
