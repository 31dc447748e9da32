"""Results do not depend on the partition count, and the dimensions and facts
satisfy their invariants."""

from chartkeep.plans import queries as q
from chartkeep.plans.warehouse import Warehouse


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ids_do_not_depend_on_partition_count(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        wh3 = Warehouse(spark, sf_small)
        few = (_rows(wh3.dim_artists), _rows(wh3.dim_tracks), _rows(wh3.fact_albums))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        wh11 = Warehouse(spark, sf_small)
        many = (_rows(wh11.dim_artists), _rows(wh11.dim_tracks), _rows(wh11.fact_albums))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_invariants_hold(spark, sf_small):
    assert q.dimension_invariant_check(spark, sf_small).count() == 0


def test_facts_match_staging_minus_orphans(spark, sf_small):
    wh = Warehouse(spark, sf_small)
    orphans = wh.orphan_tracks.count()
    assert wh.fact_tracks.count() == wh.staged_tracks.count() - orphans
