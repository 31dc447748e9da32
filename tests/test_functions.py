"""Scalar expressions: tag labels, request arguments, truncation."""

from pyspark.sql import functions as F

from chartkeep.functions.text import form_url_encode, legacy_request_arg, tag_label, truncate_track_name


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first()["o"]


def test_tag_label(spark):
    assert _one(spark, tag_label, "heavy+metal") == "Heavy Metal"
    assert _one(spark, tag_label, "post-rock") == "Post-rock"
    assert _one(spark, tag_label, "POST+metal") == "Post Metal"


def test_form_url_encode(spark):
    assert _one(spark, form_url_encode, "A & B") == "A+%26+B"
    assert _one(spark, form_url_encode, "a*b~c") == "a%2Ab%7Ec"
    assert _one(spark, form_url_encode, "Mötley-Crüe_1.0") == "M%C3%B6tley-Cr%C3%BCe_1.0"


def test_legacy_request_arg(spark):
    assert _one(spark, legacy_request_arg, "A & B") == "A++B"
    assert _one(spark, legacy_request_arg, "AC/DC") == "AC/DC"


def test_truncation_counts_code_points(spark):
    eighty = "x" * 79 + "\U0001F3B8"
    assert _one(spark, truncate_track_name, eighty) == eighty
    longer = eighty + "y"
    assert _one(spark, truncate_track_name, longer) == eighty + "..."
    assert _one(spark, truncate_track_name, "short") == "short"
