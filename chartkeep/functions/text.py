"""Text expressions: tag labels, request arguments and name truncation.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Track names longer than this many code points are cut and marked with "...".
TRACK_NAME_LIMIT = 80
TRUNCATION_MARK = "..."


def tag_label(tag: Column) -> Column:
    """Request tag to stored label: '+' becomes a space, and every
    space-separated word gets an upper-case first letter and lower-case rest
    ('heavy+metal' -> 'Heavy Metal', 'post-rock' -> 'Post-rock')."""
    return F.initcap(F.regexp_replace(tag, r"\+", " "))


def form_url_encode(name: Column) -> Column:
    """Form-URL encoding of the UTF-8 bytes: letters, digits, '-', '.', '_'
    are kept, a space becomes '+', every other byte becomes %XX (upper case).

    Spark's url_encode follows the same form rules but also keeps '*', which
    is therefore encoded afterwards.
    """
    return F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))


def legacy_request_arg(name: Column) -> Column:
    """The legacy request argument: every '&' deleted, then every space
    replaced by '+'.  'A & B' gives 'A++B', which can name another artist."""
    return F.replace(F.replace(name, F.lit("&"), F.lit("")), F.lit(" "), F.lit("+"))


def truncate_track_name(name: Column, limit: int = TRACK_NAME_LIMIT) -> Column:
    """Names longer than ``limit`` code points become their first ``limit``
    code points followed by '...'; shorter names stay whole."""
    return F.when(
        F.char_length(name) > limit,
        F.concat(F.substring(name, 1, limit), F.lit(TRUNCATION_MARK)),
    ).otherwise(name)
