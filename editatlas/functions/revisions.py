"""Column expressions that derive page, editor and time attributes from revisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace 0 contains articles, including redirects.
IS_ARTICLE = "ns = 0"
# Hidden editors count as anonymous; contributor id 0 counts as registered.
IS_ANONYMOUS = "contributor IS NULL"
IS_REGISTERED = "contributor IS NOT NULL"


def editor_identity() -> Column:
    """Return the account id as a string, else the IP, else ``''`` (shared by unknown editors)."""
    return F.expr("coalesce(CAST(contributor AS string), ip, '')").alias("editor")


def content_hash() -> Column:
    """Return the page's hash after the revision. Empty hashes become null, so they never match."""
    return F.expr("nullif(sha1, '')").alias("sha1")


def month_of(ts: str = "ts") -> Column:
    """Return the month start date of a ``timestamp_ntz``, regardless of the session time zone."""
    return F.expr(f"trunc(CAST({ts} AS date), 'month')")


def epoch_hour(ts: str = "ts") -> Column:
    """Convert a ``timestamp_ntz`` to whole epoch hours, regardless of the session time zone."""
    return F.expr(f"unix_date(CAST({ts} AS date)) * 24L + hour({ts})")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, truncated towards zero."""
    return F.expr(f"CAST({end} - {start} AS bigint)")
