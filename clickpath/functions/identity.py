"""Visitor identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def visitor_id(user_col: str = "user_id", anon_col: str = "anonymous_id") -> Column:
    """The user id when known, otherwise the cookie id; NULL when neither is."""
    return F.coalesce(F.col(user_col), F.col(anon_col))


def session_key(visitor: Column, number: Column) -> Column:
    """Lower-case hex MD5 of ``visitor-number``; NULL for the NULL visitor."""
    return F.md5(F.concat(visitor, F.lit("-"), number.cast("string")))
