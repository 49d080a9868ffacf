"""Column expressions for image URLs in a download list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fetchable URL: http or https in any case, a host without '/', '?', '#' or
# white space, then optionally '/', '?' or '#' followed by non-space characters.
FETCHABLE_URL = r"\A(?i:https?)://[^/?#\s]+(?:[/?#]\S*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (including newlines and tabs)."""
    return F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")


def url_problem(url: Column | str) -> Column:
    """Why a URL cannot be fetched: ``null_url``, ``empty_url``, ``bad_url``, or null."""
    u = strip_outer_space(url)
    return (
        F.when(_col(url).isNull(), F.lit("null_url"))
        .when(u == F.lit(""), F.lit("empty_url"))
        .when(~u.rlike(FETCHABLE_URL), F.lit("bad_url"))
    )


def url_host(url: Column | str) -> Column:
    """Lower-cased text after the first ``://`` up to the next ``/``, ``?``, ``#`` or the end.

    Null when the URL has no ``://`` or the host is empty.
    """
    u = _col(url)
    host = F.lower(F.regexp_extract(u, r"://([^/?#]*)", 1))
    return F.when(u.contains("://") & (host != F.lit("")), host)


def normalise_message(msg: Column | str) -> Column:
    """Trim outer white space, collapse inner runs of white space to one space, lower-case."""
    return F.lower(F.regexp_replace(strip_outer_space(msg), r"\s+", " "))
