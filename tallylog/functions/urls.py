"""Column expressions for parsing request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_path(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def route(url: Column) -> Column:
    """Return the URL's route template: its path with all-digit segments replaced by ``{id}``."""
    return F.regexp_replace(url_path(url), "(?<![^/])[0-9]++(?![^/])", "{id}")


def url_section(url: Column) -> Column:
    """Return the first path segment, such as ``/catalog`` for ``/catalog/shoes/7``."""
    return F.substring_index(url_path(url), "/", 2)


def path_segments(path: Column) -> Column:
    """Split a path into its non-empty segments."""
    return F.array_remove(F.split(path, "/"), "")
