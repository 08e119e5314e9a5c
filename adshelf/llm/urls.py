"""Extract URL components. All components are empty for a URL that is null or has no ``://``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adshelf.llm.columns import ascii_lower

URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Return the lowercased host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path: the text after the host up to ``?``, ``#`` or the end."""
    return _extract_url_part(url, 2)


def extract_query(url: Column) -> Column:
    """Return the query string, including the leading ``?``, up to ``#`` or the end."""
    return _extract_url_part(url, 3)
