"""Column expressions for parsing URLs. The scheme is optional, and malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
)

# Captures the host, path and query, skipping the scheme, user info and port.
_URL_REGEX = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)(\?[^#]*)?"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without a leading ``www.`` or surrounding dots, or null if there is no host."""
    return nullif(
        regexp_replace(
            lower(regexp_extract(url, _URL_REGEX, 1)), r"^www\.|^\.+|\.+$", ""
        ),
        lit(""),
    )


def extract_path(url: Column) -> Column:
    return rtrim(regexp_extract(url, _URL_REGEX, 2))


def extract_query(url: Column) -> Column:
    """Return the query string including its leading ``?``, or an empty string if there is none."""
    return regexp_extract(url, _URL_REGEX, 3)
