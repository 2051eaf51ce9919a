"""Column expressions for URL parsing and canonicalization. Malformed URLs never raise an error."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from swimmable.llm.columns import null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Parts that do not identify the site: credentials, leading "www.", trailing dot and default port.
_HOST_STRIP_PATTERN = r"^(.*@)?(www\.)?|\.?(:80|:443)?\z"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_\w*|fbclid|gclid|msclkid)(=|\z)"


def host_of(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z.

    Return an empty string if the URL is null or has no ``://``.
    """
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical URL, such as ``example.org/a?x=1``, or null if there is no host.

    The scheme, fragment, tracking parameters and trailing slash are removed, the host is
    normalized, and the remaining query parameters are sorted.
    """
    return F.concat(
        F.nullif(_canonical_host(url), F.lit("")), _canonical_path_and_query(url)
    )


def reversed_host_key(url: Column | str) -> Column:
    """Return a SURT-style key like ``org,example)/a?x=1`` that sorts subdomains with their domain.

    All URLs that are null or have no ``://`` share the key ``)/``.
    """
    labels = F.array_join(F.reverse(F.split(_canonical_host(url), r"\.")), ",")
    port_last = F.regexp_replace(labels, r"^([^,:]*)(:\d+)(.*)", "$1$3$2")
    return F.concat(port_last, F.lit(")"), _canonical_path_and_query(url))


def _canonical_host(url: Column | str) -> Column:
    return F.regexp_replace(host_of(url), _HOST_STRIP_PATTERN, "")


def _canonical_path_and_query(url: Column | str) -> Column:
    path = F.concat(F.lit("/"), F.regexp_replace(path_of(url), r"^/|/\z", ""))
    parameters = F.filter(
        F.split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return F.concat_ws(
        "?", path, F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    )


def _part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)
