"""Column expressions for parsing URLs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from riskloom.llm.frames import ascii_lower

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = tuple(
    """ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx com.sg
    com.tr com.tw edu.au gov.au gov.uk ne.jp net.au or.jp org.au org.uk""".split()
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def public_suffix(
    hostname: Column, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the public suffix of a hostname, or an empty string for an IP address."""
    last_two_labels = substring_index(hostname, ".", -2)
    suffix = when(last_two_labels.isin(*compound_suffixes), last_two_labels).otherwise(
        substring_index(hostname, ".", -1)
    )
    return when(hostname.rlike(r"^\[|^[\d.]+$"), "").otherwise(suffix)


def registered_domain(hostname: Column, suffix: Column) -> Column:
    """Return the public suffix plus the preceding label (eTLD+1). IP addresses are returned unchanged."""
    domain = when(suffix == "", hostname).when(
        suffix.contains("."), substring_index(hostname, ".", -3)
    )
    return domain.otherwise(substring_index(hostname, ".", -2))
