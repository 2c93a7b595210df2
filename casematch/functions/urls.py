"""Address-service URLs: the base URL followed by the percent-encoded address.

Encoding works on UTF-8 bytes. ASCII letters, digits and ``_ . - ~ /`` stay;
every other byte becomes ``%`` plus two upper-case hex digits (a space is
``%20``, ``&`` is ``%26``, a no-break space is ``%C2%A0``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(c: Column | str) -> Column:
    """Percent-encode text, keeping letters, digits and ``_.-~/``.

    ``url_encode`` is form encoding: it keeps ``*``, writes a space as ``+``
    and escapes ``~`` and ``/``. The replacements below turn it into the
    path encoding above; a literal ``+`` was already escaped to ``%2B``.
    """
    c = F.col(c) if isinstance(c, str) else c
    enc = F.url_encode(c)
    for old, new in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/")):
        enc = F.replace(enc, F.lit(old), F.lit(new))
    return enc


def lookup_url(prefix: str, address: Column | str) -> Column:
    """Full lookup URL: ``prefix`` followed by the encoded address."""
    return F.concat(F.lit(prefix), percent_encode(address))
