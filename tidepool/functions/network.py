"""IPv4 address parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_number(col: Column) -> Column:
    """Dotted IPv4 text, trimmed of spaces, as an unsigned 32-bit number.

    Valid input is four dot-separated decimal octets, each 0 to 255; IPv6,
    three octets, out-of-range octets and other text give null.
    """
    text = F.trim(col)
    octets = [F.regexp_extract(text, _IPV4, i).cast("bigint") for i in range(1, 5)]
    ok = text.rlike(_IPV4)
    for o in octets:
        ok = ok & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ok, value)

