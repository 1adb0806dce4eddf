"""Stable keys: RFC 4122 UUID version 5 computed with Spark's ``sha1``.

A reload of the same source rows gives the same keys, so child tables can be
linked to parents without a lookup and re-runs are idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# The RFC 4122 DNS namespace, as raw bytes in hex.
DNS_NAMESPACE_HEX = uuid.NAMESPACE_DNS.bytes.hex()


def uuid5(name: Column, namespace_hex: str = DNS_NAMESPACE_HEX) -> Column:
    """UUID v5 of a UTF-8 name: SHA-1 over namespace bytes + name, version and variant bits set."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(name, "UTF-8")))
    # First 16 bytes = 32 hex characters. Byte 6 high nibble -> version 5;
    # byte 8 top two bits -> variant 10.
    time_low = F.substring(digest, 1, 8)
    time_mid = F.substring(digest, 9, 4)
    version = F.concat(F.lit("5"), F.substring(digest, 14, 3))
    variant_nibble = F.lower(F.hex((F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 8))
    clock = F.concat(variant_nibble, F.substring(digest, 18, 3))
    node = F.substring(digest, 21, 12)
    return F.concat_ws("-", time_low, time_mid, version, clock, node)


def pipe_joined(*cols: Column) -> Column:
    """Join values with ``|``, writing null as ``None`` so keys match across loaders."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("None")) for c in cols])
