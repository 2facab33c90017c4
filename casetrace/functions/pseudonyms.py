"""Pseudonyms that only the holder of a secret can link to the texts they stand for."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # bytes in a block of SHA-256


def pseudonym(text: Column, secret: str) -> Column:
    """The HMAC-SHA-256 of a text in hexadecimal digits; NULL stays NULL.

    The secret becomes part of the query plan, so keep plans and event logs of such jobs private.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)
