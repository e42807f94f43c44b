"""HMAC-SHA256 as a Spark expression (RFC 2104).

HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m)), with K' the key padded
with zero bytes to the 64-byte SHA-256 block. Both hashes are built-in ``sha2``
calls, so signing stays in generated code with no Python worker. The pads are
derived from the key once, on the Spark driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """The inner and outer padded keys of RFC 2104 for SHA-256."""
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(message: Column, key: bytes) -> Column:
    """Lowercase hex HMAC-SHA256 of the UTF-8 bytes of the string ``message``."""
    inner, outer = hmac_pads(key)
    body = F.encode(message, "UTF-8")
    inner_hash = F.unhex(F.sha2(F.concat(F.lit(bytearray(inner)), body), 256))
    return F.sha2(F.concat(F.lit(bytearray(outer)), inner_hash), 256)


def signature_matches(signature: Column, message: Column, key: bytes) -> Column:
    """True when ``signature`` equals the hex HMAC of ``message``, ignoring case.

    False, never null, when the signature or the message is null.
    """
    return F.coalesce(F.lower(signature) == hmac_sha256_hex(message, key), F.lit(False))
