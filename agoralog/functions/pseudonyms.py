"""New identifiers in place of old ones, computed from a secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def pseudonym(value: Column, secret: str, kind: str) -> Column:
    """A lower-case UUID for each text, the same for equal texts of one ``kind``; NULL stays NULL.

    It is the start of the text's HMAC-SHA256 under the secret, so nobody can
    compute or undo it without the secret. The secret's key is part of the query
    plan: keep event logs and plans of such jobs as safe as the secret itself.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret.encode()).digest().ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.concat(F.lit(bytearray(f"{kind}:".encode())), value.cast("binary"))
    mac = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)
    # The digits 4 and 8 mark a UUID without a meaning of its own.
    return F.regexp_replace(mac, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*$", "$1-$2-4$3-8$4-$5")
