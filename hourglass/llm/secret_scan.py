"""Find credentials in texts.

Assignments, access keys and long hex strings are reported by their form.
Encoded keys and signed tokens look like any other long string, so a candidate
is decoded first, and reported only if its structure holds: nested lengths
that add up, or a header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BY_FORM = ("assign", "access", "hex")
BY_STRUCTURE = ("key", "token")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: Runs of these characters end where a match of any length would end, so a
#: least length may stand in the pattern.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Three base64url parts.  Each run of such characters is read once as the
#: first part, however often a token could begin in it.
_PARTS = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)(?=\.[A-Za-z0-9_-]++\.([A-Za-z0-9_-]*+))")
#: Encoded bytes, over several lines as in key files.
_ENCODED = re.compile(r"[A-Za-z0-9+/]{40,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
#: ASN.1 tags: integer, bit string, octet string, null, object id, sequence.
_TAGS = {0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0xA0, 0xA1}


def der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that fill the data exactly, or None."""
    values, at = [], 0
    while at < len(data):
        if at + 2 > len(data) or data[at] not in _TAGS:
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            wide = size & 0x7F
            size, at = int.from_bytes(data[at : at + wide]), at + wide
            if not 1 <= wide <= 4:
                return None
        if at + size > len(data):
            return None
        values.append((tag, data[at : at + size]))
        at += size
    return values


def is_key(data: bytes) -> bool:
    """Whether the bytes are an encoded private or public key.

    Either a sequence that holds numbers, an algorithm or further sequences,
    all with lengths that add up, or the fields of an OpenSSH key.
    """
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 <= len(data)
    outer = der_values(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_values(outer[0][1])
    return bool(inner) and len(inner) >= 2 and all(tag != 0x30 or der_values(x) for tag, x in inner)


def is_signed_token(text: str) -> bool:
    """Whether the first part decodes to a header with an algorithm."""
    head = text.partition(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _decoded(text: str) -> Iterator[bytes]:
    """What the text may stand for, as hex and as base64."""
    text = "".join(text.split())
    if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", text):
        yield bytes.fromhex(text)
    try:
        yield base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of what looks like a signed token: its first part is a JSON object."""
    over = 0
    for match in _PARTS.finditer(text) if "eyJ" in text else ():
        start = text.find("eyJ", *match.span(1))
        if start >= over:
            over = match.end(2)
            yield start, over


def find_secrets_in(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, by start and then by kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("key", *m.span()) for m in _ENCODED.finditer(text) if any(map(is_key, _decoded(m[0])))]
    found += [("token", start, end) for start, end in _signed_tokens(text) if is_signed_token(text[start:end])]
    order = BY_FORM + BY_STRUCTURE
    return sorted(found, key=lambda s: (s[1], order.index(s[0]), s[2]))


_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


@F.pandas_udf(T.ArrayType(_SPAN))
def _secrets(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets_in(t)] for t in texts], dtype=object)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end of each secret.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Offsets count characters, with the end excluded.  Spans of different kinds
    may overlap.  NULL counts as an empty text, which has no spans.  Repeated
    rows each get a row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select("doc_id", _secrets(text).alias("spans"))
