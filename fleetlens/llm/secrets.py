"""Secrets in texts: patterns, and encoded keys and tokens confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: All kinds, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "key", "signed")

_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_HEX_KEY = re.compile(r"(?:[0-9a-fA-F]{2}){32,}")
_BASE64_KEY = re.compile(r"[A-Za-z0-9+/_-]{43,}={0,2}")
#: A line end, also as it is written within JSON strings and settings files.
_LINE_END = r"(?:\s|\\+[nr])"
_PEM = re.compile(rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----{_LINE_END}+((?:[A-Za-z0-9-]+:[^\n\\]*(?:\n|\\+[nr]){_LINE_END}*)*)"
                  rf"([A-Za-z0-9+/=]+(?:{_LINE_END}+[A-Za-z0-9+/=]+)*){_LINE_END}*-----END")
#: Object identifiers of password-based encryption, up to their last number.
_ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
_TOKEN_PART = re.compile(r"[A-Za-z0-9_-]+")


def _decode64(text: str) -> bytes | None:
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of consecutive DER values, or None unless their lengths fill the data exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at: at + n], "big"), at + n
        if at + size > len(data):
            return None
        items.append((tag, data[at: at + size]))
        at += size
    return items


def _pem_keys(text: str) -> list[tuple[int, int]]:
    """Where the encoded private keys between BEGIN and END lines start and end.

    One whose header lines say that it is encrypted has no structure but whole cipher blocks.
    """
    found = []
    for m in _PEM.finditer(text):
        data = _decode64(re.sub(r"\\+[nr]", "", m[2]))
        if _is_private_key(data) or data and "ENCRYPTED" in m[1] and len(data) % 8 == 0:
            found.append(m.span(2))
    return found


def _is_private_key(data: bytes | None) -> bool:
    """Whether the bytes are a private key in one of its usual encodings, by structure and nested lengths."""
    if not data:
        return False
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at: at + 4], "big")
        return at + 4 < len(data) and 1 <= int.from_bytes(data[at: at + 4], "big") < 100
    if b"-----BEGIN" in data:  # a whole key file, encoded once more
        return bool(_pem_keys(data.decode("latin-1")))
    outer = _der_items(data) if data[0] == 0x30 else None
    inner = _der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if inner and [tag for tag, _ in inner] == [0x30, 0x04]:  # encryption, then the encrypted key
        method = _der_items(inner[0][1])
        return bool(method) and method[0][0] == 0x06 and method[0][1].startswith(_ENCRYPTION)
    if not inner or len(inner) < 3 or inner[0] not in ((2, b"\0"), (2, b"\1")):
        return False
    tags = [tag for tag, _ in inner]
    if tags[1:3] == [0x30, 0x04]:  # algorithm, then the key itself
        algorithm = _der_items(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    # RSA; DSA; elliptic curve
    return len(tags) >= 9 and set(tags[:9]) == {2} or tags == [2] * 6 or tags[1] == 0x04 and tags[2] in (0xA0, 0xA1)


def _is_signed_token(header: str, payload: str) -> bool:
    try:
        head, body = (json.loads(_decode64(part) or b"") for part in (header, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def _signed_tokens(run: str) -> list[tuple[int, int]]:
    """Where signed tokens start and end: a header from its ``eyJ`` on, claims and a signature, joined by dots.

    Each part is looked at twice at most, so the time grows with the length only.
    """
    parts, found, end = [m.span() for m in _TOKEN_PART.finditer(run)], [], 0
    for i, ((start, dot), (body, last)) in enumerate(zip(parts, parts[1:])):
        if start < end or body != dot + 1 or run[dot] != "." or run[last: last + 1] != ".":
            continue
        header = run.find("eyJ", start, dot - 1)
        if header >= 0 and _is_signed_token(run[header:dot], run[body:last]):
            signature = parts[i + 2] if i + 2 < len(parts) else (0, 0)
            end = signature[1] if signature[0] == last + 1 else last + 1
            found.append((header, end))
    return found


def spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in a text, in order; positions count code points."""
    found = []
    text = text or ""
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    for run in _RUN.finditer(text):  # whatever else is looked for lies within one of these
        start, part = run.start(), run[0]
        found += [("access", start + m.start(), start + m.end()) for m in _ACCESS.finditer(part) if len(m[0]) >= 18]
        found += [("hex", start + m.start(), start + m.end()) for m in _HEX.finditer(part)]
        if len(part) >= 36:
            found += [("signed", start + first, start + end) for first, end in _signed_tokens(part)]
            found += [("key", start + m.start(), start + m.end()) for m in _HEX_KEY.finditer(part) if _is_private_key(bytes.fromhex(m[0]))]
            found += [("key", start + m.start(), start + m.end()) for m in _BASE64_KEY.finditer(part) if _is_private_key(_decode64(m[0]))]
    if "-----BEGIN" in text:
        found += [("key", *span) for span in _pem_keys(text)]
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                   T.StructField("end", T.IntegerType())]))


@F.pandas_udf(_SPANS)
def secrets(texts: pd.Series) -> pd.Series:
    """A column function: the secrets of each whole text (none for null), in order of their place.

    ``assign``: a value of 12 or more characters assigned to a name such as password or
    token.  ``access``: access key ids.  ``hex``: runs of 16 or more hexadecimal digits.
    ``key``: base64 or hexadecimal text, bare or between BEGIN and END lines, that decodes
    to a private key whose nested lengths agree, encrypted or not, or to a whole key file.  ``signed``: tokens of three
    parts whose first two decode to a header that names its algorithm and a set of claims.
    """
    return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in spans(t)] for t in texts], dtype="object")
