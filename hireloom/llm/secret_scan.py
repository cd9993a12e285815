"""Secret detection using regex patterns and structural validation of encoded keys and tokens.

Three kinds are detected by pattern alone: `assign` (a name like "password" with its value),
`access` (an access key id) and `hex` (a long hexadecimal string). The others are decoded and parsed:

- `private_key`: single- or multi-line base64 or hex that parses as a DER-encoded PKCS #1, PKCS #8,
  SEC 1 or DSA private key, or as an OpenSSH private key, with consistent length fields.
- `signed_token`: a JSON Web Signature whose signature length matches the algorithm in its header.
- `encoded_secret`: base64- or hex-encoded text that contains one of these, such as a whole key file.

Certificates, public keys, truncated keys and random strings fail validation.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hireloom.llm.corpus import sanitize_utf8
from hireloom.session import prepare_session

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "encoded_secret")

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
# Each kind's regex and the minimum capture group length required to report the full match.
_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?ai)(?:{_SECRET_KEYWORDS})["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
# Every kind of secret contains one of these, so a linear-time search rules out most texts.
_PREFILTER_PATTERN = rf"(?i:{_SECRET_KEYWORDS})|AKIA|[A-Za-z0-9+/_-]{{24}}"

# Separators allowed between lines of encoded data: whitespace, escaped line breaks, comment
# markers, and the quotes and operators that concatenate string literals.
_LINE_SEPARATOR_PATTERN = (
    r"""(?:[\s"'#*>,]|\\[rn\n]|(?<=[\s"'])(?:\+|//)(?=[\s"']))++"""
)
_ENCODED_BLOCK_PATTERN = re.compile(
    rf"(?:(?<=\\n)|(?<![\\A-Za-z0-9+/]))[A-Za-z0-9+/]{{32,}}+"
    rf"(?:{_LINE_SEPARATOR_PATTERN}[A-Za-z0-9+/]{{32,}}+)*+(?:{_LINE_SEPARATOR_PATTERN}[A-Za-z0-9+/]+)?=*"
)
_ENCODED_LINE_PATTERN = re.compile(rf"(?:{_LINE_SEPARATOR_PATTERN})?([A-Za-z0-9+/]+)=*")
_HEX_PATTERN = re.compile(r"(?:[0-9A-Fa-f]{2}){16,}+")
# Base64 and hex prefixes that mark the start of a DER-encoded or OpenSSH key.
_KEY_PREFIX_PATTERN = re.compile(r"MI[GHI]|M[C-H].CAQ|b3BlbnNz|308[12]|30..0201")
_JWT_PATTERN = re.compile(r"(?a)(?<![\w-])(e[\w-]{15,}+)\.[\w-]*+\.([\w-]{43,})")

# Valid signature lengths in bytes for each signing algorithm (RFC 7518, RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | dict.fromkeys(
    ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049, 64)
)

# DER tags, and the OID prefixes of the PKCS #5 and PKCS #12 encryption schemes.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The location of a secret, as zero-based code point offsets. The end is exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(documents: DataFrame, text: Column | str = "text") -> DataFrame:
    """Scan each full text and add `spans`, its secrets sorted by start and then by `KINDS` order.

    Runs without a shuffle and preserves every row, including duplicates. Empty input returns no
    rows. A null or empty text has no spans. Spans of different kinds may overlap. An existing
    `spans` column is replaced.
    """
    prepare_session(documents.sparkSession)
    # Mark as nondeterministic so the optimizer doesn't rerun the UDF for every use of its result.
    scan_udf = F.arrow_udf(
        _scan_batch, from_arrow_type(_SPANS_TYPE)
    ).asNondeterministic()
    return documents.withColumn("spans", scan_udf(sanitize_utf8(text)))


def _scan_batch(texts: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return pa.array(
        [
            find_secrets(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ],
        _SPANS_TYPE,
    )


def find_secrets(text: str) -> list[Span]:
    """Return the spans of all secrets found in a text."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    spans.extend(_find_validated_secrets(text))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_validated_secrets(text: str) -> Iterator[Span]:
    for match in _JWT_PATTERN.finditer(text):
        if _is_signed_token(header=match[1], signature=match[2]):
            yield Span("signed_token", *match.span())
    for match in _ENCODED_BLOCK_PATTERN.finditer(text):
        lines = list(_ENCODED_LINE_PATTERN.finditer(text, *match.span()))
        index = 0
        while index < len(lines):
            # A key that follows an unrelated line, such as a hash, is recognized by its prefix.
            may_span_lines = index == 0 or _KEY_PREFIX_PATTERN.match(lines[index][1])
            span = (
                _find_encoded_span(lines[index:])
                if may_span_lines and index + 1 < len(lines)
                else None
            )
            if span := span or _find_encoded_span([lines[index]]):
                yield span
            index = (
                bisect_left(lines, span.end, key=re.Match.start) if span else index + 1
            )


def _find_encoded_span(lines: list[re.Match]) -> Span | None:
    """Return the span of any secret at the start of these encoded lines, through its last line."""
    encoded = "".join(line[1] for line in lines)
    if hex_match := _HEX_PATTERN.match(encoded):
        data = bytes.fromhex(hex_match[0])
        chars_per_byte = 2
    else:
        data = _decode_base64(encoded)
        chars_per_byte = 4 / 3

    if length := _private_key_length(data):
        remaining = length * chars_per_byte
        last_line = next(
            line for line in lines if (remaining := remaining - len(line[1])) < 0.01
        )
        return Span("private_key", lines[0].start(1), last_line.end())
    if any(_find_validated_secrets(data.decode("latin-1"))):
        return Span("encoded_secret", lines[0].start(1), lines[-1].end())
    return None


def _decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe base64.

    A single leftover character is dropped because it cannot encode a full byte.
    """
    return base64.urlsafe_b64decode(
        (encoded[:-1] if len(encoded) % 4 == 1 else encoded) + "=="
    )


def _is_signed_token(header: str, signature: str) -> bool:
    try:
        valid_lengths = _SIGNATURE_BYTES[json.loads(_decode_base64(header))["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return len(_decode_base64(signature)) in valid_lengths


def _private_key_length(data: bytes) -> int:
    """Return the byte length of the private key at the start of `data`, or 0 if there is none."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _openssh_key_length(data)
        if data[0] != _SEQUENCE:
            return 0
        (_, items), end = _parse_der_item(data, 0, len(data))
        return end if _is_private_key(items) else 0
    except (ValueError, IndexError, RecursionError):
        return 0


def _parse_der_item(
    data: bytes, start: int, limit: int
) -> tuple[tuple[int, bytes | list], int]:
    """Parse the DER item at `start` and return its (tag, content) and end offset.

    Nested items must fill their parent exactly.
    """
    tag = data[start]
    length = data[start + 1]
    offset = start + 2
    if length & 0x80:
        offset += length & 0x7F
        length = int.from_bytes(data[start + 2 : offset])
    end = offset + length
    if end > limit:
        raise ValueError("An item is longer than what holds it")
    if not tag & _CONSTRUCTED:
        return (tag, data[offset:end]), end
    items = []
    while offset < end:
        item, offset = _parse_der_item(data, offset, end)
        items.append(item)
    return (tag, items), end


def _is_private_key(items: list[tuple[int, bytes | list]]) -> bool:
    tags, contents = zip(*items, strict=True)
    if tags == (_SEQUENCE, _OCTETS):
        tag, scheme = contents[0][0]
        return tag == _OBJECT_ID and scheme.startswith(
            _PBE_OID_PREFIXES
        )  # encrypted PKCS #8
    if items[0] not in ((_INTEGER, b"\0"), (_INTEGER, b"\1")):  # format version
        return False
    if tags[1:3] == (
        _SEQUENCE,
        _OCTETS,
    ):  # PKCS #8: algorithm identifier, then a nested DER key
        key = contents[2]
        return contents[1][0][0] == _OBJECT_ID and _parse_der_item(key, 0, len(key))[
            1
        ] == len(key)
    if (
        tags[1] == _OCTETS
    ):  # SEC 1: private scalar, then optional curve and public point
        return len(contents[1]) >= 20 and set(tags[2:]) <= {0xA0, 0xA1}
    return tags[:9] == (_INTEGER,) * 9 or tags == (_INTEGER,) * 6  # PKCS #1 or DSA


def _openssh_key_length(data: bytes) -> int:
    """Return the byte length of an OpenSSH private key.

    Skips over the cipher, KDF name, KDF options, public keys and private section.
    """

    def skip_fields(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("A field is longer than the key")
        return offset

    offset = skip_fields(len(_OPENSSH_MAGIC), 3)
    return skip_fields(offset + 4, int.from_bytes(data[offset : offset + 4]) + 1)
