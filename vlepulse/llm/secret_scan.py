"""Finding and removing credentials in documents, with encoded keys confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .batches import add_columns

#: Kinds found by their wording alone, in the order in which spans with one start are listed.
WORDED = ("assign", "access", "hex")
#: Kinds reported only after decoding: private keys and signed tokens.
CONFIRMED = ("key", "token")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
NAMES = ("password", "passwd", "secret", "token", "api")

#: Base64 that can start a DER sequence or a length-prefixed key, then hex that can start a DER sequence.
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nr]))(?:M[A-P]|AAAA|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/_-]{22,}={0,2}"
                     r"|(?<![0-9A-Fa-f])30[0-9A-Fa-f]{46,}")
#: Line ends inside keys, also written as a backslash and a letter, and a further line of an encoded key.
BREAK = r"(?:\s|\\+[nr])"
NEXT_LINE = re.compile(BREAK + r"+([A-Za-z0-9+/_-]+={0,2})")
ARMOURED = re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----((?:[A-Za-z0-9+/=]|" + BREAK + r")+)-----END [A-Z ]{0,20}PRIVATE KEY-----")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))


def _decoded(text: str) -> bytes:
    """Bytes of a hex or base64 string in either alphabet, padded or not; empty if it is neither."""
    text = re.sub(BREAK, "", text)
    try:
        if re.fullmatch("30[0-9A-Fa-f]+", text):
            return bytes.fromhex(text)
        text = text.rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def _der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER elements that fill ``data`` exactly, or None."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        parts.append((tag, data[at:at + size]))
        at += size
    return parts


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a DER private key or an OpenSSH one, judged by nested lengths."""
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while fields < 3 and at + 4 <= len(data):
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            fields += 1
        return fields == 3 and at + 4 <= len(data)
    outer = _der_parts(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_parts(outer[0][1])
    if not inner or len(inner) < 2 or inner[0] not in ((2, b"\0"), (2, b"\1")):
        return False
    tags = [tag for tag, _ in inner[1:]]
    if tags[0] == 0x30:  # an algorithm, then the key in an octet string
        algorithm = _der_parts(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 6 and tags[1:2] == [4]
    return tags[0] == 4 or len(tags) >= 5 and set(tags[:5]) == {2}


def _key_size(data: bytes) -> int:
    """Bytes of a private key by the lengths at its start, as far as ``data`` shows them; 0 if it starts otherwise."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for skipped in (0, 0, 0, 4, 0):  # the number of keys stands before the last two fields
            at += skipped + 4 + int.from_bytes(data[at + skipped:at + skipped + 4], "big")
        return at
    wide = data[1] & 0x7F if data[1:2] >= b"\x80" else 0
    if data[:1] != b"0" or wide > 4 or data[2 + wide:5 + wide] not in (b"\2\1\0", b"\2\1\1"):
        return 0
    return 2 + wide + (int.from_bytes(data[2:2 + wide], "big") if wide else data[1])


def _encoded_keys(text: str) -> list[tuple[str, int, int]]:
    """Spans of keys in base64 or hex, on one line or on several of one width, of which the last may be shorter."""
    found, past = [], 0
    for m in ENCODED.finditer(text):
        if m.start() < past:
            continue
        end, lines, size = m.end(), [m[0]], len(m[0])
        start, group, held = m[0], *((2, 1) if re.fullmatch("30[0-9A-Fa-f]+", m[0]) else (4, 3))
        while len(lines[-1]) == len(m[0]) and size * held < group * _key_size(_decoded(start[:len(start) // group * group])):
            more = NEXT_LINE.match(text, end)
            if not more or len(more[1]) > len(m[0]):
                break
            lines.append(more[1])
            end, size, start = more.end(), size + len(more[1]), (start + more[1])[:4096]
        for past_key, key in ((end, "".join(lines)), (m.end(), m[0])):
            if is_private_key(_decoded(key)):
                found.append(("key", m.start(), past_key))
                past = past_key
                break
    return found


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the first two parts of a dotted token decode to a header that names an algorithm and to an object."""
    try:
        first, second = json.loads(_decoded(header)), json.loads(_decoded(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(first, dict) and isinstance(first.get("alg"), str) and isinstance(second, dict)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each secret, by start and then by kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    keys = _encoded_keys(text)
    if "PRIVATE KEY-----" in text:
        armoured = [("key", *m.span()) for m in ARMOURED.finditer(text) if is_private_key(_decoded(m[1]))]
        keys = armoured + [k for k in keys if not any(a[1] < k[1] < a[2] for a in armoured)]
    found += keys
    if "eyJ" in text:
        found += [("token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    order = (*WORDED, *CONFIRMED)
    return sorted(found, key=lambda s: (s[1], order.index(s[0]), s[2]))


def find_secrets(documents: DataFrame, text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, the spans of credentials in the whole text, to the columns ``carry`` (all by default).

    Assignments to password-like names, access ids and long hex strings are found by wording. Base64 and hex that
    could hold a private key, and dotted tokens, are decoded and reported only if key encodings with all their nested
    lengths, or a token header with an algorithm, come out. A null or empty text has no spans; repeated rows are each
    scanned; a column named ``secrets`` gives way.
    """
    kind = to_arrow_type(SPANS)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t)]
                          for t in texts.to_pylist()], kind)]

    return add_columns(documents, text_column, [StructField("secrets", SPANS)], compute, carry)


def without_secrets(documents: DataFrame, mark: str = "[removed]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; ``n_chars``, if there, follows the new text."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([_cut(t, mark) for t in texts.to_pylist()], pa.string())]

    row = documents.select(F.struct("*").alias("row"), F.col("text").alias("whole"))
    cut = add_columns(row, "whole", [StructField("cut", StringType())], compute, ["row"])
    text = F.when(F.col("row.text").isNotNull(), F.col("cut"))
    columns = {"text": text.alias("text"),
               "n_chars": F.when(F.col("cut") == F.col("row.text"), F.col("row.n_chars")).otherwise(
                   F.length(text)).cast(documents.schema["n_chars"].dataType).alias("n_chars")
               if "n_chars" in documents.columns else None}
    return cut.select([columns.get(c) if columns.get(c) is not None else F.col(f"row.`{c}`") for c in documents.columns])


def _cut(text: str, mark: str) -> str:
    parts, at = [], 0
    for _, start, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
