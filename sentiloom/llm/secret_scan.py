"""Secrets in texts: plain patterns, and encoded keys and tokens confirmed by their structure.

Patterns find assignments to secret names, access key ids and long hex strings.  Base64
and hex runs that could hold more are decoded and reported only if the bytes parse: a
private key as nested DER values whose lengths add up, an OpenSSH key as length-prefixed fields,
a signed token as JSON header and claims with an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sentiloom.llm.arrow_batches import text_slices, texts_of

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "private_key", "ssh_key", "signed_token")
PATTERN_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Words one of which every assignment holds, to pass over most texts quickly.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Line breaks inside a key, real or written out as in JSON, with the next line's indent.
BREAK = r"[ \t]*(?:(?:\\+r|\r)?(?:\\+n|\n))[ \t]*"
# DER values begin with byte 0x30: "M" and one of A-P in base64.  What stands before may look encoded too, as
# the letter of a written-out line break does.
DER_BASE64 = re.compile(r"M[A-P](?=[A-Za-z0-9+/]{30})")
DER_HEX = re.compile(r"30(?=[0-9A-Fa-f]{30})")
SSH_BASE64 = re.compile(r"b3BlbnNzaC1rZXktdjE[A-Za-z0-9+/]+")
BASE64_LINE = re.compile(rf"(?:{BREAK})?([A-Za-z0-9+/]+)")
HEX_LINE = re.compile(rf"(?:{BREAK})?([0-9A-Fa-f]+)")
PADDING = re.compile("={0,2}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]+)\.(ey[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")

_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def unbase64(text: str) -> bytes:
    """The bytes of a base64 run in either alphabet, with or without padding; empty if malformed."""
    text = re.sub(r"[\r\n=]", "", text).translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER values that fill ``data`` exactly, else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 128:
            wide = size - 128
            size, at = int.from_bytes(data[at : at + wide], "big"), at + wide
            if not 1 <= wide <= 4:
                return None
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one PKCS#8, PKCS#1 or SEC 1 private key."""
    outer = der_values(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    fields = der_values(outer[0][1]) or []
    tags = [tag for tag, _ in fields]
    if tags[:3] == [0x02, 0x30, 0x04]:
        return (der_values(fields[1][1]) or [(0, b"")])[0][0] == 0x06
    rsa = tags[:9] == [0x02] * 9 and fields[0][1] == b"\0"
    return rsa or (tags[:2] == [0x02, 0x04] and fields[0][1] == b"\1")


def der_size(data: bytes) -> int:
    """Bytes of the DER value that ``data`` begins with, by its header; 0 if a private key cannot begin so."""
    wide = max(0, data[1] - 128)
    size = int.from_bytes(data[2 : 2 + wide], "big") if wide else data[1]
    # A key's first field is a number.
    return 2 + wide + size if wide <= 4 and data[1] != 128 and data[2 + wide] == 0x02 else 0


def ssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key that ``data`` begins with: magic, three names, key count, keys; 0 if it is none."""
    magic = b"openssh-key-v1\0"
    at = len(magic)
    if not data.startswith(magic):
        return 0
    for counted in (False, False, False, True, False, False):
        if at + 4 > len(data):
            return 0
        value = int.from_bytes(data[at : at + 4], "big")
        at += 4 if counted else 4 + value
    return at if at <= len(data) else 0


def run_of(text: str, start: int, line: re.Pattern, most: int) -> tuple[str, int]:
    """Up to ``most`` characters of an encoded run over as many lines as it takes, and where they end in ``text``."""
    parts, at = [], start
    # A match ends soon after what is still needed, so long lines are not read again for every candidate in them.
    while most and (m := line.match(text, at, at + most + 1024)):
        part = m[1][:most]
        parts.append(part)
        most -= len(part)
        at = m.start(1) + len(part)
    return "".join(parts), at


def encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Private keys in base64 or hex.  A key ends where its own structure says, whatever text follows."""
    for begins, line, decode, bits in ((DER_BASE64, BASE64_LINE, unbase64, 6), (DER_HEX, HEX_LINE, bytes.fromhex, 4)):
        end = 0
        for m in begins.finditer(text):
            size = der_size(decode(text[m.start() : m.start() + 16]))
            needed = -(-8 * size // bits)
            if m.start() < end or not 0 < needed <= len(text) - m.start():
                continue
            run, stop = run_of(text, m.start(), line, needed)
            if len(run) == needed and is_private_key(decode(run)):
                end = PADDING.match(text, stop).end() if bits == 6 else stop
                yield "private_key", m.start(), end
    end = 0
    for m in SSH_BASE64.finditer(text) if "b3BlbnNzaC1rZXktdjE" in text else ():
        if m.start() < end:
            continue
        run, end = run_of(text, m.start(), BASE64_LINE, len(text))
        if size := ssh_size(unbase64(run[: len(run) // 4 * 4] if len(run) % 4 == 1 else run)):
            _, end = run_of(text, m.start(), BASE64_LINE, -(-4 * size // 3))
            end = PADDING.match(text, end).end()
            yield "ssh_key", m.start(), end


def is_signed_token(header: str, claims: str) -> bool:
    try:
        parts = json.loads(unbase64(header)), json.loads(unbase64(claims))
    except (ValueError, RecursionError):
        return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, by start, then kind as listed in ``KINDS``."""
    found = []
    folded = text.lower()
    if any(hint in folded for hint in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += encoded_keys(text)
    if ".ey" in text:
        found += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive) for each row.

    A null or empty text has no spans.  Repeated rows give repeated results and columns other than
    ``doc_id`` and ``text`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = [
                [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text)] for text in texts_of(batch)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(spans, _ARROW.field("spans").type)], schema=_ARROW
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>"
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by its kind in angle brackets; other columns, rows and texts unchanged.

    Where ``n_chars`` is a column, it follows the new length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [None if t is None else _masked(t) for t in batch.column("text").to_pylist()]
            changed = {"text": pa.array(texts, pa.string())}
            if "n_chars" in batch.schema.names:
                old = zip(batch.column("text").to_pylist(), texts, batch.column("n_chars").to_pylist())
                lengths = [n if before == after else len(after) for before, after, n in old]
                changed["n_chars"] = pa.array(lengths, batch.schema.field("n_chars").type)
            columns = [changed.get(name, batch.column(i)) for i, name in enumerate(batch.schema.names)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def _masked(text: str) -> str:
    parts, at = [], 0
    for kind, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
