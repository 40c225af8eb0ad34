"""Secrets in texts: patterns for what is written as one, and structure for what decodes to one.

The base patterns find assignments to names such as ``password``, access key ids and long hexadecimal runs. Beyond those, long base64 and
hexadecimal runs are decoded and reported only where their structure confirms a secret: a signed token whose header is JSON that names an
algorithm, a DER key whose nested lengths fit each other exactly, or a private key in OpenSSH's own format.

Spans are code points, end exclusive. Null counts as empty. Kinds may overlap each other; spans of one kind don't.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.sources.tables import load

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token", "der_key", "ssh_key")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]*)\.([A-Za-z0-9_-]*)")
#: A line break, or one written with backslashes as in JSON and source code.
BREAK = r"\r?\n|(?:\\r)?\\n"
#: A run of base64 may be broken into lines. Words of text that follow a key may be taken in; the key's own length tells where it ends.
#: The letter of a written line break or tab doesn't begin one.
ENCODED = re.compile(rf"(?:(?<!\\)|(?![nrt]))[A-Za-z0-9+/]{{40,}}(?:(?:{BREAK})[A-Za-z0-9+/]+)*={{0,2}}")
LONG_HEX = re.compile(r"(?:[0-9a-fA-F]{2}){32,}")


def _decoded(run: str) -> bytes:
    """The bytes of a base64 run, whatever its padding; empty if it is none."""
    run = re.sub(r"[\r\n=]", "", run)
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4))
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(header: str) -> bool:
    """Whether the first part of a signed token is a JSON object that names an algorithm."""
    try:
        found = json.loads(_decoded(header.replace("-", "+").replace("_", "/")))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly by DER's lengths, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 128:
            width = length - 128
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width]), at + width
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are a private key: a sequence of a small version number and numbers, an algorithm or an octet string."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    if not inner or len(inner) < 3 or inner[0] not in ((2, b"\0"), (2, b"\1")):
        return False
    tags = [tag for tag, _ in inner]
    numbers = len(tags) >= 6 and set(tags) == {2}  # RSA and DSA
    wrapped = tags[1] == 0x30 and tags[2] == 4 and bool(der_items(inner[1][1]))  # PKCS #8
    return numbers or wrapped or (tags[1] == 4 and tags[2] in (0xA0, 0xA1))  # elliptic curve


def der_length(data: bytes) -> int:
    """How many bytes the first DER item of ``data`` takes by its header."""
    if len(data) < 2 or data[1] < 128:
        return 2 + data[1] if len(data) > 1 else 0
    width = data[1] - 128
    return 2 + width + int.from_bytes(data[2 : 2 + width])


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH private key: its name, then cipher, key function and options with lengths that fit."""
    name = b"openssh-key-v1\0"
    at = len(name)
    if not data.startswith(name):
        return False
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4])
    return at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4]) <= 16


def ssh_length(data: bytes) -> int:
    """How many bytes an OpenSSH private key takes: after the options come its public keys and one private part. All, if it is cut off."""
    at = len(b"openssh-key-v1\0")
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4])
    keys, at = int.from_bytes(data[at : at + 4]), at + 4
    for _ in range(keys + 1):
        at += 4 + int.from_bytes(data[at : at + 4])
    return min(at, len(data))


def key_at_start(data: bytes) -> tuple[int, int] | None:
    """Number of the kind, and length, of the private key that ``data`` begins with."""
    if data[:1] == b"\x30" and is_der_key(data[: der_length(data)]) and der_length(data) <= len(data):
        return 4, der_length(data)
    return (5, ssh_length(data)) if is_ssh_key(data) else None


def _encoded_length(run: str, size: int) -> int:
    """How many characters of a base64 run hold its first ``size`` bytes, line breaks and padding included."""
    left, end = -(-size * 4 // 3), 0
    for part in re.split(f"({BREAK})", run):
        if not re.fullmatch(BREAK, part):
            if left <= len(part):
                return end + left + len(re.match("={0,2}", part[left:])[0])
            left -= len(part)
        end += len(part)
    return end


def _encoded_keys(text: str) -> list[tuple[int, int, int]]:
    found, at = [], 0
    while m := ENCODED.search(text, at):
        letters = re.sub(f"{BREAK}|=", "", m[0])
        key = key_at_start(_decoded(letters[: len(letters) - (len(letters) % 4 == 1)]))  # one letter alone holds no byte
        at = m.start() + _encoded_length(m[0], key[1]) if key else m.end()
        if key:
            found.append((m.start(), key[0], at))
    return found


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all secrets in a text, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in TOKEN.finditer(text) if is_signed_token(m[1])] if "eyJ" in text else []
    in_hex = [(m.start(), key_at_start(bytes.fromhex(m[0]))) for m in LONG_HEX.finditer(text)]
    keys = {(start, key[0], start + 2 * key[1]) for start, key in in_hex if key}
    return sorted(found + list(keys.union(_encoded_keys(text))))


def secrets_in(text: Column | str) -> Column:
    """An array of structs (kind, start, end) for each text."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t or "")] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def scanned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number of base findings by kind, their digest and the list of all spans."""
    found = load(spark, data_dir, "documents").select("doc_id", secrets_in("text").alias("s"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("s", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))
