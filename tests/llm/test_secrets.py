"""All credentials here are made up for the tests."""

import base64
import json

from skyframe.llm.secrets import KINDS, scanned_documents, secret_spans, secrets_in
from tests.llm.rows import documents, odd_texts


def found(text):
    return [(KINDS[k], text[a:b]) for a, k, b in secret_spans(text)]


def der(tag, content):
    return bytes([tag, len(content)]) + content if len(content) < 128 else bytes([tag, 129, len(content)]) + content


def test_base_patterns():
    assert found('é PassWord" : "abcdefghijkl" token=short') == [("assign", 'PassWord" : "abcdefghijkl')]
    assert found("AKIAABCDEFGHIJKLMN AKIAABC") == [("access", "AKIAABCDEFGHIJKLMN")]
    assert found("0123456789abcdef 0123456789abcde") == [("hex", "0123456789abcdef")]
    assert found("") == []


def test_structure_confirms_or_rejects():
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.c2lnbmF0dXJl"
    assert found(f"x {token} y") == [("token", token)]
    assert found(f"{part({'typ': 'none'})}.{part({'sub': 1})}.c2ln") == []
    numbers = der(2, b"\0") + b"".join(der(2, bytes([7] * 12)) for _ in range(8))
    key = base64.b64encode(der(0x30, numbers)).decode()
    assert found(key) == [("der_key", key)]
    assert found(base64.b64encode(der(0x30, numbers)[:-1]).decode()) == []  # lengths don't fit
    raw = b"openssh-key-v1\0" + b"\0\0\0\x04none" * 2 + b"\0\0\0\0" + b"\0\0\0\x01" + bytes(20)
    assert [kind for kind, _ in found(base64.b64encode(raw).decode())] == ["ssh_key"]


def test_keys_end_where_their_length_says():
    for size in (12, 13, 14):  # with and without padding
        numbers = der(2, b"\0") + b"".join(der(2, bytes([7] * size)) for _ in range(8))
        key = base64.b64encode(der(0x30, numbers)).decode()
        for line_break in ("\n", "\r\n", "\\n", "\\r\\n"):
            lines = line_break.join(key[k : k + 64] for k in range(0, len(key), 64))
            for after in ("", "Then", "words", "follow this", key):
                expected = [("der_key", lines)] + [("der_key", key)] * (after == key)
                assert found(f'"-----BEGIN PRIVATE KEY-----{line_break}{lines}{line_break}{after}"') == expected
    private = lambda x: len(x).to_bytes(4) + x
    raw = b"openssh-key-v1\0" + private(b"none") * 2 + private(b"") + b"\0\0\0\x01" + private(b"public") + private(b"private part")
    key = base64.b64encode(raw).decode()
    assert found(f"{key}\nfollowed") == [("ssh_key", key)]


def test_odd_rows(spark):
    table = documents(spark, odd_texts())
    assert [len(r.x) for r in table.select(secrets_in("text").alias("x")).collect()] == [0] * 7
    assert table.limit(0).select(secrets_in("text")).count() == 0


def test_whole_table(spark, sf0001):
    assert scanned_documents(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
