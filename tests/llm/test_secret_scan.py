"""All passwords and keys in these tests are made up."""

import base64
import bz2
import gzip
import hashlib
import random
import re
import urllib.parse
import zlib

import pytest

from casetrace.llm.queries import secrets
from casetrace.llm.secret_scan import all_secrets, find_secrets, scan_secrets
from tests.helpers import data_dir

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
SECRET = "password = hunter2hunter2"


def plain_secrets(text):
    """The strict patterns, straight from the regular expressions."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_plain_secrets_match_the_patterns():
    made = random.Random(5)
    parts = ["Password", "passwd", "apikey", "API_KEY", "token", "secret", "=", ":", " ", '"', "'", "abc", "d0", "é", "AKIA", "AKIA", "Z9" * 4]
    parts += ["0123456789ab", "x", "+/", "\n"]
    for _ in range(20_000):
        text = "".join(made.choices(parts, k=made.randint(0, 12)))
        assert find_secrets(text) == plain_secrets(text), text


def in_base64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def wrapped(text):
    return base64.encodebytes(text.encode()).decode().strip()


@pytest.mark.parametrize(
    "encode",
    [
        in_base64,
        lambda t: base64.urlsafe_b64encode(f"{t} ÿþ?>".encode()).decode().rstrip("="),
        lambda t: wrapped(f"{'many words ' * 20}{t}"),
        lambda t: urllib.parse.quote(t, safe="").replace("h", "%68"),
        lambda t: urllib.parse.quote(urllib.parse.quote(urllib.parse.quote(t))).replace("=", "%3D"),
        lambda t: "".join(f"\\u{ord(c):04x}" for c in t),
        lambda t: "".join(f"&#{ord(c)};" for c in t),
        lambda t: in_base64(gzip.compress(t.encode())),
        lambda t: in_base64(zlib.compress(bz2.compress(t.encode()))),
        lambda t: in_base64(urllib.parse.quote(in_base64(in_base64(t)))),
    ],
)
def test_encoded_secrets_are_found_where_they_stand(encode):
    code = encode(SECRET)
    text = f"é see {code} and {code} end"
    spans = all_secrets(text)
    assert len(spans) == 2 and not any(plain for *_, plain in spans)
    for (start, kind, end, _), place in zip(spans, (6, 11 + len(code)), strict=True):
        assert kind == 0 and place <= start < end <= place + len(code)
        assert end - start >= len(code) - 8  # but for padding and characters around the secret


def test_layers_end(monkeypatch):
    """Long runs take little time, and data that unpacks to itself is unpacked once."""
    for text in ("%25" * 300_000, "a" * 1_000_000, "token:" * 100_000, "secret" + " " * 500_000, "x" * 59 + "\n" * 99_999, "Ab0" * 300_000):
        assert all_secrets(text) == [(*s, True) for s in find_secrets(text)]
    monkeypatch.setattr("casetrace.llm.secret_scan._unpack", lambda data: iter([data]))
    assert all_secrets(in_base64("\x01 turns into itself"))  == []


def test_unpacking_in_parts(monkeypatch):
    monkeypatch.setattr("casetrace.llm.secret_scan.PIECE", 1000)
    text = "\n".join(["nothing here"] * 500 + [SECRET] + ["nor here"] * 500)
    for pack in (gzip.compress, bz2.compress, zlib.compress):
        assert len(all_secrets(in_base64(pack(text.encode())))) == 1


def test_clean_and_odd_rows(odd_documents, no_documents):
    assert all_secrets("100% sure & the token ring, a secret: yes, internationalization%2") == []
    rows = scan_secrets(odd_documents).collect()
    assert len(rows) == 10 and not any(r.spans for r in rows)
    assert scan_secrets(no_documents).count() == 0


def test_query_digests_the_plain_secrets(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: r for r in secrets(spark, data_dir("odd")).collect()}
    assert len(found) == len(docs)
    names = ("assign", "access", "hex")
    for doc in docs:
        spans, row = plain_secrets(doc.text or ""), found[doc.doc_id]
        joined = [f"{names[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == i for _, k, _ in spans) for i in range(3)]
        assert set(joined) <= set(row.spans.split(","))
