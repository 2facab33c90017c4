"""Secrets in texts, also where they are encoded.

Strict patterns find assignments of passwords and keys, access key ids and long hexadecimal keys. A
worklist then unwraps each text: URL and Unicode escapes are replaced where they stand, and base64
becomes a layer of its own, decompressed if need be. Every new layer is scanned and unwrapped in turn,
until nothing new appears; a layer seen before ends its branch. What is found in a layer is reported
as the span of the original text that encodes it.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import xxhash
from pyspark.sql import DataFrame

from casetrace.llm.tables import map_rows

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: An escaped percent sign may be escaped again and again, so all of its layers go at once.
_ESCAPES = re.compile(
    r"(?:%(?:25)*[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|\\u\{[0-9A-Fa-f]{1,6}\}|(?:\\x[0-9A-Fa-f]{2})+"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};"
)
_MARKS = re.compile(r"[%\\&]")
_URL_BYTE = re.compile("%(?:25)*([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{12,}")
#: Base64 that is broken into lines, as in mails and key files.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{60,}+\r?\n)+[A-Za-z0-9+/_-]+")
_NOT_TEXT = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")

#: First bytes of compressed data, and what unpacks it piece by piece.
_PACKED: tuple[tuple[bytes, Callable], ...] = (
    (b"\x1f\x8b", lambda: zlib.decompressobj(31)),
    (b"\x78", zlib.decompressobj),
    (b"BZh", bz2.BZ2Decompressor),
    (b"\xfd7zXZ", lzma.LZMADecompressor),
)
#: Compressed data is unpacked by so many bytes at a time, so that it can't fill the memory.
PIECE = 1 << 24

Span = tuple[int, int, int]


def find_secrets(text: str) -> list[Span]:
    """Spans (start, number of kind, end) that the strict patterns accept, by place."""
    found, lower = [], text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "key")):  # much faster than the pattern
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


@dataclass
class Layer:
    """A decoded text. ``edits`` are (start, end, from, to): what stands at start:end was from:to in the parent.

    All other characters were copied.
    """

    text: str
    parent: Layer | None = None
    edits: list[tuple[int, int, int, int]] = field(default_factory=list)
    starts: list[int] = field(init=False)

    def __post_init__(self) -> None:
        self.starts = [e[0] for e in self.edits]

    def _origin(self, place: int, last: bool) -> int:
        """The place in the parent of a character; of a decoded one, the first or last that encodes it."""
        i = bisect_right(self.starts, place) - 1
        if i < 0:
            return place
        _, end, begin, stop = self.edits[i]
        return place - end + stop if place >= end else stop - 1 if last else begin

    def to_original(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that holds what stands at start:end."""
        layer = self
        while layer.parent:
            start, end = layer._origin(start, False), layer._origin(end - 1, True) + 1
            layer = layer.parent
        return start, end


def _unescape(escape: str) -> str:
    """The characters that a run of escapes of one kind stands for; not valid ones stay."""
    try:
        if escape[0] == "%":
            return bytes.fromhex("".join(_URL_BYTE.findall(escape))).decode(errors="replace")
        if escape[0] == "&":
            return chr(int(escape[3:-1], 16) if escape[2] in "xX" else int(escape[2:-1]))
        if escape[1] == "x":
            return bytes.fromhex(escape.replace("\\x", "")).decode(errors="replace")
        if escape[2] == "{":
            return chr(int(escape[3:-1], 16))
        return bytes.fromhex(escape.replace("\\u", "")).decode("utf-16-be")
    except (ValueError, OverflowError):
        return escape


def _without_escapes(layer: Layer) -> Iterator[Layer]:
    """The text with all escapes replaced, if it has any."""
    parts, edits, done, length = [], [], 0, 0
    if not _MARKS.search(layer.text):
        return
    for match in _ESCAPES.finditer(layer.text):
        decoded = _unescape(match[0])
        if decoded != match[0]:
            parts += [layer.text[done : match.start()], decoded]
            length += match.start() - done
            edits.append((length, length + len(decoded), match.start(), match.end()))
            length, done = length + len(decoded), match.end()
    if edits:
        yield Layer("".join([*parts, layer.text[done:]]), layer, edits)


def _digest(data: bytes) -> bytes:
    return xxhash.xxh3_128_digest(data)


def _unpack(data: bytes) -> Iterator[bytes]:
    """What compressed data holds, up to where it breaks, if it does; else nothing.

    More than PIECE bytes come in parts that end with a line: no pattern and no encoding but a wrapped
    one goes on over its end. A line of over PIECE bytes is cut.
    """
    unpacker = next((new() for magic, new in _PACKED if data.startswith(magic)), None)
    rest = b""
    try:
        while unpacker and not unpacker.eof:
            piece = unpacker.decompress(data, PIECE)
            data = getattr(unpacker, "unconsumed_tail", b"")
            if not piece and not data:
                break
            rest += piece
            if len(rest) >= PIECE:
                end = rest.rfind(b"\n") + 1 or len(rest)
                yield rest[:end]
                rest = rest[end:]
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        pass
    if rest:
        yield rest


def _texts(data: bytes, around: frozenset[bytes] = frozenset()) -> Iterator[str]:
    """The texts in decoded data, through any layers of compression. Data that holds itself ends there."""
    try:
        text = data.decode()
        if text and not _NOT_TEXT.search(text):
            yield text
    except UnicodeDecodeError:
        pass
    for inner in _unpack(data):
        if (digest := _digest(inner)) not in around:
            yield from _texts(inner, around | {digest})


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    """A layer for each text in base64, in either alphabet."""
    codes = list(_BASE64.finditer(layer.text))
    if any(m.end() - m.start() >= 60 for m in codes):
        codes += _WRAPPED.finditer(layer.text)
    for match in codes:
        code = re.sub(r"\s", "", match[0]).replace("-", "+").replace("_", "/")
        code = code[: len(code) - (len(code) % 4 == 1)]
        for text in _texts(base64.b64decode(code + "=" * (-len(code) % 4))):
            yield Layer(text, layer, [(0, len(text), *match.span())])


def _unwrap(layer: Layer) -> Iterator[Layer]:
    yield from _without_escapes(layer)
    yield from _base64_layers(layer)


def encoded_secrets(text: str) -> set[Span]:
    """Spans of a text that encode a secret, however deep."""
    found: set[Span] = set()
    seen, work = set(), [_unwrap(Layer(text))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        known = _digest(layer.text.encode(errors="surrogatepass")), layer.to_original(0, len(layer.text))
        if layer.text and known not in seen:
            seen.add(known)
            work.append(_unwrap(layer))
            for start, kind, end in find_secrets(layer.text):
                start, end = layer.to_original(start, end)
                found.add((start, kind, end))
    return found


def all_secrets(text: str | None) -> list[tuple[int, int, int, bool]]:
    """Spans (start, number of kind, end, plain) by place. Plain ones stand in the text as they are.

    Encoded ones are left out where a plain one of the same kind covers them.
    """
    plain = find_secrets(text or "")
    ends: dict[int, list[tuple[int, int]]] = {k: [(a, b) for a, kind, b in plain if kind == k] for k in range(len(KINDS))}

    def covered(start: int, kind: int, end: int) -> bool:
        i = bisect_right(ends[kind], start, key=lambda span: span[0]) - 1
        return i >= 0 and ends[kind][i][1] >= end

    encoded = encoded_secrets(text) if text else ()
    return sorted([(*s, True) for s in plain] + [(*s, False) for s in encoded if not covered(*s)])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """All secrets of each whole text: doc_id and spans, one row for each row of ``docs``.

    ``spans`` has start, kind (its number in KINDS), end and plain, by place. A null or empty text has
    none. Repeated rows give repeated results. Other columns of ``docs`` are not read.
    """
    fields = ("start", "kind", "end", "plain")

    def start() -> Callable[..., tuple]:
        return lambda doc_id, text: (doc_id, [dict(zip(fields, s, strict=True)) for s in all_secrets(text)])

    span = "array<struct<start: long, kind: int, end: long, plain: boolean>>"
    return map_rows(docs.select("doc_id", "text"), start, f"doc_id long, spans {span}")
