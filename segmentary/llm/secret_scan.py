"""Secret scans through nested encodings.

Three kinds of secrets are searched in the text itself, and then in everything it
encodes: a worklist holds decoded layers (URL escapes, Unicode escapes, base64,
and compressed data inside base64, also wrapped over lines). Every layer is scanned and searched for
further encodings until nothing new appears; a layer seen before isn't opened
again. Large decoded data is read in overlapping pieces. What a layer holds is reported at the place of the encoded piece in the
original text.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from io import StringIO

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

URL_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_RUN = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
# The lines after the first hold nothing else, but a quote or tag may close the last one.
BASE64_LINES = re.compile(
    r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++={0,2}+(?=[ \t\r]*(?:\n|\Z)|["'<]))+""")
# Characters of decoded data that are scanned at a time, and how many of them the next piece repeats.
PIECE = 1 << 26
OVERLAP = 1 << 20
PACKED_AT_ONCE = 1 << 12
UNPACKED_AT_ONCE = 1 << 20

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())]))


class Places:
    """Where the characters of a line with decoded escapes stand in the layer that it comes from.

    Only the runs of escapes are kept; all between them moved along unchanged.
    """

    def __init__(self, outer: Places | tuple[int, int] | None, line_start: int):
        self.outer, self.line_start = outer, line_start
        # Each run's first character and end here, and its span in the outer layer.
        self.at, self.until, self.start, self.end = (array("q") for _ in range(4))

    def add(self, at: int, until: int, start: int, end: int) -> None:
        for column, value in zip((self.at, self.until, self.start, self.end), (at, until, start, end)):
            column.append(value)

    def of(self, k: int) -> tuple[int, int]:
        """Span in the outer layer of character ``k``."""
        i = bisect_right(self.at, k) - 1
        if i >= 0 and k < self.until[i]:
            return self.start[i], self.end[i]
        start = self.line_start + k if i < 0 else self.end[i] + k - self.until[i]
        return start, start + 1


# A layer: its text, and the span of the original that it comes from, or the places of its characters (None: the original).
Layer = tuple[str, Places | tuple[int, int] | None]


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Secrets that stand in ``text`` as they are: (kind, start, end)."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _origin(layer: Layer, start: int, end: int) -> tuple[int, int]:
    places = layer[1]
    while isinstance(places, Places):
        start, end = places.of(start)[0], places.of(end - 1)[1]
        places = places.outer
    return places or (start, end)


def _escaped(layer: Layer, run: re.Pattern, mark: str, decode) -> Iterator[Layer]:
    """Lines of the layer with their escapes replaced."""
    if mark not in layer[0]:
        return
    for line in re.finditer(r"[^\n]+", layer[0]):
        if not run.search(layer[0], *line.span()):
            continue
        out, places, size, at = StringIO(newline=""), Places(layer[1], line.start()), 0, line.start()
        for m in run.finditer(layer[0], *line.span()):
            new = decode(m[0])
            size += m.start() - at
            out.write(layer[0][at:m.start()])
            out.write(new)
            places.add(size, size + len(new), *m.span())
            size, at = size + len(new), m.end()
        out.write(layer[0][at:line.end()])
        yield out.getvalue(), places


def _url(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _unicode(run: str) -> str:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def _is_packed(data: bytes) -> bool:
    try:
        zlib.decompressobj(wbits=47).decompress(data[:PACKED_AT_ONCE], 1)
        return True
    except zlib.error:
        return False


def _inflated(data: bytes) -> Iterator[bytes]:
    """``data`` with all its gzip and zlib members unpacked; what isn't one comes as it is."""
    at = 0
    while at < len(data):
        member, start = zlib.decompressobj(wbits=47), at
        try:
            while not member.eof:
                packed = member.unconsumed_tail
                if not packed:
                    packed = data[at:at + PACKED_AT_ONCE]
                    at += len(packed)
                out = member.decompress(packed, UNPACKED_AT_ONCE)
                if out:
                    yield out
                elif not packed:
                    break
        except zlib.error:
            yield data[start:]
            return
        at -= len(member.unused_data)


def _pieces(data: bytes) -> Iterator[str]:
    """The text in ``data``, unpacked, in pieces that overlap."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    held, size = [], 0
    for part in _inflated(data):
        held.append(decoder.decode(part))
        size += len(held[-1])
        if size >= PIECE:
            text = "".join(held)
            yield text
            held, size = [text[-OVERLAP:]], OVERLAP
    yield "".join(held) + decoder.decode(b"", True)


def _decoded(run: str) -> bytes:
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    # One character alone holds no whole byte.
    run = run[:-1] if len(run) % 4 == 1 else run
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _wrapped(text: str) -> Iterator[list[re.Match]]:
    """Lines of base64 that belong together: all of one length but the last, which may be shorter."""
    for block in BASE64_LINES.finditer(text):
        lines: list[re.Match] = []
        for line in BASE64_LINE.finditer(text, *block.span()):
            if lines and (len(line[0]) > len(lines[0][0]) or len(lines[-1][0]) < len(lines[0][0]) or lines[-1][0][-1] == "="):
                yield lines
                lines = []
            lines.append(line)
        yield lines


def _base64(layer: Layer) -> Iterator[Layer]:
    covered = set()
    for lines in _wrapped(layer[0]):
        if len(lines) == 1:
            continue
        data = _decoded("".join(m[0] for m in lines))
        # Lines of whole bytes hold nothing more on their own, unless they follow packed data.
        if len(lines[0][0]) % 4 == 0:
            covered.update(m.start() for m in (lines[:1] if _is_packed(data) else lines))
        for text in _pieces(data):
            yield text, _origin(layer, lines[0].start(), lines[-1].end())
    for m in BASE64_RUN.finditer(layer[0]):
        if m.start() not in covered:
            for text in _pieces(_decoded(m[0])):
                yield text, _origin(layer, *m.span())


def _inner(layer: Layer) -> Iterator[Layer]:
    yield from _escaped(layer, URL_RUN, "%", _url)
    yield from _escaped(layer, UNICODE_RUN, "\\u", _unicode)
    yield from _base64(layer)


def find_secrets(text: str | None) -> list[dict]:
    """All secrets of ``text``, in order; depth 0 marks those that need no decoding."""
    work: list[tuple[int, Iterator[Layer]]] = [(0, iter([(text or "", None)]))]
    seen, spans = {}, {}
    while work:
        depth, layers = work[-1]
        layer = next(layers, None)
        if layer is None:
            work.pop()
            continue
        if not layer[0]:
            continue
        if depth:
            key = (hashlib.blake2b(layer[0].encode("utf-8", "surrogatepass")).digest(), _origin(layer, 0, 1))
            if seen.get(key, depth + 1) <= depth:
                continue
            seen[key] = depth
        for kind, start, end in find_plain(layer[0]):
            where = (*_origin(layer, start, end), KINDS.index(kind))
            spans[where] = min(depth, spans.get(where, depth))
        work.append((depth + 1, _inner(layer)))
    ordered = sorted(spans.items(), key=lambda s: (s[0][0], s[0][2], s[0][1]))
    return [{"kind": KINDS[k], "start": a, "end": b, "depth": d} for (a, b, k), d in ordered]


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` holds (kind, start, end, depth) in code points, end exclusive,
    sorted by start. NULL and empty texts have none; equal texts have equal spans.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([find_secrets(t.as_py()) for t in batch.column("text")], SPANS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,depth:int>>")
