"""Find credentials in texts, also inside encoded and compressed layers.

Three kinds are looked for: values assigned to names like ``password`` or ``api_key``,
access keys that begin with ``AKIA``, and long hexadecimal strings. Each text starts a
worklist. The text with its percent and Unicode escapes replaced, what is written in
base64, on one line or several, and compressed data inside base64 become new layers until
nothing new appears; a layer already seen at the same place is not opened again. Every
character of a layer knows the stretch of the original text it came from, so a find deep
inside is reported where it stands in the text.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections.abc import Generator, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.slices import over_slices

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")  # 18 characters or more
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE = 12

# Escapes that were escaped again, as %2541 and \\\\u0041, are replaced at once.
ESCAPE = re.compile(
    r"%(?:25)*([0-9A-Fa-f]{2})|\\+u([0-9A-Fa-f]{4})|\\+x([0-9A-Fa-f]{2})|\\+u\{0*([0-9A-Fa-f]{1,5})\}|\\+U000([0-9A-Fa-f]{5})"
)
# Base64 with the lines that continue it; short lines count only if others follow.
BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/_-]{16,}|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{4,15}+(?=[ \t]*\r?\n))"
    r"(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}"
)
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
# Every secret, encoded or not, has at least so many printable ASCII characters in a row.
READABLE = re.compile(rb"[ -~]{16}")
WIDE = re.compile(rb"(?:[ -~]\0{1,3}){15}")
# How gzip, bzip2, xz, Zstandard and zlib data begin.
PACKED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]1AY&SY|\xfd7zXZ\0|\x28\xb5\x2f\xfd|x[\x01\x9c\xda]|\Ax\x5e")
PACKED_TEXT = re.compile(PACKED.pattern.decode("latin-1"))
# Compressed data is read in pieces of so many bytes, each with the end of the one before it.
PIECE, OVERLAP = 1 << 20, 1 << 12
FOUND = "kinds array<string>, starts array<int>, ends array<int>, inner array<boolean>"


def direct_finds(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every secret written in the open."""
    for m in ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= LEAST_VALUE:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _read(data: bytes, start: np.ndarray, end: np.ndarray) -> tuple[str, np.ndarray, np.ndarray] | None:
    """Bytes as text, with each character's stretch; None if no secret has room in them.

    Secrets are ASCII, so they show with one character for each byte whatever stands around
    them, and in UTF-16 and UTF-32 once the zero bytes are left out.
    """
    if b"\0" in data and WIDE.search(data):
        some = np.flatnonzero(np.frombuffer(data, np.uint8))
        data, start, end = data.replace(b"\0", b""), start[some], end[some]
    return (data.decode("latin-1"), start, end) if READABLE.search(data) else None


def _unescaped(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """``text`` with one character for each escape, and the stretch behind each character."""
    kept = np.ones(len(text), bool)
    for m in ESCAPE.finditer(text):
        kept[m.start() + 1 : m.end()] = False
    start = np.flatnonzero(kept)
    return ESCAPE.sub(lambda m: chr(int(m[m.lastindex], 16)), text), start, np.append(start[1:], len(text))


def _pieces(data: bytes, raw: bool = False) -> Generator[bytes, None, int]:
    """What can be read of compressed data, piece by piece; returns how many bytes follow it.

    Files may consist of several members, and may be cut short or damaged at the end. ``raw`` data
    is deflated without a header.
    """
    try:
        if data[:4] == b"\x28\xb5\x2f\xfd":
            import zstandard

            with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as reader:
                while piece := reader.read(PIECE):
                    yield piece
            return 0
        head = data[:2]
        while data[:2] == head:
            if head == b"BZ":
                member = bz2.BZ2Decompressor()
            elif head == b"\xfd7":
                member = lzma.LZMADecompressor()
            else:
                member = zlib.decompressobj(-15 if raw else 47)
            while not member.eof:
                piece = member.decompress(data, PIECE)
                data = getattr(member, "unconsumed_tail", b"")
                if piece:
                    yield piece
                elif not data:
                    return 0
            data = member.unused_data
            if raw:
                break
    except Exception as error:
        # Zstandard's own error can't be named where the module is missing.
        if not isinstance(error, (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError)) and type(error).__name__ != "ZstdError":
            raise
        return 0
    return len(data)


def _unpacked(data: bytes, raw: bool = False) -> Iterator[tuple[int, int, bytes]]:
    """Every piece of the compressed data inside ``data``, with the stretch that holds all of it."""
    done = 0
    for begin in [0] if raw else [m.start() for m in PACKED.finditer(data)]:
        if begin < done:
            continue
        pieces, size = _pieces(data[begin:], raw), 0
        while True:
            try:
                size += len(next(pieces))
            except StopIteration as stop:
                done = len(data) - stop.value if size else done
                break
        before = b""
        for piece in _pieces(data[begin:], raw) if size else ():
            yield begin, done, before + piece
            before = piece[-OVERLAP:]


def _whole(data: bytes, start: int, end: int) -> tuple[str, np.ndarray, np.ndarray] | None:
    """Bytes as text of which every character stands for all of ``start`` to ``end``."""
    return _read(data, np.broadcast_to(start, len(data)), np.broadcast_to(end, len(data)))


def _wrapped(widths: list[int]) -> list[tuple[int, int]]:
    """Runs of lines, end exclusive, that may be one encoded value: the shortest first.

    Encoders fill all lines but the last; the first may begin behind other text. Lines
    before and after a value can look like base64 as well, so a run begins wherever the
    width changes. Each line alone and all lines together are tried besides.
    """
    runs = {(i, i + 1) for i in range(len(widths))} | {(0, len(widths))}
    for first in range(len(widths) - 1):
        if first == 0 or widths[first - 1] != widths[first]:
            end, full = first + 1, max(widths[first : first + 2])
            while end < len(widths) and widths[end] == full:
                end += 1
            runs.add((first, min(end + 1, len(widths)) if end < len(widths) and widths[end] < full else end))
    return sorted(runs, key=lambda run: (run[1] - run[0], run))


def _opened(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray] | None]:
    """Layers directly inside ``text``: their text and where each character came from; None if unreadable."""
    if ESCAPE.search(text):
        yield _unescaped(text)
    done = 0
    for m in PACKED_TEXT.finditer(text):
        if m.start() >= done:
            for begin, end, piece in _unpacked(text[m.start() :].encode("latin-1", "replace")):
                done = m.start() + end
                yield _whole(piece, m.start() + begin, done)
    for block in BASE64.finditer(text):
        lines = list(BASE64_LINE.finditer(text, *block.span()))
        for first, end in _wrapped([len(m[0]) for m in lines]):
            part = lines[first:end]
            body = "".join(m[0] for m in part).rstrip("=").replace("-", "+").replace("_", "/")
            if len(body) < 16:
                continue
            # Letters and slashes before a value look like base64 too, so it may begin at any of four places.
            for shift in range(4):
                coded = body[shift : len(body) - ((len(body) - shift) % 4 == 1)]
                data = base64.b64decode(coded + "=" * (-len(coded) % 4))
                at = None
                if READABLE.search(data) or (b"\0" in data and WIDE.search(data)):
                    at, place = np.concatenate([np.arange(*m.span()) for m in part]), np.arange(len(data))
                    yield _read(data, at[shift + place * 4 // 3], at[shift + (place * 4 + 6) // 3 - 1] + 1)
                for raw in (False, True):
                    for begin, stop, piece in _unpacked(data, raw):
                        at = np.concatenate([np.arange(*m.span()) for m in part]) if at is None else at
                        to = part[-1].end() if stop == len(data) else at[shift + (stop * 4 + 2) // 3 - 1] + 1
                        yield _whole(piece, at[shift + begin * 4 // 3], to)


def find_secrets(text: str) -> list[tuple[int, int, str, bool]]:
    """``(start, end, kind, inner)`` of every secret; ``inner`` if it was encoded.

    Secrets found in the open come as they are; those of inner layers are added where
    no other find of the same kind covers the same characters.
    """
    found = {(start, end, kind): False for kind, start, end in direct_finds(text)}
    # Only the layers around the current one are held, however many there are.
    seen, work = {(hash(text), 0, len(text))}, [(_opened(text), None, None)]
    while work:
        layers, starts, ends = work[-1]
        try:
            opened = next(layers)
        except StopIteration:
            work.pop()
            continue
        if opened is None:
            continue
        inner, first, last = opened
        if starts is not None:
            first, last = starts[first], ends[last - 1]
        # The same value encoded at two places is two secrets.
        layer = hash(inner), int(first[0]), int(last[-1])
        if layer in seen:
            continue
        seen.add(layer)
        work.append((_opened(inner), first, last))
        for kind, start, end in direct_finds(inner):
            found.setdefault((int(first[start]), int(last[end - 1]), kind), True)
    order, reach = [], dict.fromkeys(KINDS, -1)
    for start, end, kind in sorted(found, key=lambda s: (s[0], -s[1])):
        if not found[start, end, kind] or end > reach[kind]:
            order.append((start, end, kind))
        reach[kind] = max(end, reach[kind])
    order.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return [(*span, found[span]) for span in order]


def _scan(texts: list[str]) -> pd.DataFrame:
    found = [find_secrets(text) for text in texts]
    return pd.DataFrame(
        {
            "kinds": [[kind for _, _, kind, _ in f] for f in found],
            "starts": [[start for start, *_ in f] for f in found],
            "ends": [[end for _, end, *_ in f] for f in found],
            "inner": [[inner for *_, inner in f] for f in found],
        }
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: arrays of kinds, starts, ends and ``inner``.

    Spans count characters, end exclusive, in order of start. Null and empty texts have
    none. An existing column ``secrets`` is replaced; repeated rows are scanned alike.
    What can't be read in a layer hides nothing else in it.
    """
    return docs.withColumn("secrets", over_slices(_scan, FOUND, F.col("text")))


def redacted(text: str | None, starts: list[int], ends: list[int], mark: str) -> str | None:
    """``text`` with every span replaced by ``mark``; overlapping spans become one mark."""
    if text is None or not len(starts):
        return text
    out, done = [], 0
    merged: list[list[int]] = []
    for start, end in sorted(zip(starts, ends, strict=True)):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    for start, end in merged:
        out += [text[done:start], mark]
        done = end
    return "".join([*out, text[done:]])
