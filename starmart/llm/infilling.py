"""Fill-in-the-middle training texts, built with piece tables.

A model learns to fill gaps from texts whose middle part has moved to the
end, with sentinels in front of each part. A text here is a list of
descriptors over buffers that never change: the text itself and the
sentinels. Cutting splits a descriptor, an arrangement permutes the list, and
the inverse permutation restores the text, so no part is copied until the
result is written. Digests read the buffers in descriptor order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.words import row_chunks

SENTINELS = (b"<P>", b"<S>", b"<M>")
PREFIX, MIDDLE, SUFFIX, *_MARKS = range(6)
# The order of a text's three parts and the three sentinels in each form.
FORMS = {"psm": (3, PREFIX, 4, SUFFIX, 5, MIDDLE), "spm": (4, SUFFIX, 3, PREFIX, 5, MIDDLE)}
CHUNK_BYTES = 500_000


@dataclass(frozen=True)
class PieceTable:
    """Text as descriptors ``(buffer, start, end)``, in reading order."""

    buffers: tuple[memoryview, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text) -> PieceTable:
        return cls((memoryview(text),), ((0, 0, len(text)),))

    def cut(self, piece: int, at: int) -> PieceTable:
        """Split a piece in two, ``at`` bytes from its start."""
        buffer, start, end = self.pieces[piece]
        halves = (buffer, start, start + at), (buffer, start + at, end)
        return PieceTable(self.buffers, (*self.pieces[:piece], *halves, *self.pieces[piece + 1:]))

    def append(self, text: bytes) -> PieceTable:
        """Add a buffer and one piece that covers it."""
        return PieceTable((*self.buffers, memoryview(text)), (*self.pieces, (len(self.buffers), 0, len(text))))

    def permuted(self, order) -> PieceTable:
        return PieceTable(self.buffers, tuple(self.pieces[i] for i in order))

    def views(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield self.buffers[buffer][start:end]

    def text(self) -> bytes:
        return b"".join(self.views())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()


def arrange(text, first: int, second: int, form: str) -> PieceTable:
    """Cut ``text`` at two byte offsets and put its parts in the order of ``form``."""
    table = PieceTable.of(text).cut(0, second).cut(0, first)
    for mark in SENTINELS:
        table = table.append(mark)
    return table.permuted(FORMS[form])


def restore(output: bytes, form: str) -> PieceTable:
    """The original text of an arranged one, as pieces of it.

    The text itself holds no sentinel, so the first of each one found is its mark.
    """
    if form not in FORMS:
        return PieceTable.of(output)
    table = PieceTable.of(output)
    for place, part in enumerate(FORMS[form]):
        if part in _MARKS:
            mark = SENTINELS[part - len(_MARKS)]
            _, start, end = table.pieces[-1]
            found = output.index(mark, start) - start
            # The piece so far ends before the mark; the mark is a piece of its own.
            table = table.cut(place - 1, found) if place else table
            table = table.cut(place, len(mark))
    return table.permuted(np.argsort(FORMS[form])[:len(_MARKS)])


def _draws(doc_id: str, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def _unit_starts(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units start in consecutive texts, and which bytes open a code point.

    A unit is a run of ASCII letters or any other single code point.
    """
    letter = ((raw | 32) >= 97) & ((raw | 32) <= 122)
    opens = (raw & 0xC0) != 0x80
    starts = opens.copy()
    starts[1:] &= ~(letter[1:] & letter[:-1])
    heads = ends[:-1][ends[:-1] < ends[1:]]
    starts[heads] = True
    return np.flatnonzero(starts), opens


def _arrange_rows(ids: list, texts: pa.Array, seed: int, plain_from: int, spm_below: int) -> pa.RecordBatch:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    starts, opens = _unit_starts(raw, ends)
    bounds = np.searchsorted(starts, ends)
    rows = []
    for i, doc_id in enumerate(ids):
        text, units = raw[ends[i]:ends[i + 1]].tobytes(), int(bounds[i + 1] - bounds[i])
        places = np.append(starts[bounds[i]:bounds[i + 1]], ends[i + 1])
        one, two, keep, order = _draws("" if doc_id is None else str(doc_id), seed)
        first, second = (int(places[n]) for n in sorted((one % (units + 1), two % (units + 1))))
        if not text or keep % 100 >= plain_from or any(mark in text for mark in SENTINELS):
            table, form, sizes = PieceTable.of(text), "plain", (None, None)
        else:
            form = "spm" if order % 100 < spm_below else "psm"
            table = arrange(text, first - int(ends[i]), second - int(ends[i]), form)
            sizes = int(opens[ends[i]:first].sum()), int(opens[first:second].sum())
        rows.append((units, form, *sizes, table.text().decode(), table.sha256()))
    columns = zip(*rows, strict=True)
    kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()
    return [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   rate: int = 90, spm_rate: int = 20) -> DataFrame:
    """One fill-in-the-middle text per document.

    Columns: the id, ``units`` (runs of ASCII letters and other single code
    points, where a text may be cut), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output`` and its ``output_sha256``.

    ``rate`` percent of the texts are cut in two places and rearranged, of
    these ``spm_rate`` percent with the suffix first. Cuts and forms are drawn
    from a hash of ``seed`` and the id, so repeated ids with the same text give
    equal rows, and a null id draws as an empty one. The others stay ``plain``:
    so do empty and null texts, and texts that hold a sentinel themselves.
    Other columns are not returned.
    """
    def build(batches):
        for batch in batches:
            for first, last in row_chunks(batch.column("text"), CHUNK_BYTES):
                ids, texts = (batch.column(name)[first:last] for name in ("id", "text"))
                yield pa.RecordBatch.from_arrays(
                    [ids, *_arrange_rows(ids.to_pylist(), texts, seed, rate, spm_rate)],
                    [id_col, "units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return source.mapInArrow(build, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, units bigint, form string, "
                                    "prefix_chars bigint, middle_chars bigint, output string, output_sha256 string")


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Replace ``output`` by ``text``, the text rebuilt from it and ``form``, with its ``text_sha256``."""
    def rebuild(batches):
        for batch in batches:
            rest = [name for name in batch.schema.names if name != "output"]
            for first, last in row_chunks(batch.column("output"), CHUNK_BYTES):
                part = batch.slice(first, last - first)
                tables = [restore(output.encode(), form) for output, form in zip(
                    part.column("output").to_pylist(), part.column("form").to_pylist(), strict=True)]
                texts = pa.array([table.text().decode() for table in tables], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*part.select(rest).columns, texts, pa.array([table.sha256() for table in tables], pa.string())],
                    [*rest, "text", "text_sha256"])

    rest = arranged.drop("output")
    layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return arranged.mapInArrow(rebuild, f"{layout}, text string, text_sha256 string")
