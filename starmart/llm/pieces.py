"""SentencePiece encoding with seeded merge-dropout, and decoding.

The pieces and scores come from a given BPE model. Encoding merges, again and
again, the adjacent pair that forms the best-scored piece. A candidate merge
is skipped if a hash of the seed, the document and its place says so, which
gives every occurrence of a word its own segmentation, and a rerun the same. Characters without a piece become
byte pieces, so every segmentation decodes to the same text.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from starmart.llm.pins import with_columns
from starmart.llm.words import mix, row_chunks
from starmart.session import limit_batch_bytes

_WORD = re.compile(" +[^ ]*")
LONG_WORD = 48
_NEVER = np.iinfo(np.int64).max


class PieceModel:
    """Merge and byte tables of a SentencePiece BPE model file."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        special = {i for i in range(self.size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        ids = {model.id_to_piece(i): i for i in range(self.size) if i not in special}
        self.bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                      else b"" if i in special else model.id_to_piece(i).replace("▁", " ").encode()
                      for i in range(self.size)]
        self.byte_ids = {self.bytes[i][0]: i for i in range(self.size) if model.is_byte(i)}
        self.chars = np.full(0x110000, -1, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1 and piece != "▁":
                self.chars[ord(piece)] = i
        self.chars[32] = ids["▁"]
        pairs = sorted((ids[piece[:cut]] * self.size + ids[piece[cut:]], i) for piece, i in ids.items()
                       for cut in range(1, len(piece)) if piece[:cut] in ids and piece[cut:] in ids)
        self.pairs, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs, strict=True))
        scores = np.array([model.get_score(i) for i in range(self.size)])
        self.rank = np.empty(self.size, dtype=np.int64)
        self.rank[np.argsort(-scores, kind="stable")] = np.arange(self.size)

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)


@cache
def load_model(path: str) -> PieceModel:
    """One model per Python process, from the copy that the session has sent to it."""
    return PieceModel(SparkFiles.get(os.path.basename(path)))


def _skipped(salt: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the merge of two neighbours at these places in their word is skipped."""
    place = (start.astype(np.uint64) << np.uint64(42)) ^ (middle.astype(np.uint64) << np.uint64(21)) ^ end.astype(
        np.uint64)
    return (mix(mix(place) ^ salt) >> np.uint64(11)) < np.uint64(int(dropout * 2**53))


def segment(model: PieceModel, words: list[str], salts: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all ``words`` and where each word's begin, with the total at the end.

    A negative id ``-1 - c`` stands for code point ``c``, which has no piece.
    All words advance together by their best merge; very long ones follow
    one by one with an agenda, which makes the same choices.
    """
    sizes = np.array([len(word) for word in words])
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    heads = np.cumsum(sizes) - sizes
    symbol = model.chars[points]
    symbol = np.where(symbol < 0, -1 - points, symbol)
    pieces, filled = np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=bool)
    for i in np.flatnonzero(sizes > LONG_WORD):
        found = _agenda(model, symbol[heads[i]:heads[i] + sizes[i]], salts[i], dropout)
        pieces[heads[i]:heads[i] + len(found)], filled[heads[i]:heads[i] + len(found)] = found, True

    short = np.flatnonzero(np.repeat(sizes <= LONG_WORD, sizes))
    word, symbol = np.repeat(np.arange(len(words), dtype=np.int32), sizes)[short], symbol[short]
    start = (short - heads[word]).astype(np.int32)
    end, made = start + 1, np.full(len(word), -1, dtype=np.int32)
    order = np.full(len(word), _NEVER)

    def propose(at: np.ndarray) -> None:
        """Note what the symbols ``at`` these places form with the next one, and how soon."""
        made[at], order[at] = -1, _NEVER
        at = at[at + 1 < len(word)]
        at = at[word[at] == word[at + 1]]
        new = model.merges(symbol[at], symbol[at + 1])
        at, new = at[new >= 0], new[new >= 0]
        if dropout:
            keep = ~_skipped(salts[word[at]], start[at], end[at], end[at + 1], dropout)
            at, new = at[keep], new[keep]
        made[at], order[at] = new, model.rank[new] * (LONG_WORD + 1) + start[at]

    propose(np.arange(len(word)))
    while len(word):
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.repeat(np.minimum.reduceat(order, firsts), np.diff(np.append(firsts, len(word))))
        ended = best == _NEVER
        at = heads[word[ended]] + start[ended]
        pieces[at], filled[at] = symbol[ended], True
        merge = np.flatnonzero((order == best) & ~ended)
        symbol[merge], end[merge] = made[merge], end[merge + 1]
        stays = ~ended
        stays[merge + 1] = False
        merge = (np.cumsum(stays) - 1)[merge]
        word, start, end, symbol, made, order = (x[stays] for x in (word, start, end, symbol, made, order))
        propose(np.concatenate([merge, np.maximum(merge - 1, 0)]))
    return pieces[filled], np.concatenate([[0], np.cumsum(filled)])[np.append(heads, len(points))]


def _agenda(model: PieceModel, symbols: np.ndarray, salt: np.uint64, dropout: float) -> np.ndarray:
    """Merge one word by an agenda of candidates, best piece first, then leftmost."""
    symbols = symbols.copy()
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def propose(lefts: np.ndarray) -> None:
        rights = np.array([after[i] for i in lefts], dtype=np.int64)
        ends = np.array([after[i] for i in rights], dtype=np.int64)
        new = model.merges(symbols[lefts], symbols[rights])
        take = new >= 0
        if dropout:
            take &= ~_skipped(np.full(len(lefts), salt), lefts, rights, ends, dropout)
        for item in zip(model.rank[new[take]].tolist(), lefts[take].tolist(), rights[take].tolist(),
                        ends[take].tolist(), new[take].tolist(), strict=True):
            heapq.heappush(agenda, item)

    propose(np.arange(size - 1))
    gone = bytearray(size + 1)
    while agenda:
        _, left, right, end, new = heapq.heappop(agenda)
        if gone[left] or gone[right] or after[left] != right or after[right] != end:
            continue
        symbols[left], gone[right], after[left] = new, 1, end
        if end < size:
            before[end] = left
        propose(np.array([i for i in (before[left], left) if i >= 0 and after[i] < size], dtype=np.int64))
    return symbols[[i for i in range(size) if not gone[i]]]


def encode_texts(texts: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 1,
                 copy_col: str | None = None) -> DataFrame:
    """Add ``pieces``, the piece ids of ``text``, to every row of ``texts``.

    Every occurrence of a word draws its own merges, hashed from ``seed``,
    ``doc_id``, the word's place and, where documents are repeated, the number
    in ``copy_col`` that tells their copies apart. With ``dropout`` 0 the
    result is the model's own encoding. An empty text has no pieces, a null
    one null. A column named ``pieces`` is replaced.
    """
    def encode(batches):
        model = load_model(model_path)
        for batch in batches:
            ids = np.array([hash(i) for i in batch.column("doc_id").fill_null(0).to_pylist()], dtype=np.int64).view(np.uint64)
            if copy_col:
                copies = batch.column(copy_col).fill_null(0).to_numpy(zero_copy_only=False)
                ids = mix(ids) + copies.astype(np.uint64)
            for first, last in row_chunks(batch.column("text")):
                part = batch.slice(first, last - first)
                column = _encode(model, part.column("text").to_pylist(), ids[first:last], dropout, seed)
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "pieces"])

    texts.sparkSession.sparkContext.addFile(model_path)
    limit_batch_bytes(texts.sparkSession)
    texts = texts.drop("pieces")
    return texts.mapInArrow(encode, with_columns(texts, pieces=ArrayType(IntegerType())))


def _encode(model: PieceModel, texts: list[str | None], ids: np.ndarray, dropout: float, seed: int) -> pa.Array:
    words, counts = [], []
    for text in texts:
        # The model's pieces start with the space before a word, so a text gets one in front.
        own = _WORD.findall(f" {text}") if text else []
        words += own
        counts.append(len(own))
    null = [text is None for text in texts]
    if not words:
        return pa.array([None if x else [] for x in null], pa.list_(pa.int32()))
    counts = np.array(counts)
    if dropout:
        place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        own, which = words, np.arange(len(words))
        salts = mix(mix(np.repeat(ids, counts) + np.uint64(seed)) + place.astype(np.uint64))
    else:
        which, names = pd.factorize(np.array(words, dtype=object))
        own, salts = names.tolist(), np.zeros(len(names), dtype=np.uint64)
    pieces, cuts = segment(model, own, salts, dropout)
    pieces, cuts = _with_bytes(model, pieces, cuts)
    sizes = np.diff(cuts)[which]
    total = np.concatenate([[0], np.cumsum(sizes)])
    flat = pieces[np.arange(total[-1]) - np.repeat(total[:-1] - cuts[:-1][which], sizes)]
    ends = total[np.concatenate([[0], np.cumsum(counts)])]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32)),
                                    mask=pa.array(null))


def _with_bytes(model: PieceModel, pieces: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace code points without a piece by the pieces of their bytes."""
    bare = np.flatnonzero(pieces < 0)
    if not len(bare):
        return pieces, cuts
    parts = [[model.byte_ids[b] for b in chr(-1 - point).encode()] for point in pieces[bare].tolist()]
    sizes = np.ones(len(pieces), dtype=np.int64)
    sizes[bare] = [len(part) for part in parts]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = np.repeat(pieces, sizes)
    out[np.repeat(pieces < 0, sizes)] = np.concatenate(parts)
    return out, ends[cuts]


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for; null for null pieces."""
    def decode(batches):
        model = load_model(model_path)
        for batch in batches:
            texts = []
            for row in batch.column("pieces"):
                pieces = row.values.to_numpy().tolist() if row.is_valid else []
                text = b"".join(map(model.bytes.__getitem__, pieces))[1:].decode()
                texts.append(text if row.is_valid else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    encoded.sparkSession.sparkContext.addFile(model_path)
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, with_columns(encoded, decoded=StringType()))
