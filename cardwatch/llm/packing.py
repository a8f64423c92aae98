"""Tokenises documents and packs them into training sequences of several lengths with next to no padding."""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Context sizes, longest first; each is half of the one before.
TIERS = (1024, 512, 256, 128)
#: Tokens in each group of sequences that a training step takes; all sequences of a group are equally long.
STEP_TOKENS = 8192
#: Tokens a task holds back to choose from when it fills gaps.
POOL_TOKENS = 2_000_000

#: Words in each of two generations that a task keeps with their ids, about 170 bytes each; a full generation replaces
#: the older one, whose words come back when they are used.
KEPT_WORDS = 300_000

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, window int, step_group bigint"
)


class CachedTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, with the ids of recent words kept for their next use.

    Byte-level BPE never joins across a space that has a character other than white space on each side, so
    texts are cut there and each part is encoded once.
    """

    _LONG_SPACE = re.compile(r"\s (?=\s|$)")
    _CUT = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        self.tokenizer, self.opens = _tokenizer(path)
        self.kept = kept
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array_bytes(encoding.ids)

    def _encode_parts(self, parts: list[str]) -> Iterable[bytes]:
        """The ids of each part with a space before it, from one text of all parts: only their first tokens open with a space."""
        import numpy as np

        ids = np.asarray(self.tokenizer.encode_batch_fast(["".join([" " + part for part in parts])], add_special_tokens=False)[0].ids, "<u4")
        first = np.flatnonzero(self.opens[ids])
        if len(first) != len(parts) or first[0]:
            return self._encode([" " + part for part in parts])
        raw, at = ids.tobytes(), [*(4 * first).tolist(), 4 * len(ids)]
        return [raw[a:b] for a, b in zip(at, at[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._CUT.split(text) if self._LONG_SPACE.search(text) else text.split(" ") for text in texts]
        if len(self.known) > self.kept:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = []
        for part in set(filterfalse(known.__contains__, chain.from_iterable(parts[1:] for parts in split))):
            if part in older:
                known[part] = older[part]
            else:
                new.append(part)
        if new:
            known.update(zip(new, self._encode_parts(new)))
        heads = self._encode([parts[0] for parts in split])
        return [head + b"".join(map(known.__getitem__, parts[1:])) for head, parts in zip(heads, split)]


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    """The tokenizer, once for each Python process, and for each id whether its token opens with a space."""
    import numpy as np

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    opens = np.zeros(max(vocabulary.values()) + 1, bool)
    opens[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True  # a space in byte-level BPE
    return tokenizer, opens


def array_bytes(ids: list[int]) -> bytes:
    import numpy as np

    return np.asarray(ids, "<u4").tobytes()


class TieredPacker:
    """Packs token runs into windows of ``tiers`` sizes.

    Whole longest windows are cut off each document first.  What remains goes to the smallest tier it fits;
    a window starts with the longest rest of its tier, its gap is filled with the longest rests that fit, from
    its own tier down, and the last gap with the beginning of another rest.
    """

    def __init__(self, base: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens, self.base = tiers, step_tokens, base
        self.rests: list[list[tuple]] = [[] for _ in range(tiers[0] + 1)]  # by length
        self.lengths: list[int] = []  # that occur, ascending
        self.held = self.sequences = 0
        self.made = dict.fromkeys(tiers, 0)

    def _put(self, piece: tuple) -> None:
        length = piece[2]
        if not self.rests[length]:
            self.lengths.insert(bisect_left(self.lengths, length), length)
        self.rests[length].append(piece)
        self.held += length

    def _take(self, most: int) -> tuple | None:
        """The longest rest of at most ``most`` tokens."""
        at = bisect_left(self.lengths, most + 1) - 1
        if at < 0:
            return None
        length = self.lengths[at]
        piece = self.rests[length].pop()
        if not self.rests[length]:
            del self.lengths[at]
        self.held -= length
        return piece

    def _sequence(self, pieces: list[tuple], window: int) -> Iterator[tuple]:
        number = self.made.setdefault(window, 0)
        self.made[window] += 1
        group = self.base + (number // max(1, self.step_tokens // window)) * 32 + window.bit_length()
        offset = 0
        for doc_id, start, length, ids, total in pieces:
            yield doc_id, start, length, ids, total, self.base + self.sequences, offset, window, group
            offset += length
        self.sequences += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Takes a document in; gives the windows that it fills alone."""
        total, size = len(ids) // 4, self.tiers[0]
        for start in range(0, total, size):
            length = min(size, total - start)
            piece = (doc_id, start, length, ids[4 * start:4 * (start + length)], total)
            if length in self.tiers:
                yield from self._sequence([piece], length)
            else:
                self._put(piece)

    def pack(self, keep: int = 0) -> Iterator[tuple]:
        """Packs all rests but about ``keep`` tokens."""
        while self.held > keep:
            first = self._take(self.tiers[0])
            window = next((t for t in reversed(self.tiers) if t >= first[2]), self.tiers[0])
            if self.held + first[2] < window:  # the last few tokens: the largest power of two that they fill
                window = 1 << ((self.held + first[2]).bit_length() - 1)
            pieces, gap = [], window
            piece = first
            while gap:
                if piece is None:
                    piece = self._take(self.lengths[0])
                doc_id, start, length, ids, total = piece
                if length > gap:
                    self._put((doc_id, start + gap, length - gap, ids[4 * gap:], total))
                    piece = (doc_id, start, gap, ids[:4 * gap], total)
                pieces.append(piece)
                gap -= piece[2]
                piece = self._take(gap) if gap else None
            yield from self._sequence(pieces, window)


def pack_documents(
    documents: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text", end_id: int = 0,
    tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS, kept_words: int = KEPT_WORDS,
) -> DataFrame:
    """One row for each piece of a document in a training sequence, with the piece's token ids.

    ``tokenizer`` is the path of a byte-level BPE file that each executor has.  Each document gets ``end_id``
    after its last token, so a null or empty text is one token.  Every partition is packed by itself, without a
    shuffle: every sequence has a size from ``tiers`` and no padding, but for the last few tokens of a partition,
    which go to sequences of smaller powers of two.  A ``step_group`` holds sequences of one size with
    ``step_tokens`` tokens in all.  Fewer ``kept_words`` take less memory and more time, and change no
    result.  Only id and text are read; repeated rows are packed each.
    """
    end = array_bytes([end_id])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedTokenizer(tokenizer, kept_words)  # its words go with the task
        packer = TieredPacker(TaskContext.get().partitionId() << 33, tiers, step_tokens)
        for batch in batches:
            rows = batch.num_rows
            for at in range(0, rows, 256):
                part = batch.slice(at, 256)
                out: list[tuple] = []
                texts = [value or "" for value in part.column(1).to_pylist()]
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    out.extend(packer.add(key, ids + end))
                if packer.held > POOL_TOKENS:
                    out.extend(packer.pack(POOL_TOKENS // 2))
                if out:
                    yield _rows(out)
        if out := list(packer.pack()):
            yield _rows(out)

    return documents.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(run, PIECES)


_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()), ("step_group", pa.int64()),
])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW)], schema=_ARROW)
