"""Packing tokenized documents into fixed windows by the sum-of-squares rule.

Each task packs its own documents as they come. A level array counts the
partially filled windows at every fill level; a document goes where the sum of
the squared counts ends up smallest, which keeps all levels in supply. Windows
still open at the end are closed by cutting their documents, so a task leaves
no padding behind.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rnaspark.llm.workers import prepare_workers

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long")
#: Word pattern of the byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = regex.compile(r"\s{100000}")


def _bytes_of_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str):
    """A function from text to token ids for a byte-level BPE tokenizer file.

    ``tiktoken`` gives the same ids several times faster where ids follow the
    merge order; other files, and texts with a gap of white space too long for
    its pattern, go through ``tokenizers``. Added tokens that stand in a text get
    their own ids, as they do with the tokenizer as loaded.
    """
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json)
    slow = lambda text: whole.encode(text, add_special_tokens=False).ids
    made = json.loads(tokenizer_json)
    vocab, merges = made["model"].get("vocab"), made["model"].get("merges") or []
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    if (made.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or made["pre_tokenizer"].get("add_prefix_space") \
            or made.get("normalizer") or any(vocab.get(m) != 256 + i for i, m in enumerate(joined)) \
            or any(t.get(flag) for t in made.get("added_tokens") or [] for flag in ("lstrip", "rstrip", "single_word")):
        return slow
    import tiktoken

    byte = _bytes_of_symbols()
    added = {t["content"]: t["id"] for t in made.get("added_tokens") or []}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in added}
    fast = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)
    return lambda text: slow(text) if len(text) > 100_000 and LONG_GAP.search(text) else fast.encode(text, allowed_special="all")


class SquaresPacker:
    """Open windows by fill level. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, capacity: int, first_id: int = 0, most_open: int = 4096):
        self.capacity, self.next_id, self.most_open = capacity, first_id, most_open
        self.reset()

    def reset(self) -> None:
        self.count = np.zeros(self.capacity + 1, dtype=np.int64)
        self.open = [[] for _ in range(self.capacity)]

    def _close(self, pieces: list) -> Iterator[tuple]:
        length, offset = sum(len(p[2]) for p in pieces), 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_id, offset, length
            offset += len(ids)
        self.next_id += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Places a piece of at most a window's size; yields rows of a window that is full."""
        size, room = len(piece[2]), self.capacity - len(piece[2])
        level = 0
        if room:
            # Change of the sum of squares when a window moves from level h to h + size.
            change = 2 * (self.count[size:self.capacity] - self.count[:room]) + 2
            change = np.append(change, 1 - 2 * self.count[room])
            change[1:][self.count[1:room + 1] == 0] = np.iinfo(np.int64).max
            change[0] = 2 * self.count[size] + 1
            level = room - int(change[::-1].argmin())  # the fullest of equally good levels
        pieces = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        pieces.append(piece)
        if level + size == self.capacity:
            yield from self._close(pieces)
            return
        self.open[level + size].append(pieces)
        self.count[level + size] += 1
        if self.count.sum() > self.most_open:
            yield from self.finish()

    def finish(self) -> Iterator[tuple]:
        """Closes all windows: their documents are cut to fill whole windows,
        and the rest goes into windows whose lengths are powers of two."""
        left = [p for level in reversed(self.open) for window in level for p in window]
        self.reset()
        total = sum(len(p[2]) for p in left)
        window, room = [], 0
        for doc_id, start, ids, doc_tokens in left:
            while len(ids):
                if not room:
                    room = self.capacity if total >= self.capacity else 1 << total.bit_length() - 1
                    total -= room
                part, ids = ids[:room], ids[room:]
                window.append((doc_id, start, part, doc_tokens))
                start, room = start + len(part), room - len(part)
                if not room:
                    yield from self._close(window)
                    window = []


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``capacity`` tokens.

    A document is its token ids and ``end_id``; a null text is empty, so it is
    the end alone. Returns one row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``sequence_length``. A
    sequence is full, or its length is a power of two.

    Documents longer than a sequence fill whole ones first. Rows that repeat a
    doc_id, or have none, are packed as documents of their own. Other columns
    are ignored; an empty table gives no rows. A task keeps at most its open
    windows in memory, and a task run again makes the same sequences.
    """
    prepare_workers(docs.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_json)
        packer = SquaresPacker(capacity, TaskContext.get().partitionId() << 33)
        columns = [c.split()[0] for c in PIECES.split(", ")]
        rows: list[tuple] = []
        frame = lambda: pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                for start in range(0, len(ids), capacity):
                    rows.extend(packer.add((doc_id, start, ids[start:start + capacity], len(ids))))
                if len(rows) >= 512:
                    yield frame()
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield frame()

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)
