"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter n-gram is the product
of its letters' vectors, each rotated by its place; a text is the sum of its
n-grams and a language the sum of its texts. A text gets the language whose
vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.llm.workers import prepare_workers

UNDETERMINED = "und"
SLICE_CHARS = 250_000
SLICE_TEXTS = 256
PART_GRAMS = 8_192


class LetterProfiles:
    """Turns texts into sums of n-gram vectors. Letters are lower-cased;
    anything between two words counts as one space."""

    def __init__(self, dims: int = 1024, n: int = 3, seed: int = 7):
        self.dims, self.n, self.seed = dims, n, seed
        self.symbol = np.full(0x110000, -1, dtype=np.int32)
        self.vectors = [self._letter(0)]  # symbol 0: the space between words

    def _letter(self, code: int) -> np.ndarray:
        return np.random.default_rng([self.seed, code]).integers(0, 2, self.dims, dtype=np.int8) * 2 - 1

    def _symbols(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        found = self.symbol[codes]
        if len(found) and found.min() < 0:
            for code in np.unique(codes[found < 0]).tolist():
                if chr(code).isalpha():
                    self.symbol[code] = len(self.vectors)
                    self.vectors.append(self._letter(code))
                else:
                    self.symbol[code] = 0
            found = self.symbol[codes]
        return found

    def _slices(self, texts: Iterable[str | None]) -> Iterator[list[tuple[int, str]]]:
        batch, chars = [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), SLICE_CHARS):
                batch.append((i, text[at:at + SLICE_CHARS + self.n - 1]))
                chars += len(batch[-1][1])
                if chars >= SLICE_CHARS or len(batch) >= SLICE_TEXTS:
                    yield batch
                    batch, chars = [], 0
        if batch:
            yield batch

    def counts(self, texts: Iterable[str | None], shares: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yields text numbers, their n-gram counts (or ``shares`` of all their
        n-grams) and the n-grams' vectors; texts with many different ones come in parts."""
        for batch in self._slices(texts):
            parts = [np.concatenate(([0], self._symbols(t), [0])) for _, t in batch]
            owner = np.repeat(np.arange(len(batch)), [len(p) for p in parts])
            symbols = np.concatenate(parts).astype(np.int64)
            keep = np.ones(len(symbols), dtype=bool)
            keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0) | (owner[1:] != owner[:-1])
            symbols, owner = symbols[keep], owner[keep]
            size, last = len(self.vectors), len(symbols) - self.n + 1
            if last <= 0:
                continue
            grams = np.zeros(last, dtype=np.int64)
            for k in range(self.n):
                grams = grams * size + symbols[k:last + k]
            whole = owner[:last] == owner[self.n - 1:]
            grams, owner = grams[whole], owner[:last][whole]
            if not len(grams):
                continue
            if size ** self.n <= 1 << 22:
                seen = np.zeros(size ** self.n, dtype=np.int32)
                seen[grams] = 1
                distinct = np.flatnonzero(seen)
                seen[distinct] = np.arange(len(distinct))
                place = seen[grams]
            else:
                distinct, place = np.unique(grams, return_inverse=True)
            totals = np.maximum(1, np.bincount(owner, minlength=len(batch)))[:, None] if shares else 1
            letters = np.array(self.vectors)
            for at in range(0, len(distinct), PART_GRAMS):
                part = distinct[at:at + PART_GRAMS]
                inside = (place >= at) & (place < at + len(part)) if len(distinct) > PART_GRAMS else slice(None)
                table = np.bincount(owner[inside] * len(part) + place[inside] - at, minlength=len(batch) * len(part))
                bound = np.ones((len(part), self.dims), dtype=np.int8)
                for k in range(self.n):
                    letter = part // size ** (self.n - 1 - k) % size
                    bound *= np.roll(letters[letter], self.n - 1 - k, axis=1)
                yield (np.array([i for i, _ in batch]), (table.reshape(len(batch), -1) / totals).astype(np.float32),
                       bound.astype(np.float32))


def learn_languages(docs: DataFrame, profiles: LetterProfiles | None = None) -> tuple[list[str], np.ndarray]:
    """Language names and their unit vectors, learnt from ``text`` and ``lang``.

    Rows without a language, and texts without letters, teach nothing. Every
    text weighs the same, however long. Tasks return one partial sum per
    language; what reaches the driver is one vector per language.
    """
    prepare_workers(docs.sparkSession)
    dims, n, seed = (profiles or LetterProfiles()).dims, (profiles or LetterProfiles()).n, (profiles or LetterProfiles()).seed

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        maker, sums = LetterProfiles(dims, n, seed), {}
        for batch in batches:
            langs = batch["lang"].to_numpy()
            for owners, table, bound in maker.counts(batch["text"], shares=True):
                of = langs[owners]
                for lang in set(of):
                    sums[lang] = sums.get(lang, 0) + table[of == lang].sum(axis=0) @ bound
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "dim": np.arange(dims), "total": total.astype(float)})

    rows = (docs.where("lang is not null and text is not null").select("text", "lang")
            .mapInPandas(partial, "lang string, dim int, total double")
            .groupBy("lang", "dim").agg(F.sum("total").alias("total")).toPandas())
    names = sorted(rows["lang"].unique())
    vectors = np.zeros((len(names), dims))
    vectors[[names.index(x) for x in rows["lang"]], rows["dim"]] = rows["total"]
    return names, vectors / np.maximum(1e-12, np.linalg.norm(vectors, axis=1, keepdims=True))


def language_column(text: Column, names: list[str], vectors: np.ndarray,
                    profiles: LetterProfiles | None = None) -> Column:
    """Struct of ``lang`` and ``score`` (cosine with that language, 0 to 1).

    A text that is null or has no letter, or any text when no language was
    learnt, gets ``und`` and 0. Of equal cosines the first name wins.
    """
    made = profiles or LetterProfiles()
    dims, n, seed, known = made.dims, made.n, made.seed, vectors.astype(np.float32)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        maker = LetterProfiles(dims, n, seed)
        for texts in batches:
            sums = np.zeros((len(texts), dims), dtype=np.float32)
            for owners, table, bound in maker.counts(texts):
                np.add.at(sums, owners, table @ bound)
            lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
            if not len(names) or not len(texts):
                yield pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
                continue
            cosines = sums @ known.T / np.maximum(1e-9, np.linalg.norm(sums, axis=1, keepdims=True))
            best = cosines.argmax(axis=1)
            yield pd.DataFrame({
                "lang": np.where(lettered, np.array(names, dtype=object)[best], UNDETERMINED),
                "score": np.where(lettered, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(float)})

    # Marked so that a filter on the result does not make the planner score every text twice.
    return predict.asNondeterministic()(text)
