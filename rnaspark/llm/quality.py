"""Document quality learnt from trusted positives and unlabelled text.

Only documents known to be good are used as examples; all others are a mix of
good and bad. With the share of good documents (the class prior) the risk on
the bad ones follows from the mix, and is kept from going negative, which
would mean that the positives are being learnt by heart.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.llm.workers import prepare_workers
from rnaspark.session import materialize

FEATURES = ("length", "words", "word_length", "long_words", "upper", "digits", "marks", "symbols", "pipes", "distinct",
            "repeats", "top_word", "lines", "repeated_lines", "capitals", "marked_words", "sentence")
_CLASS = np.full(256, 5, dtype=np.uint8)  # of each byte: symbol
_CLASS[[*range(97, 123), *range(128, 256)]] = 0  # letter
_CLASS[65:91] = 1  # capital
_CLASS[48:58] = 2  # digit
_CLASS[[9, 10, 11, 12, 13, 32]] = 3  # white space
_CLASS[[*b".,;:!?'\"()-"]] = 4  # punctuation
_MARKED = re.compile(rb"[^\w\s.,;:?'\"()-](?=\s|$)")
PART = 65536


def text_features(text: str | None) -> list[float]:
    """Numbers that describe the form of a text, in the order of ``FEATURES``.
    Repetition is measured in parts of 64 KB, so a long text does not look
    repetitive for its length alone."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    size = max(1, len(raw))
    share = np.bincount(_CLASS[np.frombuffer(raw, dtype=np.uint8)], minlength=6) / size
    every = raw.split()
    words = max(1, len(every))
    distinct = repeats = top = 0.0
    for at in range(0, len(raw), PART):
        part = raw[at:at + PART].split()
        counts = Counter(part)
        distinct += len(counts) / max(1.0, len(part)) ** 0.8
        repeats += sum(a == b for a, b in zip(part, part[1:])) / max(1, len(part))
        top += max(counts.values(), default=0) / max(1, len(part))
    parts = max(1, -(-len(raw) // PART))
    lines = raw.split(b"\n")
    return [np.log1p(len(raw)), np.log1p(words), size / words / 10, sum(len(w) > 20 for w in every) / words,
            share[1], share[2], share[4], share[5], raw.count(b"|") / words, distinct / parts, repeats / parts, top / parts,
            np.log1p(len(lines)), 1 - len(set(lines)) / len(lines), float(share[1] > share[0]),
            len(_MARKED.findall(raw)) / words, np.log1p(words / (1 + raw.count(b". ") + raw.count(b".\n")))]


def features_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[float(x) for x in text_features(t)] for t in texts], dtype=object)

    return of(text)


class QualityModel:
    """A small network on standardised features; its output is a probability."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: list[np.ndarray]):
        self.mean, self.scale, self.weights = mean, scale, weights

    def hidden(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return z, np.tanh(z @ self.weights[0] + self.weights[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.hidden(x)[1] @ self.weights[2] + self.weights[3], -30, 30)))


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 3000,
                batch: int = 1024, rate: float = 0.01, decay: float = 1e-5, seed: int = 5) -> QualityModel:
    """Minimises the non-negative unbiased risk under logistic loss.

    ``prior`` is the share of good documents among the unlabelled ones.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6, [
        rng.normal(0, unlabelled.shape[1] ** -0.5, (unlabelled.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, hidden ** -0.5, hidden), np.zeros(())])
    moment, spread = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), batch)]
        u = unlabelled[rng.integers(0, len(unlabelled), batch)]
        x = np.concatenate([p, u])
        z, h = model.hidden(x)
        out = np.clip(h @ model.weights[2] + model.weights[3], -30, 30)
        good = 1 / (1 + np.exp(-out))
        as_bad = np.logaddexp(0, out)  # loss if called bad
        bad_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        # Gradient of each row's share in the risk with respect to the output.
        bad_part = np.concatenate([-prior * good[:batch], good[batch:]]) / batch
        if bad_risk >= 0:
            slope = bad_part
            slope[:batch] += prior * (good[:batch] - 1) / batch
        else:
            slope = -bad_part  # climb back until the risk on bad documents is possible again
        back = slope[:, None] * model.weights[2] * (1 - h * h)
        for i, g in enumerate((z.T @ back, back.sum(axis=0), h.T @ slope, slope.sum())):
            g = g + decay * model.weights[i]
            moment[i] = 0.9 * moment[i] + 0.1 * g
            spread[i] = 0.999 * spread[i] + 0.001 * g * g
            model.weights[i] = model.weights[i] - rate * (1 - step / steps) * (
                moment[i] / (1 - 0.9 ** step)) / (np.sqrt(spread[i] / (1 - 0.999 ** step)) + 1e-8)
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, seed: int = 5) -> float:
    """Share of good documents among the unlabelled ones, from these and positives alone.

    Above a score that no bad document reaches, the shares of unlabelled and of
    positive documents have the prior as their ratio. A first model gives the
    scores; the cut with the smallest ratio and its margin of chance is taken,
    on rows that the model did not see. Too high a share hides bad documents and
    one slightly too low does little harm, so two standard errors are taken off.
    """
    rng = np.random.default_rng(seed)
    halves = [np.array_split(rows[rng.permutation(len(rows))], 2) for rows in (positive, unlabelled)]
    if min(len(part) for half in halves for part in half) < 2:
        return 0.5
    first = fit_quality(halves[0][0], halves[1][0], 0.5, steps=1000, seed=seed)
    good, mixed = (np.sort(first.score(half[1])) for half in halves)
    share = np.arange(len(good), 0, -1) / len(good)  # of positives at or above each cut
    above = 1 - np.searchsorted(mixed, good, side="left") / len(mixed)
    margin = sum(np.sqrt(np.log(40) / 2 / len(scores)) for scores in (good, mixed))
    best = np.argmin((above + margin) / share)
    error = np.sqrt(above[best] * (1 - above[best]) / len(mixed))
    return float(np.clip((above[best] - 2 * error) / share[best], 0.01, 0.99))


def learn_quality(rows: DataFrame, most_rows: int = 20_000, seed: int = 5) -> QualityModel | None:
    """Learns from ``features`` and ``quality``: trusted positives are rows of
    quality 1, and every row counts as unlabelled; other labels are not read.

    At most ``most_rows`` positives and as many unlabelled rows, drawn at
    random, reach the driver. Returns None where there is no positive.
    """
    n, good = rows.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    if not good:
        return None

    def sample(part: DataFrame, size: int) -> np.ndarray:
        drawn = part.select("features").sample(min(1.0, 1.2 * most_rows / size), seed).limit(most_rows).toPandas()
        return np.array(drawn["features"].tolist())

    positive, unlabelled = sample(rows.where("quality = 1"), good), sample(rows, n)
    if not len(positive) or not len(unlabelled):
        return None
    return fit_quality(positive, unlabelled, estimate_prior(positive, unlabelled, seed), seed=seed)


def quality_column(features: Column, model: QualityModel | None) -> Column:
    """Probability that a document is good; 0.5 for all where nothing was learnt."""
    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(x.tolist())) if model and len(x) else np.full(len(x), 0.5))

    return score(features)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of every document.

    ``labels`` holds ``doc_id`` and ``quality``; those of held-out documents
    are not used, nor are labels other than 0 and 1. Null texts are scored as
    empty ones. Repeated documents are scored each; a document with several
    labels takes the highest. An empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    known = materialize(spark, docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                           features_column(F.col("text")).alias("features")), "features")
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = learn_quality(known.where("not held_out").join(marks, "doc_id", "left").select("features", "quality"))
    return known.select("doc_id", "held_out", quality_column(F.col("features"), model).alias("score"))
