"""Text quality scores from supervised subword embeddings.

A text is the average of learned vectors of its hashed features: byte n-grams of three and
four bytes, words, and pairs of neighbouring words.  A softmax over that average gives the
probability of the "good" label.  Vectors and softmax are trained together by stochastic
gradient descent in numpy, on a bounded sample of labelled texts.

Averaging and the softmax's weights are both linear, so scoring needs only one number for
each feature: the trained vectors are projected once, and a text's logit is a mean of
table look-ups.  A worker therefore holds one small table, whatever the vector length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.textio import as_bytes, pieces

BUCKET_BITS = 17
# Documents that score at least this count as good.
GOOD_FROM = 0.3
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """``weights``: the logit that each hashed feature adds; ``bias``: the logit of a text without features."""

    weights: np.ndarray
    bias: float


def _buckets(codes: np.ndarray) -> np.ndarray:
    return ((codes * MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _features(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(bucket, piece number)`` of every feature, one kind of feature at a time."""
    size = len(data)
    piece = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, size)))
    wide = np.zeros(size + 3, np.uint64)
    wide[:size] = data
    three = wide[:size] | wide[1 : size + 1] << np.uint64(8) | wide[2 : size + 2] << np.uint64(16)
    four = three | wide[3:] << np.uint64(24)
    for length, codes in ((3, three), (4, four | np.uint64(1 << 40))):
        whole = piece[: max(0, size - length + 1)] == piece[length - 1 :]
        yield _buckets(codes[: len(whole)][whole]), piece[: len(whole)][whole]
    # A word's hash adds up its mixed trigrams; white space is whatever is at most a blank.
    letter = data > 32
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    first[starts] = letter[starts]
    at = np.flatnonzero(first)
    if not len(at):
        return
    mixed = (three * MIX) ^ (three >> np.uint64(7))
    mixed[~letter] = 0
    # The last two trigrams of a word reach past its end; there only the word's own bytes count.
    inside = np.zeros(size, bool)
    inside[: size - 2] = letter[1 : size - 1] & letter[2:]
    mixed[letter & ~inside] = wide[:size][letter & ~inside] * np.uint64(0xC2B2AE3D27D4EB4F)
    words = np.add.reduceat(mixed, at)
    yield _buckets(words | np.uint64(1)), piece[at]
    # Exclusive or gives all immediate repetitions one common feature.
    pair = piece[at[1:]] == piece[at[:-1]]
    yield _buckets((words[1:] ^ words[:-1])[pair] + np.uint64(7)), piece[at[1:]][pair]


def _logits(texts: list[bytes | None], model: QualityModel) -> np.ndarray:
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for data, starts, owner in pieces([t or b"" for t in texts]):
        for bucket, piece in _features(data, starts):
            total += np.bincount(owner[piece], model.weights[bucket], len(texts))
            count += np.bincount(owner[piece], minlength=len(texts))
    return model.bias + total / np.maximum(count, 1)


def fit_quality(texts: list[bytes], labels: np.ndarray, dim: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Train on texts with labels 0 and 1.  Without both labels, every text scores their mean (0.5 for none)."""
    labels = np.asarray(labels, np.float64)
    mean = labels.mean() if len(labels) else 0.5
    if not 0 < mean < 1:
        edge = np.clip(mean, 1e-6, 1 - 1e-6)
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(edge / (1 - edge))))
    # Each text as its distinct features and their shares, in the smallest types that hold them.
    held = []
    for text in texts:
        found = [bucket for data, starts, _ in pieces([text]) for bucket, _ in _features(data, starts)]
        ids, n = np.unique(np.concatenate(found or [np.zeros(0, np.int32)]), return_counts=True)
        held.append((ids, (n / max(n.sum(), 1)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    softmax = np.zeros((dim, 2), np.float32)
    bias = np.log(np.array([1 - mean, mean], np.float32))
    # Averages of many features are short vectors: larger steps for the vectors make up for it.
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(texts)):
            ids, part = held[i]
            hidden = part @ vectors[ids]
            odds = hidden @ softmax + bias
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[int(labels[i])] -= 1
            back = softmax @ error
            softmax -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            vectors[ids] -= (50 * step * part)[:, None] * back
    return QualityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_train_rows: int = 4000) -> QualityModel:
    """Fit on at most ``max_train_rows`` labelled documents, picked by the hash of their id.

    ``labels`` holds ``id_col`` and ``label_col``; rows with a null id or a label other than
    0 and 1 are left out.  The bound keeps what is sent to the driver the same at any size.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .where("_id is not null and _label in (0, 1)")
        .distinct()
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(max_train_rows)
    )
    rows = (
        documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(chosen), "_id")
        .orderBy(F.xxhash64("_id"), "_id", "_label", F.xxhash64("_text"))
        .limit(max_train_rows)
        .toArrow()
    )
    texts = [t or b"" for c in rows.column("_text").chunks for t in as_bytes(c)]
    return fit_quality(texts, rows.column("_label").to_numpy())


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, from 0 to 1, that ``text`` is of good quality; null and empty texts get the model's base rate."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-_logits(as_bytes(texts), model))))

    return score(text)
