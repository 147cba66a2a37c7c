"""Score document quality by attention over passages.

A document often holds one bad part between good ones.  Each text is cut into
passages of 32 words; every passage is described by its characters and
repetitions and encoded by a small network.  A gate learned from labels of
whole documents weighs the passages, and the weighted mean of their codes
gives the score.

Null and empty texts are one passage without words and get a score as well.
Without any labelled row every score is 0.5.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import HASHED_BYTES, by_text_bytes, text_of
from sluice.llm.hashing import SPACE, hashed_words

PASSAGE_WORDS = 32
SAMPLE_DOCS = 3000  # labelled documents that the weights are fitted on

# one class for each ASCII mark, and one each for lower case, upper case, digits, white space, other characters
_MARKS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_CLASS = np.full(256, len(_MARKS) + 4)
_CLASS[_MARKS] = np.arange(len(_MARKS))
_CLASS[ord("a") : ord("z") + 1] = len(_MARKS)
_CLASS[ord("A") : ord("Z") + 1] = len(_MARKS) + 1
_CLASS[ord("0") : ord("9") + 1] = len(_MARKS) + 2
_CLASS[: ord(" ") + 1] = len(_MARKS) + 3
_CLASSES = len(_MARKS) + 5


def passages(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the passages before each text."""
    w = hashed_words(texts, SPACE)
    words = np.diff(w.border)
    count = np.maximum(1, -(-words // PASSAGE_WORDS))
    border = np.concatenate([[0], np.cumsum(count)])
    number = np.arange(len(w.start)) - np.repeat(w.border[:-1], words)
    passage = np.repeat(border[:-1], words) + number // PASSAGE_WORDS
    # a byte belongs to the passage of the last word begun before it
    byte_at = np.repeat(passage, np.diff(np.append(w.start, len(w.raw)))) if len(passage) else np.zeros(0, np.int64)
    raw = w.raw[w.start[0] :] if len(passage) else w.raw[:0]
    features = np.bincount(byte_at * _CLASSES + _CLASS[raw], minlength=border[-1] * _CLASSES).reshape(-1, _CLASSES)
    size = np.maximum(features.sum(axis=1, keepdims=True), 1)
    again = np.zeros(len(w.hash))
    again[1:] = (w.hash[1:] == w.hash[:-1]) & (number[1:] > 0)
    length = np.bincount(passage, minlength=border[-1])
    per_word = np.maximum(length, 1)
    ordered = np.lexsort((w.hash, passage))
    new = np.ones(len(ordered))
    new[1:] = (w.hash[ordered][1:] != w.hash[ordered][:-1]) | (passage[ordered][1:] != passage[ordered][:-1])
    extra = [np.bincount(passage, again, border[-1]) / per_word, np.bincount(passage[ordered], new, border[-1]) / per_word, size[:, 0] / per_word / 10, length / PASSAGE_WORDS]
    return np.column_stack([np.sqrt(features / size), *extra]).astype(np.float32), border


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, border: np.ndarray, w: dict) -> dict:
    code = np.tanh(x @ w["encode"] + w["encode0"])
    seen, gate = np.tanh(code @ w["see"]), _sigmoid(code @ w["gate"])
    energy = (seen * gate) @ w["attend"]
    top = np.maximum.reduceat(energy, border[:-1])
    docs = np.repeat(np.arange(len(border) - 1), np.diff(border))
    raised = np.exp(energy - top[docs])
    share = raised / np.add.reduceat(raised, border[:-1])[docs]
    mean = np.add.reduceat(share[:, None] * code, border[:-1])
    return {"code": code, "seen": seen, "gate": gate, "share": share, "docs": docs, "mean": mean, "score": _sigmoid(mean @ w["score"] + w["score0"])}


def fit(x: np.ndarray, border: np.ndarray, labels: np.ndarray, width: int = 16, steps: int = 150, rate: float = 0.02, seed: int = 7) -> Model:
    """Fit the weights by gradient descent on the documents' labels."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.02
    x = np.clip((x - mean) / scale, -6, 6)
    rng, n = np.random.default_rng(seed), x.shape[1]
    w = {"encode": rng.normal(0, n**-0.5, (n, width)), "encode0": np.zeros(width), "see": rng.normal(0, width**-0.5, (width, width)), "gate": rng.normal(0, width**-0.5, (width, width)), "attend": rng.normal(0, width**-0.5, width), "score": rng.normal(0, width**-0.5, width), "score0": np.zeros(())}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3)).astype(np.float32)
    for step in range(1, steps + 1):
        f = _forward(x, border, w)
        error = weight * (f["score"] - labels) / len(labels)
        code, share, docs = f["code"], f["share"], f["docs"]
        to_mean = error[:, None] * w["score"]
        pull = (code * to_mean[docs]).sum(axis=1)
        to_energy = share * (pull - np.add.reduceat(share * pull, border[:-1])[docs])
        to_both = to_energy[:, None] * w["attend"]
        to_seen, to_gate = to_both * f["gate"] * (1 - f["seen"] ** 2), to_both * f["seen"] * f["gate"] * (1 - f["gate"])
        to_code = (share[:, None] * to_mean[docs] + to_seen @ w["see"].T + to_gate @ w["gate"].T) * (1 - code**2)
        slope = {"encode": x.T @ to_code, "encode0": to_code.sum(axis=0), "see": code.T @ to_seen, "gate": code.T @ to_gate, "attend": to_energy @ (f["seen"] * f["gate"]), "score": error @ f["mean"], "score0": error.sum()}
        for k, g in slope.items():
            g = g + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            w[k] = (w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return Model(mean, scale, w)


def held_out(id_col: str) -> Column:
    """True for a third of the ids, kept apart to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model | None:
    """Fit on at most ``sample`` labelled documents that are not held out,
    taken in the order of a hash of their ids; None if there are none."""
    known = labels.where(F.col(label_col).isin(0, 1) & ~held_out(id_col)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")

    def describe(batches):
        for b in by_text_bytes(batches, "text", HASHED_BYTES):
            x, border = passages(text_of(b, "text"))
            parts = [x[a:e].astype("<f2").tobytes() for a, e in zip(border[:-1], border[1:])]
            yield pa.RecordBatch.from_arrays([b.column("id").cast(pa.string()), b.column("label"), pa.array(parts, pa.binary())], ["id", "label", "x"])

    rows = texts.mapInArrow(describe, "id string, label int, x binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["id"], bytes(r["x"])))
    x = [np.frombuffer(r["x"], "<f2").reshape(-1, _CLASSES + 4).astype(np.float32) for r in rows]
    return fit(np.concatenate(x), np.concatenate([[0], np.cumsum([len(p) for p in x])]), np.array([r["label"] for r in rows], np.float32))


def score_quality(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """All rows and columns with ``score`` (0 to 1; higher: good quality is
    likelier) appended."""

    def score(batches):
        for b in by_text_bytes(batches, text_col, HASHED_BYTES):
            if model is None:
                scores = np.full(b.num_rows, 0.5)
            else:
                x, border = passages(text_of(b, text_col))
                scores = _forward(np.clip((x - model.mean) / model.scale, -6, 6), border, model.weights)["score"]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(scores.astype(np.float64))], [*b.schema.names, "score"])

    from pyspark.sql.types import DoubleType, StructField, StructType

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
