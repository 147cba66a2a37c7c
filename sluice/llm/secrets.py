"""Find secrets in texts with patterns and a small character network.

Three patterns find what secrets usually look like.  Every long run of
secret-like characters that they do not cover whole is a candidate, ordinary
long words too.  A convolutional network reads the candidate and the characters around it; it is
trained on what the patterns found and on runs that they left, part of them
without their surroundings, so that it also knows a secret whose label is
missing.  Its threshold is set on findings kept out of the training, at the
highest score that still keeps the wanted share of them.  All findings and all
runs chosen beside them take part: tasks learn from slices of them at the same
time, and their networks are averaged after every round.

Null and empty texts hold no secrets.  Without findings to learn from, only
the patterns are used.
"""

from __future__ import annotations

import hashlib
import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import HASHED_BYTES, by_text_bytes, text_of
from sluice.llm.storage import stored
from sluice.llm.tree_sums import PARTIAL, partial_vectors, tree_summed

KINDS = ["assign", "access", "hex", "learned"]
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_STARTS = re.compile(rb"p(?=assw)|s(?=ecret)|t(?=oken)|a(?=pi)")  # one letter each, as in "secretoken" two begin
ASSIGN_LENGTH, ACCESS_LENGTH, HEX_LENGTH, CANDIDATE_LENGTH = 12, 18, 16, 12

SLICE = 6_000  # findings, or other runs, that one task learns from at a time
ROUNDS = 6
HELD = 4  # one view in so many is kept out of the training
STEPS = 256  # in which scores between two whole numbers are counted
RECALL = 0.98

_BYTES = np.arange(256)
_HEX = np.isin(_BYTES, list(b"0123456789abcdef"))
_RUN = np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))

BEFORE, SHOWN, AFTER = 16, 40, 8
# what the network sees of a character: letters, digits as one, and marks that stand around secrets
_SEEN = np.zeros(256, np.int64)
_SEEN[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SEEN[ord("A") : ord("Z") + 1] = np.arange(27, 53)
for _k, _group in enumerate([b"0123456789", b" ", b"\n", b"=", b":", b"\"'", b"+/", b"_-", b".,;!?"], 53):
    _SEEN[list(_group)] = _k
_SEEN[128:] = 62
_EDGE = 63  # beyond the candidate's part that is shown, and hidden surroundings
_SYMBOLS = 64


def _runs(member: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of True with ``least`` or more."""
    step = np.diff(member.astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    long = end - start >= least
    return start[long], end[long]


class Chunk:
    """Texts joined by line breaks, which no pattern crosses."""

    def __init__(self, texts: pa.StringArray):
        parts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts.cast(pa.binary())]
        self.data = b"\n".join(parts) + b"\n"
        self.raw = np.frombuffer(self.data, np.uint8)
        self.first = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])[:-1]
        self.inner = np.concatenate([[0], np.cumsum((self.raw & 0xC0) == 0x80)])  # bytes that begin no character

    def text_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, at, "right") - 1

    def letters(self, at: np.ndarray) -> np.ndarray:
        """Places in bytes as places in characters of their texts."""
        first = self.first[self.text_of(np.minimum(at, len(self.raw) - 1))]
        return at - first - (self.inner[at] - self.inner[first])

    def patterns(self) -> np.ndarray:
        """Rows of (start, kind, end) in bytes, in order."""
        found, done = [], 0
        for m in _STARTS.finditer(self.data.lower()):
            if m.start() >= done and (hit := ASSIGN.match(self.data, m.start())):
                done = hit.end()
                if len(hit[2]) >= ASSIGN_LENGTH:
                    found.append((hit.start(), 0, done))
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(self.data) if m.end() - m.start() >= ACCESS_LENGTH]
        start, end = _runs(_HEX[self.raw], HEX_LENGTH)
        found += [(s, 2, e) for s, e in zip(start.tolist(), end.tolist())]
        return np.array(sorted(found), np.int64).reshape(-1, 3)

    def candidates(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All long runs, and how many bytes of each the findings cover."""
        start, end = _runs(_RUN[self.raw], CANDIDATE_LENGTH)
        taken = np.zeros(len(self.raw) + 1, np.int64)
        np.add.at(taken, found[:, 0], 1)
        np.add.at(taken, found[:, 2], -1)
        taken = np.concatenate([[0], np.cumsum(np.cumsum(taken) > 0)])
        return start, end, taken[end] - taken[start]

    def views(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the network sees: symbols around and in each part of a span;
        and the span of each part.  Long spans have several parts."""
        parts = -(-(end - start) // SHOWN)
        span = np.repeat(np.arange(len(start)), parts)
        at = start[span] + (np.arange(len(span)) - np.repeat(np.cumsum(parts) - parts, parts)) * SHOWN
        places = lambda origin, a, b: np.clip(origin[:, None] + np.arange(a, b), 0, len(self.raw) - 1)
        inside = at[:, None] + np.arange(SHOWN)
        middle = np.where(inside < end[span][:, None], _SEEN[self.raw[places(at, 0, SHOWN)]], _EDGE)
        return np.concatenate([_SEEN[self.raw[places(start[span], -BEFORE, 0)]], middle, _SEEN[self.raw[places(end[span], 0, AFTER)]]], axis=1).astype(np.int8), span


class Detector(NamedTuple):
    filters: np.ndarray  # (width, symbols, filters)
    filters0: np.ndarray
    out: np.ndarray
    out0: float
    slope: float  # of the calibration
    shift: float
    threshold: float
    mistaken: float  # part of the other runs kept out of the training that reach the threshold
    held: int  # views kept out of the training, by which the threshold is set

    def chance(self, views: np.ndarray) -> np.ndarray:
        """How likely each view shows a secret."""
        raw = np.concatenate([np.zeros(0), *(_pooled(views[a : a + 4096], self.filters, self.filters0)[0] @ self.out + self.out0 for a in range(0, len(views), 4096))])
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30)))


def _pooled(views: np.ndarray, filters: np.ndarray, filters0: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest answer over the places of a view, and where."""
    places = views.shape[1] - len(filters) + 1
    answer = filters0 + sum(filters[k][views[:, k : k + places]] for k in range(len(filters)))
    where = answer.argmax(axis=1)
    return np.maximum(np.take_along_axis(answer, where[:, None], 1)[:, 0], 0), where


def _relettered(views: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Findings with random letters, as secrets come in more alphabets than the
    patterns know: both cases, small or capital ones only, some
    of them in place of digits.  Of the other runs, a third is in capitals."""
    style = rng.integers(0, 3, (len(views), 1))
    letter = (views >= 1) & (views <= 52)
    secret = labels[:, None] == 1
    drawn = rng.integers(1, 53, views.shape)
    drawn = np.where(style == 0, drawn, (drawn - 1) % 26 + np.where(style == 1, 1, 27))
    digits = (views == _SEEN[ord("0")]) & (style == 2) & (rng.random((len(views), 1)) < 0.5)
    # letters replace some digits too: a hex number has more digits than most secrets
    digits |= (views == _SEEN[ord("0")]) & (rng.random(views.shape) < 0.5)
    capitals = np.where((views >= 1) & (views <= 26) & (style == 2), views + 26, views)
    return np.where(secret, np.where(letter | digits, drawn, views), capitals).astype(np.int8)


def _hidden(views: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The views without their surroundings and all but a first part of random length."""
    hidden = views.copy()
    hidden[:, :BEFORE], hidden[:, BEFORE + SHOWN :] = _EDGE, _EDGE
    hidden = _relettered(hidden, labels, rng)
    hidden[:, BEFORE : BEFORE + SHOWN][np.arange(SHOWN) >= rng.integers(CANDIDATE_LENGTH, SHOWN + 1, len(views))[:, None]] = _EDGE
    return hidden


def _untrained(rng: np.random.Generator, width: int, n_filters: int) -> list[np.ndarray]:
    w = [rng.normal(0, 0.3, (width, _SYMBOLS, n_filters)), np.zeros(n_filters), rng.normal(0, n_filters**-0.5, n_filters), np.zeros(1)]
    return [v.astype(np.float32) for v in w]


def _trained(w: list[np.ndarray], train_x: np.ndarray, train_y: np.ndarray, share: float, epochs: int, rate: float, rng: np.random.Generator) -> list[np.ndarray]:
    """The weights after some epochs; ``share`` of the labels are 1."""
    w, width, n_filters = list(w), len(w[0]), len(w[1])
    first, second, step = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w], 0
    share = np.clip(share, 0.02, 0.98)
    for _ in range(epochs):
        mixed = rng.permutation(len(train_x))
        for a in range(0, len(mixed), 256):
            x, y = train_x[mixed[a : a + 256]], train_y[mixed[a : a + 256]]
            top, where = _pooled(x, w[0], w[1])
            error = (1 / (1 + np.exp(-np.clip(top @ w[2] + w[3], -30, 30))) - y) * np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(y)
            back = error[:, None] * w[2] * (top > 0)
            slopes = [np.zeros_like(w[0]), back.sum(axis=0), top.T @ error, error.sum(keepdims=True)]
            for k in range(width):
                np.add.at(slopes[0][k], (np.take_along_axis(x, where + k, 1), np.arange(n_filters)), back)
            step += 1
            for i, g in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.99 * second[i] + 0.01 * g * g
                w[i] = (w[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return w


def _calibrated(w: list[np.ndarray], raw: np.ndarray, y: np.ndarray, n: np.ndarray, weight: np.ndarray, recall: float) -> Detector:
    """The detector, calibrated on answers to unseen views; ``n`` views gave each."""
    slope, shift = 1.0, 0.0
    for _ in range(300):
        p = 1 / (1 + np.exp(-np.clip(slope * raw + shift, -30, 30)))
        slope, shift = slope - 0.05 * float(((p - y) * raw * weight).sum()), shift - 0.05 * float(((p - y) * weight).sum())
    p = 1 / (1 + np.exp(-np.clip(slope * raw + shift, -30, 30)))
    threshold, mistaken = 1.0, 0.0
    if (y == 1).any():
        order = np.argsort(p[y == 1])
        upto = np.cumsum(n[y == 1][order])
        threshold = float(p[y == 1][order][np.searchsorted(upto, math.floor((upto[-1] - 1) * (1 - recall)), "right")])
    if (y == 0).any():
        mistaken = float(n[(y == 0) & (p >= threshold)].sum() / n[y == 0].sum())
    return Detector(w[0], w[1], w[2], float(w[3][0]), slope, shift, threshold, mistaken, int(n.sum()))


def fit(views: np.ndarray, labels: np.ndarray, recall: float = RECALL, width: int = 5, n_filters: int = 24, epochs: int = 12, rate: float = 0.01, seed: int = 3) -> Detector:
    """Train on three quarters of the views of each label; calibrate and choose the
    threshold on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(views))
    views, labels = views[order], labels[order].astype(np.float32)
    hidden = _hidden(views, labels, rng)  # every second training view is one of these
    held = np.zeros(len(views), bool)
    for y in (0, 1):
        held[np.flatnonzero(labels == y)[::HELD]] = True
    train_x, train_y = np.concatenate([views[~held], hidden[~held]]), np.concatenate([labels[~held]] * 2)
    w = _trained(_untrained(rng, width, n_filters), train_x, train_y, labels.mean(), epochs, rate, rng)
    # calibrate on unseen views of this kind, the harder case
    raw, y = _pooled(hidden[held], w[0], w[1])[0] @ w[2] + w[3], labels[held]
    return _calibrated(w, raw, y, np.ones(len(y), np.int64), np.full(len(y), 1 / len(y)), recall)


def fit_slices(seen: DataFrame, counts: dict[bool, int], size: int = SLICE, recall: float = RECALL, width: int = 5, n_filters: int = 24, epochs: int = 12, rate: float = 0.01, seed: int = 3) -> Detector:
    """``fit`` for any number of views: every task learns from a slice with about
    ``size`` of the commoner label, starting from the average of the last round.
    Views of a rare label go to several slices, so that each has some."""
    slices = math.ceil(max(counts.values()) / size)
    copies = {y: min(slices, math.ceil(slices * size / 4 / n)) for y, n in counts.items()}
    held = F.pmod(F.xxhash64("label", "view"), F.lit(HELD)) == 0
    copy = F.explode(F.sequence(F.lit(1), F.when(held, 1).when(F.col("label"), copies[True]).otherwise(copies[False])))
    dealt = seen.select("view", "label", held.alias("held"), copy.alias("copy"))
    dealt = dealt.select("view", "label", "held", F.pmod(F.pmod(F.xxhash64("view"), F.lit(slices)) + F.col("copy"), F.lit(slices)).alias("slice"))
    w = _untrained(np.random.default_rng(seed), width, n_filters)

    def opened(table: pa.Table, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.random.Generator]:
        rows = sorted(zip(table.column("view").to_pylist(), table.column("label").to_pylist()))
        rng = np.random.default_rng([seed, step, table.column("slice")[0].as_py()])
        views, labels = np.frombuffer(b"".join(v for v, _ in rows), np.int8).reshape(len(rows), -1), np.array([y for _, y in rows], np.float32)
        return views, labels, _hidden(views, labels, rng), rng

    for step in range(ROUNDS):

        def learn(table: pa.Table) -> pa.Table:
            views, labels, hidden, rng = opened(table, step)
            new = _trained(w, np.concatenate([views, hidden]), np.concatenate([labels] * 2), labels.mean(), epochs // ROUNDS, rate, rng)
            vector = np.concatenate([*(v.ravel() for v in new), [1]]).astype(np.float64) * len(views)
            return pa.Table.from_batches([partial_vectors(np.zeros(1), [vector])])

        total = tree_summed(dealt.where("NOT held").groupBy("slice").applyInArrow(learn, PARTIAL), np.float64).first()["vector"]
        total = np.frombuffer(total, np.float64)
        ends = np.cumsum([v.size for v in w])
        w = [part.reshape(v.shape).astype(np.float32) for part, v in zip(np.split(total[:-1] / total[-1], ends[:-1]), w)]

    def answer(table: pa.Table) -> pa.Table:
        _, labels, hidden, _ = opened(table, ROUNDS)
        raw = np.floor((_pooled(hidden, w[0], w[1])[0] @ w[2] + w[3]) * STEPS).astype(np.int64)
        (bins, y), n = np.unique(np.stack([raw, labels.astype(np.int64)]), axis=1, return_counts=True)
        return pa.table({"bin": bins, "y": y, "n": n})

    answers = dealt.where("held").groupBy("slice").applyInArrow(answer, "bin bigint, y bigint, n bigint")
    rows = answers.groupBy("y", "bin").agg(F.sum("n").alias("n")).orderBy("y", "bin").collect()
    y, raw, n = np.array([r["y"] for r in rows]), np.array([r["bin"] for r in rows]) / STEPS, np.array([r["n"] for r in rows])
    each = np.bincount(y, n, minlength=2)
    return _calibrated(w, raw, y, n, n / each[y] / np.count_nonzero(each), recall)


def train(docs: DataFrame, sample: int = SLICE, text_col: str = "text") -> Detector | None:
    """Fit on what the patterns find in all documents and on other runs: those
    beside findings and one of every other text.  All of them are used; if there
    are more than ``sample`` of either, tasks learn from about so many at a time.
    None if there are fewer than two findings or no other runs."""

    def label(batches):
        for b in by_text_bytes(batches, "text", HASHED_BYTES):
            chunk = Chunk(text_of(b, "text"))
            found = chunk.patterns()
            start, end, covered = chunk.candidates(found)
            yes = chunk.views(start[covered > 0], end[covered > 0])[0]
            start, end = start[covered == 0], end[covered == 0]
            text = chunk.text_of(start)
            _, first, count = np.unique(text, return_index=True, return_counts=True)
            one = first + (start[first] - chunk.first[text[first]]) % count
            other = np.union1d(one, np.flatnonzero(np.isin(text, chunk.text_of(found[:, 0]))))
            no = chunk.views(start[other], end[other])[0]
            views = np.concatenate([yes, no])
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in views], pa.binary()), pa.array(np.arange(len(views)) < len(yes))], ["view", "label"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    seen = stored(texts.mapInArrow(label, "view binary, label boolean").distinct(), "secret-views")
    counts = {r["label"]: r["count"] for r in seen.groupBy("label").count().collect()}
    if counts.get(True, 0) < 2 or not counts.get(False):
        return None
    if max(counts.values()) > sample:
        return fit_slices(seen, counts, sample)
    rows = sorted((bytes(r["view"]), r["label"]) for r in seen.collect())
    return fit(np.array([np.frombuffer(v, np.int8) for v, _ in rows]), np.array([y for _, y in rows]))


def scan(texts: pa.StringArray, detector: Detector | None) -> tuple[Chunk, np.ndarray]:
    """All secrets of the texts as rows of (start, kind, end) in bytes of the
    chunk, in order."""
    chunk = Chunk(texts)
    found = chunk.patterns()
    if detector is not None:
        start, end, covered = chunk.candidates(found)
        left = covered < end - start
        start, end = start[left], end[left]
        views, span = chunk.views(start, end)
        best = np.zeros(len(start))
        np.maximum.at(best, span, detector.chance(views))
        more = best >= detector.threshold
        found = np.concatenate([found, np.column_stack([start[more], np.full(more.sum(), 3), end[more]])])
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
    return chunk, found


def find_secrets(docs: DataFrame, detector: Detector | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_assign, n_access, n_hex, base_sha256 (of the patterns'
    spans) and spans (all of them), written kind:start:end in characters."""
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches):
        for b in by_text_bytes(batches, "text", HASHED_BYTES):
            chunk, found = scan(text_of(b, "text"), detector)
            text = chunk.text_of(found[:, 0])
            counts = [np.bincount(text[found[:, 1] == k], minlength=b.num_rows) for k in range(3)]
            every, base = [[] for _ in range(b.num_rows)], [[] for _ in range(b.num_rows)]
            for t, k, s, e in zip(text.tolist(), found[:, 1].tolist(), chunk.letters(found[:, 0]).tolist(), chunk.letters(found[:, 2]).tolist()):
                every[t].append(f"{KINDS[k]}:{s}:{e}")
                if k < 3:
                    base[t].append(every[t][-1])
            digests = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in base]
            yield pa.RecordBatch.from_arrays([b.column("id"), *map(pa.array, counts), pa.array(digests, pa.string()), pa.array([",".join(x) for x in every], pa.string())], ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(find, f"id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string").withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, detector: Detector | None, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """All rows and columns with every secret in the text replaced by mark;
    overlapping secrets give one mark."""

    def redact(batches):
        for b in by_text_bytes(batches, text_col, HASHED_BYTES):
            chunk, found = scan(text_of(b, text_col), detector)
            column = b.column(text_col)
            if len(found):
                new = column.to_pylist()
                borders, text = chunk.first.tolist(), chunk.text_of(found[:, 0])
                for t in np.unique(text).tolist():
                    pieces, at = [], borders[t]
                    stop = borders[t + 1] - 1 if t + 1 < len(borders) else len(chunk.data) - 1
                    for s, _, e in found[text == t].tolist():
                        if s >= at:
                            pieces += [chunk.data[at:s], mark.encode()]
                        at = max(at, e)
                    new[t] = b"".join([*pieces, chunk.data[at:stop]]).decode()
                column = pa.array(new, column.type)
            yield pa.RecordBatch.from_arrays([column if n == text_col else b.column(n) for n in b.schema.names], b.schema.names)

    return docs.mapInArrow(redact, docs.schema)
