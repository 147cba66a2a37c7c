"""Pack token sequences into training sequences of a fixed length by minimum
bin slack.

A training sequence is filled with the longest piece left and the combination
of other pieces that leaves the least room, found by subset sums over the
lengths that are still available.  Pieces of one length are interchangeable,
so the search runs on the number of pieces per length, a table no longer than
the sequence length, and a combination is used as often as the supply allows.
Spark then numbers the pieces of every length and turns each number into a
sequence and an offset.

Documents longer than a sequence are cut into full pieces; only the first
piece may be shorter.  Every document ends with ``end_id``, so null and empty
texts give a piece of one token.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import by_text_bytes, text_of
from sluice.llm.storage import local_ranks, numbered, stored
from sluice.llm.tokens import encoder


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), if asked for the ids, and the columns of
    ``local_ranks`` by length.  One Python worker does it all, as a second one
    would need its own memory."""
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches):
        table = encoder(tokenizer)
        for b in by_text_bytes(batches, "text"):
            ids, lengths = table.encode(text_of(b, "text"))
            ids = np.insert(ids.astype("<u4"), np.cumsum(lengths), end_id)
            lengths += 1
            raw = memoryview(ids.tobytes())
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = lengths - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            at = 4 * ((np.cumsum(lengths) - lengths)[row] + start)
            parts = [raw[a : a + n] for a, n in zip(at.tolist(), (4 * length).tolist())]
            columns = [b.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(np.fromiter(map(zlib.crc32, parts), np.int64, len(parts)))]
            if keep_ids:
                columns.append(pa.array([bytes(p) for p in parts], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(lambda batches: local_ranks(cut(batches), "length"), schema + ", _part int, _rank bigint")


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """The pieces, as {length: how many}, whose sum comes closest to room
    without exceeding it; long pieces are preferred among equals.  Bit s of a
    step's set tells that the lengths up to that step can sum to s."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[: room + 1]).tolist():
        before, left, take = reach, min(int(counts[length]), room // length), 1
        while left:
            take = min(take, left)
            reach |= (reach << (length * take)) & mask
            left -= take
            take *= 2
        steps.append((length, before))
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        most = min(int(counts[length]), total // length)
        for n in range(most, -1, -1):
            if before >> (total - n * length) & 1:
                break
        if n:
            chosen[length] = n
            total -= n * length
    return chosen


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """How to fill bins with counts[length] pieces of each length: rows of
    (length, first piece number, first bin, pieces per bin, offset in bin)."""
    counts, used, rows, bins = counts.copy(), np.zeros(capacity + 1, np.int64), [], 0
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        chosen = fullest(counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(int(counts[length]) // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, int(used[length]), bins, n, offset))
            used[length] += n * times
            counts[length] -= n * times
            offset += n * length
        bins += times
    return rows


def pack(ranked: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to stored rows with a ``length`` of 1 to
    capacity and the columns of ``local_ranks``, which are dropped.
    Every row is placed once; the rows of a sequence fill it from offset 0
    without gaps."""
    supply = np.zeros(capacity + 1, np.int64)
    for length, n in ranked.groupBy("length").count().collect():  # one row per length, capacity at most
        supply[length] = n
    plan = np.array(sorted(plan_bins(supply, capacity)), np.int64).reshape(-1, 5)
    # lengths and numbers as one ascending key, so that one search finds a row's part of the plan
    span = int(supply.max()) + 1
    keys = plan[:, 0] * span + plan[:, 1]
    fields = [f for f in ranked.schema if f.name not in ("_part", "_rank")]
    names = [f.name for f in fields]

    def place(batches):
        for b in batches:
            length, number = (b.column(c).to_numpy() for c in ("length", "_number"))
            row = plan[np.searchsorted(keys, length * span + number, "right") - 1]
            nth = number - row[:, 1]
            bins, offset = row[:, 2] + nth // row[:, 3], row[:, 4] + nth % row[:, 3] * length
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in names), pa.array(bins), pa.array(offset)], [*names, "sequence_id", "offset"])

    rows = numbered(ranked, "length", "_number")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return rows.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack every document; see ``token_pieces`` and ``pack``."""
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col, keep_ids), "packing")
    packed = pack(pieces, capacity)
    return packed.withColumnRenamed("id", id_col)
