"""Align the tokens of two tokenizers and count which ids meet.

Both tokenizers cover a text's bytes, with a space in front.  Where tokens of
both end, the text is cut into groups; two tokens are linked where their bytes
overlap.  How often two ids are linked in the whole corpus tells good
translations of an id from chance meetings.

A first pass aligns all documents and gathers the pairs of linked ids.  A
minimal perfect hash numbers the distinct pairs, so counts are dense vectors
without keys, which tasks add up as a tree.  A second pass aligns the documents
again and looks every link up; the pair kept at a slot verifies the answer.

Neither tokenizer joins a word to the space behind it, so texts are cut before
single spaces, and each distinct piece is aligned once per worker.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import by_text_bytes, text_of
from sluice.llm.perfect_hash import PerfectHash, Shard, build
from sluice.llm.storage import stored
from sluice.llm.tokens import byte_letters, load
from sluice.llm.tree_sums import FAN, PARTIAL, tree_summed

SHARD_PAIRS = 50_000  # pairs of a shard, on average
LOOKUP_PAIRS = 4_000_000  # pairs that a worker holds at once, about 25 bytes each
MAX_PIECES = 1_000_000  # about 150 bytes each
SLICE_BYTES = 3_000_000

_GAP = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA8, 0xA9, 0xAF])  # last bytes of wide spaces


def _starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at every text, and at a space behind a character
    that is no white space, unless it ends the text."""
    p1, p2, p3 = (np.concatenate([np.zeros(k, np.uint8), raw[: max(0, len(raw) - k)]])[: len(raw)] for k in (1, 2, 3))
    wide = ((p2 == 0xC2) & ((p1 == 0x85) | (p1 == 0xA0))) | (_GAP[p1] & (p2 >= 0x80) & (p2 <= 0x9A) & (p3 >= 0xE1) & (p3 <= 0xE3))
    cut = (raw == 0x20) & (p1 > 0x20) & ~wide
    cut[offsets[1:] - 1] = False
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut)


class Aligner:
    """The distinct pieces seen so far, with their groups and linked ids.

    ``first`` is the path of a byte-level ``tokenizers`` file, ``second`` that
    of a ``sentencepiece`` model.  Special tokens are read as plain text."""

    def __init__(self, first: str, second: str, max_pieces: int = MAX_PIECES):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = load(first)
        self.tokenizer.encode_special_tokens = True
        letters = byte_letters()
        with open(first, encoding="utf-8") as f:
            added = {t["id"]: t["content"].encode() for t in json.load(f)["added_tokens"]}
        vocabulary = self.tokenizer.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = added[i] if i in added else bytes(letters[c] for c in token)
        self.pieces = SentencePieceProcessor(model_file=second)
        ids = range(self.pieces.get_piece_size())
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(self.pieces.id_to_piece, ids))]
        self.whole = any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in ids)  # a piece may cross a cut
        self.first_sizes, self.second_sizes = (np.array([len(t) for t in x]) for x in (self.first_bytes, self.second_bytes))
        self.marked_ids = pa.array([f"{i}{mark}" for x, marks in ((self.first_bytes, ",|"), (self.second_bytes, ",;")) for i in range(len(x)) for mark in marks], pa.large_string())
        self.max_pieces = max_pieces
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.groups = pa.array([], pa.large_string())
        self.sizes = np.zeros((5, 0), np.int64)  # tokens of both, groups, links, and 1 if the bytes do not match
        self.links = np.zeros(0, np.int64)
        self.link_end = np.zeros(0, np.int64)

    @staticmethod
    def _flat(*lists: list[list[int]]) -> tuple[np.ndarray, ...]:
        """All ids of each list in one row, then how many every text has."""
        sizes = [np.fromiter(map(len, x), np.int64, len(x)) for x in lists]
        return *(np.fromiter(chain.from_iterable(x), np.int64, int(n.sum())) for x, n in zip(lists, sizes)), *sizes

    def encoded(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Ids of both tokenizers for texts that begin with a space."""
        firsts = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return self._flat(firsts, self.pieces.encode([t[1:] for t in texts], num_threads=1))

    def gives_back(self, raw: bytes, a: np.ndarray, b: np.ndarray) -> bool:
        return raw == b"".join(map(self.first_bytes.__getitem__, a.tolist())) == b"".join(map(self.second_bytes.__getitem__, b.tolist()))

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces.  Most are encoded many at a time, as they would be
        cut apart again; the others alone."""
        even = [not p[-1].isspace() and "▁" not in p for p in pieces]
        joined = [p for p, e in zip(pieces, even) if e]
        ids = self.encoded(["".join(joined[i : i + 256]) for i in range(0, len(joined), 256)])
        if joined and self.gives_back("".join(joined).encode(), *ids[:2]):
            self._keep(joined, *ids[:2])
            pieces = [p for p, e in zip(pieces, even) if not e]
        good, wrong = [], []
        for p in pieces:
            (good if self.gives_back(p.encode(), *self.encoded([p])[:2]) else wrong).append(p)
        self._keep(good, *self.encoded(good)[:2])
        self._keep(wrong, *self.encoded([])[:2])

    def _keep(self, pieces: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Add pieces with the ids of all of them in order; pieces without ids
        do not match their tokens' bytes."""
        if not pieces:
            return
        end_a, end_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        known = pa.array(pieces, pa.large_string())
        piece_end = np.cumsum(pc.binary_length(known).to_numpy())
        wrong = np.full(len(pieces), int(not len(a)))
        n_a, n_b = (np.diff(np.searchsorted(x, piece_end, "right"), prepend=0) for x in (end_a, end_b))
        # two tokens overlap in one stretch, which ends where either of them does
        ends, both = np.union1d(end_a, end_b), np.intersect1d(end_a, end_b, assume_unique=True)
        links = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
        n_links, n_groups = (np.diff(np.searchsorted(x, piece_end, "right"), prepend=0) for x in (ends, both))
        # every id with the mark behind it, groups in order and the first tokenizer's ids before the second's
        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        marked_a, marked_b = (2 * ids + (both[group] == end) for ids, group, end in ((a, group_a, end_a), (b, group_b, end_b)))
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        written = self.marked_ids.take(pa.array(np.concatenate([marked_a, marked_b + 2 * len(self.first_sizes)])[order]))
        cuts = np.frombuffer(written.buffers()[1], np.int64)[np.append(0, np.cumsum(n_a + n_b))] if len(written) else np.zeros(len(pieces) + 1, np.int64)
        groups = pa.LargeStringArray.from_buffers(len(pieces), pa.py_buffer(cuts), written.buffers()[2] if len(written) else pa.py_buffer(b""))
        self.known = pa.concat_arrays([self.known, known])
        self.groups = pa.concat_arrays([self.groups, groups])
        self.sizes = np.hstack([self.sizes, [n_a, n_b, n_groups, n_links, wrong]])
        self.link_end = np.append(self.link_end, len(self.links) + np.cumsum(n_links))
        self.links = np.append(self.links, links)

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Borders between the texts' pieces, and each piece's place among the
        known ones.  Texts without tokens, as they are empty or their bytes
        differ from the tokens', have no pieces."""
        marked = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.cast(pa.large_string()), pa.scalar("", pa.large_string()))
        offsets = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset : marked.offset + len(marked) + 1]
        raw = np.frombuffer(marked.buffers()[2], np.uint8)
        starts = offsets[:-1] if self.whole else _starts(raw[: offsets[-1]], offsets)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, offsets[-1])), marked.buffers()[2])
        coded = pieces.dictionary_encode()
        places = pc.index_in(coded.dictionary, self.known)
        if places.null_count:
            self.learn(coded.dictionary.filter(places.is_null()).to_pylist())
            places = pc.index_in(coded.dictionary, self.known)
        found = places.to_numpy().astype(np.int64)[coded.indices.to_numpy()]
        borders = np.searchsorted(starts, offsets)
        wrong = np.diff(np.concatenate([[0], np.cumsum(self.sizes[4][found])])[borders]) > 0
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        held = np.where(wrong | empty, 0, np.diff(borders))
        found = found[np.repeat(held > 0, np.diff(borders))]
        return np.concatenate([[0], np.cumsum(held)]), found

    def linked(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of some known pieces, and where each piece's end."""
        n = self.sizes[3][places]
        end = np.cumsum(n)
        return self.links[np.repeat(self.link_end[places] - end, n) + np.arange(int(n.sum()))], end

    def named(self, borders: np.ndarray, places: np.ndarray) -> list[str]:
        """SHA-256 of every text's groups, '' for texts without pieces."""
        groups = self.groups.take(pa.array(places))
        if not len(groups):
            return [""] * (len(borders) - 1)
        cuts = np.frombuffer(groups.buffers()[1], np.int64)[borders].tolist()
        raw = memoryview(groups.buffers()[2])
        return [hashlib.sha256(raw[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """One aligner per Python worker, kept between tasks."""
    return Aligner(first, second)


def linked_pairs(texts: DataFrame, first: str, second: str) -> DataFrame:
    """(pair, n, part): how often task ``part`` linked two ids, the first one
    in the upper 32 bits.  A task gives a pair once, or once more whenever its
    table of pieces was full."""

    def count(batches):
        table, part = aligner(first, second), TaskContext.get().partitionId()
        seen = np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            places = np.flatnonzero(seen)
            links, end = table.linked(places)
            pairs, of = np.unique(links, return_inverse=True)
            n = np.zeros(len(pairs), np.int64)
            np.add.at(n, of, np.repeat(seen[places], np.diff(end, prepend=0)))
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n), pa.array(np.full(len(pairs), part, np.int64))], ["pair", "n", "part"])

        for b in by_text_bytes(batches, "text", SLICE_BYTES):
            if len(table.known) > table.max_pieces:
                yield counted()
                table.forget()
                seen = np.zeros(0, np.int64)
            _, places = table.cut(text_of(b, "text"))
            now = np.bincount(places, minlength=len(table.known))
            now[: len(seen)] += seen
            seen = now
        yield counted()

    return texts.mapInArrow(count, "pair bigint, n bigint, part bigint")


_SHARD = "shard bigint, sizes array<bigint>, taken binary, pairs binary"


def pair_counts(found: DataFrame) -> tuple[DataFrame, int]:
    """One row per shard of pairs, with its perfect hash, the pair and the
    corpus count of every slot, and whether that count is the highest of the
    pair's second id; and the number of shards.  All pairs of a second id are in
    one shard, so a shard has few more pairs than the first vocabulary has ids."""
    pairs = stored(found.select("pair").distinct(), "pairs")
    shards = 1 + pairs.count() // SHARD_PAIRS
    shard = (F.col("pair").bitwiseAND(0xFFFFFFFF) % shards).alias("shard")

    def number(table: pa.Table) -> pa.Table:
        keys = table.column("pair").to_numpy()
        made, kept = build(keys), np.zeros(len(keys), np.int64)
        kept[PerfectHash([made]).slots(keys, np.zeros(len(keys), np.int64))] = keys
        return pa.table({"shard": table.column("shard")[:1], "sizes": pa.array([made.sizes], pa.list_(pa.int64())), "taken": pa.array([made.taken.tobytes()], pa.binary()), "pairs": pa.array([kept.tobytes()], pa.binary())})

    hashed = stored(pairs.select(shard, "pair").groupBy("shard").applyInArrow(number, _SHARD), "pair-hashes")

    def add(counts: pa.Table, hashes: pa.Table) -> pa.Table:
        own = Shard(hashes.column("sizes")[0].as_py(), np.frombuffer(hashes.column("taken")[0].as_buffer(), np.uint8))
        total = np.zeros(len(hashes.column("pairs")[0].as_buffer()) // 8, np.int64)
        np.add.at(total, PerfectHash([own]).slots(counts.column("pair").to_numpy(), np.zeros(len(counts), np.int64)), counts.column("n").to_numpy())
        return pa.table({"slot": hashes.column("of"), "part": hashes.column("from"), "vector": pa.array([total.tobytes()], pa.binary())})

    dealt = found.select(shard, F.floor(F.col("part") / FAN).alias("part"), "pair", "n")
    used = hashed.join(dealt.select("shard", "part").distinct(), "shard").select(F.col("shard").alias("of"), F.col("part").alias("from"), "sizes", "taken", "pairs")
    partial = dealt.groupBy("shard", "part").cogroup(used.groupBy("of", "from")).applyInArrow(add, PARTIAL)
    sums = tree_summed(partial, np.int64).withColumnRenamed("slot", "shard").withColumnRenamed("vector", "counts")

    def judge(batches):
        for b in batches:
            best = []
            for pairs, counts in zip(b.column("pairs"), b.column("counts")):
                second, n = np.frombuffer(pairs.as_buffer(), np.int64) & 0xFFFFFFFF, np.frombuffer(counts.as_buffer(), np.int64)
                _, of = np.unique(second, return_inverse=True)
                most = np.zeros(int(of.max()) + 1, np.int64)
                np.maximum.at(most, of, n)
                best.append((n == most[of]).tobytes())
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(best, pa.binary())], [*b.schema.names, "best"])

    return stored(hashed.join(sums, "shard").mapInArrow(judge, f"{_SHARD}, counts binary, best binary"), "pair-counts"), shards


class PairCounts:
    """Counts of the pairs of some shards, looked up by perfect hash."""

    def __init__(self, rows: list, shards: int):
        self.shards = shards
        self.nth = np.full(shards, -1)
        self.nth[[r["shard"] for r in rows]] = np.arange(len(rows))
        self.hash = PerfectHash([Shard(r["sizes"], np.frombuffer(r["taken"], np.uint8)) for r in rows])
        self.pairs, self.counts, self.best = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(r[c], kind) for r in rows)]) for c, kind in (("pairs", np.int64), ("counts", np.int64), ("best", bool)))

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether it is the best of its second id; 0
        and False for pairs of other shards."""
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        nth = self.nth[(pairs & 0xFFFFFFFF) % self.shards]
        here = np.flatnonzero(nth >= 0)
        slot = self.hash.slots(pairs[here], nth[here])
        sure = (slot >= 0) & (self.pairs[slot] == pairs[here])
        count[here[sure]], best[here[sure]] = self.counts[slot[sure]], self.best[slot[sure]]
        return count, best


def _lookups(counts: DataFrame, shards: int) -> Iterator[PairCounts]:
    """The counts in portions of about LOOKUP_PAIRS pairs."""
    sizes = counts.select("shard", (F.length("pairs") / 8).cast("long").alias("n")).orderBy("shard").collect()
    portion = np.cumsum([r["n"] for r in sizes]) // LOOKUP_PAIRS
    for p in np.unique(portion).tolist():
        own = [r["shard"] for r, q in zip(sizes, portion) if q == p]
        yield PairCounts(counts.where(F.col("shard").between(own[0], own[-1])).collect(), shards)


def align_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, n_a and n_b (tokens of both tokenizers), n_groups,
    n_links, n_best (links whose pair is counted most among those of its second
    id, ties included), count_sum (corpus counts of the links' pairs) and
    groups_sha256, of the groups' ids as ``a1,a2|b1;a3|b2,b3``.

    ``first`` and ``second`` are tokenizer files that every worker can read;
    see ``Aligner``.  Null and empty texts, and texts that a tokenizer does not
    give back byte for byte, have no tokens: zeros and ''.  Texts may have any
    length.  Rows with one id are rows of their own."""
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts, shards = pair_counts(stored(linked_pairs(texts, first, second), "linked-pairs"))
    context = docs.sparkSession.sparkContext

    def second_pass(held, last: bool):
        def look_up(batches):
            table, known = aligner(first, second), held.value
            for b in by_text_bytes(batches, "text", SLICE_BYTES):
                if len(table.known) > table.max_pieces:
                    table.forget()
                borders, places = table.cut(text_of(b, "text"))
                distinct, at = np.unique(places, return_inverse=True)
                links, end = table.linked(distinct)
                own = [np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], end])]) for x in known.look_up(links)]
                summed = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[borders])
                sizes = [pa.array(summed(s[places])) for s in table.sizes[:4]]
                total, best = (pa.array(summed(x[at]) + b.column(c).to_numpy()) for x, c in zip(own, ("count_sum", "n_best")))
                named = pa.array(table.named(borders, places) if last else [""] * b.num_rows, pa.string())
                text = pa.nulls(b.num_rows, pa.string()) if last else b.column("text")
                yield pa.RecordBatch.from_arrays([b.column("id"), text, *sizes, best, total, named], names)

        return look_up

    schema = f"id {kind}, text string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    names = [f.split()[0] for f in schema.split(", ")]
    rows = texts.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    waiting = None
    for part in _lookups(counts, shards):  # one portion, unless a corpus links very many pairs
        if waiting is not None:
            rows = stored(rows.mapInArrow(second_pass(waiting, False), schema), "aligned").select("id", "text", "n_best", "count_sum")
        waiting = context.broadcast(part)
    waiting = waiting or context.broadcast(PairCounts([], shards))
    return rows.mapInArrow(second_pass(waiting, True), schema).drop("text").withColumnRenamed("id", id_col)
