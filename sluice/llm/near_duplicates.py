"""Near-duplicate documents by MinHash with one permutation.

A document's set is its distinct runs of three words.  Equal sets are one
class, so exact copies never meet in pairs.  Each class gets one hash per bin
of a single permutation; empty bins borrow from full ones in an order of their
own (optimal densification).  Bands of bins make buckets.

In a bucket the member with the least id is the centre and all others are
compared with it, so a bucket gives no more pairs than members.  Every
candidate is confirmed on the full sets.

Members that met around connected centres form a group.  Where a group is still
in several parts, its members are seen as changes to a reference, the runs that
most members of a small sample hold.  Two sets differ by at most the sum of
their changes, so everything close to the reference is linked with the member
closest to it.  Any other link needs a least number of shared changes, and then
the first changes of both, in one fixed order, have one in common.  Members are
paired on those alone.  This holds for every reference; a good one only saves
pairs, as independent copies then share hardly any change.

Documents without words have no set and link with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.batches import HASHED_BYTES, by_text_bytes, text_of
from sluice.llm.components import components
from sluice.llm.hashing import SPACE, hashed_words, mixed, window_hashes
from sluice.llm.membership import by_likelihood
from sluice.llm.storage import stored

BANDS, ROWS = 40, 7
BINS = BANDS * ROWS
REFERENCE_MEMBERS = 15  # whose common runs are a group's reference
REFERENCE_ROWS = 256  # members compared with one copy of it, so that a large group has many tasks
_PROBES = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1)  # where each bin looks when it is empty


def shingle_sets(texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sets of shingle hashes, each ascending, and the borders
    between them.  A text with fewer words has its whole sequence as one."""
    w = hashed_words(texts, SPACE)
    words = np.diff(w.border)
    hashes = window_hashes(w.hash, size)
    sets = []
    for a, n in zip(w.border[:-1].tolist(), words.tolist()):
        sets.append(np.unique(hashes[a : a + n - size + 1]) if n >= size else window_hashes(w.hash[a : a + n], n) if n else hashes[:0])
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def signatures(hashes: np.ndarray, border: np.ndarray) -> np.ndarray:
    """The least hash of every bin for each set; the sets must not be empty."""
    n = len(border) - 1
    of = np.repeat(np.arange(n), np.diff(border))
    cell = of * BINS + ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))  # hashes ascend, so a bin's first is its least
    signature = np.zeros(n * BINS, np.uint64)
    full = np.zeros(n * BINS, bool)
    signature[cell[first]], full[cell[first]] = hashes[first], True
    signature, full = signature.reshape(n, BINS), full.reshape(n, BINS)
    doc, empty = np.nonzero(~full)
    for a in range(0, BINS, 8):
        if not len(doc):
            break
        probes = _PROBES[empty, a : a + 8]
        hit = full[doc[:, None], probes]
        got = hit.any(axis=1)
        signature[doc[got], empty[got]] = signature[doc[got], probes[got, hit[got].argmax(axis=1)]]
        doc, empty = doc[~got], empty[~got]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A bucket key per set and band."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64) + np.uint64(1), (len(signature), BANDS)).copy()
    for k in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) ^ signature[:, k::ROWS])
    return keys


def _sketches(texts: DataFrame, size: int) -> DataFrame:
    """(id, n, set_a, set_b, buckets): the set's size, two hashes that name it
    and its bucket keys."""
    kind = texts.schema["id"].dataType.simpleString()

    def sketch(batches):
        for b in by_text_bytes(batches, "text", HASHED_BYTES):
            hashes, border = shingle_sets(text_of(b, "text"), size)
            n = np.diff(border)
            some = np.flatnonzero(n)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(s)))]) for s in (11, 29)]
            names = [pa.array((x[border[1:]] - x[border[:-1]]).astype(np.int64)) for x in sums]
            signature = signatures(hashes, np.append(border[some], border[-1])) if len(some) else np.zeros((0, BINS), np.uint64)
            ends = np.concatenate([[0], np.cumsum((n > 0) * BANDS)]).astype(np.int32)
            buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(band_keys(signature).ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(n), *names, buckets], ["id", "n", "set_a", "set_b", "buckets"])

    return texts.mapInArrow(sketch, f"id {kind}, n bigint, set_a bigint, set_b bigint, buckets array<bigint>")


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """(id, shingles): the texts' sets as bytes, each once per id."""

    def sets(batches):
        for b in by_text_bytes(batches, "text", HASHED_BYTES):
            hashes, border = shingle_sets(text_of(b, "text"), size)
            parts = [hashes[s:e].tobytes() for s, e in zip(border[:-1], border[1:])]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(parts, pa.binary())], ["id", "shingles"])

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(sets, f"id {kind}, shingles binary").where(F.length("shingles") > 0)
    return found.withColumn("name", F.xxhash64("shingles")).dropDuplicates(["id", "name"]).drop("name")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least percent of their union."""

    def compare(batches):
        for batch in batches:
            kept = []
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                at = np.searchsorted(y, x)
                shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    kept.append(i)
            taken = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(c).take(taken) for c in ("a", "b")], ["a", "b"])

    kind = sets.schema["id"].dataType.simpleString()
    x, y = (sets.select(F.col("id").alias(side), F.col("shingles").alias(name)) for side, name in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(compare, f"a {kind}, b {kind}")


def _references(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(group, runs, held, seen): the runs that several of a few members hold,
    how many hold each, and how many members were seen."""

    def common(rows: pa.Table) -> pa.Table:
        runs, held = np.unique(np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]), return_counts=True)
        shared = held > min(1, rows.num_rows - 1)
        return pa.table({"group": rows.column("group").slice(0, 1), "runs": pa.array([runs[shared].tobytes()], pa.binary()), "held": pa.array([held[shared].astype(np.uint8).tobytes()], pa.binary()), "seen": pa.array([rows.num_rows], pa.int32())})

    some = Window.partitionBy("group").orderBy(F.xxhash64("id"), "id")
    few = members.select("group", "id", F.row_number().over(some).alias("nth")).where(F.col("nth") <= REFERENCE_MEMBERS)
    kind = members.schema["group"].dataType.simpleString()
    return few.join(sets, "id").select("group", "shingles").groupBy("group").applyInArrow(common, f"group {kind}, runs binary, held binary, seen int")


def _changes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members (group, members, id, ...) with their changes to the group's
    reference, added and missing runs, the rarest first as far as the few
    members seen can tell."""

    def compare(batches):
        for batch in batches:
            changes = []
            for own, runs, held, few in zip(*(batch.column(c) for c in ("shingles", "runs", "held", "seen"))):
                own, runs, held = np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(runs.as_buffer(), np.uint64), np.frombuffer(held.as_buffer(), np.uint8)
                common = 2 * held.astype(np.int64) > few.as_py()
                has = np.isin(runs, own, assume_unique=True)
                new, added, missing = np.setdiff1d(own, runs, assume_unique=True), has & ~common, common & ~has
                often = np.concatenate([np.zeros(len(new), np.int64), held[added], 1 + few.as_py() - held[missing].astype(np.int64)])
                changed = np.concatenate([new, runs[added], ~runs[missing]])
                changes.append(changed[np.lexsort((changed, often))].view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(changes, pa.list_(pa.int64()))], [*names, "changes"])

    copies = F.ceil(F.col("members") / REFERENCE_ROWS).cast("int")
    references = _references(members, sets).join(members.select("group", "members").distinct(), "group")
    references = references.select("group", "runs", "held", "seen", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    names = ["group", "id", "n", "component"]
    both = members.withColumn("copy", F.pmod(F.xxhash64("id"), copies).cast("int")).join(sets, "id").join(references, ["group", "copy"])
    fields = ", ".join(f"{c} {members.schema[c].dataType.simpleString()}" for c in names)
    return both.select(*names, "shingles", "runs", "held", "seen").mapInArrow(compare, f"{fields}, changes array<bigint>")


def _further_pairs(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) through the references, and the pairs of members of
    different components that may be links besides.

    Sets x and y are linked if they differ by no more than r * (|x| + |y|) runs,
    with r = (100 - percent) / (100 + percent).  A member's excess is the number
    of its changes less r times its size, here times 100 + percent.  Two members
    whose excesses add up to 0 or less are linked; two others need half that sum
    in shared changes."""
    more, less = 100 + percent, 100 - percent
    seen = stored(_changes(members, sets).withColumn("size", F.size("changes")).withColumn("excess", more * F.col("size") - less * F.col("n")), "changes")
    closest = seen.groupBy("group").agg(F.min(F.struct("excess", "id")).alias("closest"), F.max("excess").alias("most"))
    seen = seen.join(closest, "group").withColumn("least", F.col("closest.excess")).withColumn("inside", F.col("excess") + F.col("least") <= 0)
    links = seen.where("inside and id <> closest.id").select(F.least("id", "closest.id").alias("a"), F.greatest("id", "closest.id").alias("b")).distinct()

    # every further pair has a member outside; first changes for partners there, and for any partner
    first = lambda partner: F.greatest(F.lit(0), F.col("size") + 1 - F.greatest(F.lit(1), F.ceil((F.col("excess") + partner) / (2 * more)))).cast("int")
    open_groups = seen.where(F.col("most") + F.col("least") > 0)
    told = ["group", "id", "component", "n", "size"]
    y = open_groups.select(*told, "inside", F.explode(F.slice("changes", F.lit(1), first(1 - F.col("least")))).alias("run")).alias("y")
    x = open_groups.where("not inside").select(*told, first(1 - F.col("least")).alias("early"), F.posexplode(F.slice("changes", F.lit(1), first(F.col("least")))).alias("at", "run"))
    x = x.withColumn("early", F.col("at") < F.col("early")).drop("at").alias("x")
    apart = (F.col("x.component") != F.col("y.component")) & (F.col("y.inside") | (F.col("x.early") & (F.col("x.id") < F.col("y.id"))))
    sizes = (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & (more * F.abs(F.col("x.size") - F.col("y.size")) <= less * (F.col("x.n") + F.col("y.n")))
    pairs = x.join(y, (F.col("x.group") == F.col("y.group")) & (F.col("x.run") == F.col("y.run")) & apart & sizes)
    return links, pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_shingles (size of the set of runs of ``size`` words),
    component_id (smallest id reachable over links of ``percent`` similarity or
    more) and kept (the row's id is that smallest one).

    Rows that share an id count as one document.  Rows without an id link with
    nothing and are kept."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(_sketches(texts, size), "sketches")
    classes = sketches.where("n > 0 and id is not null").groupBy("set_a", "set_b").agg(F.min("id").alias("class"), F.first("n").alias("n"), F.first("buckets").alias("buckets"))
    classes = stored(classes, "shingle-classes")
    spread = classes.select(F.col("class").alias("id"), F.explode("buckets").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.min("id").alias("family"), F.count(F.lit(1)).alias("held")).where("held > 1").drop("held")
    families = spread.join(shared, "bucket").select("family", "id").distinct()
    families = stored(families.join(classes.select(F.col("class").alias("id"), "n"), "id"), "families")
    compared = families.select("id").distinct()
    likely, _ = by_likelihood(texts, "id", compared)  # so that only few texts are moved
    sets = stored(_sets(likely.join(compared, "id", "left_semi"), size), "shingle-sets")

    centres = families.where("id = family").select("family", F.col("n").alias("size"))
    near = families.join(centres, "family").where((F.col("id") != F.col("family")) & (100 * F.least("n", "size") >= percent * F.greatest("n", "size")))
    links = stored(_confirmed(near.select(F.col("family").alias("a"), F.col("id").alias("b")), sets, percent), "links")

    # families with connected centres are one group; those in several parts may hold further links
    found = stored(components(links), "linked")
    groups = found.select(F.col("id").alias("family"), F.col("component").alias("group"))
    members = families.join(found, "id", "left").join(groups, "family", "left")
    members = members.select(F.coalesce("group", "family").alias("group"), "id", "n", F.coalesce("component", "id").alias("component")).distinct()
    parts = members.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    members = stored(members.join(parts.where("low <> high").select("group", "members"), "group"), "groups")
    close, pairs = _further_pairs(members, sets, percent)
    joined = components(links.unionByName(close).unionByName(_confirmed(stored(pairs, "pairs"), sets, percent)))

    named = classes.select("set_a", "set_b", "class").join(joined.withColumnRenamed("id", "class"), "class", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "class").alias("component_id"))
    rows = sketches.select("id", "n", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    reached = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    reached = F.when(F.col("id").isNotNull(), reached)
    return rows.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), reached.alias("component_id"), reached.eqNullSafe(F.col("id")).alias("kept"))
