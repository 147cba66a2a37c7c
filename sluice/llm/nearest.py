"""Exact top-k search by inner product with cover trees over blocks.

Vectors are gathered into blocks around a bounded set of pivots, queries and
data alike, and every block becomes a cover tree.  Blocks are paired by what
their root nodes promise: a pair is dropped when no vector of the data block
can reach the worst kth score that the query block is sure of.  The trees of
the other pairs are searched together, each pair in one task, and the results
of a query are merged.

Vectors that are null, empty, or hold null or non-finite components take no
part, nor do rows without an id.  Shorter vectors count as if they ended in zeros.  Repeated rows are rows
of their own: a copy of a query is one of its candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.cover_tree import Tree, build, search
from sluice.llm.storage import stored

PIVOTS = 128  # vectors that give every query a first bound
GROUPS = 16  # the first of them, around which blocks are gathered
BLOCK_ROWS = 8192


def _clean(vectors: DataFrame, is_query: Column, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """(row, id, is_query, point): floor(scale * x) of every usable vector."""

    def clean(batches):
        for b in batches:
            lists = b.column("v")
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = pc.list_flatten(lists).cast(pa.float64()).to_numpy(zero_copy_only=False)
            values = np.floor(scale * values)
            ends = np.cumsum(sizes)
            wrong = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            good = np.flatnonzero((sizes > 0) & (wrong[ends] == wrong[ends - sizes]))
            points = [values[e - n : e].tobytes() for e, n in zip(ends[good], sizes[good])]
            taken = pa.array(good)
            yield pa.RecordBatch.from_arrays([*(b.column(c).take(taken) for c in ("row", "id", "is_query")), pa.array(points, pa.binary())], ["row", "id", "is_query", "point"])

    rows = vectors.where(F.col(id_col).isNotNull()).select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.mapInArrow(clean, "row bigint, id bigint, is_query boolean, point binary")


def _matrix(points: list[bytes] | pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(points), width))
    for i, p in enumerate(points):
        p = np.frombuffer(p if isinstance(p, (bytes, bytearray)) else p.as_buffer(), np.float64)
        out[i, : len(p)] = p
    return out


_TREE = "block long, rows array<bigint>, ids array<bigint>, points binary, nodes array<bigint>, radius array<double>, floor double, floors array<double>, centre array<double>"


def _trees(rows: DataFrame, width: int) -> DataFrame:
    """One row per block with its cover tree."""

    def plant(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("row", "ascending")])
        t = build(_matrix(table.column("point").combine_chunks(), width), table.column("row").to_numpy(), table.column("id").to_numpy())
        back = {r: f for r, f in zip(table.column("row").to_pylist(), table.column("floor").to_pylist())}
        floors = np.array([back[r] for r in t.rows.tolist()])
        one = [table.column("block")[0].as_py(), t.rows, t.ids, t.points.tobytes(), t.nodes.ravel(), t.radius, float(floors.min()), floors, t.points[t.nodes[0, 0]]]
        return pa.table({n.split()[0]: pa.array([v]) for n, v in zip(_TREE.split(", "), one)})

    return rows.groupBy("block").applyInArrow(plant, _TREE)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k best rows for every row where is_query holds: query_id, rank from
    1, the id and the score, the inner product of the vectors' components as
    floor(scale * x).  Ties go to the smaller id."""
    rows = stored(_clean(vectors, is_query, scale, id_col, vector_col), "vectors")
    width = (rows.agg(F.max(F.length("point"))).first()[0] or 8) // 8
    chosen = rows.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).collect()
    pivots, pivot_rows = _matrix([r["point"] for r in chosen], width), np.array([r["row"] for r in chosen], np.int64)

    def gather(batches):
        """The nearest pivot, and the kth best score among the pivots."""
        squares = (pivots**2).sum(axis=1)
        for b in batches:
            scores = _matrix(b.column("point"), width) @ pivots.T
            near = (squares - 2 * scores)[:, :GROUPS].argmin(axis=1) if len(pivots) else np.zeros(len(scores), np.int64)
            scores[b.column("row").to_numpy()[:, None] == pivot_rows[None, :]] = -np.inf
            floor = np.partition(scores, -k, axis=1)[:, -k] if len(pivots) >= k else np.full(len(scores), -np.inf)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(near), pa.array(floor)], [*b.schema.names, "pivot", "floor"])

    near = stored(rows.mapInArrow(gather, "row bigint, id bigint, is_query boolean, point binary, pivot bigint, floor double"), "vectors-near")
    # a pivot with many vectors gets several blocks
    sizes = near.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_query"), 1)).alias("nq"))
    parts = lambda n: F.ceil(F.col(n) / BLOCK_ROWS)
    placed = near.join(F.broadcast(sizes), "pivot")
    block = lambda n: (F.col("pivot") + GROUPS * F.pmod(F.xxhash64("row"), parts(n))).alias("block")
    data = stored(_trees(placed.select("row", "id", "point", "floor", block("n")), width), "data-trees")
    asked = stored(_trees(placed.where("is_query").select("row", "id", "point", "floor", block("nq")), width), "query-trees")

    root = lambda t, p: t.select(F.col("block").alias(f"{p}_block"), F.col("centre").alias(f"{p}c"), F.col("radius")[0].alias(f"{p}r"), F.sqrt(F.aggregate("centre", F.lit(0.0), lambda s, x: s + x * x)).alias(f"{p}n"), F.col("floor").alias(f"{p}f"))
    product = F.aggregate(F.zip_with("qc", "dc", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    most = product + F.col("qr") * F.col("dn") + F.col("dr") * F.col("qn") + F.col("qr") * F.col("dr")
    # one row per block on either side
    pairs = root(asked, "q").join(root(data, "d"), most >= F.col("qf") - 1e-6 * (1 + F.abs("qf"))).select("q_block", "d_block")

    columns = ["rows", "ids", "points", "nodes", "radius"]
    side = lambda t, p, more: t.select(F.col("block").alias(f"{p}_block"), *(F.col(c).alias(f"{p}_{c}") for c in [*columns, *more]))
    work = pairs.repartition("q_block", "d_block").join(side(asked, "q", ["floors"]), "q_block").join(side(data, "d", []), "d_block")

    def seek(batches):
        def tree(b, i, p):
            part = lambda c: b.column(f"{p}_{c}")[i].values.to_numpy()
            points = np.frombuffer(b.column(f"{p}_points")[i].as_buffer(), np.float64).reshape(-1, width)
            return Tree(points, part("rows"), part("ids"), part("nodes").reshape(-1, 5), part("radius"))

        for b in batches:
            for i in range(b.num_rows):
                q, d = tree(b, i, "q"), tree(b, i, "d")
                score, place = search(q, d, k, b.column("q_floors")[i].values.to_numpy())
                query, nth = np.nonzero(place >= 0)
                at = place[query, nth]
                yield pa.RecordBatch.from_arrays([pa.array(q.rows[query]), pa.array(q.ids[query]), pa.array(d.rows[at]), pa.array(d.ids[at]), pa.array(score[query, nth])], ["query", "query_id", "row", "found", "score"])

    hits = work.mapInArrow(seek, "query bigint, query_id bigint, row bigint, found bigint, score bigint")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found", "row")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("found").alias(id_col), "score")
