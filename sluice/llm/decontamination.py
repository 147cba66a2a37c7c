"""Find benchmark items in documents, also with other numbers and names.

Texts are brought to a template: numbers, units after numbers and names inside
sentences become typed placeholders.  Windows of five template words are joined
by hash between documents and items.  What stood in the placeholders is
compared afterwards: a question with new values still maps each old value to
one new value, while windows that agree by chance do not.  This is judged for
each alignment (a window's place in the document minus its place in the item),
since an item that repeats itself also matches its own copy at other places.

Windows with more placeholders than words would match too much.  Items have
them by their own words instead, so that copies of lists of numbers or names
are found when they are unchanged there.

An item shorter than a window is matched as a whole.  Items and documents
without words match nothing; repeated rows each give their own rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.batches import HASHED_BYTES, by_text_bytes, text_of
from sluice.llm.hashing import NOT_ALPHANUMERIC, hashed_words, window_hashes
from sluice.llm.storage import stored

WINDOW = 5
FILTER_BITS = 24

UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "ms", "s", "min", "h", "hz", "khz", "mhz", "ghz", "w", "kw", "v", "a", "j", "kj", "n", "pa", "k", "c", "f", "ft", "in", "mi", "lb", "oz", "mph", "eur", "usd", "gbp", "euros", "dollars", "pounds", "percent", "meters", "metres", "kilometers", "kilometres", "miles", "feet", "inches", "grams", "kilograms", "liters", "litres", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "degrees"]

_NUMBER, _UNIT, _NAME = (np.uint64(k) for k in (1, 2, 3))
_DIGIT = np.array([chr(b).isdigit() and b < 0x80 for b in range(256)])
_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?:\n"])


def template_windows(texts: pa.StringArray, sizes: list[int], every: bool):
    """Windows of words: size, whether they are hashed by their own words
    (exact) and not by template words, text number, place of the first word,
    hash, number of the first word, and for all words whether they are
    placeholders and their hashes.  Exact are windows with more placeholders
    than words; with ``every``, all windows also come as exact ones, as other
    surroundings can turn names into words."""
    w = hashed_words(texts, NOT_ALPHANUMERIC)
    units = hashed_words(pa.array(UNITS), NOT_ALPHANUMERIC).hash
    digits = np.concatenate([[0], np.cumsum(_DIGIT[w.raw])])
    number = digits[w.end] - digits[w.start] == w.end - w.start
    stops = np.concatenate([[0], np.cumsum(_SENTENCE[w.raw])])
    follows = np.zeros(len(w.start), bool)
    follows[1:] = stops[w.start[1:]] == stops[w.end[:-1]]
    firsts = w.border[:-1][np.diff(w.border) > 0]
    follows[firsts] = False
    capital = (w.raw[w.start] >= ord("A")) & (w.raw[w.start] <= ord("Z")) if len(w.start) else follows
    after_number = np.zeros(len(number), bool)
    after_number[1:] = number[:-1]
    after_number[firsts] = False
    kind = np.select([number, after_number & np.isin(w.hash, units), capital & follows], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    slot, canon = kind > 0, np.where(kind > 0, kind, w.hash)
    slots = np.concatenate([[0], np.cumsum(slot)])
    text_at = np.repeat(np.arange(len(texts)), np.diff(w.border))
    for size in sizes:
        at = np.arange(max(0, len(canon) - size + 1))
        at = at[text_at[at] == text_at[at + size - 1]]
        dense = 2 * (slots[at + size] - slots[at]) > size
        for exact, words, chosen in ((False, canon, at[~dense]), (True, w.hash, at if every else at[dense])):
            yield size, exact, text_at[chosen], chosen - w.border[text_at[chosen]], window_hashes(words, size)[chosen], chosen, slot, w.hash


def _windows(texts: DataFrame, sizes: list[int], wanted: np.ndarray | None) -> DataFrame:
    """Windows of (row, id, text) rows, of documents only those whose hash may
    be in ``wanted``, a bit for each value of the hash's low bits."""
    mask = np.uint64((1 << FILTER_BITS) - 1)

    def find(batches):
        for b in by_text_bytes(batches, "text", HASHED_BYTES):
            for size, exact, text, place, hashes, at, slot, values in template_windows(text_of(b, "text"), sizes, wanted is not None):
                if wanted is not None:
                    low = (hashes & mask).astype(np.int64)
                    kept = np.flatnonzero(wanted[low >> 3] >> (low & 7).astype(np.uint8) & 1)
                    text, place, hashes, at = text[kept], place[kept], hashes[kept], at[kept]
                held = [values[a : a + size][slot[a : a + size]].astype(np.int64) for a in at.tolist()]
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [b.column("row").take(rows), b.column("id").take(rows), pa.array(place), pa.array(np.full(len(at), size, np.int32)), pa.array(np.full(len(at), exact)), pa.array(hashes.astype(np.int64)), pa.array(held, pa.list_(pa.int64()))],
                    ["row", "id", "place", "size", "exact", "hash", "held"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"row bigint, id {kind}, place bigint, size int, exact boolean, hash bigint, held array<bigint>")


def _rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches):
        for b in by_text_bytes(batches, "text", HASHED_BYTES):
            n = np.diff(hashed_words(text_of(b, "text"), NOT_ALPHANUMERIC).border)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(n)], [*b.schema.names, "n_words"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(count, f"row bigint, id {kind}, text string, n_words bigint")


def _one_to_one(pairs: Column) -> Column:
    return (F.size(pairs) == F.size(F.array_distinct(pairs["asked"]))) & (F.size(pairs) == F.size(F.array_distinct(pairs["held"])))


def _changed(pairs: Column) -> Column:
    return F.exists(pairs, lambda p: p["asked"] != p["held"])


def _occurrence(parts: Column) -> Column:
    """The first part joined by every later one that adds words of the item and
    keeps old and new values one-to-one; words added to or left out of a copy
    split it into such parts."""
    fields = ["start_word", "end_word", "words", "pairs"]

    def join(o, p):
        both = F.struct(
            F.least(o["start_word"], p["start_word"]).alias("start_word"),
            F.greatest(o["end_word"], p["end_word"]).alias("end_word"),
            F.array_union(o["words"], p["words"]).alias("words"),
            F.array_union(o["pairs"], p["pairs"]).alias("pairs"),
        )
        return F.when((F.size(both["words"]) > F.size(o["words"])) & _one_to_one(both["pairs"]), both).otherwise(o)

    first = F.element_at(parts, 1)
    return F.aggregate(parts, F.struct(*(first[f].alias(f) for f in fields)), join)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.6, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per document and item that it holds: ids, coverage (part of the
    item's words inside shared windows; ``least`` at least), start_word and
    end_word in the document, and changed (some placeholder has a new value)."""
    counted = stored(_word_counts(_rows(items, item_col, text_col)), "benchmark-items").where("n_words > 0")
    sizes = sorted({min(WINDOW, r["n_words"]) for r in counted.select(F.least("n_words", F.lit(WINDOW)).alias("n_words")).distinct().collect()})
    own = F.least("n_words", F.lit(WINDOW)).alias("own")
    asked = _windows(counted.select("row", "id", "text"), sizes, None).join(counted.select("row", "n_words", own), "row")
    asked = stored(asked.where("size = own").select("hash", "size", "exact", F.col("row").alias("item"), F.col("id").alias("item_id"), F.col("place").alias("at"), F.col("held").alias("asked"), "n_words"), "benchmark-windows")

    # a filter of fixed size, whatever the benchmark holds
    low = asked.select(F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1).alias("low")).distinct()
    wanted = np.zeros(1 << FILTER_BITS, np.uint8)
    for batch in low.toArrow().to_batches():
        wanted[batch.column("low").to_numpy()] = 1
    wanted = np.packbits(wanted, bitorder="little")

    met = _windows(_rows(docs, id_col, text_col), sizes, wanted).join(asked, ["hash", "size", "exact"])
    met = met.withColumn("held", F.when(F.col("exact"), F.col("asked")).otherwise(F.col("held")))
    # windows of one item that lie close together may be one occurrence
    order = Window.partitionBy("row", "item").orderBy("place", "at")
    far = F.coalesce(F.col("place") - F.lag("place").over(order) > F.col("n_words"), F.lit(True))
    runs = met.withColumn("run", F.sum(far.cast("int")).over(order))
    aligned = runs.groupBy("row", "id", "item", "item_id", "n_words", "run", (F.col("place") - F.col("at")).alias("shift")).agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("at", F.col("at") + F.col("size") - 1)))).alias("words"),
        F.min("place").alias("start_word"),
        F.max(F.col("place") + F.col("size")).alias("end_word"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("asked", "held")))).alias("pairs"),
    )
    part = F.struct((-F.size("words")).alias("order"), _changed(F.col("pairs")).alias("changed"), "start_word", "end_word", "words", "pairs")
    found = aligned.where(_one_to_one(F.col("pairs"))).groupBy("row", "id", "item", "item_id", "n_words", "run").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    # begin with the longest part, or with the longest one without new values
    unchanged_first = F.concat(F.filter("parts", lambda p: ~p["changed"]), F.filter("parts", lambda p: p["changed"]))
    found = found.select("row", "id", "item", "item_id", "n_words", F.explode(F.array(_occurrence(F.col("parts")), _occurrence(unchanged_first))).alias("o"))
    found = found.select("row", "id", "item", "item_id", (F.size("o.words") / F.col("n_words")).alias("coverage"), "o.start_word", "o.end_word", _changed(F.col("o.pairs")).alias("changed"))
    kept = found.where(F.col("coverage") >= least)
    best = F.max_by(F.struct("coverage", "start_word", "end_word", "changed"), F.struct("coverage", ~F.col("changed"), -F.col("start_word"))).alias("b")
    return kept.groupBy("row", "id", "item", "item_id").agg(best).select(F.col("id").alias(id_col), F.col("item_id").alias(item_col), "b.*")
