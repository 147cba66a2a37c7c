"""Find license phrases and notices in texts by diagonal voting.

Texts and templates are read as words.  Every pair of words that are neighbours
or have one word between them is hashed and joined with the places where a
template has the same pair.  A place in the text minus its place in the template
is a diagonal; an unchanged copy puts all its votes on one diagonal, and a copy
with words added or left out spreads them over near ones, which are merged.  A
merged span counts when its votes cover enough of the template's words, among
them those that tell it from similar ones; a phrase must be complete.

Only Spark's own functions run here.  Null and empty texts have no words and
no labels; repeated rows are told apart and all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that count wherever their words stand side by side.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common notices, found even with a few words changed, but not
# those between asterisks.
NOTICES = {
    "licensed under the *gnu general* public license version": "gpl-notice",
    "gnu *lesser* general public license": "lgpl",
    "gnu *affero* general public license": "agpl",
    "licensed under the *apache* license version 2 0": "apache-2.0",
    "licensed under cc by *nc* 4 0": "cc-by-nc-4.0",
    "licensed under cc by *sa* 4 0": "cc-by-sa-4.0",
    "released under the *mit* license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "subject to the terms of the *mozilla* public license": "mpl",
}

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of other characters beyond ASCII,
    with A-Z in lower case.  lower() does the same much faster than a
    translation; the Kelvin sign is the one other character that it turns into
    an ASCII letter."""
    plain = F.when(F.contains(text, F.lit("\u212a")), F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(text))
    return F.array_remove(F.split(plain, _BREAKS), "")


def pair_hashes(found: Column, step: int) -> Column:
    """A hash for every pair of words that lie ``step`` apart."""
    n = F.greatest(F.size(found) - step, F.lit(0))
    return F.zip_with(F.slice(found, F.lit(1), n), F.slice(found, F.lit(1 + step), n), lambda a, b: F.xxhash64(a, b, F.lit(step)))


def template_pairs(like: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per place of a word pair in a template; phrases have only pairs
    of neighbours."""
    listed = [(p, label, True, 1) for p, label in phrases.items()] + [(p, label, False, step) for p, label in notices.items() for step in (1, 2)]
    templates = like.sparkSession.createDataFrame(listed, "phrase string, label string, exact boolean, step int")
    marked = words(F.array_join(F.regexp_extract_all("phrase", F.lit(r"\*([^*]*)\*")), " "))
    found = templates.select("label", "exact", "phrase", "step", words(F.col("phrase")).alias("w"), marked.alias("marked"))
    keys = F.filter(F.sequence(F.lit(0), F.size("w") - 1), lambda i: F.array_contains("marked", F.get("w", i))).alias("keys")
    hashes = F.when(F.col("step") == 1, pair_hashes(F.col("w"), 1)).otherwise(pair_hashes(F.col("w"), 2))
    return found.select("label", "exact", "phrase", "step", F.size("w").alias("size"), keys, F.posexplode(hashes).alias("at", "pair"))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, changed: float = 0.2, slip: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_words, n_base (places of phrases), first_word and
    last_word (their smallest and largest start), base_labels, labels (with
    those of notices; sorted and joined by commas), score (largest part of a
    template found) and spans (label, start and end word of every match).

    changed is the part of a notice's words that may be missing, though one
    always may; slip is how many words may be added or left out in one place."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words(text).alias("w"))
    both = F.concat(pair_hashes(F.col("w"), 1), pair_hashes(F.col("w"), 2))
    pairs = split.select("row", "id", F.size("w").alias("n_words"), F.posexplode_outer(both).alias("place", "pair"))
    templates = template_pairs(docs, phrases, notices)

    # a few hundred template rows at most; every text keeps one row without a match
    met = pairs.join(F.broadcast(templates), "pair", "left")
    met = met.where(F.col("label").isNotNull() | (F.coalesce("place", F.lit(0)) == 0)).repartition("row")
    # pairs with a word between them are listed behind all neighbours
    met = met.withColumn("place", F.when(F.col("step") == 2, F.col("place") - F.col("n_words") + 1).otherwise(F.col("place")))
    template = ["label", "exact", "phrase", "size", "keys"]
    votes = met.groupBy("row", "id", "n_words", *template, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count(F.when(F.col("step") == 1, 1)).alias("votes"),
        F.flatten(F.collect_set(F.array("at", F.col("at") + F.col("step")))).alias("seen"),
        F.min("place").alias("first"),
        F.max(F.col("place") + F.col("step")).alias("last"),
    )

    # an exact phrase keeps to its diagonal; a notice takes in a near one if it goes on soon after
    order = Window.partitionBy("row", "phrase").orderBy("first", "diagonal")
    near = F.least(F.lit(slip), F.col("size") - 1)
    apart = F.col("exact") | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > near) | (F.col("first") - F.lag("last").over(order) > near + 1)
    runs = votes.withColumn("run", F.sum(F.when(F.coalesce(apart, F.lit(True)), 1).otherwise(0)).over(order))
    spans = runs.groupBy("row", "id", "n_words", *template, "run").agg(
        F.sum("votes").alias("votes"), F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"), F.min("first").cast("long").alias("start"), (F.max("last") + 1).cast("long").alias("end")
    )
    part = F.when(F.col("label").isNotNull(), F.least(F.lit(1.0), F.col("votes") / (F.col("size") - 1)))
    missing = F.col("size") - F.size("seen")
    close = (missing <= F.greatest(F.lit(1), F.floor(F.col("size") * changed))) & (F.size(F.array_except("keys", "seen")) == 0)
    full = F.when(F.col("exact"), part == 1).otherwise(close)
    base = full & F.col("exact")
    listed = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("row", "id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(full).alias("labels"),
        F.coalesce(F.max(part), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(full, F.struct("start", "end", "label")))).alias("spans"),
    ).select(F.col("id").alias(id_col), F.col("n_words").cast("long"), "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")
