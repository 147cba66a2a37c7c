"""Token counts of whole texts by a whole-token shortcut.

Most words of a text are themselves entries of the vocabulary.  Before any
text is read, every vocabulary string is encoded alone; those that give one
token are whole tokens, and a pre-token equal to one of them counts 1 without
merging.  Only the other pre-tokens are merged.

``count_tokens`` keeps every row.  Null and empty texts have 0 tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import by_text_bytes, text_of
from sluice.llm.tokens import ATTACHED, KEPT_SPACE, WHOLE, PieceTable, byte_letters

_SPLIT = regex.compile("\x00|" + KEPT_SPACE.replace(r"[^\s\p{L}\p{N}]", r"[^\s\p{L}\p{N}\x00]"))


class TokenCounter(PieceTable):
    """Token numbers of texts, as the ``tokenizers`` library gives them
    without special tokens at the ends."""

    def __init__(self, path: str, **options):
        super().__init__(path, **options)
        self.whole = self.whole_tokens() if self.rule == ATTACHED else pa.array([], pa.string())

    def whole_tokens(self) -> pa.Array:
        """The vocabulary strings that are one pre-token and encode alone as
        one token."""
        letters = byte_letters()
        texts = []
        for token in self.tokenizer.get_vocab(with_added_tokens=False):
            try:
                text = bytes(letters[c] for c in token).decode()
            except (KeyError, UnicodeDecodeError):
                continue
            if "\x00" not in text and _SPLIT.fullmatch(text):
                texts.append(text)
        return pa.array([t for t, ids in zip(texts, self.by_library(texts)) if len(ids) == 1], pa.string())

    def learn(self, even: pa.Array, other: list[str]) -> np.ndarray:
        rest = np.array([len(x) for x in self.by_library(other)], np.int64)
        if self.rule != ATTACHED or not len(even):
            return np.concatenate([self.merger.ids(even)[1], rest])
        joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(even)], even), "\x00 ")[0].as_py()
        coded = pa.array(_SPLIT.findall((" " + joined + "\x00").replace(" \n", "\n"))).dictionary_encode()
        tokens = pc.is_in(coded.dictionary, self.whole).to_numpy(zero_copy_only=False).astype(np.int64)
        border = pc.index_in(pa.array(["\x00"]), coded.dictionary)[0].as_py()
        tokens[border] = 1
        unmatched = np.flatnonzero(tokens == 0)
        tokens[unmatched] = self.merger.exact(coded.dictionary.take(pa.array(unmatched)))
        tokens[border] = 0
        codes = coded.indices.to_numpy()
        ends = np.flatnonzero(codes == border)
        sums = np.cumsum(tokens[codes])[ends]
        return np.concatenate([np.diff(sums, prepend=0), rest])

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        if self.rule == WHOLE:
            return np.array([len(x) for x in self.by_library(texts.to_pylist())], np.int64)
        borders, places = self.cut(texts)
        count, uneven = self.counts(borders, places)
        found = np.diff(np.concatenate([[0], np.cumsum(count)])[borders])
        for i, ids in zip(uneven, self.by_library([texts[int(i)].as_py() for i in uneven])):
            found[i] = len(ids)
        return found


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per Python worker and file, kept between tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """Per row: the id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens).  ``tokenizer`` is the path of a ``tokenizers`` file
    that every worker can read."""
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches):
        table = counter(tokenizer)
        for b in by_text_bytes(batches, "text"):
            yield pa.RecordBatch.from_arrays([b.column("id"), pc.fill_null(pc.binary_length(b.column("text")), 0).cast(pa.int64()), pa.array(table.count_texts(text_of(b, "text")))], ["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counted = texts.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
