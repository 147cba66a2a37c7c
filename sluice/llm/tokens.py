"""Exact token ids of whole texts, computed once per distinct piece.

Public tokenizer files split a text before merging, and no merge crosses that
split.  A text cut at its single spaces and line breaks therefore gives the
same ids when each piece is encoded alone.  A task cuts a batch of texts with
Arrow, looks every distinct piece up in a table of bounded size, and gathers
the ids with numpy.

New pieces are merged by ``tiktoken`` with ranks read from the tokenizer file
when they hold plain Latin text, and by the ``tokenizers`` library itself
otherwise.  Texts with runs of white space, where a cut would move a token
border, go through the library whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

ATTACHED = "attached"  # a token may start with the space before its word
DROPPED = "dropped"  # white space only separates
WHOLE = "whole"  # no cut is known to be safe

MAX_PIECES = 600_000

# The split pattern of byte-level tokenizers that keep white space.
KEPT_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Text whose letters, digits and case every library treats alike.  "<|" starts
# special tokens and is left to the library.
_PLAIN = r"^\n?[!-~¡-ÿŒœ‘-”–—]*$"
_END = "\x00"


def cut_rule(spec: dict) -> str:
    """How texts may be cut for a tokenizer file's content."""
    if any(t["lstrip"] or t["rstrip"] or t["normalized"] or t["single_word"] or not t["content"].startswith("<|") or " " in t["content"] for t in spec["added_tokens"]):
        return WHOLE
    pre, norm = spec["pre_tokenizer"] or {}, spec["normalizer"]
    if pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"] and norm is None:
        return ATTACHED
    steps = pre.get("pretokenizers", [])
    known = norm is None or {n["type"] for n in norm.get("normalizers", [norm])} <= {"NFC", "Replace", "Lowercase"}
    if known and steps and steps[0]["type"] == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]:
        if " " not in steps[0]["pattern"].get("Regex", " ") and all(s["type"] == "ByteLevel" and not s["add_prefix_space"] for s in steps[1:]):
            return DROPPED
    return WHOLE


def load(path: str):
    """The library's tokenizer, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    t.no_truncation()
    t.no_padding()
    return t


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable
    bytes stand for themselves, the others for letters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class _Merger:
    """Ids of many plain pieces in one call of tiktoken."""

    def __init__(self, spec: dict, rule: str):
        import tiktoken

        model, letters = spec["model"], byte_letters()
        suffix = model["end_of_word_suffix"] or ""
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.lower = rule == DROPPED and "Lowercase" in {n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])}
        self.split = regex.compile(_END + "|" + steps[0]["pattern"]["Regex"].replace(r"[^\s", r"[^\x00\s")) if suffix else None

        def raw(token: str) -> bytes:
            end = bool(suffix) and token.endswith(suffix)
            return bytes(letters[c] for c in (token[: -len(suffix)] if end else token)) + b"\x00" * end

        # the last letter of a word first takes the mark of its end; then the merges, in order
        ranks = {bytes([b, 0]): b for b in range(1, 256)} if suffix else {}
        ranks |= {bytes([b]): 256 + b for b in range(256)}
        for i, pair in enumerate(model["merges"]):
            ranks.setdefault(raw("".join(pair.split(" ") if isinstance(pair, str) else pair)), 512 + i)
        self.id_of = np.zeros(512 + len(model["merges"]), np.uint32)
        special = {t["content"] for t in spec["added_tokens"]}
        for token, number in model["vocab"].items():
            if token not in special and not (suffix and raw(token)[0] == 0):  # pieces here hold no zero byte
                self.id_of[ranks[raw(token)]] = number
        if suffix:
            pattern = r"\x00\x00|[^\x00]+\x00"
        else:
            pattern = r"\x00|" + KEPT_SPACE.replace(r"[^\s\p{L}\p{N}]", r"[^\s\p{L}\p{N}\x00]")
        self.between = 0 if suffix else 256
        if suffix:
            ranks[b"\x00\x00"] = self.between
        self.core = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each piece has."""
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        between = _END if self.split else _END + " "
        joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(pieces)], pieces), between)[0].as_py()
        if self.split:
            found = self.split.findall(joined.lower() if self.lower else joined)
            text = _END.join(found) + _END * 3
        else:
            text = (" " + joined + _END).replace(" \n", "\n")
        found = self.core.encode_to_numpy(text)
        ends = np.flatnonzero(found == self.between)
        return self.id_of[np.delete(found, ends)], np.diff(ends, prepend=-1) - 1

    def exact(self, pretokens: pa.Array) -> np.ndarray:
        """Token numbers of pre-tokens that keep their own leading space."""
        text = pc.binary_join(pa.LargeListArray.from_arrays([0, len(pretokens)], pretokens), _END)
        found = self.core.encode_to_numpy(text[0].as_py() + _END)
        return np.diff(np.flatnonzero(found == self.between), prepend=-1) - 1


class PieceTable:
    """What is known of the distinct pieces of the texts seen so far.

    Subclasses say in ``learn`` what they keep.  ``count`` is a piece's number
    of tokens, or -1 for a piece that cannot be cut safely.
    """

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = load(path)
        self.rule = cut_rule(spec)
        self.merger = None if self.rule == WHOLE else _Merger(spec, self.rule)
        self.max_pieces = max_pieces
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.count = np.zeros(0, np.int64)

    def learn(self, even: pa.Array, other: list[str]) -> np.ndarray:
        """Keep new pieces; the number of tokens of each, in order."""
        raise NotImplementedError

    def by_library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, pieces: pa.Array) -> None:
        attached = self.rule == ATTACHED
        plain = pc.and_not(pc.match_substring_regex(pieces, _PLAIN), pc.match_substring(pieces, "<|"))
        if attached:
            plain = pc.and_not(plain, pc.is_in(pieces, pa.array(["", "\n"])))
        even, other, uneven = pieces.filter(plain), [], []
        for p in pieces.filter(pc.invert(plain)).to_pylist():
            body = p[1:] if attached and p[:1] == "\n" else p
            cut = not attached or (body and not body[0].isspace() and not body[-1].isspace())
            (other if cut else uneven).append(p)
        counts = self.learn(even, [p if p[0] == "\n" else " " + p for p in other] if attached else other)
        self.count = np.concatenate([self.count, counts, np.full(len(uneven), -1)]).astype(np.int64)
        self.known = pa.concat_arrays([self.known, even, pa.array(other + uneven, pa.string())])

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's pieces begin and end, and each piece's place in
        the table.  Texts of an attached rule begin with two pieces to skip
        or shorten: an empty one, and a first word behind a line break."""
        if self.rule == ATTACHED:
            # every piece is "\n" and a line's first word, or a word that a space precedes
            marked = pc.replace_substring(pc.binary_join_element_wise("", texts, "\n"), "\n", " \n")
        else:
            marked = pc.replace_substring(texts, "\n", " ")
        lists = pc.split_pattern(marked, " ")
        coded = lists.values.dictionary_encode()
        if len(self.known) > self.max_pieces:
            self.forget()
        places = pc.index_in(coded.dictionary, self.known)
        if places.null_count:
            self._add(coded.dictionary.filter(places.is_null()))
            places = pc.index_in(coded.dictionary, self.known)
        return lists.offsets.to_numpy().astype(np.int64), places.to_numpy()[coded.indices.to_numpy()]

    def counts(self, borders: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every piece, and the texts that must not be cut; their
        pieces count 0."""
        count = self.count[places]
        if self.rule == ATTACHED:
            count[borders[:-1]] = 0
            first = borders[:-1] + 1
            count[first] -= count[first] > 0
        uneven = np.unique(np.searchsorted(borders, np.flatnonzero(count < 0), "right") - 1)
        for i in uneven:
            count[borders[i] : borders[i + 1]] = 0
        return count, uneven


class TextEncoder(PieceTable):
    """Token ids of texts, as the ``tokenizers`` library gives them without
    special tokens at the ends."""

    def forget(self) -> None:
        super().forget()
        self.ids = np.zeros(0, np.uint32)
        self.start = np.zeros(0, np.int64)

    def learn(self, even: pa.Array, other: list[str]) -> np.ndarray:
        ids, counts = self.merger.ids(even)
        rest = self.by_library(other)
        counts = np.concatenate([counts, np.array([len(x) for x in rest], np.int64)])
        at = len(self.ids) + np.cumsum(counts) - counts
        self.start = np.concatenate([self.start[: len(self.count)], np.zeros(len(self.count) - len(self.start), np.int64), at]).astype(np.int64)
        self.ids = np.concatenate([self.ids, ids, *rest])
        return counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and each text's
        number of ids.  Empty and null texts have none."""
        texts = pc.fill_null(texts, "")
        if self.rule == WHOLE or not len(texts):
            found = self.by_library(texts.to_pylist())
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)
        borders, places = self.cut(texts)
        count, uneven = self.counts(borders, places)
        start = np.append(self.start, np.zeros(len(self.count) - len(self.start), np.int64))[places]
        if self.rule == ATTACHED:
            start[borders[:-1] + 1] += 1
        ids = self.ids[_ragged(start, count)]
        sums = np.concatenate([[0], np.cumsum(count)])[borders]
        lengths = np.diff(sums)
        if len(uneven):
            parts, at = [], 0
            for i, found in zip(uneven, self.by_library([texts[int(i)].as_py() for i in uneven])):
                parts += [ids[at : sums[i]], found]
                at = sums[i]
                lengths[i] = len(found)
            ids = np.concatenate([*parts, ids[at:]])
        return ids, lengths


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file, kept between tasks."""
    return TextEncoder(path)
