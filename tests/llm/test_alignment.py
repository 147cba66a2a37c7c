"""Token alignment against a walk along both token lists of every text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sluice.llm import alignment
from sluice.llm.perfect_hash import PerfectHash, build
from sluice.llm.tokens import byte_letters

SCHEMA = "doc_id long, text string, n_a string, pair int"  # the last two clash with names in use


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _walk(files, text):
    """The links and the written groups of one text, or None."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = byte_letters()
    if not text:
        return None
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    raw_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    raw_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
        return None
    i = j = 0
    end_a, end_b = len(raw_a[0]), len(raw_b[0])
    links, groups, own = [], [], ([a[0]], [b[0]])
    while True:
        links.append((a[i], b[j]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if end_a == end_b:
            groups.append("|".join(",".join(map(str, x)) for x in own))
            own = ([], [])
            if i + 1 == len(a):
                return len(a), len(b), links, groups
        if step_a:
            i += 1
            end_a += len(raw_a[i])
            own[0].append(a[i])
        if step_b:
            j += 1
            end_b += len(raw_b[j])
            own[1].append(b[j])


def _wanted(files, texts):
    walked = [_walk(files, t) for t in texts]
    counts = Counter(link for w in walked if w for link in w[2])
    best = defaultdict(int)
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    for w in walked:
        if w is None:
            yield (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, links, groups = w
            yield n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest()


def _texts():
    random.seed(5)
    parts = [" ", "  ", "a", "the", "\n", "é ", " ", "’ ", "word", "x1", "\t", "don't ", ".", "漢字", "🙂", " ", "　 "]
    made = ["".join(random.choices(parts, k=25)) for _ in range(60)]
    fixed = [None, "", " ", "  ", "tail ", " lead", "a block ▁ sign", "<|im_start|> and </s>", "\x00 null", "\u0085 next", "same words same words", "same words same words", "long " * 3000 + "x" * 20000]
    return [*fixed, *made]


@pytest.mark.parametrize("settings", [{}, {"LOOKUP_PAIRS": 40, "SHARD_PAIRS": 10, "FAN": 1}])
def test_documents_match_a_walk_along_their_tokens(spark, files, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(alignment, name, value)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokens(docs, *files).collect()}
    wanted = dict(enumerate(_wanted(files, texts)))
    assert {i: (texts[i], found[i]) for i in wanted if found[i] != wanted[i]} == {}


def test_a_full_table_of_pieces_changes_nothing(files):
    import pyarrow as pa

    texts = pa.array([t or "" for t in _texts()])
    table = alignment.Aligner(*files)
    first = table.named(*table.cut(texts))
    table.forget()
    assert table.named(*table.cut(texts)) == first


def test_empty_table(spark, files):
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), *files).collect() == []


def test_perfect_hash_numbers_all_keys_without_gaps():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(-(2**62), 2**62, 5000))
    shard = np.abs(keys) % 3
    table = PerfectHash([build(keys[shard == s]) for s in range(3)])
    slots = table.slots(keys, shard)
    assert sorted(slots.tolist()) == list(range(len(keys)))
    assert build(keys[:0]).sizes == []
