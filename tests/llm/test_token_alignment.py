"""Aligned tokens against plain loops over the tokenizers' own output. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ticklake.llm import token_alignment
from ticklake.llm.byte_bpe import byte_characters

WORDS = "the The house,  houses\n\n\n été 漢字 x1234 ;\r <s> </s> <|endoftext|> \t a.b--c 🙂 don't   ¼ ﬁ".split(" ")
TEXTS = [None, "", " ", "\n", "one", " two  three   four", "x▁y", "nul\0 byte", "<0x41> <unk>", "tail  ", "\r\n", "é" * 300, "one"] + [
    " ".join(random.Random(k).choices(WORDS, k=60)) for k in range(30)]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokens(files):
    """Per text, (id, bytes) of the tokens of both tokenizers, encoded in one go."""
    one, two = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    value = {c: b for b, c in enumerate(byte_characters())}
    found = []
    for text in TEXTS:
        a = [(i, bytes(value[c] for c in one.id_to_token(i))) for i in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode())
             for i in two.encode(text or "")]
        whole = (" " + (text or "")).encode()
        fine = bool(text) and b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole
        found.append((a, b) if fine else ([], []))
    return found


def _ends(tokens):
    at, out = 0, []
    for _, data in tokens:
        at += len(data)
        out.append(at)
    return out


def test_report_matches_plain_loops(spark, files, tokens, tmp_path):
    rows = [(k, t, "x", 1) for k, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, pairs string, n_a int").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    links, groups = [], []
    for a, b in tokens:
        ends_a, ends_b = _ends(a), _ends(b)
        links.append([(a[i][0], b[j][0]) for i in range(len(a)) for j in range(len(b)) if ends_a[i] == ends_b[j]])
        first, out = (0, 0), []
        for end in [e for e in ends_a if e in ends_b]:
            last = ends_a.index(end) + 1, ends_b.index(end) + 1
            out.append(",".join(str(i) for i, _ in a[first[0]:last[0]]) + "|" + ",".join(str(i) for i, _ in b[first[1]:last[1]]))
            first = last
        groups.append(out)
    counts = Counter(p for own in links for p in own)
    highest = {b: max(n for (_, x), n in counts.items() if x == b) for _, b in counts}
    want = [(k, len(a), len(b), len(g), len(own), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for k, ((a, b), g, own) in enumerate(zip(tokens, groups, links))]
    got = token_alignment.alignment_report(spark, str(tmp_path), *files)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == want


def test_links_of_overlap_and_of_groups(spark, files, tokens):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    model = open(files[1], "rb").read()
    aligned = token_alignment.align(docs, open(files[0], encoding="utf-8").read(), model)
    got = {r.doc_id: r for r in aligned.collect()}
    together = Counter((r.doc_id, r.a, r.b) for r in token_alignment.shared_group_links(aligned).collect())
    want_groups = Counter()
    for k, (a, b) in enumerate(tokens):
        ends_a, ends_b = _ends(a), _ends(b)
        want, common = [], sorted(set(ends_a) & set(ends_b))
        group = lambda end: next(c for c in common if c >= end)
        for i, (_, x) in enumerate(a):
            for j, (_, y) in enumerate(b):
                both = min(ends_a[i], ends_b[j]) - max(ends_a[i] - len(x), ends_b[j] - len(y))
                want += [(i, j, both, ends_a[i] == ends_b[j])] * (both > 0)
                want_groups[(k, i, j)] += group(ends_a[i]) == group(ends_b[j])
        assert list(map(tuple, got[k].links)) == want and got[k].ids_a == [i for i, _ in a] and got[k].ids_b == [i for i, _ in b], TEXTS[k]
    assert together == +want_groups


def test_long_texts_are_cut_where_no_link_crosses(files, monkeypatch):
    encoders = token_alignment._encoders(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    texts = ["".join(t or "" for t in TEXTS if "▁" not in (t or "")) * 20, "x▁y", "end"]
    whole = token_alignment.align_texts(texts, *encoders)
    monkeypatch.setattr(token_alignment, "STRETCH_BYTES", 100)
    parts = token_alignment.align_texts(texts, *encoders)
    assert len(whole.a) > 10_000 and all(np.array_equal(getattr(whole, c), getattr(parts, c)) for c in ("a", "b", "shared", "together"))


def test_empty_table(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.link_digests(none, open(files[0], encoding="utf-8").read(), open(files[1], "rb").read()).count() == 0
