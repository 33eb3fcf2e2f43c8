"""Counts, labels, token files, archives and benchmark passages against plain versions of them, with texts over 0.5 MB. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ticklake.llm import decontaminate, quality, token_files, web_archive

DRAW = random.Random(4)
VOCABULARY = ["été", "a", "of", "the", "|#|", "x<y", "word", "Zug", "naïve", "50%", " ", "end.", "日本"]
LINES = [" ".join(DRAW.choices(VOCABULARY, k=DRAW.randint(0, 9))) for _ in range(60)]
LONG = "\n".join(" ".join(DRAW.choices(VOCABULARY, k=12)) + f" {k}" for k in range(16_000))
TEXTS = [None, "", "\n\n \t", "one", "a b c d e a b c d e", "a\r\na\na\n a\n", "#" * 700, LONG, LONG[::-1]] + [
    "\n".join(DRAW.choices(LINES, k=DRAW.randint(1, 30))) for _ in range(80)]


@pytest.fixture(scope="module")
def docs(spark):
    assert len(LONG.encode()) > 600_000
    return spark.createDataFrame([(k // 2 if k else None, t) for k, t in enumerate(TEXTS)], "doc_id long, text string")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs):
    want = Counter()
    for k, text in enumerate(TEXTS):
        words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered.update(range(i, i + 5))
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        want[(k // 2 if k else None, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
              len(lines) - len(set(lines)), len(covered), failed)] += 1
    found = quality.judge(docs, quality.LineModel.keep_all()).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == want
    assert all(r.kept != r.base_failed for r in found)


def test_labels_are_the_likeliest_of_all():
    draw = np.random.default_rng(2)
    model = quality.LineModel(draw.normal(size=(len(quality.FEATURES), 2)), draw.normal(size=(2, 2)) * 2)
    sizes = [0, 1, 7, 3, 0, 5]
    bounds = np.cumsum([0, *sizes])
    features = draw.random((bounds[-1], len(quality.FEATURES))) < 0.4
    got = model.decode(features, bounds)
    for a, b in zip(bounds, bounds[1:]):
        score = lambda labels: sum((features[a + i] @ model.weights)[x] for i, x in enumerate(labels)) + sum(model.moves[x, y] for x, y in zip(labels, labels[1:]))
        assert tuple(got[a:b]) == max(itertools.product((0, 1), repeat=int(b - a)), key=score)


def test_token_files_hold_the_ids_of_the_tokenizer(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "out"), token_files.read_file(path))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda r: r.start)
    tokenizer, want = Tokenizer.from_file(path), Counter()
    for k, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[(k // 2 if k else None, len(ids), zlib.crc32(ids.tobytes()))] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == want
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows[:-1])]
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))


def test_archives_give_every_payload_back(spark, docs, tmp_path):
    pages = docs.selectExpr("doc_id as page_id", "'http://site.example/' as url", "text as html").distinct()
    web_archive.write_archives(pages, str(tmp_path / "out"))
    rows = web_archive.read_archives(spark, str(tmp_path / "out")).collect()
    same = {}
    for page_id, html in {(k // 2 if k else None, (t or "").encode()) for k, t in enumerate(TEXTS)}:
        same.setdefault(html, []).append(page_id)
    want = Counter()
    for html, ids in same.items():
        first, digest = min(ids, key=lambda i: (i is not None, i)), base64.b32encode(hashlib.sha1(html).digest()).decode()
        want.update((i, len(html), digest, "response" if i == first else "revisit", html if i == first else None) for i in ids)
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, None if r.payload is None else bytes(r.payload)) for r in rows)
    assert got == want


def test_benchmark_passages(spark, docs):
    fold = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {"3": LONG[300_000:300_400], "20": "Of THE word", "100": "\n".join(LINES[:4]), "5": None, "7": "nowhere to be found", "8": "\n".join(TEXTS[20:23])}
    want = Counter()
    for k, text in enumerate(TEXTS):
        words, hit, found = fold(text), set(), set()
        for item, passage in items.items():
            other = fold(passage)
            size = min(10, len(other))
            windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
            for i in range(len(words) - size + 1) if size else ():
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item)
        want[(k // 2 if k else None, len(words), tuple(sorted(hit)), tuple(sorted(found)))] += 1
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = decontaminate.contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, tuple(sorted(r.hits)), tuple(r["items"])) for r in got) == want
    assert len({row[3] for row in want}) == 3


def test_nothing_to_do(spark, docs, tmp_path):
    none = docs.limit(0)
    model = quality.train_line_model(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.judge(none, model).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(none, str(tmp_path / "tokens"), token_files.read_file(path))
    assert token_files.read_token_files(spark, str(tmp_path / "tokens")).count() == 0
    web_archive.write_archives(none.selectExpr("doc_id as page_id", "text as url", "text as html"), str(tmp_path / "pages"))
    assert web_archive.read_archives(spark, str(tmp_path / "pages")).count() == 0
