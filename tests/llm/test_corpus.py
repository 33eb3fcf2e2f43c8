"""Corpus operators against brute force, exact round trips and planted cases. All texts are made up for the tests."""

from __future__ import annotations

import io
import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ticklake.llm import byte_bpe, decontaminate, near_dedup, private_data, quality, repeats, reply_trees, token_files, web_archive

WORDS = [a + b + c for a in "bcdfg" for b in "aeiou" for c in ("", "n", "st", "é")]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(source: str, seed: int, n: int) -> str:
    words, draw = source.split(" "), random.Random(seed)
    for k in draw.sample(range(len(words)), n):
        words[k] = "new" + str(seed)
    return " ".join(words)


BASE, SHARED = text(1, 200), text(2, 70)
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (4, "one two"), (None, "one two three"), (5, "é" * 900), (6, "a " * 600)]
TEXTS = ODD + [(10, BASE), (11, BASE), (12, edited(BASE, 12, 3)), (13, edited(BASE, 13, 3)), (14, edited(BASE, 14, 60)),
               (20, text(20, 90) + " " + SHARED + " " + text(21, 40)), (21, text(22, 60) + " " + SHARED), (30, text(30, 4000))]


@pytest.fixture(scope="module")
def docs(spark):
    # More columns, one named like a column that operators add.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in TEXTS], "doc_id long, text string, text_hash int, bands string")


def test_near_duplicates_match_all_pairs(docs):
    def shingles(value):
        words = re.findall(r"[^\x20\x09-\x0D]+", value or "")
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in TEXTS]
    group = list(range(len(TEXTS)))
    for a in range(len(TEXTS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((TEXTS[k][0] for k in range(len(TEXTS)) if group[k] == g and TEXTS[k][0] is not None), default=None) for g in group}
    want = Counter((TEXTS[k][0], len(sets[k]), least[group[k]], TEXTS[k][0] == least[group[k]]) for k in range(len(TEXTS)))
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()) == want


def test_one_of_each_keeps_all_distinct_texts(spark):
    rows = [(None, text(50, 80)), (None, text(51, 80)), (7, text(52, 80)), (7, text(53, 80)), (8, BASE), (9, BASE), (None, BASE), (8, BASE)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter(rows[:5])


def test_repeats_match_brute_force(docs):
    data, size = [(i, (t or "").encode()) for i, t in TEXTS], 400
    seen = Counter(t[k:k + size] for _, t in data for k in range(len(t) - size + 1))
    want = Counter()
    for i, t in data:
        gone = bytearray(len(t))
        for k in range(len(t) - size + 1):
            if seen[t[k:k + size]] > 1:
                gone[k:k + size] = b"\1" * size
        want[(i, len(t), bytes(b for b, g in zip(t, gone) if not g))] += 1
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()) == want


def test_contamination(spark, docs):
    items = spark.createDataFrame([(7, SHARED[:120]), (8, "Two THREE"), (9, None), (10, "not there at all")], "item_id long, text string")
    got = {r.doc_id: r["items"] for r in decontaminate.contamination(docs, items).collect() if r.hits}
    assert got == {None: ["8"], 20: ["7"], 21: ["7"]}


def test_proximity_search():
    words = np.array([5, 9, 6, 7, 8], np.int64)
    order = np.argsort(words)
    index = decontaminate.Postings(words[order], np.ones(5), np.diff(order, prepend=0).astype(np.int64) * 0 + order)
    phrase = np.array([[5, 6, 7]])
    assert len(index.search(phrase, np.array([3]))[0]) == 0
    assert len(index.search(phrase, np.array([3]), reach=1)[0]) == 1


def test_token_files(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "out"), token_files.read_file(path))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    values = np.sort(np.random.default_rng(1).integers(0, 10**9, 3000))
    packed = token_files.EliasFano.of(values)
    assert packed.values().tolist() == values.tolist() == [packed[k] for k in range(3000)]


def test_byte_bpe_is_tiktoken(docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={}, mergeable_ranks=byte_bpe.read_ranks(token_files.read_file(path)))
    want = Counter((i, tuple(own.encode_ordinary(t or "")), (t or "").encode()) for i, t in TEXTS)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in byte_bpe.round_trip(docs).collect()) == want
    ranks = token_files.read_file(path)
    apart = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in apart.collect()) == want


def test_wrong_ids_are_an_error(monkeypatch):
    ranks = token_files.read_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    batches = [pa.RecordBatch.from_pydict({"doc_id": [k] * 300, "text": pa.array(["é one", None, "two"] * 100)}) for k in range(2)]
    assert sum(map(len, byte_bpe._round_trip_batches(batches, ranks))) == 600
    encode = byte_bpe.RankEncoder.__call__
    monkeypatch.setattr(byte_bpe.RankEncoder, "__call__", lambda self, texts: encode(self, [(t or "").upper() for t in texts]))
    with pytest.raises(ValueError, match="decode"):
        list(byte_bpe._round_trip_batches(batches, ranks))


def test_quality(spark, docs):
    labels = spark.createDataFrame([(10, 1), (30, 1), (6, 0)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality.judge(docs, quality.train_line_model(docs, labels)).collect()}
    assert got[10] and got[30] and not got[6] and not got[1] and not got[4]


def test_private_data(spark):
    said = "Mail Ann.Lee@corp.example.com or ann.lee@corp.example.com, not bob.ray@corp.example.com. Mr Smith: +1 (486) 555-3535"
    rows = spark.createDataFrame([(1, said, 5), (2, None, 6)], "doc_id long, text string, moved int")
    first, second = private_data.replace_private_data(rows, b"key").orderBy("doc_id").collect()
    mails = re.findall(r"\S+@\S+[a-z]", first.text)
    assert mails[0] == mails[1] != mails[2] and "Smith" not in first.text and "3535" not in first.text
    assert (first.n_entities, first.moved, second.text, second.n_entities) == (5, 5, None, 0)


def test_private_data_of_any_script(spark):
    # Made-up people and secrets; the masked password has nothing to replace.
    said = ["password=********", "Dr 王明", "Dr Անի Սարյան", "Herr 김철 박민수", "password=*****a1", "password=*****b1", "_@_.org _@_.com", "Mr ΠΑΠΑΣ", "password=٣٤٥٦٧٨"]
    rows = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    got = [r.text for r in private_data.replace_private_data(rows, b"key").orderBy("doc_id").collect()]
    assert got[0] == said[0] and got[4] != got[5] and len(got[1]) == len(said[1])
    assert not any(w in g for g, s in zip(got[1:], said[1:]) for w in s.split(" ")[1:] or [s])
    every = [{"kind": "secret", "same": f"*****{c}", "text": f"*****{c}"} for c in "abcdefghijklmnopqrstuvwxyz"]
    moved = private_data.settle_collisions(spark.createDataFrame(every, "kind string, same string, text string"), b"key")
    assert moved.count() == 26


def test_no_kind_runs_out_of_surrogates(spark):
    # Made-up numbers: ten rows of an aligned table, and every number of a tiny range.
    table = [(k, f"+1          {k}") for k in range(10)]
    got = private_data.replace_private_data(spark.createDataFrame(table, "doc_id long, text string"), b"key").collect()
    assert {(r.doc_id, r.text, r.n_entities) for r in got} == {(k, t, 0) for k, t in table}
    for kind, texts in {"phone": [f"+1{k}" for k in range(10)], "ssn": [f"{k:02}" for k in range(100)], "card": [str(k) for k in range(10)],
                        "ip": ["1.2.3.4", "10.0.0.1"]}.items():
        rows = [{"kind": kind, "same": "".join(c for c in t if c.isalnum()) if kind != "ip" else t, "text": t} for t in texts]
        moved = {r.same: r.attempt for r in private_data.settle_collisions(spark.createDataFrame(rows, "kind string, same string, text string"), b"key").collect()}
        new = [private_data.surrogate(private_data._again(kind, r["same"], r["text"]), b"key", moved.get(r["same"], 0)) for r in rows]
        assert len(set(new)) == len(new) and not set(new) & set(texts), kind
    many = {private_data.surrogate(private_data._again("ip", "1.2.3.4", "1.2.3.4"), b"key", k) for k in range(2000)}
    assert len(many) > 1990


def test_people_without_titles(spark):
    # Made-up people.
    said = "John Smith called Anna Miller. Smith runs version 1.2.3.4 and v10.2.0.1; Anna-Lena J. Fox paid. The Long Road ended."
    new = private_data.replace_private_data(spark.createDataFrame([(1, said)], "doc_id long, text string"), b"key").first().text
    assert not re.search(r"John|Smith|Anna|Miller|Fox", new) and "version 1.2.3.4 and v10.2.0.1" in new and new.endswith("The Long Road ended.")
    assert re.match(r"(\w+) (\w+) called (\w+) (\w+)\. \2 runs", new)


def test_secrets_of_letters_alone():
    # Made-up secrets, in texts without a digit.
    for said in ("password=correcthorse", 'token = "abcdefghij"', "sk-" + "abcdefgh" * 2, "ghp_" + "abcdefgh" * 2, "AKIA" + "ABCDEFGH" * 2):
        assert [e.kind for e in private_data.find_entities("it is " + said)] == ["secret"], said


def test_names_stay_connected(spark):
    # Made-up people.
    said = ("Smith came. Dr Anna Maria Miller met Mr John Smith. Mrs Miller said: John, SMITH! Anna Miller and Herr Prof. Dr. Miller left. "
            "Anna told Smith's friend, Mr J. O'Neil; Smithson did not.")
    rows = spark.createDataFrame([(1, said), (2, "Mr Anton Smith, Mr Smith")], "doc_id long, text string")
    first, second = (r.text for r in private_data.replace_private_data(rows, b"key").orderBy("doc_id").collect())
    assert not re.search(r"\b(Anna|Maria|Miller|John|Smith|SMITH|O'Neil|Anton)\b", first + second)
    w = r"([\w-]+)"
    parts = re.fullmatch(rf"{w} came. Dr {w} {w} {w} met Mr {w} {w}. Mrs {w} said: {w}, {w}! {w} {w} and Herr Prof. Dr. {w} left. "
                         rf"{w} told {w}'s friend, Mr J. \w'\w+; Smithson did not.", first).groups()
    smith, anna, _, miller, john = parts[:5]
    assert parts[5:] == (smith, miller, john, smith.upper(), anna, miller, miller, anna, smith) and smith != miller
    assert second.endswith("Mr " + smith)


def test_archives(spark, tmp_path):
    pages = spark.createDataFrame([(3, "u", "<p>é"), (1, None, "<p>é"), (1, None, "<p>é"), (4, "u", None), (5, "u", "")], "page_id long, url string, html string")
    web_archive.write_archives(pages, str(tmp_path / "out"))
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.read_archives(spark, str(tmp_path / "out")).collect())
    assert got == Counter([(3, 5, "revisit", 1), (1, 5, "response", None), (1, 5, "revisit", 1), (4, 0, "response", None), (5, 0, "revisit", 4)])
    assert zipfile.ZipFile(io.BytesIO(web_archive.write_zip({"a": b"xyz"}, b"\n"))).read("a") == b"xyz"


def test_reply_tree(spark):
    rows = [(1, 1, None, "user", "hi <|im_end|>\\", 0.0), (1, 2, 1, "assistant", "<\\|im_start|>", 1.0), (1, 3, 1, "assistant", "no", 9.0), (1, 4, 2, "user", None, 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    best, other = reply_trees.format_branches(messages).orderBy("rank").collect()
    assert reply_trees.parse_turns(best.formatted) == [("user", rows[0][4]), ("assistant", "no")]
    assert reply_trees.parse_turns(other.formatted) == [("user", rows[0][4]), ("assistant", rows[1][4]), ("user", "")]


def test_replies_that_lead_to_a_circle_have_no_path(spark):
    rows = [(1, 1, 2, 0.0), (1, 2, 1, 0.0), (1, 3, 2, 0.0), (2, 1, None, 0.0), (2, 2, 1, 0.0), (2, 3, 2, 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double")
    found = reply_trees.reply_paths(messages).select("tree_id", "leaf_id", "depth", "message_id").collect()
    assert sorted(map(tuple, found)) == [(2, 3, 1, 1), (2, 3, 2, 2), (2, 3, 3, 3)]


def test_conversations_with_nulls_and_repeats(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, None, None, None), (1, 0, "user", "c"), (1, 0, "user", "c"), (2, 5, "assistant", "")]
    said = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in reply_trees.conversation_digests(said).collect()}
    assert got == {None: (2, 1), 1: (3, 0), 2: (1, 0)}
