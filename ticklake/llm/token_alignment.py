"""Links between the tokens that two tokenizers cut from the same text.

The tokens of each tokenizer and the bytes they cover form a sparse incidence
matrix. The product of one with the other's transpose has an entry for each pair
of tokens that overlap: the number of bytes they share. Where both tokenizers end
a token at the same byte, the text falls into groups; the product of the tokens'
incidence with groups links all tokens that share one.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.byte_bpe import byte_characters
from ticklake.llm.tables import keep, read_table
from ticklake.llm.token_files import read_file
from ticklake.llm.tokens import PartEncoder, groups

#: Bytes of text whose incidence matrices are held at once. Longer texts are cut at common ends, which no link crosses.
STRETCH_BYTES = 1 << 19
#: Distinct words that a worker remembers for each tokenizer (some 200 bytes each).
REMEMBERED = 300_000


@dataclass
class Incidence:
    """A sparse 0/1 matrix in compressed rows: row i has ones in ``columns[starts[i]:starts[i + 1]]``, ascending."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_spans(cls, ends: np.ndarray) -> "Incidence":
        """Rows that cover all columns one after another, each up to its end."""
        return cls(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))

    def transposed(self, n_columns: int) -> "Incidence":
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Incidence(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=n_columns))]), rows[order])


def product(a: Incidence, b: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of every entry of a·b, row by row: each one of ``a`` brings in a whole row of ``b``.

    Spans and groups of tokens are in text order, so equal entries of a row come
    next to each other and are added up where they stand.
    """
    widths = np.diff(b.starts)[a.columns]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), widths)
    columns = b.columns[np.repeat(b.starts[a.columns] - np.cumsum(widths) + widths, widths) + np.arange(len(rows))]
    opens = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(columns, prepend=-1) != 0))
    return rows[opens], columns[opens], np.diff(np.append(opens, len(rows)))


class TokenBytes:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self._data[np.repeat(self._starts[ids] - before, lengths) + np.arange(int(lengths.sum()))]


class PieceEncoder:
    """Texts to the ids of a sentencepiece model, each distinct word encoded once.

    Where no piece of the vocabulary joins a word with a blank after it, or
    holds a line feed, words can be encoded one by one. The model puts a blank before a text.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes = TokenBytes([bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)])
        self._apart = not any(re.search("[^▁]▁|\n", p) for p in pieces)
        self.forget()

    def forget(self) -> None:
        """Free the remembered words, for the next user of this worker's memory."""
        self._known = {"": self._ids(["\n"])[0][:-4]}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self._model.encode(texts, num_threads=1)]

    def _words(self, text: str) -> list[str] | None:
        """Keys of the words: one stands for itself after a blank, with a NUL before it for itself alone."""
        if not self._apart or "\0" in text:
            return None
        if text[:1] != " " and "  " not in text:
            return text.replace("\n", " \0\n \0").split(" ")
        return [w[1:] if w[0] == " " else "\0" + w for w in re.findall(" +[^ \n]*|[^ \n]+|\n", " " + text)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        known, cut = self._known, [self._words(t) for t in texts]
        new = sorted(set().union(*(c for c in cut if c)).difference(known))
        # A line feed before a word keeps the model's blank apart from it; both are taken off again.
        found = dict(zip(new, self._ids(["\n" + w[1:] if w[:1] == "\0" else w for w in new])))
        found |= {w: found[w][len(known[""]) + 4:] for w in new if w[:1] == "\0"}
        if len(known) + len(found) <= REMEMBERED:
            known.update(found)
        return [self._ids([text])[0] if words is None else b"".join([found[w] if w in found else known[w] for w in words])
                for text, words in zip(texts, cut)]


class ByteEncoder(PartEncoder):
    """Texts, with a blank before each, to the ids of a byte-level tokenizer file of the tokenizers library."""

    remembered = REMEMBERED

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        super().__init__(tokenizer)
        added = {t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])}
        values, tokens = {c: b for b, c in enumerate(byte_characters())}, [b""] * tokenizer.get_vocab_size()
        for token, i in tokenizer.get_vocab().items():
            tokens[i] = token.encode() if token in added else bytes(values[c] for c in token)
        self.bytes = TokenBytes(tokens)

    def __call__(self, texts: list[str]) -> list[bytes]:
        return super().__call__([" " + t for t in texts])


@dataclass
class Alignment:
    """Both token sequences of several texts and their links, as places in the ids of all texts."""

    ids: tuple[np.ndarray, np.ndarray]
    bounds: tuple[np.ndarray, np.ndarray]  # each text's range of ids
    a: np.ndarray
    b: np.ndarray
    shared: np.ndarray  # bytes that both tokens of a link cover
    together: np.ndarray  # links whose tokens end at the same byte: each closes a group


def align_texts(texts: list[str], one: ByteEncoder, two: PieceEncoder) -> Alignment:
    """Align whole texts. One that is empty, or that a tokenizer does not give back byte by byte, has no tokens."""
    wanted = [(" " + t).encode("utf-8", "replace") if t else b"" for t in texts]
    found = [list(encode(texts)) for encode in (one, two)]
    tables = (one.bytes, two.bytes)
    while True:
        ids, bounds, ends = [], [], []
        for own, table in zip(found, tables):
            ids.append(np.frombuffer(b"".join(own), "<u4").astype(np.int64))
            bounds.append(np.cumsum([0, *(len(x) // 4 for x in own)]))
            ends.append(np.cumsum(table.lengths[ids[-1]]))
        sizes = np.array([[len(w) for w in wanted]] + [np.diff(np.concatenate([[0], e])[b]) for e, b in zip(ends, bounds)])
        wrong = set(np.flatnonzero((sizes != sizes[0]).any(0)).tolist())
        if not wrong:
            text = np.frombuffer(b"".join(wanted), np.uint8)
            common = np.intersect1d(*ends, assume_unique=True)
            cuts = np.unique(np.concatenate([[0], common[np.searchsorted(common, np.arange(STRETCH_BYTES, len(text), STRETCH_BYTES))], [len(text)]]))
            links = []
            for start, end in zip(cuts, cuts[1:]):
                spans = [np.searchsorted(e, [start, end], "right") for e in ends]
                for own, table, (first, last) in zip(ids, tables, spans):
                    differ = np.flatnonzero(table(own[first:last]) != text[start:end])
                    wrong |= set((np.searchsorted(np.cumsum(sizes[0]), start + differ, "right")).tolist())
                rows, columns = (Incidence.of_spans(e[first:last] - start) for e, (first, last) in zip(ends, spans))
                a, b, shared = product(rows, columns.transposed(end - start))
                links.append((a + spans[0][0], b + spans[1][0], shared))
        if not wrong:
            a, b, shared = (np.concatenate([x[k] for x in links] or [np.zeros(0, np.int64)]) for k in range(3))
            return Alignment(tuple(ids), tuple(bounds), a, b, shared, ends[0][a] == ends[1][b])
        for k in wrong:
            wanted[k], found[0][k], found[1][k] = b"", b"", b""


@lru_cache(maxsize=1)
def _encoders(tokenizer_json: str, model: bytes) -> tuple[ByteEncoder, PieceEncoder]:
    return ByteEncoder(tokenizer_json), PieceEncoder(model)


def _aligned(batches: Iterator[pa.RecordBatch], tokenizer_json: str, model: bytes) -> Iterator[tuple[pa.Array, Alignment]]:
    encoders = _encoders(tokenizer_json, model)
    for batch in batches:
        first = 0
        for texts in groups(batch["text"].to_pylist()):
            yield batch["doc_id"].slice(first, len(texts)), align_texts(texts, *encoders)
            first += len(texts)
    for encoder in encoders:
        encoder.forget()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _lists(columns: dict[str, np.ndarray], cuts: np.ndarray) -> pa.Array:
    """A list for each text, of its part of the columns."""
    arrays = [pa.array(c.astype(np.int32)) for c in columns.values()]
    values = arrays[0] if len(arrays) == 1 else pa.StructArray.from_arrays(arrays, list(columns))
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), values)


def align(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """(doc_id, ids_a, ids_b, links) of every row of ``docs`` (doc_id, text, ...).

    ``tokenizer_json`` is the text of a byte-level tokenizer file, ``model`` the
    bytes of a sentencepiece model. Both read the text with a blank before it.
    A link has the places of two tokens that overlap, the bytes they share, and
    whether both end there. A null or empty text, and one that either tokenizer
    does not give back byte by byte, has no tokens; repeated rows stay.
    """
    def run(batches):
        for doc_ids, found in _aligned(batches, tokenizer_json, model):
            cuts = np.searchsorted(found.a, found.bounds[0])
            text = np.repeat(np.arange(len(doc_ids)), np.diff(cuts))
            links = {"a": found.a - found.bounds[0][text], "b": found.b - found.bounds[1][text], "shared": found.shared}
            ends = pa.array(found.together)
            lists = _lists(links, cuts)
            fields = [*lists.values.flatten(), ends]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, _lists({"ids": found.ids[0]}, found.bounds[0]), _lists({"ids": found.ids[1]}, found.bounds[1]),
                 pa.ListArray.from_arrays(lists.offsets, pa.StructArray.from_arrays(fields, [*links, "together"]))],
                ["doc_id", "ids_a", "ids_b", "links"])

    return _texts(docs).mapInArrow(
        run, "doc_id long, ids_a array<int>, ids_b array<int>, links array<struct<a: int, b: int, shared: int, together: boolean>>")


def shared_group_links(aligned: DataFrame) -> DataFrame:
    """(doc_id, a, b): every pair of tokens that stand in the same group, over the rows of ``align``.

    A group reaches from one common end of tokens to the next.
    """
    def run(batches):
        for batch in batches:
            for k, links in enumerate(batch["links"]):
                a, b, _, together = (x.to_numpy(zero_copy_only=False) for x in links.values.flatten())
                a, b = a[together].astype(np.int64), b[together].astype(np.int64)
                if not len(a):
                    continue
                members = Incidence(np.concatenate([[0], b + 1]), np.arange(b[-1] + 1))
                group = np.searchsorted(a, np.arange(a[-1] + 1))
                sums = np.cumsum(np.diff(members.starts)[group])
                first = 0
                while first < len(group):  # about a million links at once
                    last = max(first + 1, int(np.searchsorted(sums, (sums[first - 1] if first else 0) + (1 << 20), "right")))
                    rows, columns, _ = product(Incidence(np.arange(last - first + 1), group[first:last]), members)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch["doc_id"][k].as_py()] * len(rows), pa.int64()), pa.array((rows + first).astype(np.int32)),
                         pa.array(columns.astype(np.int32))], ["doc_id", "a", "b"])
                    first = last

    return aligned.select("doc_id", "links").mapInArrow(run, "doc_id long, a int, b int")


def possible_pairs(one: TokenBytes, two: TokenBytes) -> np.ndarray:
    """Every pair of ids, as a * size of the second vocabulary + b, whose tokens can end together.

    The bytes of one must then end with those of the other, so there are no more
    pairs than the vocabularies have bytes, whatever the corpus.
    """
    found = []
    for own, other, swapped in ((one, two, False), (two, one, True)):
        by_bytes: dict[bytes, list[int]] = {}
        for i, token in enumerate(other.tokens):
            by_bytes.setdefault(token, []).append(i)
        for i, token in enumerate(own.tokens):
            for k in range(len(token)):
                for j in by_bytes.get(token[k:], ()):
                    found.append(j * len(two.tokens) + i if swapped else i * len(two.tokens) + j)
    return np.unique(np.array(found, np.int64))


@lru_cache(maxsize=1)
def _pairs(tokenizer_json: str, model: bytes) -> np.ndarray:
    return possible_pairs(*(e.bytes for e in _encoders(tokenizer_json, model)))


@lru_cache(maxsize=2)
def _digits(n: int) -> np.ndarray:
    """The decimal digits of 0 to n - 1, one row each with zero bytes after them."""
    text = np.arange(n).astype(f"S{len(str(n))}")
    return text.view(np.uint8).reshape(n, -1)


def group_texts(found: Alignment) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, then of the second."""
    a, b = found.a[found.together], found.b[found.together]
    n, width = max(map(len, found.ids)), 0
    digits = _digits(1 + max([0, *(int(x.max()) for x in found.ids if len(x))]) | 0xFFFF)
    width = digits.shape[1]
    first, second = np.arange(len(found.ids[0])), np.arange(len(found.ids[1]))
    first = first + np.concatenate([[0], b + 1])[np.searchsorted(a, first)]
    second = second + np.append(a + 1, 0)[np.searchsorted(b, second)]
    signs = np.full((len(first) + len(second), width + 1), ord(","), np.uint8)
    signs[first, :width], signs[second, :width] = digits[found.ids[0]], digits[found.ids[1]]
    signs[first[a], width], signs[second[b], width] = ord("|"), ord(";")
    ends = found.bounds[0] + found.bounds[1]
    signs[ends[1:][np.diff(ends) > 0] - 1, width] = 0
    cuts = np.concatenate([[0], np.cumsum((signs != 0).sum(1))])[ends]
    data = signs[signs != 0].tobytes()
    return [data[x:y] for x, y in zip(cuts, cuts[1:])]


def link_digests(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, pairs): counts and groups of each text, and its links that end together.

    ``pairs`` numbers the pair of ids of each such link by its place in ``possible_pairs``.
    """
    def run(batches):
        numbers, (_, two) = _pairs(tokenizer_json, model), _encoders(tokenizer_json, model)
        for doc_ids, found in _aligned(batches, tokenizer_json, model):
            a, b = found.a[found.together], found.b[found.together]
            pairs = np.searchsorted(numbers, found.ids[0][a] * len(two.bytes.tokens) + found.ids[1][b])
            cuts = np.searchsorted(a, found.bounds[0])
            digests = [hashlib.sha256(t).hexdigest() if t else "" for t in group_texts(found)]
            counts = [pa.array(np.diff(x)) for x in (*found.bounds, cuts)]
            yield pa.RecordBatch.from_arrays([doc_ids, *counts, pa.array(digests, pa.string()), _lists({"pair": pairs}, cuts)],
                                             ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    return _texts(docs).mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<int>")


def alignment_report(spark: SparkSession, folder: str, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common its links are in the corpus.

    ``tokenizer`` and ``pieces`` are the paths of a byte-level tokenizer file and
    of a sentencepiece model, byte_bpe_50k.json and piece_bpe_32k.model in the
    folder TOKENIZER_DIR unless given. ``n_best`` counts the links whose pair of
    ids is the most frequent one of its second id.
    """
    tokenizer_json = read_file(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = keep(link_digests(read_table(spark, folder, "documents"), tokenizer_json, model), "aligned-tokens")
    # At most one row for each possible pair, so the counts fit the driver and every worker.
    counted = found.select(F.explode("pairs").alias("pair")).groupBy("pair").count().toArrow()
    numbers, size = _pairs(tokenizer_json, model), len(_encoders(tokenizer_json, model)[1].bytes.tokens)
    counts, highest = np.zeros(len(numbers), np.int64), np.zeros(size, np.int64)
    counts[counted["pair"].to_numpy()] = counted["count"].to_numpy()
    np.maximum.at(highest, numbers % size, counts)
    shared = spark.sparkContext.broadcast((counts, counts == highest[numbers % size]))

    def run(batches):
        counts, best = shared.value
        for batch in batches:
            pairs, cuts = batch["pairs"].flatten().to_numpy(), np.concatenate([[0], np.cumsum(batch["n_groups"].to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[pairs], dtype=np.int64)])[cuts]) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")), *map(pa.array, sums), batch["groups_sha256"]],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return found.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
