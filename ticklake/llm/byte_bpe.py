"""Byte-level BPE from a rank file: whole texts to ids, and ids back to the same bytes.

The tokenizers library works on characters, so each byte is written as one
printable character. The rank file gives no merges: any two neighbours whose
joined bytes have a rank may merge, the lowest rank first and the leftmost of
equal ranks. Every such pair becomes a merge of the library's model.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.tables import read_table
from ticklake.llm.token_files import read_file
from ticklake.llm.tokens import PartEncoder, groups

#: How texts are split before bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where Latin-1 prints it, else the next one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 256 + hidden.index(b)) for b in range(256)]


def read_ranks(text: str) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, text.splitlines()))}


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the bytes of one piece, lowest rank first, then leftmost."""
    if piece in ranks:
        return [ranks[piece]]
    ends = list(range(1, len(piece) + 1))  # end of the part that begins here
    before = list(range(-1, len(piece) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < len(piece):
            end = ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(len(piece)):
        offer(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if 0 < middle < end and ends[middle] == end:  # both parts are still as they were offered
            ends[start], ends[middle] = end, 0
            if end < len(piece):
                before[end] = start
            offer(start)
            offer(before[start])
    at, ids = 0, []
    while at < len(piece):
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


class RankEncoder(PartEncoder):
    """Texts to ids by a rank file."""

    remembered = 100_000  # its merges take memory, too

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        from tokenizers import Tokenizer, models, pre_tokenizers

        shown = byte_characters()
        name = lambda token: "".join(shown[b] for b in token)
        merges, unsure = [], set()
        for token, rank in ranks.items():
            cuts = [k for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
            merges += [(rank, name(token[:k]), name(token[k:])) for k in cuts]
            # Two ways to make one token can overlap in a text (a + aa and aa + a in aaaa); the library
            # prefers one way everywhere, the rank file the leftmost. Parts with such a text are merged here.
            unsure |= {token + token[-k:] for k in cuts if len(token) - k in cuts and token[k:] == token[:-k]}
        merges.sort()
        model = models.BPE({name(t): r for t, r in ranks.items()}, [m[1:] for m in merges], ignore_merges=True)
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        super().__init__(tokenizer)
        self._ranks, self._pieces = ranks, regex.compile(PATTERN)
        self._unsure = re.compile(b"|".join(re.escape(u) for u in sorted(unsure, key=len)) or b"(?!)")

    def _settled(self, texts: list[str], found: list[bytes]) -> list[bytes]:
        for k, text in enumerate(texts):
            if self._unsure.search(text.encode()):
                ids = [i for piece in self._pieces.findall(text) for i in merge_by_rank(piece.encode(), self._ranks)]
                found[k] = np.array(ids, "<u4").tobytes()
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        return self._settled([" " + w for w in words], super().encode_words(words))

    def encode_alone(self, texts: list[str]) -> list[bytes]:
        return self._settled(texts, super().encode_alone(texts))


class ByteTable:
    """Ids to the bytes they stand for."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where each id's bytes begin."""
        lengths = self.lengths[ids]
        begins = np.cumsum(lengths) - lengths
        return self.data[np.repeat(self.starts[ids] - begins, lengths) + np.arange(int(lengths.sum()))], begins


@lru_cache(maxsize=2)
def _encoder(ranks_text: str) -> RankEncoder:
    return RankEncoder(read_ranks(ranks_text))


@lru_cache(maxsize=2)
def _table(ranks_text: str) -> ByteTable:
    return ByteTable(read_ranks(ranks_text))


def _encode_batches(batches, ranks_text: str, offsets: bool = False):
    encoder, table = _encoder(ranks_text), _table(ranks_text)
    for batch in batches:
        first = 0
        for texts in groups(batch["text"].to_pylist()):
            found = encoder(texts)
            ids = np.frombuffer(b"".join(found), np.int32)
            cuts = pa.array(np.cumsum([0, *(len(x) // 4 for x in found)]), pa.int32())
            columns = [batch["doc_id"].slice(first, len(texts)), pa.ListArray.from_arrays(cuts, pa.array(ids))]
            if offsets:
                data, begins = table.decode(ids)
                character = np.cumsum((data & 0xC0) != 0x80)[begins] - 1
                opens = np.cumsum([0, *map(len, texts)])[:-1]
                columns.append(pa.ListArray.from_arrays(cuts, pa.array(
                    (character - np.repeat(opens, np.diff(cuts))).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts"][:len(columns)])
            first += len(texts)
    encoder.forget()


def _decode_batches(batches, ranks_text: str):
    table = _table(ranks_text)
    for batch in batches:
        ids = batch["ids"]
        for first in range(0, len(ids), 256):
            part = ids.slice(first, 256)
            data, begins = table.decode(part.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            counts = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy())])
            cuts = np.append(begins, len(data))[counts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, 256), part,
                 pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(data.tobytes())])],
                ["doc_id", "ids", "decoded"])


def _round_trip_batches(batches, ranks_text: str):
    """Encoded and decoded batches, each held against the texts it came from."""
    texts, row = pa.array([], pa.string()), 0

    def read():
        nonlocal texts, row
        for batch in batches:
            texts, row = batch["text"], 0
            yield batch

    for done in _decode_batches(_encode_batches(read(), ranks_text), ranks_text):
        if not texts.slice(row, len(done)).fill_null("").cast(pa.binary()).equals(done["decoded"]):
            raise ValueError(f"ids do not decode to their text, in one of the documents {done['doc_id'].to_pylist()}")
        row += len(done)
        yield done


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode(docs: DataFrame, ranks_text: str, offsets: bool = False) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text, ...); a null text has no ids.

    ``offsets`` adds ``starts``, the character at which each id begins; an id
    that begins inside a character has that character's number.
    """
    kind = "doc_id long, ids array<int>" + ", starts array<int>" * offsets
    return _texts(docs).mapInArrow(lambda batches: _encode_batches(batches, ranks_text, offsets), kind)


def decode(encoded: DataFrame, ranks_text: str) -> DataFrame:
    """(doc_id, ids, decoded) of (doc_id, ids): the bytes of each row, whose characters may be split between ids.

    Null ids decode to no bytes; an id that the rank file lacks is an error.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode_batches(batches, ranks_text), "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs``, encoded and decoded by the same worker.

    Ids that do not decode to the UTF-8 bytes of their text are an error.
    ``ranks_path`` is the path of a rank file, byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR unless given.
    """
    ranks = read_file(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return _texts(docs).mapInArrow(
        lambda batches: _round_trip_batches(batches, ranks), "doc_id long, ids array<int>, decoded binary")


def digests(found: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of (doc_id, ids, decoded)."""
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of every document in ``documents``, and of the bytes they decode to."""
    return digests(round_trip(read_table(spark, folder, "documents")))
