"""Quality rules for whole texts: counts, fixed limits, and the share of content lines.

A linear-chain conditional random field labels the lines of a text as content or
boilerplate. It is trained on documents with known quality, and decoded with the
Viterbi algorithm for all texts of a batch side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.tables import read_table
from ticklake.llm.words import SPACED, mix, shingles, slices, split_words

#: Fewest words of a document, and the largest percentage of words in repeated windows of so many words.
LEAST_WORDS, REPEATED_PERCENT, REPEAT_WORDS = 10, 20, 5
#: Least percentage of a document's bytes that lie in content lines.
CONTENT_PERCENT = 50
#: The model is fitted on at most so many labelled documents, and so many lines of each.
TRAINING_DOCUMENTS, TRAINING_LINES = 2000, 200

_NOT_LINE_FEED = np.ones(256, bool)
_NOT_LINE_FEED[0x0A] = False
_CLASSES = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "symbol": b"#*$%&|<>", "digit": b"0123456789", "upper": bytes(range(65, 91)), "end": b".!?:;\"'",
}.items()}

#: What is known of a line; each entry is true or false.
FEATURES = ("any", "1 word", "2-3 words", "4-7 words", "8 words or more", "symbol", "3 % symbols", "10 % symbols",
            "10 % digits", "30 % capitals", "closed sentence", "repeated line", "repeated words", "short words", "long words")


@dataclass
class Lines:
    """Counts per text, and per line with a word: features, bytes, and whether it equals another line."""

    counts: np.ndarray  # text x (words, characters in words, symbols, repeated lines, words in repeated windows)
    bounds: np.ndarray  # range of each text's lines
    features: np.ndarray
    sizes: np.ndarray
    repeated: np.ndarray


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each hash stands in its text, and whether it stood there before."""
    own = mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, inverse, times = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    return times[inverse], first[inverse] != np.arange(len(own))


def read_lines(data: np.ndarray, bounds: np.ndarray) -> Lines:
    def running(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])

    texts = np.arange(len(bounds) - 1)
    words = split_words(data, bounds, SPACED, fold=False)
    lines = split_words(data, bounds, _NOT_LINE_FEED, fold=False)
    low, high = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    worded = high > low
    starts, ends, low, high = lines.starts[worded], lines.ends[worded], low[worded], high[worded]
    of = np.repeat(texts, lines.counts)[worded]
    times, again = _repeats(lines.hashes[worded], of)

    windows, ranges, first = shingles(words, REPEAT_WORDS)
    twice = first[_repeats(windows, np.repeat(texts, np.diff(ranges)))[0] > 1]
    depth = np.zeros(len(words.starts) + REPEAT_WORDS + 1, np.int64)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + REPEAT_WORDS, -1)
    covered = running(np.cumsum(depth)[:len(words.starts)] > 0)

    characters = running((data & 0xC0) != 0x80)
    in_words = running(characters[words.ends] - characters[words.starts])
    kinds = {name: running(chars[data]) for name, chars in _CLASSES.items()}
    per_text = lambda sums, cuts: sums[cuts[1:]] - sums[cuts[:-1]]
    line_cuts = np.searchsorted(of, np.arange(len(bounds)))
    counts = np.stack([words.counts, per_text(in_words, words.bounds), per_text(kinds["symbol"], bounds),
                       per_text(running(again), line_cuts), per_text(covered, words.bounds)], 1)

    size, n = characters[ends] - characters[starts], high - low
    share = {name: 100 * (sums[ends] - sums[starts]) // np.maximum(size, 1) for name, sums in kinds.items()}
    letters = (in_words[high] - in_words[low]) / np.maximum(n, 1)
    features = np.stack([
        np.ones(len(n), bool), n == 1, (n > 1) & (n < 4), (n > 3) & (n < 8), n > 7,
        kinds["symbol"][ends] > kinds["symbol"][starts], share["symbol"] >= 3, share["symbol"] >= 10, share["digit"] >= 10,
        share["upper"] >= 30, _CLASSES["end"][data[words.ends[high - 1] - 1]] if len(n) else np.zeros(0, bool), times > 1,
        5 * (covered[high] - covered[low]) > n, letters < 3, letters > 10], 1)
    return Lines(counts, line_cuts, features, ends - starts, times > 1)


@dataclass
class LineModel:
    """A linear-chain conditional random field over the labels 0 (boilerplate) and 1 (content)."""

    weights: np.ndarray  # feature x label
    moves: np.ndarray  # label x next label

    @classmethod
    def keep_all(cls) -> "LineModel":
        return cls(np.array([[0.0, 1.0]] + [[0.0, 0.0]] * (len(FEATURES) - 1)), np.zeros((2, 2)))

    @classmethod
    def fit(cls, texts: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> "LineModel":
        """Maximise the likelihood of the labels of (features, labels) sequences by gradient steps (Adam)."""
        texts = sorted((t for t in texts if len(t[1])), key=lambda t: -len(t[1]))
        length, n = len(texts[0][1]), len(texts)
        x, y, used = np.zeros((length, n, len(FEATURES))), np.zeros((length, n), int), np.zeros((length, n), bool)
        for k, (features, labels) in enumerate(texts):
            x[:len(labels), k], y[:len(labels), k], used[:len(labels), k] = features, labels, True
        active, lines = used.sum(1), used.sum()
        seen = np.einsum("tnf,tnl->fl", x, np.eye(2)[y] * used[..., None])
        steps_seen = np.zeros((2, 2))
        np.add.at(steps_seen, (y[:-1][used[1:]], y[1:][used[1:]]), 1)
        w = np.zeros((len(FEATURES) + 2, 2))
        mean, square = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, steps + 1):
            emit, moves = x @ w[:-2], w[-2:]
            ahead, back = emit.copy(), np.zeros_like(emit)
            for t in range(1, length):
                a = active[t]
                ahead[t, :a] += np.logaddexp.reduce(ahead[t - 1, :a, :, None] + moves, 1)
            for t in range(length - 2, -1, -1):
                a = active[t + 1]
                back[t, :a] = np.logaddexp.reduce(moves + (emit[t + 1, :a] + back[t + 1, :a])[:, None, :], 2)
            total = np.logaddexp.reduce(ahead[0] + back[0], 1)
            chance = np.exp(ahead + back - total[None, :, None]) * used[..., None]
            pairs = np.exp(ahead[:-1, :, :, None] + moves + (emit[1:] + back[1:])[:, :, None, :] - total[None, :, None, None])
            slope = np.concatenate([seen - np.einsum("tnf,tnl->fl", x, chance),
                                    steps_seen - (pairs * used[1:, :, None, None]).sum((0, 1))]) / lines - decay * w
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            w += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return cls(w[:-2], w[-2:])

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest labels of each text's lines (Viterbi), for all texts at once."""
        emit, counts = features @ self.weights, np.diff(bounds)
        order = np.argsort(-counts, kind="stable")
        starts, counts = bounds[:-1][order], counts[order]
        active = np.searchsorted(-counts, -np.arange(int(counts[0]) if len(counts) else 0), "left")
        labels, came = np.zeros(len(features), np.int8), np.zeros((len(features), 2), np.int8)
        best = emit[starts[:active[0]]] if len(active) else emit[:0]
        for t in range(1, len(active)):
            at = starts[:active[t]] + t
            paths = best[:active[t], :, None] + self.moves
            came[at] = paths.argmax(1)
            best[:active[t]] = paths.max(1) + emit[at]
        label = best.argmax(1)
        for t in range(len(active) - 1, -1, -1):
            at = starts[:active[t]] + t
            labels[at] = label[:active[t]]
            label[:active[t]] = came[at, label[:active[t]]]
        return labels


def train_line_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the line model on a sample of ``labels`` (doc_id, quality 0 or 1) of fixed size.

    Lines of good documents count as content unless they repeat, lines of bad
    ones as boilerplate. Without labels of both kinds every line is content.
    """
    sample = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)

    def run(batches):
        for batch in batches:
            found = []
            for _, data, bounds in slices(batch["text"]):
                lines = read_lines(data, bounds)
                for a, b in zip(lines.bounds, lines.bounds[1:]):
                    b = min(b, a + TRAINING_LINES)
                    found.append(np.packbits(np.column_stack([lines.features[a:b], lines.repeated[a:b]]), axis=1).tobytes())
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(found, pa.binary())], ["quality", "lines"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id").select(
        "quality", "text").mapInArrow(run, "quality int, lines binary").where("length(lines) > 0").limit(2 * documents).collect()
    if len({r.quality for r in rows}) < 2:
        return LineModel.keep_all()
    width = -(-(len(FEATURES) + 1) // 8)
    texts = []
    for quality, lines in sorted((r.quality, bytes(r.lines)) for r in rows):
        bits = np.unpackbits(np.frombuffer(lines, np.uint8).reshape(-1, width), axis=1)[:, :len(FEATURES) + 1]
        texts.append((bits[:, :-1], (bits[:, -1] == 0) * quality))
    return LineModel.fit(texts)


def judge(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` (doc_id, text, ...) with text_hash, counts, base_failed, content_percent and kept, for every row.

    A document without words (a null or blank text) fails the word limit.
    """
    def run(batches):
        for batch in batches:
            counts, content = [np.zeros((0, 5), np.int64)], [np.zeros(0, np.int64)]
            for _, data, bounds in slices(batch["text"]):
                lines = read_lines(data, bounds)
                good = np.concatenate([[0], np.cumsum(lines.sizes * model.decode(lines.features, lines.bounds))])
                all_ = np.concatenate([[0], np.cumsum(lines.sizes)])
                total = lambda sums: sums[lines.bounds[1:]] - sums[lines.bounds[:-1]]
                counts.append(lines.counts)
                content.append(100 * total(good) // np.maximum(total(all_), 1))
            columns = [*np.concatenate(counts).T, np.concatenate(content)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_percent"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_percent long")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_percent") >= CONTENT_PERCENT))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for each of the ``documents``, by a model fitted on ``labels``."""
    docs = read_table(spark, folder, "documents")
    return judge(docs, train_line_model(docs, read_table(spark, folder, "labels"))).drop("text_hash")
