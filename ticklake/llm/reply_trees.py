"""Conversations from reply trees: every root-to-leaf path, ranked by score and written with a chat template."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.tables import keep

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Text that cannot hold a control string, all of which begin with "<|"."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turns(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One string for (role, text) turns, and the spans of the assistant's texts in it (the loss mask)."""
    parts, at, mask = [], 0, []
    for role, text in turns:
        head, body = f"{OPEN}{escape(role).replace(chr(10), chr(92) + 'n')}\n", escape(text)
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE, "\n"]
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for part in formatted.split(OPEN)[1:]:
        role, _, text = part.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((role, unescape(text[:-len(CLOSE) - 1])))
    return turns


def chain_turns(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees in which each turn replies to the one before.

    Rows of the same turn follow one another by role and text.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"), "role", "text").withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def _further(rows: DataFrame, jumps: DataFrame) -> DataFrame:
    """``rows`` moved up the tree by the jump of the message each has reached; those at a root stay out of the join."""
    far = jumps.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("score").alias("gain"))
    moved = rows.where("up is not null").join(far, ["tree_id", "up"]).withColumns(
        {"up": F.col("next"), "steps": F.col("steps") + F.col("more"), "score": F.col("score") + F.col("gain")})
    return moved.select(rows.columns).union(rows.where("up is null"))


def reply_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """(tree_id, leaf_id, rank, depth, message_id) for each message on each root-to-leaf path.

    ``messages`` has tree_id, message_id, parent_id (null for a root) and score.
    Self-joins double the distance that a row looks up the tree, so a path of n
    messages takes about log2(n) of them. Branches rank by their mean score, then
    by leaf; ``best`` keeps that many of each tree. A reply to a message that is not
    there starts a path of its own, and a message_id must be unique in its tree.
    Replies in a circle, and those that lead up to one, have no path, nor have messages without an id.
    """
    messages = messages.where("message_id is not null")
    own = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    there = own.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("found"))
    own = own.join(there, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("found"), F.col("parent_id")).alias("up"), F.lit(1).alias("steps"), "score")
    jumps = [keep(own, "replies")]
    leaves = jumps[0].join(jumps[0].where("up is not null").select("tree_id", F.col("up").alias("message_id")),
                           ["tree_id", "message_id"], "left_anti")
    ends = keep(leaves, "leaves")
    last = ends.select("tree_id", F.col("message_id").alias("leaf_id"), "up", "steps", "score")
    longest = jumps[0].count()
    while 1 << len(jumps) - 1 < longest and not last.where("up is not null").isEmpty():
        # A leaf's row has come as far as the last table reaches, so it goes on by just that table.
        last, further = keep(_further(last, jumps[-1]), "branches"), keep(_further(jumps[-1], jumps[-1]), "replies")
        jumps.append(further)
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("steps")), "leaf_id")
    chosen = last.where("up is null").withColumn("rank", F.row_number().over(order))
    chosen = chosen.where(F.col("rank") <= best) if best else chosen
    paths = chosen.select("tree_id", "leaf_id", "rank", F.col("steps").alias("depth"), F.col("leaf_id").alias("message_id"))
    for k in reversed(range(len(jumps))):
        up = jumps[k].where("up is not null").select("tree_id", "message_id", "up")
        higher = paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", "rank", (F.col("depth") - (1 << k)).alias("depth"), F.col("up").alias("message_id"))
        paths = keep(paths.union(higher), "paths")
    return paths


def format_branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """(tree_id, leaf_id, rank, formatted, mask) for each chosen path of the reply trees in ``messages``.

    ``mask`` lists the (start, end) characters to learn from. Null roles and
    texts count as empty, and messages with a null tree_id are one tree. A
    conversation is one value, so it must fit one task.
    """
    # Joins never match nulls, so a number that no tree has stands for them.
    unnamed = F.lit(-1 << 63)
    messages = messages.withColumn("tree_id", F.coalesce(F.col("tree_id").cast("long"), unnamed))
    texts = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = reply_paths(messages, best).join(texts, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id", "rank").agg(
        F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))

    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), 100):
                part = batch.slice(k, 100)
                done = [format_turns((t["role"], t["text"]) for t in turns.as_py()) for turns in part["turns"]]
                masks = [[{"start": a, "end": b} for a, b in mask] for _, mask in done]
                yield pa.RecordBatch.from_arrays(
                    [part["tree_id"], part["leaf_id"], part["rank"], pa.array([text for text, _ in done], pa.string()),
                     pa.array(masks, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["tree_id", "leaf_id", "rank", "formatted", "mask"])

    done = turns.mapInArrow(run, "tree_id long, leaf_id long, rank int, formatted string, mask array<struct<start: int, end: int>>")
    return done.withColumn("tree_id", F.nullif("tree_id", unnamed))


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), from the formatted text and mask alone."""
    def run(batches):
        import hashlib

        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for tree, text, mask in zip(*(batch[c] for c in ("tree_id", "formatted", "mask"))):
                text = text.as_py()
                turns = parse_turns(text)
                loss = "".join(unescape(text[m["start"]:m["end"]]) for m in mask.as_py())
                rows.append((tree.as_py(), len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), digest(loss), len(text)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("tree_id", "formatted", "mask").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all ``conversations`` (conv_id, turn, role, text) and summarise what reads back."""
    return read_back(format_branches(keep(chain_turns(conversations), "turns")))
