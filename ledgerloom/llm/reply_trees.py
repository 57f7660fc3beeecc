"""Conversations from trees of replies.

In a forum or a rated assistant log, messages form trees.  Every path from a
root to a leaf is one possible conversation.  Paths are enumerated by
self-joins that double the distance covered each time, so a thread of a
thousand replies takes ten rounds.  Branches of a tree are ranked by the mean
score of their messages, and the best are formatted with a chat template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch

# Strings that chat templates use as marks; inside texts they are broken up by a backslash.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_TURN = re.compile(r"<\|turn (.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
MOST_ROUNDS = 40


def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` restores it."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans a model is trained on: the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|turn {escape(role).replace('|>', '|\\>')}|>\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "<|end|>\n"]
        at += len(head) + len(body) + len(parts[-1])
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch["turns"]]
        spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in done]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch["tree_id"], batch["leaf"], batch["score"], pa.array([x for x, _ in done], pa.string()), pa.array(spans, kind)]
        yield pa.RecordBatch.from_arrays(columns, ["tree_id", "leaf", "score", "formatted", "loss_spans"])


def best_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every tree, formatted.

    ``messages`` has ``tree_id``, ``node_id`` (unique), ``parent_id`` (NULL at
    a root), ``role``, ``text`` and ``score``; other columns are ignored.  A
    NULL role or text is empty, a NULL score 0; ties go to the smaller leaf.
    A parent that is missing makes its reply a root.  Returns ``tree_id``,
    ``leaf``, ``score``, ``formatted`` and ``loss_spans`` (positions in code
    points).  Raises if replies form a cycle.
    """
    scratch = Scratch(messages.sparkSession, "reply-trees")
    messages = scratch.save(messages.select("tree_id", "node_id", "parent_id", "role", "text", "score"), "messages")
    ids = messages.select(F.col("node_id").alias("parent_id"))
    jumps = messages.select("node_id", "parent_id").join(ids, "parent_id", "left_semi").select("node_id", "parent_id")
    jumps = scratch.save(jumps, "jumps")
    leaves = messages.select("node_id").join(jumps.select(F.col("parent_id").alias("node_id")), "node_id", "left_anti")
    paths = scratch.save(leaves.select(F.col("node_id").alias("leaf"), "node_id", F.lit(0).cast("long").alias("above")), "paths")
    for k in range(MOST_ROUNDS):
        if jumps.isEmpty():
            break
        higher = paths.join(jumps, "node_id").select("leaf", F.col("parent_id").alias("node_id"), (F.col("above") + 2**k).alias("above"))
        longer = scratch.save(paths.unionByName(higher), "paths")
        on = jumps.select(F.col("node_id").alias("parent_id"), F.col("parent_id").alias("_next"))
        further = scratch.save(jumps.join(on, "parent_id").select("node_id", F.col("_next").alias("parent_id")), "jumps")
        scratch.drop(paths, jumps)
        paths, jumps = longer, further
    else:
        raise ValueError("replies form a cycle")

    scored = paths.join(messages.select("node_id", "tree_id", "score"), "node_id")
    scored = scored.groupBy("tree_id", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
    chosen = scored.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= branches).drop("_rank")
    turn = F.struct((-F.col("above")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = paths.join(chosen.select("leaf"), "leaf", "left_semi").join(messages.select("node_id", "role", "text"), "node_id")
    turns = said.groupBy("leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return chosen.join(turns, "leaf").select("tree_id", "leaf", "score", "turns").mapInArrow(
        _format,
        f"tree_id {dict(messages.dtypes)['tree_id']}, leaf {dict(messages.dtypes)['node_id']}, score double, "
        "formatted string, loss_spans array<struct<start: long, end: long>>",
    )


def replies_in_order(conversations: DataFrame) -> DataFrame:
    """Flat conversations as trees of one branch: each row replies to the one before it.

    Rows are ordered by ``turn``, ties by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
    node = lambda n: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), n.cast("string"))
    parent = F.when(F.col("at") > 1, node(F.col("at") - 1))
    return at.select(
        F.col("conv_id").alias("tree_id"), node(F.col("at")).alias("node_id"), parent.alias("parent_id"),
        "role", "text", F.lit(None).cast("double").alias("score"),
    )


def read_back(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold: turns and trained text, restored and digested."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, turns, trained, sizes = [], [], [], []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
                said = parse_turns(text)
                counts.append(len(said))
                turns.append("".join(f"{role}\n{words}\n" for role, words in said))
                trained.append("".join(unescape(text[s["start"] : s["end"]]) for s in spans))
                sizes.append(len(text))
            columns = [batch["tree_id"], pa.array(counts, pa.int64()), pa.array(turns), pa.array(trained), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "turns", "trained", "formatted_chars"])

    kind = dict(conversations.dtypes)["tree_id"]
    schema = f"conv_id {kind}, n_turns long, turns string, trained string, formatted_chars long"
    return conversations.select("tree_id", "formatted", "loss_spans").mapInArrow(read, schema).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
