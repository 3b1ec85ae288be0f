"""Formats conversations for training, with shared beginnings written once.

Conversations are sorted by their turns, so those that begin alike are neighbours.  Walking
them in that order is a depth-first walk of their prefix tree: each conversation adds only
the turns that the one before it lacks.  A turn's ids carry their positions in the
conversation and the intervals of the stream that they may attend to, their ancestors.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts ``<|`` becomes
``<||``, so no text can hold a control string, and the text can be had back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED = "assistant"

SEGMENT = "struct<start:bigint,position:bigint,ids:array<int>,learned:array<struct<start:int,end:int>>>"
BRANCH = f"shard int, branch long, conv_id {{}}, attends array<struct<start:bigint,end:bigint>>, segments array<{SEGMENT}>"


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The rows of a ``shard``, in the order of ``branch``, are one stream of ids.
    ``segments`` are the turns that this conversation adds to it: where they start in the
    stream, the position of the first id in the conversation, the ids, and the stretches of
    these that are learned (the texts of assistants).  ``attends`` lists the intervals of the
    stream that make up the conversation, its own segments included.

    Turns are sorted by ``turn``, then role and text; null roles and texts are empty.  Rows
    with a null ``conv_id`` form one conversation.  Equal conversations add no ids after the
    first.  A conversation is handled as a whole; a beginning that many share, or many equal
    conversations, may lie in several shards, each of which writes it once.  Other columns
    are ignored; an empty table gives no rows.
    """
    words = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    whole = turns.select("conv_id", "turn", *words).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    keyed = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(_writer(tokenizer), BRANCH.format(turns.schema["conv_id"].dataType.simpleString()))


def _writer(tokenizer: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(tokenizer)
        encoder.encode_special_tokens = True
        encode = lambda text: encoder.encode(text, add_special_tokens=False).ids
        shard, branch, end = TaskContext.get().partitionId(), 0, 0
        path: list[tuple[tuple[str, str], int, int]] = []  # turns of the last conversation: start and end in the stream
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                turns = [(t["role"], t["text"]) for t in turns]
                shared = next((i for i, (a, b) in enumerate(zip(turns, path)) if a != b[0]), min(len(turns), len(path)))
                del path[shared:]
                position, segments = sum(b - a for _, a, b in path), []
                for role, text in turns[shared:]:
                    head, body, tail = encode(f"{TURN}{escape(role)}{TEXT}"), encode(escape(text)), encode(END)
                    learned = [{"start": len(head), "end": len(head) + len(body)}] if role == LEARNED else []
                    ids = head + body + tail
                    segments.append({"start": end, "position": position, "ids": ids, "learned": learned})
                    path.append(((role, text), end, end + len(ids)))
                    end, position = end + len(ids), position + len(ids)
                attends: list[dict[str, int]] = []
                for _, a, b in path:
                    if attends and attends[-1]["end"] == a:
                        attends[-1]["end"] = b
                    else:
                        attends.append({"start": a, "end": b})
                rows.append((shard, branch, conv_id, attends, segments))
                branch += 1
            part = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            segment = pa.struct([("start", pa.int64()), ("position", pa.int64()), ("ids", pa.list_(pa.int32())), ("learned", pa.list_(part))])
            kinds = [pa.int32(), pa.int64(), batch.schema.field("conv_id").type, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(segment)]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["shard", "branch", "conv_id", "attends", "segments"])

    return write


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id, formatted, turns, learned`` from the stream that each conversation attends to.

    ``formatted`` is its text with control strings, ``turns`` its roles and texts, and
    ``learned`` what is under the loss mask; the latter two are unescaped.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    ordered = formatted.repartition("shard").sortWithinPartitions("shard", "branch")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        decoder = Tokenizer.from_file(tokenizer)
        decode = lambda ids: decoder.decode(ids, skip_special_tokens=False)
        shard, stack = None, []  # segments that later conversations may attend to
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, stack = row["shard"], []
                stack += row["segments"]
                # segments come in the order of the stream, and so do the intervals
                kept, spans = [], iter(row["attends"])
                span = next(spans, None)
                for s in stack:
                    while span and s["start"] >= span["end"]:
                        span = next(spans, None)
                    if span and s["start"] >= span["start"]:
                        kept.append(s)
                stack = kept
                text = decode([i for s in stack for i in s["ids"]])
                turns = [turn.split(TEXT, 1) for turn in text.removesuffix(END).split(END)] if text else []
                turns = [{"role": unescape(role.removeprefix(TURN)), "text": unescape(body)} for role, body in turns]
                learned = "".join(unescape(decode(s["ids"][m["start"] : m["end"]])) for s in stack for m in s["learned"])
                rows.append((row["conv_id"], text, turns, learned))
            kinds = [batch.schema.field("conv_id").type, pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "formatted", "turns", "learned"])

    return ordered.mapInArrow(read, f"conv_id {kind}, formatted string, turns array<struct<role:string,text:string>>, learned string")


def digest(conversations: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what :func:`read_conversations` returns."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
