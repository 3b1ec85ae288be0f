"""Token ids of a corpus in compact files, coded with one canonical Huffman code.

Code lengths come from the counts of all ids and are at most 16 bits (package-merge), so one
table of 65,536 entries decodes any code.  The files hold independent blocks.  Every block
has the bit length of each run of 64 ids, so a reader can start at any run, and decodes all
runs of a block side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statuslake.llm.tokens import END_ID, WordEncoder, shared_encoder
from statuslake.session import stored

LIMIT = 16
RUN = 64
#: Ids after which a block ends, at the next end of a document.
BLOCK = 500_000


def write_ids(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order into ``folder``.

    ``folder/code`` gets the code length of each id, ``folder/blocks`` one row per block:
    ``part`` and ``block`` order the blocks, ``doc_ids`` and ``doc_sizes`` list their
    documents, ``run_bits`` the bits of each run, and ``bits`` holds the codes.  Every
    document ends with the id 1, which is all that a null or empty text has.  Repeated rows
    are written as often as they occur, rows with a null ``doc_id`` come first, and an empty
    table gives empty files.  Other columns are ignored.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(WordEncoder, tokenizer), END_ID.to_bytes(4, "little")
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(t.as_py()) + end, "<u4") for t in batch.column("text")]
            size = [len(i) for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size, pa.int32()), pa.array([_narrow(i) for i in ids], pa.binary())], names=["doc_id", "size", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = stored(docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {kind}, size int, ids binary"), "ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            own = np.bincount(np.concatenate(_wide(batch) or [np.empty(0, np.uint32)]), minlength=len(total))
            own[: len(total)] += total
            total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    counts = docs.select("size", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    spark = docs.sparkSession
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Code(ids, lengths)
        part, block, names, parts, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), _wide(batch)):
                names.append(doc_id)
                parts.append(own)
                size += len(own)
                if size >= BLOCK:
                    yield _block(part, block, names, parts, book, kind)
                    block, names, parts, size = block + 1, [], [], 0
        if names:
            yield _block(part, block, names, parts, book, kind)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, f"part int, block int, doc_ids array<{kind}>, doc_sizes array<int>, run_bits array<smallint>, bits binary").write.option(
        "compression", "none"
    ).parquet(f"{folder}/blocks")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document written to ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit numbers.
    """
    code = spark.read.parquet(f"{folder}/code").orderBy("id").toPandas()
    ids, lengths = code["id"].to_numpy(np.int64), code["bits"].to_numpy(np.int64)
    blocks = spark.read.parquet(f"{folder}/blocks")
    size = F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    # one number for each file of the table, however many documents it has
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n")).orderBy("part").collect()
    before = dict(zip([r.part for r in parts], np.cumsum([0, *(r.n for r in parts)]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Code(ids, lengths)
        for batch in batches:
            for i, row_start in enumerate(batch.column("start").to_pylist()):
                names, sizes = batch.column("doc_ids")[i].values, batch.column("doc_sizes")[i].values.to_numpy()
                ends = np.cumsum(sizes, dtype=np.int64)
                own = book.decode(batch.column("bits")[i].as_buffer(), batch.column("run_bits")[i].values.to_numpy(), int(ends[-1]))
                blob = own.astype("<u4").tobytes()
                first = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(first + row_start + before[batch.column("part")[i].as_py()]), pa.array([blob[4 * a : 4 * b] for a, b in zip(first.tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    starts = blocks.select("part", "block", size.alias("n")).withColumn("start", F.expr("coalesce(sum(n) over (partition by part order by block rows between unbounded preceding and 1 preceding), 0)"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.join(starts.drop("n"), ["part", "block"]).mapInArrow(decode, f"doc_id {kind}, start long, ids binary")


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Lengths of the best prefix code with at most ``limit`` bits, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    own = counts[order]
    rounds, packages = [], np.empty(0, np.int64)
    for _ in range(limit):
        both = np.concatenate([own, packages])
        at = np.argsort(both, kind="stable")
        rounds.append(at < n)  # a symbol, or else a package of two from the round before
        merged = both[at]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    bits, chosen = np.zeros(n, np.int64), 2 * n - 2
    for symbols in reversed(rounds):
        taken = int(symbols[:chosen].sum())
        bits[:taken] += 1
        chosen = 2 * (chosen - taken)
    out = np.empty(n, np.int64)
    out[order] = bits
    return out


class Code:
    """A canonical code: codes of equal length ascend with the id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        width = 1 << (LIMIT - lengths[order])
        start = np.cumsum(width) - width
        top = int(ids.max()) + 1 if len(ids) else 1
        self._length, self._code = np.zeros(top, np.int64), np.zeros(top, np.uint64)
        self._length[ids] = lengths
        self._code[ids[order]] = start >> (LIMIT - lengths[order])
        self._ids = np.zeros(1 << LIMIT, np.uint32)
        self._bits = np.ones(1 << LIMIT, np.int64)
        used = int(width.sum())
        self._ids[:used], self._bits[:used] = np.repeat(ids[order], width), np.repeat(lengths[order], width)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bits of each run of ids, and the codes, the highest bit of a byte first."""
        size = self._length[ids]
        end = np.cumsum(size)
        start = end - size
        word, room = start >> 6, 64 - (start & 63) - size  # bits left in the 64-bit word; below zero: goes on in the next
        code = self._code[ids]
        over = np.flatnonzero(room < 0)
        high = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        out = np.zeros(int(end[-1] >> 6) + 2, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(high, first)
        out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        runs = np.add.reduceat(size, np.arange(0, len(size), RUN))
        return runs, out.astype(">u8").tobytes()[: int(end[-1] + 7) // 8]

    def decode(self, bits: bytes, runs: np.ndarray, size: int) -> np.ndarray:
        """All runs take a step at a time."""
        data = np.concatenate([np.frombuffer(bits, np.uint8), np.zeros(4, np.uint8)]).astype(np.uint32)
        three = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        at = np.cumsum(runs, dtype=np.int64) - runs
        out = np.empty((RUN, len(runs)), np.uint32)
        for k in range(RUN):
            if k == size - (len(runs) - 1) * RUN:
                at = at[:-1]  # the last run ends here
            if not len(at):
                break
            code = (three[at >> 3] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF
            out[k, : len(at)] = self._ids[code]
            at = at + self._bits[code]
        return out.T.ravel()[:size]


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes an id where they suffice."""
    return (ids.astype("<u2") if ids.max() < 1 << 16 else ids).tobytes()


def _wide(batch: pa.RecordBatch) -> list[np.ndarray]:
    pairs = zip(batch.column("size").to_pylist(), batch.column("ids"))
    return [np.frombuffer(i.as_buffer(), "<u2" if len(i.as_buffer()) == 2 * n else "<u4").astype(np.uint32) for n, i in pairs]


def _block(part: int, block: int, names: list, parts: list[np.ndarray], book: Code, kind: pa.DataType) -> pa.RecordBatch:
    runs, bits = book.encode(np.concatenate(parts))
    columns = [[part], [block], [names], [[len(p) for p in parts]], [runs.tolist()], [bits]]
    kinds = [pa.int32(), pa.int32(), pa.list_(kind), pa.list_(pa.int32()), pa.list_(pa.int16()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "block", "doc_ids", "doc_sizes", "run_bits", "bits"])
