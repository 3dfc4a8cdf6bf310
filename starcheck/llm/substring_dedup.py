"""Remove passages that an earlier document already holds, by level-wise doubling.

A passage of ``n_words`` words can only be repeated when the shorter windows in
it are.  So the search starts with short windows, one for each passage: the one
with the least hash, which neighbouring passages mostly share and which stands in
every copy.  Only windows that are repeated are extended to twice their length,
up to the length asked for, and the search ends early when none survive.

Documents travel in compressed blocks.  At each level a block asks, for each
distinct window hash, whether another block holds it too; questions meet by hash
range, and the answers return to the block as word positions.  However often a
passage is repeated, a block asks for it once, so no passage is hot.  The blocks
are shuffled once, and every level reads that shuffle again.

Words are runs of characters other than ASCII white space.  Windows are compared
by 64-bit hashes at each level.  A null or empty text has no words.  Document ids
must be unique and ``docs`` must give the same rows in each evaluation, as stored
tables do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.llm.words import WHITE_SPACE, Run, SpanHashes, runs, slices

BLOCK_BYTES = 2 << 20
SHORTEST = 8
LEAST_RANGES = 128


def window_lengths(n_words: int) -> list[int]:
    """Window lengths by level, each at most twice the one before, ending at ``n_words``."""
    lengths = [n_words]
    while lengths[0] > SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def pack(docs: DataFrame) -> DataFrame:
    """``block``, the least document id in it, and ``docs``, its documents as a compressed Arrow stream."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, BLOCK_BYTES):
                table = pa.Table.from_batches([part]).sort_by("doc_id").combine_chunks()
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(table)
                yield pa.record_batch(
                    [pa.array([table["doc_id"][0].as_py()]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                    names=["block", "docs"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "block long, docs binary")


def unpack(data: bytes) -> tuple[np.ndarray, Run]:
    """A block's document ids and the words of its texts as one run."""
    table = pa.ipc.open_stream(data).read_all().combine_chunks()
    return table["doc_id"].to_numpy(), next(runs(table["text"], WHITE_SPACE, size=1 << 62))


class Windows:
    """Windows of a block that may hold a repeated passage, level by level."""

    def __init__(self, run: Run, n_words: int):
        self.n_words, self.shortest = n_words, window_lengths(n_words)[0]
        self.spans = SpanHashes(run.word_hashes())
        self.texts = run.text_of_word
        last = run.first[1:][self.texts] if len(self.texts) else self.texts
        at = np.arange(len(run.starts))
        self.at = at[at + n_words <= last]
        own = self.spans(at[: len(at) - self.shortest + 1], at[: len(at) - self.shortest + 1] + self.shortest)
        self.offset = np.zeros(len(self.at), np.int64)
        if len(self.at):
            least = own[self.at]
            for k in range(1, n_words - self.shortest + 1):
                other = own[self.at + k]
                less = other < least
                self.offset[less] = k
                least = np.where(less, other, least)

    def starts(self, length: int) -> np.ndarray:
        """For each passage, where its window of this length begins."""
        return self.at + np.minimum(self.offset, self.n_words - length)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return self.spans(starts, starts + length)

    def keep(self, length: int, answers: list[bytes]) -> None:
        """Keep passages whose window of this length stands in two documents at least."""
        starts = self.starts(length)
        own = np.unique(starts)
        hashes = self.hashes(own, length)
        order = np.lexsort((own, hashes))
        same = hashes[order][1:] == hashes[order][:-1]
        apart = self.texts[own[order]][1:] != self.texts[own[order]][:-1]
        known = np.concatenate([hashes[order][1:][same & apart], self.hashes(positions(answers)[0], length)])
        alive = np.isin(self.hashes(starts, length), known)
        self.at, self.offset = self.at[alive], self.offset[alive]


def positions(answers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word positions in answers, and whether an earlier document holds the window that begins there."""
    both = np.frombuffer(b"".join(answers), np.uint32).astype(np.int64)
    return both >> 1, (both & 1) == 1


def _ask(blocks: DataFrame, n_words: int, level: int, ranges: int) -> DataFrame:
    """Each block's distinct windows at a level, by hash range: hashes, word positions and document ids."""
    lengths = window_lengths(n_words)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, run = unpack(row["docs"])
                windows = Windows(run, n_words)
                if level:
                    windows.keep(lengths[level - 1], row["answers"] or [])
                starts = np.unique(windows.starts(lengths[level]))
                hashes, first = np.unique(windows.hashes(starts, lengths[level]), return_index=True)
                starts, docs = starts[first], ids[windows.texts[starts[first]]]
                to = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)  # hashes are sorted, and so is this
                filled, cuts = np.unique(to, return_index=True)
                asked = [[], [], []]
                for own in np.split(np.arange(len(to)), cuts[1:]) if len(to) else []:
                    own = own[np.argsort(starts[own])]  # steps between positions and between ids compress well
                    for column, values in zip(
                        asked,
                        (hashes[own], np.diff(starts[own], prepend=0).astype(np.uint32), np.diff(docs[own], prepend=0)),
                        strict=True,
                    ):
                        column.append(values.tobytes())
                asked[1:] = [[pa.compress(x, "zstd", asbytes=True) for x in column] for column in asked[1:]]
                yield pa.record_batch(
                    [pa.array(filled.astype(np.int64)), pa.array(np.full(len(filled), row["block"]), pa.int64())]
                    + [pa.array(column, pa.binary()) for column in asked],
                    names=["range", "block", "hashes", "starts", "ids"],
                )

    return blocks.mapInArrow(read, "range long, block long, hashes binary, starts binary, ids binary")


def _answer(asked: DataFrame) -> DataFrame:
    """For each block, the positions of windows that other blocks hold too."""

    def meet(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = [np.frombuffer(row["hashes"], np.uint64) for row in rows]
        sizes = np.array([len(h) for h in hashes])
        steps = lambda name, kind: np.concatenate(
            [
                np.cumsum(np.frombuffer(pa.decompress(row[name], int(n) * np.dtype(kind).itemsize, "zstd"), kind), dtype=np.int64)
                for row, n in zip(rows, sizes, strict=True)
            ]
        )
        hashes, starts, docs = np.concatenate(hashes), steps("starts", np.uint32), steps("ids", np.int64)
        order = np.argsort(hashes, kind="stable")
        new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
        times = np.diff(np.append(new, len(order)))
        shared, earliest = np.empty(len(order), bool), np.empty(len(order), np.int64)
        shared[order] = np.repeat(times > 1, times)
        earliest[order] = np.repeat(np.minimum.reduceat(docs[order], new), times)
        reply = ((starts << 1) | (earliest < docs)).astype(np.uint32)
        by_row = np.split(np.arange(len(reply)), np.cumsum(sizes)[:-1])
        replies = [reply[own[shared[own]]].tobytes() for own in by_row]
        return pa.table({"block": table["block"], "answer": pa.array(replies, pa.binary())}).filter(pa.array([len(r) > 0 for r in replies]))

    return asked.groupBy("range").applyInArrow(meet, "block long, answer binary")


def _deliver(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks with the answers to their questions."""
    own = answers.groupBy(F.col("block").alias("_block")).agg(F.collect_list("answer").alias("answers"))
    return blocks.join(own, F.col("block") == F.col("_block"), "left").drop("_block")


def _covered(windows: Windows, n: int, answers: list[bytes]) -> np.ndarray:
    """Which of a block's words lie in a passage that an earlier document holds."""
    length = windows.n_words
    starts, earlier = positions(answers)
    hashes = windows.hashes(windows.at, length)
    order = np.lexsort((windows.at, hashes))  # texts stand in the order of their ids
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    first_text = windows.texts[windows.at[order][new]][np.cumsum(new) - 1]
    repeated = np.zeros(len(order), bool)
    repeated[order] = windows.texts[windows.at[order]] > first_text
    repeated |= np.isin(hashes, windows.hashes(starts[earlier], length))
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, windows.at[repeated], 1)
    np.add.at(change, windows.at[repeated] + length, -1)
    return np.cumsum(change[:-1]) > 0


def _kept(run: Run, keep: np.ndarray) -> list[str]:
    """The kept words of each text, joined by one space."""
    out = run.data.copy()
    out[WHITE_SPACE[out]] = 0x20
    mask = np.zeros(len(out) + 1, np.int8)
    ends = np.minimum(run.ends + 1, run.offsets[1:][run.text_of_word]) if len(keep) else run.ends  # with the space after it
    mask[run.starts[keep]] += 1
    np.subtract.at(mask, ends[keep], 1)
    inside = np.cumsum(mask[:-1], dtype=np.int64) > 0
    at = np.concatenate([[0], np.cumsum(inside)])[run.offsets]
    data = out[inside].tobytes()
    return [data[a:b].rstrip(b" ").decode() for a, b in zip(at[:-1], at[1:], strict=True)]


SPANS = "array<struct<first: int, last: int>>"


def repeated_passages(docs: DataFrame, n_words: int = 50) -> DataFrame:
    """What stays of each document without passages that a document with a smaller id holds.

    A passage is ``n_words`` consecutive words.  Returns doc_id, n_words, the
    removed spans by word position (first and last word), and the kept text.
    """
    blocks = pack(docs).repartition("block")
    ranges = max(LEAST_RANGES, docs.rdd.getNumPartitions())
    asking = blocks.withColumn("answers", F.lit(None).cast("array<binary>"))
    for level in range(len(window_lengths(n_words))):
        asking = _deliver(blocks, _answer(_ask(asking, n_words, level, ranges)))
    span_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, run = unpack(row["docs"])
                gone = _covered(Windows(run, n_words), len(run.starts), row["answers"] or [])
                edge = np.zeros(len(gone) + 1, bool)
                edge[run.first] = True
                before, after = np.append(False, gone), np.append(gone, False)
                firsts, lasts = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge)) - 1
                spans: list[list[dict]] = [[] for _ in ids]
                for a, b, text in zip(firsts, lasts, run.text_of_word[firsts] if len(firsts) else [], strict=True):
                    spans[text].append({"first": int(a - run.first[text]), "last": int(b - run.first[text])})
                yield pa.record_batch(
                    [pa.array(ids), pa.array(run.counts), pa.array(spans, span_type), pa.array(_kept(run, ~gone), pa.string())],
                    names=["doc_id", "n_words", "removed", "kept"],
                )

    return asking.mapInArrow(read, f"doc_id long, n_words long, removed {SPANS}, kept string")


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from each document as parts of repeated 13-word passages, and a digest of what stays."""
    found = repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"), n_words=13)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    return found.select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), "removed"
    )
