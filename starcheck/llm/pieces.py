"""SentencePiece encoding over a relational lattice, and decoding.

A word here is a stretch of text that no piece reaches out of, so each distinct word
is encoded once.  Its substrings, up to the length of the longest piece, are joined to the
piece table; the matches are the edges of the word's lattice.  A fold over the
lattice then picks the pieces.  For unigram models it is Viterbi's: the path whose
scores add up to most.  The scores of pair-merging models are ranks, whose sums say
nothing, so for them the fold merges neighbouring parts in the order of rank.

Documents travel in compressed blocks that ask for their distinct words by hash
range; the answers return to the block, so no frequent word is hot.  The commonest
words of a few blocks are encoded first and known to every task, so that nobody need
ask for them; which words these are changes the traffic, not the result.  Characters
without a piece are encoded as bytes.  Null and empty texts have no pieces.
A word of more than ``LONGEST`` bytes is encoded in parts of that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.llm.words import buffers, byte_spans, slices

BLOCK_BYTES = 1 << 20
LONGEST = 192
LEAST_RANGES = 128
BITS = 61
REMEMBERED = 1 << 20
COMMON_WORDS, COMMON_BLOCKS = 1 << 18, 64
SPACE = "▁"


class PieceTable:
    """Pieces of a SentencePiece model: strings, scores, and the bytes that each id stands for."""

    def __init__(self, model: str, merges: bool = True):
        """``merges`` tells whether the model was made by merging pairs; else it is a unigram model."""
        import sentencepiece

        self.merges = merges
        held = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(held.vocab_size())
        special = [held.is_control(i) or held.is_unknown(i) or held.is_unused(i) for i in ids]
        self.byte_ids = [held.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in ids if not special[i] and not held.is_byte(i)]
        pieces = [held.id_to_piece(i) for i in plain]
        self.rows = [(p, i, float(held.get_score(i))) for p, i in zip(pieces, plain, strict=True)]
        self.longest = max(map(len, pieces))
        self.fallback = min(score for _, _, score in self.rows) - 10
        self.bytes = [b""] * len(special)
        for piece, i, _ in self.rows:
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        # Which bytes follow one another within a piece; between any others no piece can lie.
        self.joined = np.zeros((256, 256), bool)
        for i in plain:
            held = np.frombuffer(self.bytes[i], np.uint8)
            self.joined[held[:-1], held[1:]] = True
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])

    def decode(self, ids: np.ndarray) -> str:
        """The text of an encoded document, without the space put before it."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def _words(texts: pa.Array, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of texts with a space before each, where words begin, and where texts begin among the words.

    A word begins at each character that no piece joins to the one before.
    """
    texts = pc.fill_null(texts, "")
    some = pc.greater(pc.binary_length(texts), 0)
    data, at = buffers(pc.if_else(some, pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, ""), texts))
    data, at = data[at[0] : at[-1]], at - at[0]
    lead = (data & 0xC0) != 0x80
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = lead[1:] & ~joined[data[:-1], data[1:]]
    begins[at] = True
    starts = np.flatnonzero(begins[:-1])
    sizes = np.diff(np.append(starts, len(data)))
    if (long := np.flatnonzero(sizes > LONGEST)).size:
        for a, n in zip(starts[long], sizes[long], strict=True):
            cuts = a + np.arange(LONGEST, n, LONGEST)
            for _ in range(3):  # a part ends between characters
                cuts = np.where(lead[cuts], cuts, cuts - 1)
            begins[cuts] = True
        starts = np.flatnonzero(begins[:-1])
    return data, starts, np.searchsorted(starts, at)


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return byte_spans(data)(starts, np.append(starts[1:], len(data)))


class Known(NamedTuple):
    """Words whose pieces every task knows: sorted hashes, and where each word's pieces begin among ``ids``."""

    hashes: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are known, and the places of those."""
        at = np.searchsorted(self.hashes, hashes)
        held = np.append(self.hashes, np.uint64(0))[at] == hashes
        held &= at < len(self.hashes)
        return held, at[held]


def _common(docs: DataFrame, table: PieceTable, parts: int) -> Known:
    """The pieces of at most ``COMMON_WORDS`` words, the commonest in ``COMMON_BLOCKS`` blocks from all over ``docs``."""
    tasks, joined = max(1, docs.rdd.getNumPartitions()), table.joined
    step, blocks = -(-tasks // COMMON_BLOCKS), -(-COMMON_BLOCKS // tasks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if TaskContext.get().partitionId() % step:
            return
        for part in islice((part for batch in batches for part in slices(batch, BLOCK_BYTES)), blocks):
            data, starts, _ = _words(part["text"], joined)
            hashes, first, n = np.unique(_hashes(data, starts), return_index=True, return_counts=True)
            ends = np.append(starts[1:], len(data))
            words = [data[a:b].tobytes() for a, b in zip(starts[first], ends[first], strict=True)]
            yield pa.record_batch([hashes.view(np.int64), pa.array(words, pa.binary()), n], names=["hash", "word", "n"])

    counted = docs.select("text").mapInArrow(read, "hash long, word binary, n long").groupBy("hash").agg(F.min("word").alias("word"), F.sum("n").alias("n"))
    words = counted.where("n > 1").orderBy(F.desc("n"), "hash").limit(COMMON_WORDS).select("hash", "word")
    found = encode_words(words.repartition(parts, "hash"), table).toArrow()
    hashes = found["hash"].to_numpy().view(np.uint64)
    pieces = found["pieces"].combine_chunks().take(pa.array(order := np.argsort(hashes)))
    return Known(hashes[order], pieces.offsets.to_numpy().astype(np.int64), pieces.values.to_numpy())


def _vocabulary(docs: DataFrame, joined: np.ndarray, parts: int, common: Broadcast[Known]) -> DataFrame:
    """Distinct words (hash, word) of all texts but the common ones, in ``parts`` partitions by hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.empty(0, np.uint64)  # words sent lately needn't be shuffled again
        for batch in batches:
            for part in slices(batch, BLOCK_BYTES):
                data, starts, _ = _words(part["text"], joined)
                hashes, first = np.unique(_hashes(data, starts), return_index=True)
                new = ~(np.isin(hashes, sent, assume_unique=True) | common.value.find(hashes)[0])
                hashes, first = hashes[new], first[new]
                sent = np.concatenate([sent, hashes] if len(sent) < REMEMBERED else [hashes])
                ends = np.append(starts[1:], len(data))
                words = [data[a:b].tobytes() for a, b in zip(starts[first], ends[first], strict=True)]
                yield pa.record_batch([hashes.view(np.int64), pa.array(words, pa.binary())], names=["hash", "word"])

    return docs.select("text").mapInArrow(read, "hash long, word binary").repartition(parts, "hash").distinct()


def encode_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """``hash`` and ``pieces`` for words (hash, word): the best path through each word's lattice."""
    spark = words.sparkSession
    # The piece table is a tokenizer's vocabulary: tens of thousands of rows at any corpus size.
    # Joining on hashes as well lets Spark look strings up by a number.
    pieces = spark.createDataFrame(table.rows, "piece string, id int, score double").withColumn("key", F.xxhash64("piece"))
    spelled = words.select("hash", F.regexp_replace(F.decode("word", "UTF-8"), " ", SPACE).alias("word"))
    starts = spelled.select("hash", "word", F.char_length("word").alias("n")).select("*", F.explode(F.expr("sequence(0, n - 1)")).alias("start"))
    tails = starts.select("hash", "n", "start", F.substring("word", F.col("start") + 1, F.lit(table.longest)).alias("tail"))
    spans = tails.select("*", F.explode(F.expr("sequence(1, char_length(tail))")).alias("length")).select(
        "hash", "n", "start", (F.col("start") + F.col("length")).alias("end"), F.substring("tail", F.lit(1), F.col("length")).alias("part")
    )
    found = spans.join(F.broadcast(pieces), F.xxhash64("part") == F.col("key"), "left").where("id IS NOT NULL OR end = start + 1")
    edge = F.struct(
        (-F.coalesce("score", F.lit(table.fallback))).alias("cost"),
        "start",
        "end",
        "id",
        F.expr("if(id IS NULL, part, NULL)").alias("spelled"),
        F.expr(f"if(n <= {BITS}, shiftleft(1L, start) | shiftleft(1L, end), 0L)").alias("ends"),
        F.expr(f"if(n <= {BITS}, shiftleft(1L, end) - shiftleft(2L, start), 0L)").alias("inside"),
    )
    edges = found.select("hash", "n", F.when(F.expr("end = start + 1"), edge).alias("single"), F.when(F.expr("end > start + 1"), edge).alias("edge"))
    lattice = edges.groupBy("hash", "n").agg(F.collect_list("single").alias("singles"), F.collect_list("edge").alias("edges"))
    path = lattice.select("hash", (_merged() if table.merges else _best_path()).alias("path"))
    byte_ids = F.lit(table.byte_ids)
    as_bytes = lambda text: F.transform(
        F.sequence(F.lit(1), F.octet_length(text)),
        lambda k: F.get(byte_ids, F.conv(F.hex(F.substring(F.encode(text, "UTF-8"), k, F.lit(1))), 16, 10).cast("int")),
    )
    whole = F.transform("path", lambda edge: edge["id"])
    mixed = F.flatten(F.transform("path", lambda edge: F.when(edge["id"].isNull(), as_bytes(edge["spelled"])).otherwise(F.array(edge["id"]))))
    return path.select("hash", F.when(F.exists("path", lambda edge: edge["id"].isNull()), mixed).otherwise(whole).alias("pieces"))


def _best_path() -> F.Column:
    """Viterbi: fold over the places of a word, keeping the best edges that spell all before each; ties go to the greater edges."""
    every = F.concat("singles", "edges")
    extended = lambda paths, end: F.array_max(
        F.transform(
            F.filter(every, lambda edge: edge["end"] == end),
            lambda edge: F.struct(
                (F.get(paths, edge["start"])["score"] - edge["cost"]).alias("score"),
                F.concat(F.get(paths, edge["start"])["path"], F.array(edge)).alias("path"),
            ),
        )
    )
    nothing = F.array(F.struct(F.lit(0.0).alias("score"), F.filter(every, lambda edge: F.lit(False)).alias("path")))
    paths = F.aggregate(F.expr("sequence(1, n)"), nothing, lambda paths, end: F.concat(paths, F.array(extended(paths, end))))
    return F.get(paths, F.col("n"))["path"]


def _merged() -> F.Column:
    """Fold over the edges from the best score down: an edge that covers two neighbouring parts makes them one.

    The cuts between parts are the bits of a long, or an array in words of more than
    ``BITS`` characters.  The edges that end at neighbouring cuts are the path.
    """
    short = """aggregate(sort_array(edges), shiftleft(1L, n + 1) - 1,
        (cuts, edge) -> if(cuts & edge.ends = edge.ends AND bit_count(cuts & edge.inside) = 1, cuts & ~edge.inside, cuts),
        cuts -> filter(concat(singles, edges), edge -> cuts & (edge.ends | edge.inside) = edge.ends))"""
    ends, inside = "array_contains(cuts, edge.start) AND array_contains(cuts, edge.end)", "cut > edge.start AND cut < edge.end"
    long = f"""aggregate(sort_array(edges), sequence(0, n),
        (cuts, edge) -> if({ends} AND size(filter(cuts, cut -> {inside})) = 1, filter(cuts, cut -> NOT ({inside})), cuts),
        cuts -> filter(concat(singles, edges), edge -> {ends} AND NOT exists(cuts, cut -> {inside})))"""
    path = F.expr(f"if(n <= {BITS}, {short}, {long})")
    return F.sort_array(F.transform(path, lambda edge: F.struct(edge["start"].alias("start"), edge["id"].alias("id"), edge["spelled"].alias("spelled"))))


def _pack(docs: DataFrame) -> DataFrame:
    """Blocks of documents as compressed Arrow streams, named by task and place in it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        for batch in batches:
            for part in slices(batch, BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as out:
                    out.write_batch(part)
                yield pa.record_batch([pa.array([name]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "docs"])
                name += 1

    return docs.select("doc_id", "text").mapInArrow(read, "block long, docs binary")


def _block_words(docs: bytes, joined: np.ndarray) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A block's documents, the hashes of their words, and where each document begins among them."""
    table = pa.ipc.open_stream(docs).read_all().combine_chunks()
    data, starts, first = _words(table["text"].combine_chunks(), joined)
    return table, _hashes(data, starts), first


def _ranges(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _spelled(batch: pa.RecordBatch, table: PieceTable) -> pa.RecordBatch:
    """Encoded documents (doc_id, pieces) with ``text``, what their pieces spell."""
    pieces = pc.fill_null(batch["pieces"], [])
    at, flat = pieces.offsets.to_numpy(), pieces.values.to_numpy()
    texts = [table.decode(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return pa.record_batch([batch["doc_id"], batch["pieces"], pa.array(texts, pa.string())], names=["doc_id", "pieces", "text"])


def encode(docs: DataFrame, table: PieceTable, decoded: bool = False) -> DataFrame:
    """doc_id and ``pieces``, the piece ids of each text.

    With ``decoded`` also ``text``, decoded from the pieces by the same process, which
    saves an executor the memory of a second one.
    """
    blocks = _pack(docs).repartition("block")
    ranges, joined = max(LEAST_RANGES, docs.rdd.getNumPartitions()), table.joined
    common = docs.sparkSession.sparkContext.broadcast(_common(docs, table, ranges))
    # A word has no more pieces than bytes.
    count_type, id_type = np.min_scalar_type(LONGEST), np.min_scalar_type(len(table.bytes))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch["block"], batch["docs"], strict=True):
                hashes = np.unique(_block_words(packed.as_py(), joined)[1])
                hashes = hashes[~common.value.find(hashes)[0]]
                filled, cuts = np.unique(_ranges(hashes, ranges), return_index=True)
                parts = [part.tobytes() for part in np.split(hashes, cuts[1:])] if len(hashes) else []
                yield pa.record_batch(
                    [filled, np.full(len(filled), block.as_py()), pa.array(parts, pa.binary())], names=["range", "block", "hashes"]
                )

    def meet(asked: pa.Table, known: pa.Table) -> pa.Table:
        """Pieces of each block's words in the order of their hashes, after the number of pieces of each."""
        order = np.argsort(hashes := known["hash"].to_numpy().view(np.uint64))
        pieces = known["pieces"].combine_chunks().take(pa.array(order))
        offsets, flat, hashes = pieces.offsets.to_numpy().astype(np.int64), pieces.values.to_numpy(), hashes[order]
        replies = []
        for row in asked["hashes"]:
            at = np.searchsorted(hashes, np.frombuffer(row.as_py(), np.uint64))
            sizes = offsets[at + 1] - offsets[at]
            own = flat[np.repeat(offsets[at] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
            replies.append(sizes.astype(count_type).tobytes() + own.astype(id_type).tobytes())
        return pa.table({"range": asked["range"], "block": asked["block"], "answer": pa.array(replies, pa.binary())})

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one block at a time in memory
                row = batch.slice(i, 1).to_pylist()[0]
                held, hashes, first = _block_words(row["docs"], joined)
                distinct, word = np.unique(hashes, return_inverse=True)
                known, at = common.value.find(distinct)
                asked = np.bincount(_ranges(distinct[~known], ranges), minlength=1)
                sizes, flat = [np.empty(0, np.int64)], [common.value.ids]
                for answer in sorted(row["answers"] or [], key=lambda x: x["range"]):
                    n = int(asked[answer["range"]])
                    sizes.append(np.frombuffer(answer["answer"], count_type, n).astype(np.int64))
                    flat.append(np.frombuffer(answer["answer"], id_type, offset=count_type.itemsize * n).astype(np.int32))
                sizes, flat = np.concatenate(sizes), np.concatenate(flat)
                begin, size = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
                begin[known], size[known] = common.value.offsets[at], np.diff(common.value.offsets)[at]
                begin[~known], size[~known] = len(common.value.ids) + np.cumsum(sizes) - sizes, sizes
                begin, size = begin[word], size[word]
                ends = np.cumsum(size)
                ids = flat[np.repeat(begin - (ends - size), size) + np.arange(size.sum())]
                offsets = np.append(0, ends)[first].astype(np.int32)
                out = pa.record_batch([held["doc_id"].combine_chunks(), pa.ListArray.from_arrays(offsets, ids)], names=["doc_id", "pieces"])
                yield _spelled(out, table) if decoded else out

    answers = (
        blocks.mapInArrow(ask, "range long, block long, hashes binary")
        .groupBy("range")
        .cogroup(
            encode_words(_vocabulary(docs, joined, ranges, common), table)
            .withColumn("range", F.expr(f"shiftrightunsigned(shiftrightunsigned(hash, 32) * {ranges}, 32)"))
            .groupBy("range")
        )
        .applyInArrow(meet, "range long, block long, answer binary")
        .groupBy(F.col("block").alias("_block"))
        .agg(F.collect_list(F.struct("range", "answer")).alias("answers"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    answered = blocks.join(answers, F.col("block") == F.col("_block"), "left").select("docs", "answers")
    return answered.mapInArrow(assemble, f"doc_id {kind}, pieces array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """``encoded`` (doc_id, pieces) with ``text``, what its pieces spell."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _spelled(batch, table)

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(read, f"doc_id {kind}, pieces array<int>, text string")


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_and_decoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Piece ids of every text, and a digest of what they decode to."""
    table = PieceTable(model or default_model())
    return encode(docs, table, decoded=True).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encoding and decoding of every text of the documents table."""
    return encoded_and_decoded(spark.read.parquet(f"{source_dir}/documents.parquet"))
