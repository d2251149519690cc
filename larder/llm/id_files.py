"""Token ids in compact, seekable files, coded by a static range asymmetric numeral system.

A folder holds two Parquet tables. ``frequencies`` has the share of every
token id, counted over the whole corpus. ``blocks`` has the ids of whole
documents in ascending order of document id, each block coded on its own with
interleaved states. A block lists its documents, a checksum, and checkpoints
(states and position) from which parts of it can be decoded independently.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.bpe_codec import chunk_encoder
from larder.llm.common import stored, text_digest
from larder.llm.tokenizer_files import byte_level_bpe, encode_whole

#: Frequencies sum to 2 ** SCALE_BITS.
SCALE_BITS = 20
#: Interleaved states of a block; one step codes one id with each.
LANES = 256
#: Ids after which a block ends with the current document.
BLOCK_IDS = 1 << 17
#: Steps between two checkpoints.
CHECKPOINT_STEPS = 256
LOWEST_STATE = np.uint64(1 << 31)
#: Characters beyond which a text may hold more white space than the plain encoder takes at once.
LONG_TEXT = 100_000

BLOCKS_SCHEMA = (
    "part int, first long, doc_ids array<long>, counts array<int>, crc long, "
    "states array<binary>, offsets array<long>, words binary"
)

BLOCK_FIELDS = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int32())),
        ("crc", pa.int64()),
        ("states", pa.list_(pa.binary())),
        ("offsets", pa.list_(pa.int64())),
        ("words", pa.binary()),
    ]
)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that sum to 2 ** SCALE_BITS, close to the shares of ``counts``."""
    spare = (1 << SCALE_BITS) - len(counts)
    shares = counts / max(1, counts.sum()) * spare
    scaled = 1 + np.floor(shares).astype(np.int64)
    scaled[np.argmax(counts)] += (1 << SCALE_BITS) - scaled.sum()
    return scaled


class RangeCoder:
    """Codes blocks of ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.freq = frequencies.astype(np.uint64)
        self.start = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[list[bytes], list[int], bytes]:
        """(states, word offsets, words); the checkpoints are in order, the first at the block's start."""
        bits, low = np.uint64(SCALE_BITS), np.uint64(32)
        state = np.full(LANES, LOWEST_STATE, np.uint64)
        words, written, checkpoints = [], 0, []
        steps = -(-len(ids) // LANES)
        for step in range(steps - 1, -1, -1):
            part = ids[step * LANES : (step + 1) * LANES]
            freq, now = self.freq[part], state[: len(part)]
            full = now >= freq << np.uint64(63 - SCALE_BITS)
            words.append(now[full].astype("<u4"))
            written += len(words[-1])
            now = np.where(full, now >> low, now)
            quotient = now // freq
            state[: len(part)] = (quotient << bits) + (now - quotient * freq) + self.start[part]
            if step % CHECKPOINT_STEPS == 0:
                checkpoints.append((state.astype("<u8").tobytes(), written))
        checkpoints.reverse()
        data = np.concatenate([np.empty(0, "<u4"), *reversed(words)])
        return [state for state, _ in checkpoints], [written - left for _, left in checkpoints], data.tobytes()

    def decode(self, states: list[bytes], offsets: list[int], words: bytes, count: int, checkpoint: int = 0) -> np.ndarray:
        """The ids of a block of ``count`` from ``checkpoint`` on, up to the block's end."""
        if not count:
            return np.empty(0, np.uint32)
        bits, mask, low = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1), np.uint64(32)
        state = np.frombuffer(states[checkpoint], "<u8").copy()
        data, at = np.frombuffer(words, "<u4").astype(np.uint64), offsets[checkpoint]
        first = checkpoint * CHECKPOINT_STEPS * LANES
        ids = np.empty(count - first, np.uint32)
        for done in range(0, len(ids), LANES):
            now = state[: min(LANES, len(ids) - done)]
            slot = now & mask
            part = ids[done : done + len(now)] = self.symbol[slot]
            now[:] = self.freq[part] * (now >> bits) + slot - self.start[part]
            short = np.flatnonzero(now < LOWEST_STATE)
            now[short] = now[short] << low | data[at : at + len(short)]
            at += len(short)
        return ids


def ids_of(text: str, tokenizer_path: str) -> np.ndarray | list[int]:
    """Token ids of ``text``; long texts go through the encoder that copes with any stretch of white space."""
    if len(text) > LONG_TEXT:
        return chunk_encoder(tokenizer_path).encode([text.encode()])[0]
    return encode_whole(text, tokenizer_path)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, digest, ids) of every document, the ids as little-endian integers with ``end_id`` behind."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        kind = id_type(tokenizer_path)
        return pa.array((np.array([*ids_of(x.as_py(), tokenizer_path), end_id], kind).tobytes() for x in texts), pa.binary())

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), text_digest(text).alias("digest"), encode(text).alias("ids"))


def id_type(tokenizer_path: str) -> str:
    """The smallest integers that hold all ids."""
    return "<u2" if byte_level_bpe(tokenizer_path).n_vocab <= 1 << 16 else "<u4"


def write_id_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode ``docs`` and write their ids to the new folder ``path``.

    Documents are in ascending order of id, NULL ids first, repeated ids by
    text digest. NULL and empty texts hold the end id alone.
    """
    vocabulary, kind = byte_level_bpe(tokenizer_path).n_vocab, id_type(tokenizer_path)
    tokens = stored(tokenized(docs, tokenizer_path, end_id, id_col, text_col), "tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_py(), kind), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"token": seen.astype(np.int32), "count": total[seen]})

    counts = np.zeros(vocabulary, np.int64)
    # At most one row for each token of the vocabulary.
    for row in tokens.select("ids").mapInArrow(count, "token int, count long").groupBy("token").sum("count").collect():
        counts[row[0]] = row[1]
    frequencies = scaled_frequencies(counts)
    spark = docs.sparkSession
    spark.createDataFrame(
        list(enumerate(frequencies.tolist())), "token int, frequency int"
    ).coalesce(1).write.parquet(f"{path}/frequencies")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = RangeCoder(frequencies), TaskContext.get().partitionId()
        names: list[int | None] = []
        held: list[np.ndarray] = []
        first = size = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            states, offsets, words = coder.encode(ids)
            row = {
                "part": part, "first": first, "doc_ids": names, "counts": [len(x) for x in held],
                "crc": zlib.crc32(ids.astype("<u4").tobytes()), "states": states, "offsets": offsets, "words": words,
            }
            return pa.RecordBatch.from_pylist([row], BLOCK_FIELDS)

        for batch in batches:
            for name, ids in zip(batch.column("id").to_pylist(), batch.column("ids")):
                names.append(name)
                held.append(np.frombuffer(ids.as_py(), kind))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    names, held, first, size = [], [], first + size, 0
        if held:
            yield block()

    ordered = tokens.repartitionByRange("id", "digest").sortWithinPartitions("id", "digest")
    ordered.select("id", "ids").mapInArrow(blocks, BLOCKS_SCHEMA).write.parquet(f"{path}/blocks")


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files of ``path``.

    ``start`` is the number of ids of all documents before it and ``ids``
    holds little-endian unsigned 32-bit integers. A block whose ids do not
    match its checksum raises an error.
    """
    table = spark.read.parquet(f"{path}/frequencies").orderBy("token").toPandas()  # one row for each token
    frequencies = table.frequency.to_numpy(np.int64)
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["counts"])
                ids = coder.decode(row["states"], row["offsets"], row["words"], int(ends[-1])).astype("<u4")
                if zlib.crc32(ids.tobytes()) != row["crc"]:
                    raise ValueError(f"damaged block: part {row['part']}, first id {row['first']}")
                yield pa.record_batch(
                    {
                        "part": pa.array([row["part"]] * len(ends), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": ends - row["counts"] + row["first"],
                        "ids": pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                    }
                )

    # One row for each file part: small enough for one running sum, and for a broadcast.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    before = totals.select(
        "part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before")
    )
    return (
        blocks.mapInArrow(decode, "part int, doc_id long, start long, ids binary")
        .join(F.broadcast(before), "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
    )
