"""Byte-level BPE with reuse of content-defined chunks.

A rolling hash over the bytes picks the cuts, so passages that documents
share fall into the same chunks, which a task encodes once. A cut may split a
word; the join is repaired by encoding the text around it again, from a place
where the left chunk has a token end to one where the right chunk has a token
start. Such places are taken between a printable ASCII character and the
blank or line break after it, where every split of the text into words has a
border, so the ids equal those of the whole text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.rolling import RollingHash
from larder.llm.tokenizer_files import byte_level_bpe, token_strings

#: Bytes under the rolling hash, and the mean number of bytes between cuts (a power of two).
HASH_WINDOW = 32
MEAN_CHUNK = 1024
#: Bytes of chunks, repaired joins and their tokens that a task remembers; bounds its memory, not the result.
REMEMBERED = 16_000_000
#: Texts encoded together, in bytes.
TEXTS_AT_ONCE = 2_000_000

BORDER = re.compile(rb"(?<=[!-~])[ \n]")
#: One white-space character in UTF-8.
BLANK = (
    rb"(?:[\x09-\x0D\x20]|\xC2[\x85\xA0]|\xE1\x9A\x80|\xE2\x80[\x80-\x8A\xA8\xA9\xAF]|\xE2\x81\x9F|\xE3\x80\x80)"
)
#: White space so long that the tokenizer's pattern runs out of stack; all of it but the last character is one piece.
LONG_BLANK = re.compile(rb"(" + BLANK + rb"{10000,})(?=" + BLANK + rb"|\Z)")


class Encoded(NamedTuple):
    ids: np.ndarray
    ends: np.ndarray
    """Byte offset at which each token ends."""


def cuts_of(data: bytes, borders: np.ndarray) -> np.ndarray:
    """Content-defined cuts of ``data``, with at least one border between and beside them."""
    if len(data) < 2 * MEAN_CHUNK or len(borders) < 2:
        return np.empty(0, np.int64)
    values = np.frombuffer(data, np.uint8)
    hashes = RollingHash(data).all(HASH_WINDOW)
    cuts = np.flatnonzero(hashes >> np.uint64(65 - MEAN_CHUNK.bit_length()) == 0) + HASH_WINDOW
    cuts = cuts[(values[np.minimum(cuts, len(values) - 1)] & 0xC0) != 0x80]  # not inside a character
    place = np.searchsorted(borders, cuts, "left")
    cuts, place = cuts[(place > 0) & (place < len(borders))], place[(place > 0) & (place < len(borders))]
    return cuts[np.unique(place, return_index=True)[1]]


class ChunkEncoder:
    """Encodes texts with one tokenizer and remembers chunks across them."""

    def __init__(self, path: str) -> None:
        self.bpe = byte_level_bpe(path)
        self.sizes = np.array([len(token) for token in token_strings(path)])
        self.known: dict[bytes, Encoded] = {}
        self.remembered = 0
        special = {text: self.bpe.encode_single_token(text) for text in self.bpe.special_tokens_set}
        self.special = {text.encode(): np.array([number], np.uint32) for text, number in special.items()}
        self.split = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if special else None

    def learn(self, chunks: set[bytes]) -> None:
        """Encode the chunks that are not known yet."""
        for chunk in chunks - self.known.keys():
            if LONG_BLANK.fullmatch(chunk):
                ids = np.array(self.bpe._encode_single_piece(chunk), np.uint32)
            else:
                ids = np.array(self.bpe.encode_ordinary(chunk.decode()), np.uint32)
            self.known[chunk] = Encoded(ids, np.cumsum(self.sizes[ids], dtype=np.int32))
            self.remembered += len(chunk) + 8 * len(ids)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of every text, as the tokenizer gives them without added special tokens."""
        if self.remembered > REMEMBERED:
            self.known.clear()
            self.remembered = 0
        parts = [
            [piece for part in (self.split.split(text) if self.split else [text]) for piece in LONG_BLANK.split(part)]
            for text in texts
        ]
        plans = {part: self.plan(part) for text in parts for part in text if part and part not in self.special}
        self.learn({piece for chunks, joins in plans.values() for piece in (*chunks, *(join[0] for join in joins))})
        empty = np.empty(0, np.uint32)
        return [
            np.concatenate(
                [empty, *(self.special[p] if p in self.special else self.joined(p, *plans[p]) for p in text if p)]
            )
            for text in parts
        ]

    def plan(self, data: bytes) -> tuple[list[bytes], list[tuple[bytes, int, int]]]:
        """The chunks of ``data``, and for each join the text around it with its start and end."""
        if LONG_BLANK.fullmatch(data):
            return [data], []
        borders = np.array([m.start() for m in BORDER.finditer(data)] if len(data) >= 2 * MEAN_CHUNK else [], np.int64)
        cuts = cuts_of(data, borders)
        edges = [0, *cuts.tolist(), len(data)]
        place = np.searchsorted(borders, cuts, "left")
        joins = [(data[a:b], a, b) for a, b in zip(borders[place - 1].tolist(), borders[place].tolist())] if len(cuts) else []
        return [data[a:b] for a, b in zip(edges, edges[1:])], joins

    def joined(self, data: bytes, chunks: list[bytes], joins: list[tuple[bytes, int, int]]) -> np.ndarray:
        """Ids of the chunks with every join repaired."""
        out, first, offset = [], 0, 0
        for i, chunk in enumerate(chunks):
            ids, ends = self.known[chunk]
            last = len(ids)
            if i < len(joins):
                around, start, end = joins[i]
                last = int(np.searchsorted(ends, start - offset, "right"))
                following = self.known[chunks[i + 1]]
                skipped = end - offset - len(chunk)
                after = int(np.searchsorted(following.ends, skipped, "right"))
                agreed = (ends[last - 1] if last else 0) == start - offset and (
                    following.ends[after - 1] if after else 0
                ) == skipped
                if not agreed:  # no common token border: the text is encoded whole
                    self.learn({data})
                    return self.known[data].ids
                out += [ids[first:last], self.known[around].ids]
                first = after
            else:
                out.append(ids[first:last])
            offset += len(chunk)
        return np.concatenate(out)


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def _groups(texts: pa.Array):
    """Lists of texts of some megabytes."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1])
        if size >= TEXTS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_text(text: Column, tokenizer_path: str) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers in one binary; empty for NULL and empty texts."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = chunk_encoder(tokenizer_path)
        return pa.array(
            [ids.astype("<u4").tobytes() for group in _groups(texts) for ids in encoder.encode(group)], pa.binary()
        )

    return encode(F.coalesce(text, F.lit("")).cast("binary"))


def text_of(ids: np.ndarray, tokens: list[bytes]) -> str:
    """The text of token ids, special tokens included."""
    return b"".join(map(tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def decode_ids(ids: Column, tokenizer_path: str) -> Column:
    """The text of token ids as :func:`encode_text` returns them, special tokens included; NULL gives an empty text."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        tokens = token_strings(tokenizer_path)
        return pa.array((text_of(np.frombuffer(x.as_py(), "<u4"), tokens) for x in batch), pa.string())

    return decode(F.coalesce(ids, F.lit(b"")))


def round_trip(text: Column, tokenizer_path: str) -> Column:
    """(ids, decoded): what :func:`encode_text` and then :func:`decode_ids` give, from one Python worker instead of two."""

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        encoder, tokens, ids, decoded = chunk_encoder(tokenizer_path), token_strings(tokenizer_path), [], []
        for group in _groups(texts):
            encoded = encoder.encode(group)
            # Kept as Arrow data, which takes much less memory than single objects.
            ids.append(pa.array([x.astype("<u4").tobytes() for x in encoded], pa.binary()))
            decoded.append(pa.array([text_of(x, tokens) for x in encoded], pa.string()))
        columns = [pa.concat_arrays([pa.array([], kind), *parts]) for kind, parts in ((pa.binary(), ids), (pa.string(), decoded))]
        return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")).cast("binary"))
