"""Greedy word-piece counts by a linear longest-match automaton.

Splitting a word greedily into the longest vocabulary pieces can look at a
character many times. Here every node of the vocabulary's trie knows the node
to go on from when no longer piece matches (its failure link) and how many
pieces are complete by then, so each byte is read once and no piece is built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.bpe_codec import token_strings

#: Words whose counts a task remembers; bounds its memory, not the result.
REMEMBERED = 300_000


class LongestMatch:
    """Counts the pieces of words; a word that the pieces cannot cover counts as one unknown piece."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.next: dict[tuple[int, int], int] = {}
        whole, reached = {0: False}, {0: None}
        for piece in pieces:
            node = 0
            for byte in piece:
                if (node, byte) not in self.next:
                    self.next[node, byte] = len(whole)
                    reached[len(whole)] = (node, byte)
                    whole[len(whole)] = False
                node = self.next[node, byte]
            whole[node] = node != 0
        children: dict[int, list[int]] = {}
        for node, step in reached.items():
            if step:
                children.setdefault(step[0], []).append(node)
        #: Where to go on when no longer piece matches, and the pieces complete by then.
        self.link: list[int | None] = [None] * len(whole)
        self.popped = [0] * len(whole)
        queue = deque(children.get(0, []))
        while queue:
            node = queue.popleft()
            queue.extend(children.get(node, []))
            parent, byte = reached[node]
            if whole[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            at, count = self.link[parent], self.popped[parent]
            while at is not None and (at, byte) not in self.next:
                count += self.popped[at]
                at = self.link[at]
            if at is not None:
                self.link[node], self.popped[node] = self.next[at, byte], count
        self.known: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Number of pieces of one word."""
        node, pieces = 0, 0
        for byte in word:
            while (step := self.next.get((node, byte))) is None:
                pieces += self.popped[node]
                node = self.link[node]
                if node is None:
                    return 1
            node = step
        while node:
            pieces += self.popped[node]
            node = self.link[node]
            if node is None:
                return 1
        return pieces

    def count_text(self, text: bytes) -> int:
        """Pieces of all words of ``text``, each with the blank before it."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        total = 0
        for word in text.split():
            pieces = self.known.get(word)
            if pieces is None:
                pieces = self.known[word] = self.count(b" " + word)
            total += pieces
        return total


@lru_cache(maxsize=2)
def automaton(tokenizer_path: str) -> LongestMatch:
    return LongestMatch(token_strings(tokenizer_path))


def piece_count(text: Column, tokenizer_path: str) -> Column:
    """Number of greedy longest-match pieces of ``text``; 0 for NULL, empty and blank texts."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        matcher = automaton(tokenizer_path)
        return pa.array((matcher.count_text(x.as_py()) for x in texts), pa.int64())

    return count(F.coalesce(text, F.lit("")).cast("binary"))
