"""Loading of public tokenizer files inside tasks, once per Python worker."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

#: How byte-level BPE splits a text into the pieces that are encoded on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, mapped to the byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(visible)]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of the ordinary and of the special tokens in a ``tokenizer.json`` file."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    alphabet = byte_alphabet()
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ordinary = {
        bytes(alphabet[char] for char in token): number
        for token, number in described["model"]["vocab"].items()
        if token not in special
    }
    return ordinary, special


@lru_cache(maxsize=4)
def token_strings(path: str) -> list[bytes]:
    """The bytes of every token id."""
    ordinary, special = vocabulary(path)
    strings = {number: token for token, number in ordinary.items()}
    strings |= {number: token.encode() for token, number in special.items()}
    return [strings.get(number, b"") for number in range(max(strings) + 1)]


@lru_cache(maxsize=4)
def byte_level_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json`` file.

    Its ids follow the order of the merges, so they serve as merge ranks; the
    result gives the same ids as the tokenizer that the file describes.
    """
    ranks, special = vocabulary(path)
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def encode_whole(text: str, path: str) -> list[int]:
    """Ids of ``text``; the strings of special tokens in it give their ids."""
    return byte_level_bpe(path).encode(text, allowed_special="all")
