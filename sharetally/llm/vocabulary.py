"""Readers of public byte-level tokenizer files."""

from __future__ import annotations

import base64
import json
import os

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_json_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE ``.json`` file, without its
    special tokens.  Such files write each byte as one printable character:
    itself where it is printable, else the next free one from U+0100 on."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in content.get("added_tokens", ())}
    return {bytes(byte_of[c] for c in token): number
            for token, number in content["model"]["vocab"].items() if token not in special}
