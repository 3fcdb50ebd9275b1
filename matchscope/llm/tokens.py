"""Byte-pair token ids inside tasks, from a rank file that the driver reads once."""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How the public 50k byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_encodings: dict[int, tiktoken.Encoding] = {}


def broadcast_ranks(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """The rank file of the 50k vocabulary (under 1 MB) and its special tokens, sent once to each executor.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    with open(os.path.join(folder, "byte_bpe_50k.json")) as f:
        special = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
    return spark.sparkContext.broadcast((ranks, special))


def encoding(ranks: Broadcast) -> tiktoken.Encoding:
    """The encoder of a rank file; built once in each Python worker."""
    lines, special = ranks.value
    key = hash(lines)
    if key not in _encodings:
        pairs = (line.split() for line in lines.splitlines() if line)
        _encodings[key] = tiktoken.Encoding(
            "byte_bpe_50k",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens=special,
        )
    return _encodings[key]


def token_ids(encoder: tiktoken.Encoding, text: str | None, special: bool = True) -> np.ndarray:
    """Ids of a whole text as unsigned 32-bit integers; none for null or empty text.

    A special token written out in the text is one id, as the vocabulary's
    tokenizer has it; with ``special`` false it is text like any other.
    """
    if not text:
        return np.empty(0, np.uint32)
    return encoder.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
