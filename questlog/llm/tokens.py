"""Byte-level BPE token ids of texts, inside Spark tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

# How the byte-level BPE vocabulary splits text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str, ordinary: bool = False):
    """The tokenizer in the JSON file ``path``, once per worker process; with ``ordinary``, special tokens in a text are plain text."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = ordinary
    return tokenizer


@lru_cache(maxsize=2)
def load_ranks(path: str):
    """The vocabulary in the rank file ``path``, once per worker process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def encode(text: str, path: str, ordinary: bool = False) -> list[int]:
    """Token ids of any text under the vocabulary in the rank file ``path``.

    The rank file's reader is the faster one, but it gives up on runs of about a
    million white-space characters.  Such texts go to the JSON tokenizer of the
    same name beside it, which gives the same ids.  With ``ordinary``, an end
    marker in the text is plain text.
    """
    ranks = load_ranks(path)
    try:
        return ranks.encode(text, allowed_special=set() if ordinary else {END_OF_TEXT}, disallowed_special=())
    except ValueError:
        tokenizer = load_tokenizer(os.path.splitext(path)[0] + ".json", ordinary)
        return tokenizer.encode(text, add_special_tokens=False).ids
