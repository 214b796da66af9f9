"""Encoding texts with a byte-level vocabulary file of the tokenizers library.

Such a file lists its merges by rank. Where ids follow the ranks and words are split in
the usual way, tiktoken applies the same merges and gives the same ids in a quarter of
the time. Any other file is encoded by the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_FILE = "byte_bpe_50k.json"


def vocabulary_json(path: str | None = None) -> str:
    """The text of a vocabulary file, by default the byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as file:
        return file.read()


def _bytes_by_letter() -> dict[str, int]:
    """Byte-level files write each byte as one visible character: itself, or one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranks(spec: dict) -> dict[bytes, int] | None:
    """Pieces by id if ids follow the merge ranks and nothing else shapes the result, else None."""
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not spec["normalizer"]
    exact = not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
    if not (plain and usual and exact):
        return None
    letters, special = _bytes_by_letter(), {t["content"] for t in spec["added_tokens"]}
    ids = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
    pieces = {p: i for p, i in model["vocab"].items() if p not in special}
    if ids != sorted(ids) or len(pieces) != 256 + len(ids) or any(len(p) == 1 and i > min(ids, default=256) for p, i in pieces.items()):
        return None
    return {bytes(letters[c] for c in p): i for p, i in pieces.items()}


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids; built once per worker process."""
    spec = json.loads(tokenizer_json)
    ranks = _ranks(spec)
    if ranks:
        import tiktoken

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        fast = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: fast.encode_to_numpy(text, allowed_special="all")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task per core runs already
    from tokenizers import Tokenizer

    slow = Tokenizer.from_str(tokenizer_json)
    return lambda text: np.array(slow.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
