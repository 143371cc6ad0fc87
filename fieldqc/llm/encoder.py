"""Token ids of a public vocabulary file, at the speed the whole corpus needs."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# How byte-level BPE splits text into the pieces it merges within.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unbroken runs beyond this many characters go to the library whose merging is not quadratic.
LONG_RUN = 20_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Whether the file describes byte-level BPE with nothing before or after the merges."""
    pre = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    return (pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and model.get("type", "BPE") == "BPE" and not model.get("dropout") and not spec.get("normalizer")
            and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-in character to byte: visible Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their token ids (uint32), as the file's own library gives them.

    ``.model`` files are read by sentencepiece, ``.json`` files by tokenizers.
    Plain byte-level BPE files are run by tiktoken on the same vocabulary,
    which gives the same ids several times faster; texts with very long
    unbroken runs still go to tokenizers. Loaded once per Python worker.
    """
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [np.array(x, np.uint32) for x in model.encode(texts, num_threads=1)]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)

    def by_library(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in library.encode_batch(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if not _is_plain_byte_bpe(spec):
        return by_library

    import tiktoken
    to_byte = _byte_alphabet()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [by_library([t])[0] if len(t) > LONG_RUN and max(map(len, t.split(" "))) > LONG_RUN
                else fast.encode_to_numpy(t, allowed_special="all") for t in texts]

    return encode
