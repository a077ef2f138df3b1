"""Merge rules of a byte-level BPE tokenizer, shared by the encoder and the token counter."""

import os
import sys
from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise, repeat
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
NO_RULE = sys.maxsize


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file, resolving a bare filename against ``TOKENIZER_DIR``."""
    base_dir = (
        "" if os.path.dirname(path) else os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
    )
    return Path(base_dir, path).read_text(encoding="utf-8")


def bytes_to_unicode() -> str:
    """Return the vocabulary character for each byte, mapping non-visible bytes to U+0100 and up."""
    substitutes = map(chr, range(256, 512))
    visible = {char for char in map(chr, range(33, 256)) if char.isprintable()}
    return "".join(
        chr(byte) if chr(byte) in visible else next(substitutes) for byte in range(256)
    )


class MergeList:
    """Vocabulary and ranked merge rules from the ``model`` section of a tokenizer file.

    The merge list must be proper: each token is produced by exactly one rule, from tokens that
    earlier rules produced. Rules then apply in rank order, which bounds the required lookahead.
    """

    def __init__(self, model: Mapping):
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain byte-level BPE models are supported")
        vocab = model["vocab"]
        alphabet = bytes_to_unicode()
        word_suffix = model.get("end_of_word_suffix") or ""
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        self.spellings = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            stripped = token.removesuffix(word_suffix)
            self.spellings[token_id] = stripped.translate(byte_decoder).encode("latin1")
        self._inner_ids = [vocab[char] for char in alphabet]
        self._last_ids = [vocab[char + word_suffix] for char in alphabet]

        self._ranks: dict[tuple[int, int], int] = {}
        self._results: list[int] = []
        known_ids = {*self._inner_ids, *self._last_ids}
        for rule in model["merges"]:
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            pair = (vocab[left], vocab[right])
            merged_id = vocab[left + right]
            if merged_id in known_ids or not known_ids.issuperset(pair):
                raise ValueError(
                    f"the merge list is not proper at {left!r} + {right!r}"
                )
            known_ids.add(merged_id)
            self._ranks[pair] = len(self._results)
            self._results.append(merged_id)

    def apply(self, data: bytes, ends_word: bool = True) -> list[int]:
        """Encode bytes as token ids by repeatedly merging the leftmost lowest-ranked pair."""
        ids = list(map(self._inner_ids.__getitem__, data))
        if ends_word and ids:
            ids[-1] = self._last_ids[data[-1]]
        get_rank = self._ranks.get
        ranks = list(map(get_rank, pairwise(ids), repeat(NO_RULE)))
        while ranks and (min_rank := min(ranks)) != NO_RULE:
            pos = ranks.index(min_rank)
            ids[pos] = merged_id = self._results[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), NO_RULE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), NO_RULE)
        return ids

    @cached_property
    def lookahead(self) -> int:
        """Number of bytes that must follow a token to guarantee that more input cannot change it.

        More input can only change a token through a rule that merges it with its right neighbour,
        and only if an earlier rule made that neighbour unstable. Instability thus propagates left
        along chains of rules of increasing rank (Berglund and van der Merwe 2023), so the longest
        chain bounds it. ``max_distance`` is how far before the end of the input an unstable token
        can start.
        """
        max_distance: defaultdict[int, int] = defaultdict(int)
        for (left, right), merged_id in zip(self._ranks, self._results):
            distance = max(
                max_distance[left], len(self.spellings[left]) + max_distance[right]
            )
            max_distance[left] = max_distance[merged_id] = distance
        return max(max_distance.values(), default=0)
