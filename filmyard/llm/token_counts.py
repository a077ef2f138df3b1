"""Count tokens with a finite-state form of a word-level BPE tokenizer, without emitting token ids.

The tokenizer is compiled into a deterministic character-level transducer whose transitions output
the number of tokens they complete. Texts are split into fixed-length chunks, ignoring word
boundaries, and all chunks are processed in parallel. Each chunk yields a map from entry state to
exit state and token count, and a parallel prefix scan composes the maps.

The full transducer would be too large, so transitions are compiled lazily.
"""

import json
import re
import unicodedata
from functools import lru_cache
from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from filmyard.llm.batches import Ragged, map_texts, lengths_to_offsets
from filmyard.llm.merges import MergeList, read_tokenizer
from filmyard.operators.columns import compute_once

# Pre-tokenization rules of the supported tokenizers. BPE merges never cross pre-token boundaries.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PRETOKENIZE_PATTERN = "|".join(
    (*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+")
)

# A state is the character class of the current pre-token, followed by its uncounted bytes.
SPACE = b" "
LETTER = b"a"
DIGIT = b"0"
SIGN = b"!"
APOSTROPHE = b"'"
CHAR_CLASS_PATTERNS = {SPACE: r"\s", LETTER: r"\p{L}", DIGIT: r"\p{N}"}
# Placeholder for any special token. It is a surrogate, so it cannot occur in valid text.
SPECIAL_TOKEN_SENTINEL = "\ud800"

START_STATE = 0
SYMBOL_BITS = 21
CHUNK_SYMBOLS = 256
LOOKBACK_SYMBOLS = 24
SLICE_BYTES = 2 * 2**20
MAX_KEPT_TRANSITIONS = 2**20


class TransitionRules:
    """Per-character state transitions, derived from the tokenizer's pattern and BPE merges."""

    def __init__(self, description: str):
        config = json.loads(description)
        norm_steps = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", ())
        ]
        pretokenizer, *_ = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        has_expected_pattern = pretokenizer.get("pattern") == {
            "Regex": PRETOKENIZE_PATTERN
        }
        if norm_steps != ["NFC", "Replace", "Lowercase"] or not has_expected_pattern:
            raise ValueError(
                "only lower-casing BPE tokenizers with word ends are supported"
            )
        self._merges = MergeList(config["model"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._contractions = tuple(map(str.encode, CONTRACTIONS))
        self._beginnings = {
            token[:end]
            for token in self._merges.spellings
            for end in range(len(token) + 1)
        }
        self._reading = lru_cache(maxsize=2**16)(self._read)
        self._token_ends = lru_cache(maxsize=2**17)(self._find_token_ends)

    def symbols(self, text: str) -> np.ndarray:
        """Return the NFC-normalised code points, with one sentinel per special token."""
        normalize_nfc = normalizers.NFC().normalize_str
        parts = (
            part if unicodedata.is_normalized("NFC", part) else normalize_nfc(part)
            for part in self._specials.split(text)
        )
        return np.frombuffer(
            SPECIAL_TOKEN_SENTINEL.join(parts).encode("utf-32-le", "surrogatepass"),
            "<u4",
        )

    def transition(self, state: bytes, symbol: int) -> tuple[bytes, int]:
        """Return the next state and the number of tokens completed by the transition."""
        if symbol == ord(SPECIAL_TOKEN_SENTINEL):
            return SPACE, self._step(state, SPACE, b"")[1] + 1
        total = 0
        for kind, char_bytes in self._reading(chr(symbol)):
            state, count = self._step(state, kind, char_bytes)
            total += count
        return state, total

    @staticmethod
    def _read(character: str) -> list[tuple[bytes, bytes]]:
        """Lowercase a character and return the class and UTF-8 bytes of each resulting character.

        Uses the tokenizer's own Unicode tables.
        """

        def classify_char(char: str) -> bytes:
            for kind, pattern in CHAR_CLASS_PATTERNS.items():
                if not normalizers.Replace(Regex(pattern), "").normalize_str(char):
                    return kind
            return SIGN

        lowered = normalizers.Lowercase().normalize_str(character)
        return [(classify_char(char), char.encode()) for char in lowered]

    def _step(self, state: bytes, kind: bytes, char_bytes: bytes) -> tuple[bytes, int]:
        current_kind, pending = state[:1], state[1:]
        if kind == current_kind and kind != SPACE:
            remaining, count = self._without_stable_tokens(pending + char_bytes)
            return kind + remaining, count
        if current_kind == APOSTROPHE:
            return self._step_in_contraction(pending, kind, char_bytes)
        count = len(self._merges.apply(pending))
        if kind == SPACE:
            return SPACE, count
        if kind == DIGIT:
            return SPACE, count + len(self._merges.apply(char_bytes))
        return (APOSTROPHE if char_bytes == b"'" else kind) + char_bytes, count

    def _step_in_contraction(
        self, prefix: bytes, kind: bytes, char_bytes: bytes
    ) -> tuple[bytes, int]:
        candidate = prefix + char_bytes
        if candidate in self._contractions:
            return SPACE, len(self._merges.apply(candidate))
        if kind == LETTER and any(
            contraction.startswith(candidate) for contraction in self._contractions
        ):
            return APOSTROPHE + candidate, 0
        state, count = SIGN + prefix[:1], 0
        if prefix[1:]:
            state, count = self._step(state, LETTER, prefix[1:])
        state, extra_count = self._step(state, kind, char_bytes)
        return state, count + extra_count

    def _find_token_ends(self, pretoken: bytes) -> tuple[int, ...]:
        tokens = map(
            self._merges.spellings.__getitem__,
            self._merges.apply(pretoken, ends_word=False),
        )
        return tuple(accumulate(map(len, tokens)))

    def _without_stable_tokens(self, pending: bytes) -> tuple[bytes, int]:
        """Strip the leading tokens that no later input can change; return the rest and their count.

        This keeps the state space finite. The token that will cover the last byte must start at an
        offset where the remaining bytes are a prefix of some token, and the bytes before a token
        are always tokenized as they would be in isolation.
        """
        starts = (
            offset
            for offset in range(len(pending))
            if pending[offset:] in self._beginnings
        )
        stable_ends = commonprefix(
            [self._token_ends(pending[:offset]) for offset in starts]
        )
        return pending[stable_ends[-1] if stable_ends else 0 :], len(stable_ends)


class Transducer:
    """Compiled transitions, stored in a hash table with vectorised linear probing."""

    def __init__(self, rules: TransitionRules):
        self.rules = rules
        self.forget()

    def forget(self) -> None:
        """Clear all compiled transitions, invalidating existing state ids."""
        self._states, self._numbers = [SPACE], {SPACE: START_STATE}
        self._table = np.full((2**16, 2), -1, np.int64)
        self.n_transitions = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the empty slot where probing stops if the key is absent."""
        mask = len(self._table) - 1
        slots = (keys * 0x5851F42D4C957F2D >> 32) & mask
        stored_keys = self._table[slots, 0]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & mask
            stored_keys = self._table[slots[collisions], 0]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return slots

    def _store(self, entries: np.ndarray) -> None:
        while len(entries):
            slots, first_indices = np.unique(
                self._slots(entries[:, 0]), return_index=True
            )
            self._table[slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)

    def _compile(self, keys: np.ndarray) -> None:
        packed_values = []
        for key in keys.tolist():
            state_id, symbol = divmod(key, 2**SYMBOL_BITS)
            next_state, count = self.rules.transition(self._states[state_id], symbol)
            next_state_id = self._numbers.setdefault(next_state, len(self._states))
            if next_state_id == len(self._states):
                self._states.append(next_state)
            packed_values.append(next_state_id << 32 | count)
        self.n_transitions += len(keys)
        while 2 * self.n_transitions > len(self._table):
            entries = self._table[self._table[:, 0] >= 0]
            self._table = np.full((2 * len(self._table), 2), -1, np.int64)
            self._store(entries)
        self._store(np.column_stack((keys, packed_values)))

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``chunks`` from its entry state; return exit states and token counts."""
        counts = np.zeros(len(chunks), np.int64)
        for symbols in chunks.T:
            keys = states << SYMBOL_BITS | symbols
            packed_values = self._table[self._slots(keys), 1]
            if len(misses := np.flatnonzero(packed_values < 0)):
                self._compile(np.unique(keys[misses]))
                packed_values[misses] = self._table[self._slots(keys[misses]), 1]
            states = packed_values >> 32
            counts += packed_values & (2**32 - 1)
        return states, counts


def compute_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each chunk's transition map over its candidate entry states.

    Column ``j`` of the two results corresponds to a chunk's ``j``-th entry state. They hold the
    column it leads to in the next chunk, and the token count. The first entry state is predicted
    from the end of the previous chunk and is usually correct. Columns are added until every exit
    state is an entry state of the next chunk, so the maps compose even when a prediction is wrong.
    """
    predicted, _ = transducer.run(
        np.full(len(chunks) - 1, START_STATE), chunks[:-1, -LOOKBACK_SYMBOLS:]
    )
    rows = np.arange(len(chunks))
    states = np.concatenate(([START_STATE], predicted))
    entry_states, next_cols, counts = (
        np.empty((len(chunks) + 1, 0), np.int64) for _ in range(3)
    )
    while len(rows):
        entry_states = np.pad(entry_states, ((0, 0), (0, 1)), constant_values=-1)
        next_cols, counts = (
            np.pad(table, ((0, 0), (0, 1))) for table in (next_cols, counts)
        )
        entry_states[rows, -1] = states
        exit_states, counts[rows, -1] = transducer.run(states, chunks[rows])
        matches = entry_states[rows + 1] == exit_states[:, None]
        is_new = ~matches.any(axis=1) & (rows + 1 < len(chunks))
        next_cols[rows, -1] = np.where(
            is_new, entry_states.shape[1], matches.argmax(axis=1)
        )
        rows = rows[is_new] + 1
        states = exit_states[is_new]
    return next_cols[:-1], counts[:-1]


def compute_prefix_counts(next_cols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk, using a parallel prefix scan.

    Each step doubles the number of chunks that a map spans.
    """
    next_cols = next_cols.copy()
    counts = counts.copy()
    span = 1
    while span < len(next_cols):
        entry_cols = next_cols[:-span]
        counts[span:] = counts[:-span] + np.take_along_axis(
            counts[span:], entry_cols, axis=1
        )
        next_cols[span:] = np.take_along_axis(next_cols[span:], entry_cols, axis=1)
        span *= 2
    return counts[:, 0]


def count_batch_tokens(transducer: Transducer, texts: list[str]) -> np.ndarray:
    """Count the tokens in each text. Space padding terminates a text and fills its last chunk."""
    if transducer.n_transitions > MAX_KEPT_TRANSITIONS:
        transducer.forget()
    sequences = list(map(transducer.rules.symbols, texts))
    symbols = Ragged(
        np.concatenate(sequences),
        lengths_to_offsets(np.array(list(map(len, sequences)))),
    )
    n_chunks = symbols.lengths // CHUNK_SYMBOLS + 1
    chunks = symbols.padded(n_chunks * CHUNK_SYMBOLS, ord(" ")).values.reshape(
        -1, CHUNK_SYMBOLS
    )
    prefix_counts = compute_prefix_counts(*compute_state_maps(transducer, chunks))
    return np.diff(prefix_counts[np.cumsum(n_chunks) - 1], prepend=0)


@lru_cache(maxsize=1)
def shared_transducer(description: str) -> Transducer:
    """Return the cached transducer for a tokenizer's JSON. All tasks in a process extend it."""
    return Transducer(TransitionRules(description))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each row's full ``text``, without a shuffle.

    Counts match the ``tokenizers`` library without added BOS and EOS tokens; a special token's
    string in a text counts as one token. Null or empty text has zero tokens. Rows are counted
    independently, so null ids, ties and duplicate rows have no effect. Empty input returns no rows,
    and an existing ``n_tokens`` column is replaced.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            count_batch_tokens(shared_transducer(tokenizer_json), texts.to_pylist())
        )

    n_tokens = map_texts(docs.sparkSession, count_batch, "text", "long", SLICE_BYTES)
    return compute_once(docs, "n_tokens", n_tokens)
