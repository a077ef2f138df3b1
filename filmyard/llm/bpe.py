"""Streaming byte-level BPE: an encoder with bounded lookahead, and the matching decoder.

Both buffer a bounded amount of input, regardless of the length of a text or of any one pre-token.
Their output matches the ``tokenizers`` library. Only that library's regex engine is used here, so
that letters and digits are classified by the same Unicode tables.
"""

import codecs
import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from filmyard.llm.batches import (
    Ragged,
    to_binary_array,
    to_ragged_bytes,
    map_texts,
    iter_slices,
)
from filmyard.llm.merges import MergeList, read_tokenizer
from filmyard.operators.columns import compute_once
from filmyard.workspace import distribute_package

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The pattern needs at most this many characters of lookahead to determine a boundary.
PATTERN_LOOKAHEAD = 3
# A word of Latin letters is a single pre-token in every Unicode version.
LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
LATIN_LEAD_BYTE = 0xC3
# Non-ASCII whitespace has one of these as its second-to-last UTF-8 byte.
MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

CHUNK_CHARS = 256
CHUNK_IDS = 4096
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 48


class ByteLevelTokenizer:
    """A parsed tokenizer file: merge rules, special tokens and the pre-tokenizer."""

    def __init__(self, description: str):
        config = json.loads(description)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("use_regex") and not pre_tokenizer.get(
            "add_prefix_space"
        )
        options = ("single_word", "lstrip", "rstrip")
        has_options = any(
            token[option] for token in config["added_tokens"] for option in options
        )
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain
            or has_options
        ):
            raise ValueError(
                "only plain byte-level tokenizers without a normalizer are supported"
            )
        self.merges = MergeList(config["model"])
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.lookahead_chars = (
            max(map(len, self.special_ids), default=0) + PATTERN_LOOKAHEAD
        )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cut = Split(Regex(PRETOKENIZE_PATTERN), "isolated").pre_tokenize_str

    def pieces(self, text: str) -> list[str]:
        """Split the text into special tokens and ordinary pre-tokens."""
        if LATIN_WORD_PATTERN.fullmatch(text) and not self._specials.search(text):
            return [text]
        pretokens = []
        for part in self._specials.split(text):
            pretokens += (
                [part]
                if part in self.special_ids
                else [pretoken for pretoken, _ in self._cut(part)]
            )
        return pretokens

    @cached_property
    def sure_cuts(self) -> np.ndarray:
        """Lookup table of (Latin-1 character, next byte) pairs that always end a pre-token."""
        chars = [chr(code) for code in range(256)]
        is_word_char = np.array(
            [bool(LATIN_WORD_PATTERN.match(char)) or char.isdecimal() for char in chars]
        )
        is_visible = np.array([char.isprintable() and char != " " for char in chars])
        is_boundary = np.outer(is_word_char, ~is_word_char[:128])
        is_boundary[:, [ord(" "), ord("\n")]] = is_visible[:, None]
        is_boundary = np.pad(is_boundary, ((0, 0), (0, 128)))
        for token in self.special_ids:
            data = np.frombuffer(token.encode(), np.uint8)
            is_boundary[_latin1_char_per_byte(data)[:-1], data[1:]] = False
        return is_boundary

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each token id, followed by an empty entry for unknown ids."""
        vocab = dict(enumerate(self.merges.spellings))
        vocab |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        return pa.array(
            map(vocab.get, range(max(vocab) + 2), repeat(b"")), pa.large_binary()
        )


class StreamEncoder:
    """Encodes text in chunks of any size, emitting each id once later input cannot change it.

    Between calls it buffers the characters that may still be split differently, and the bytes of
    an incomplete pre-token that fall within the merge list's lookahead.
    """

    def __init__(self, tokenizer: ByteLevelTokenizer):
        self._tokenizer = tokenizer
        self._text = ""
        self._bytes = b""

    @property
    def held(self) -> int:
        """The number of buffered input bytes not yet emitted as ids."""
        return len(self._bytes) + len(self._text.encode())

    def feed(self, chunk: str, last: bool = False) -> list[int]:
        """Consume ``chunk`` and return the newly stable ids. Flush the buffer if ``last``."""
        text, ids, n_consumed = self._text + chunk, [], 0
        stable_end = len(text) if last else len(text) - self._tokenizer.lookahead_chars
        for pretoken in self._tokenizer.pieces(text):
            if n_consumed + len(pretoken) <= stable_end:
                ids += self._close(pretoken)
                n_consumed += len(pretoken)
                continue
            # Keep enough of an incomplete pre-token buffered for the pattern to match it again.
            prefix = pretoken[: max(stable_end - n_consumed - PATTERN_LOOKAHEAD, 0)]
            if prefix and pretoken not in self._tokenizer.special_ids:
                ids += self._extend(prefix)
                n_consumed += len(prefix)
            break
        self._text = text[n_consumed:]
        return ids

    def encode(self, text: str) -> array:
        """Encode a complete text into token ids, one chunk at a time."""
        ids = array("i")
        for end in range(CHUNK_CHARS, len(text) + CHUNK_CHARS, CHUNK_CHARS):
            ids.fromlist(self.feed(text[end - CHUNK_CHARS : end], end >= len(text)))
        return ids

    def _close(self, pretoken: str) -> list[int]:
        if pretoken in self._tokenizer.special_ids:
            return [self._tokenizer.special_ids[pretoken]]
        pretoken_bytes, self._bytes = self._bytes + pretoken.encode(), b""
        return self._tokenizer.merges.apply(pretoken_bytes)

    def _extend(self, prefix: str) -> list[int]:
        merges = self._tokenizer.merges
        pending = self._bytes + prefix.encode()
        stable_ids = []
        for token_id in merges.apply(pending, ends_word=False):
            length = len(merges.spellings[token_id])
            if len(pending) - length < merges.lookahead:
                break
            stable_ids.append(token_id)
            pending = pending[length:]
        self._bytes = pending
        return stable_ids


class StreamDecoder:
    """Decodes ids in chunks of any size, emitting each character once its bytes are complete.

    The only state is an incomplete UTF-8 sequence of at most three bytes. Invalid sequences become
    U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, tokenizer: ByteLevelTokenizer):
        self._spellings = tokenizer.spellings
        self._unfinished = b""

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Consume ``ids`` and return the completed characters. Flush the buffer if ``last``."""
        indices = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self._spellings) - 1
        )
        data = (
            self._unfinished
            + to_ragged_bytes(self._spellings.take(indices)).values.tobytes()
        )
        text, n_consumed = codecs.utf_8_decode(data, "replace", last)
        self._unfinished = data[n_consumed:]
        return text

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids, one chunk at a time."""
        return "".join(
            self.feed(ids[start : start + CHUNK_IDS], start + CHUNK_IDS >= len(ids))
            for start in range(0, len(ids), CHUNK_IDS)
        )


def _latin1_char_per_byte(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the Latin-1 character that ends at that byte.

    Any other character maps to a space if it could be whitespace, and otherwise to a placeholder
    symbol.
    """
    char_codes = data.astype(np.uint16)
    non_ascii = np.flatnonzero(data >= 0x80)
    prev_bytes = data[non_ascii - 1]
    placeholders = np.where(
        np.isin(prev_bytes, MULTIBYTE_SPACE_BYTES), ord(" "), ord("¤")
    )
    char_codes[non_ascii] = np.where(
        prev_bytes == LATIN_LEAD_BYTE, char_codes[non_ascii] + 0x40, placeholders
    )
    return char_codes


class BatchEncoder(dict[bytes, bytes]):
    """Encodes batches of texts, with a bounded cache of the ids of recent words.

    The streaming encoder carries no state across a guaranteed pre-token boundary, so its output
    between two such boundaries depends only on the bytes in between and is safe to cache.
    """

    def __init__(self, tokenizer: ByteLevelTokenizer):
        super().__init__()
        self._encoder = StreamEncoder(tokenizer)
        self._sure_cuts = tokenizer.sure_cuts.ravel()
        self._older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = (
            self._older.pop(word, None) or self._encoder.encode(word.decode()).tobytes()
        )
        if len(word) <= MAX_CACHED_WORD_BYTES:
            if len(self) >= MAX_CACHED_WORDS:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        data, text_starts = to_ragged_bytes(texts)
        word_ends = (
            np.flatnonzero(
                self._sure_cuts.take(_latin1_char_per_byte(data)[:-1] << 8 | data[1:])
            )
            + 1
        )
        boundaries = np.sort(np.concatenate((word_ends, text_starts)), kind="stable")
        words = to_binary_array(Ragged(data, boundaries)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary())
        ids, word_starts = to_ragged_bytes(encoded.take(words.indices))
        return Ragged(
            ids.view(np.int32),
            word_starts[np.searchsorted(boundaries, text_starts)] // 4,
        )


@lru_cache(maxsize=1)
def parsed_tokenizer(description: str) -> ByteLevelTokenizer:
    """Parse a tokenizer from its JSON definition, cached per process."""
    return ByteLevelTokenizer(description)


@lru_cache(maxsize=1)
def batch_encoder(description: str) -> BatchEncoder:
    """Return the cached encoder shared by all tasks in this process."""
    return BatchEncoder(parsed_tokenizer(description))


def _encode_batch(description: str, texts: pa.Array) -> pa.ListArray:
    ids = batch_encoder(description).encode(texts)
    return pa.ListArray.from_arrays(ids.offsets.astype(np.int32), ids.values)


def _decode_batch(description: str, id_lists: pa.ListArray) -> pa.Array:
    decoder = StreamDecoder(parsed_tokenizer(description))
    offsets = id_lists.offsets.to_numpy()
    sequences = Ragged(
        id_lists.flatten().fill_null(-1).to_numpy(), offsets - offsets[0]
    ).runs()
    return pa.array(list(map(decoder.decode, sequences)), pa.string())


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``. Does not shuffle.

    Special tokens in the text map to their ids, and no extra ids are inserted. Null or empty text
    produces an empty array. Rows are encoded independently, so null document ids, ties and
    duplicate rows have no effect. Empty input produces no rows, and an existing ``ids`` column is
    overwritten.
    """
    encode = partial(_encode_batch, read_tokenizer(tokenizer_file))
    return compute_once(
        docs, "ids", map_texts(docs.sparkSession, encode, "text", "array<int>")
    )


def decode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``, including special tokens. Does not shuffle.

    A null or empty array decodes to an empty string, and null or unknown ids are skipped. Duplicate
    rows are kept, empty input produces no rows, and an existing ``text`` column is overwritten.
    """
    description = read_tokenizer(tokenizer_file)
    distribute_package(docs.sparkSession)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_lists = batch.fill_null([])
            for batch_slice in iter_slices(
                id_lists, 4 * id_lists.value_lengths().to_numpy()
            ):
                yield _decode_batch(description, batch_slice)

    return compute_once(docs, "text", decode("ids"))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``round_trip`` struct with the token ``ids`` and the ``text`` decoded from them.

    Uses one Python worker per task, whereas chaining ``encode_documents`` and ``decode_documents``
    uses two.
    """
    description = read_tokenizer(tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(description, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_batch(description, ids)], ["ids", "text"]
        )

    round_trip = map_texts(
        docs.sparkSession,
        round_trip_batch,
        "text",
        "struct<ids: array<int>, text: string>",
    )
    return compute_once(docs, "round_trip", round_trip)
