"""Detect license notices anywhere in a document, using MinHash LSH over sliding windows.

Templates are grouped by length. For each group, a text is split into windows that are twice the
template length and overlap by half, so any occurrence fits in a single window. A window and a
template that collide in a band form a candidate pair, which is verified by computing the exact
fraction of the template's shingles in the window. The containment threshold implies a minimum
Jaccard similarity, which determines how many bands are needed to bound the false negative rate.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort
from pyspark.sql.pandas.types import from_arrow_type

from filmyard.llm.batches import Ragged, map_texts, mix64, hash_shingles, hash_words
from filmyard.llm.license_notices import STANDARD_NOTICES
from filmyard.operators.columns import compute_once

# Every task holds all templates in memory. The full texts of all SPDX licenses fit well within this.
MAX_TEMPLATE_CHARS = 2**24
MIN_STRIDE = 4
FILTER_BITS = 20

MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("first_word", pa.int64()),
            ("end_word", pa.int64()),
            ("license", pa.string()),
            ("containment", pa.float64()),
        ]
    )
)


@dataclass(frozen=True)
class ScanSettings:
    """Match threshold and LSH parameters for a license scan.

    ``containment`` is the minimum fraction of a template's shingles that a window must contain.
    Notices are short relative to their windows, so one row per band meets ``miss_probability`` with
    the fewest hashes. More rows reduce false positive candidates when many templates are similar.
    """

    containment: float = 0.8
    shingle_words: int = 3
    rows_per_band: int = 1
    miss_probability: float = 1e-6

    def bands_for(self, n_shingles: int, window: int) -> int:
        """Return the number of bands needed to meet ``miss_probability`` for this template size."""
        min_overlap = self.containment * n_shingles
        collision_prob = (
            min_overlap / (window + n_shingles - min_overlap)
        ) ** self.rows_per_band
        return math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))


class LicenseTemplate(NamedTuple):
    """A license notice, represented by its distinct shingle hashes."""

    license: str
    shingles: np.ndarray


class LicenseMatch(NamedTuple):
    """A template match spanning the zero-based word range ``[first_word, end_word)`` of a text."""

    first_word: int
    end_word: int
    license: str
    containment: float


def _hash_normalized_words(texts: pa.Array) -> Ragged:
    """Hash lowercased alphanumeric words, so that punctuation and line wrapping are ignored."""
    return hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN ]+", " ")
    )


class TemplateGroup:
    """LSH index of the templates that share a window size of ``2 * stride`` shingles."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], stride: int, settings: ScanSettings
    ):
        self._templates = templates
        self._stride = stride
        self._settings = settings
        n_bands = max(
            settings.bands_for(len(t.shingles), 2 * stride) for t in templates
        )
        seeds = mix64(
            np.arange(1, n_bands * settings.rows_per_band + 1, dtype=np.uint64)
        )
        self._multipliers = (seeds.astype(np.uint32) | 1).reshape(n_bands, -1)
        # Repeating a template's shingles to fill a window does not change its MinHash signature.
        template_windows = np.concatenate(
            [np.resize(t.shingles, 2 * stride) for t in templates]
        )
        self._owners: dict[tuple[int, int], list[int]] = {}
        self._filter = np.zeros(2**FILTER_BITS, bool)
        for band, keys in enumerate(self._band_keys(template_windows)):
            for template_idx, key in enumerate(keys[::2].tolist()):
                self._owners.setdefault((band, key), []).append(template_idx)
                self._filter[key % 2**FILTER_BITS] = True

    def _band_keys(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the window keys for each band. Adjacent windows reuse their shared stride's minimum."""
        strides = np.ascontiguousarray(
            shingles.astype(np.uint32).reshape(-1, self._stride).T
        )
        for multipliers in self._multipliers:
            keys = np.uint32(0)
            for multiplier in multipliers:
                minima = (strides * multiplier).min(axis=0)
                keys = keys * multiplier + np.minimum(minima[:-1], minima[1:])
            yield keys

    def _retrieve(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """Return the candidate (window, template) index pairs that collide in at least one band."""
        candidates = set()
        for band, keys in enumerate(self._band_keys(shingles)):
            windows = np.flatnonzero(self._filter.take(keys & (2**FILTER_BITS - 1)))
            for window, key in zip(windows.tolist(), keys[windows].tolist()):
                candidates.update(
                    (window, idx) for idx in self._owners.get((band, key), ())
                )
        return candidates

    def matches(self, texts: Ragged) -> Iterator[tuple[int, LicenseMatch]]:
        """Yield (text index, match) for each verified match in the shingled texts."""
        n_strides = np.maximum(-(-texts.lengths // self._stride), 2)
        shingles, offsets = texts.padded(n_strides * self._stride, 1)
        for window, template_idx in self._retrieve(shingles):
            start = window * self._stride
            template = self._templates[template_idx]
            text_idx = int(offsets.searchsorted(start, "right")) - 1
            if start + 2 * self._stride > offsets[text_idx + 1]:
                continue
            window_shingles = shingles[start : start + 2 * self._stride]
            shared, indices, _ = np.intersect1d(
                window_shingles, template.shingles, return_indices=True
            )
            containment = len(shared) / len(template.shingles)
            if containment >= self._settings.containment:
                positions = (indices + start - offsets[text_idx]).tolist()
                end_word = max(positions) + self._settings.shingle_words
                yield text_idx, LicenseMatch(
                    min(positions), end_word, template.license, containment
                )


def _build_template_groups(
    notices: Mapping[str, Sequence[str]], settings: ScanSettings
) -> list[TemplateGroup]:
    if (
        sum(len(text) for texts in notices.values() for text in texts)
        > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    by_stride = defaultdict(list)
    for name, texts in notices.items():
        for text in texts:
            words = _hash_normalized_words(pa.array([text]))
            if len(words.values) < settings.shingle_words:
                raise ValueError(f"the template {text!r} is shorter than a shingle")
            shingles = hash_shingles(words, settings.shingle_words).values
            stride = max(MIN_STRIDE, 2 ** len(shingles).bit_length())
            by_stride[stride].append(LicenseTemplate(name, np.unique(shingles)))
    return [
        TemplateGroup(templates, stride, settings)
        for stride, templates in by_stride.items()
    ]


def _resolve_overlapping_matches(matches: set[LicenseMatch]) -> list[LicenseMatch]:
    """Keep only the best of overlapping matches, since related licenses differ in just a few words."""
    overlap_groups: list[list[LicenseMatch]] = []
    group_end = 0
    for match in sorted(matches):
        if match.first_word >= group_end:
            overlap_groups.append([])
        overlap_groups[-1].append(match)
        group_end = max(group_end, match.end_word)

    def dominates(match: LicenseMatch, other: LicenseMatch) -> bool:
        overlaps = (
            match.first_word < other.end_word and other.first_word < match.end_word
        )
        return overlaps and match.containment > other.containment

    return [
        m
        for group in overlap_groups
        for m in group
        if not any(dominates(other, m) for other in group)
    ]


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = STANDARD_NOTICES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add ``license_matches`` (in text order) and ``licenses`` (sorted distinct names) to each row.

    ``notices`` maps each license to its notice templates. A match holds the license name, its
    ``containment`` and its word span, where a word is a run of letters and digits. Overlapping
    matches with equal containment are all reported.

    Texts are never truncated, and a null or empty text has no matches. Rows are scanned
    independently with no shuffle, so null ids and duplicate rows need no special handling. An empty
    table returns no rows, and existing columns with the same names as the added ones are replaced.
    """
    groups = _build_template_groups(notices, settings)

    def scan_batch(texts: pa.Array) -> pa.Array:
        shingles = hash_shingles(_hash_normalized_words(texts), settings.shingle_words)
        matches_by_text: list[set[LicenseMatch]] = [set() for _ in range(len(texts))]
        for group in groups:
            for text_idx, match in group.matches(shingles):
                matches_by_text[text_idx].add(match)
        return pa.array(
            list(map(_resolve_overlapping_matches, matches_by_text)), MATCHES_TYPE
        )

    matches = map_texts(
        docs.sparkSession, scan_batch, "text", from_arrow_type(MATCHES_TYPE)
    )
    license_names = array_sort(array_distinct("license_matches.license"))
    return compute_once(docs, "license_matches", matches).withColumn(
        "licenses", license_names
    )
