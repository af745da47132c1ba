"""License detection by patience alignment of documents against license templates."""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from forecourt.llm.arrays import sizes_to_offsets, segment_ids
from forecourt.llm.corpus import Corpus, with_arrow_columns
from forecourt.llm.license_texts import SPELLING_VARIANTS, TEMPLATES, LicenseTemplate
from forecourt.llm.patience import align
from forecourt.llm.text import SPACE, Words, text_bytes

LICENSE_MATCHES_SCHEMA = "licenses array<struct<license: string, terms: string, coverage: double, start: bigint, end: bigint>>"

# Lowercases A-Z and maps non-alphanumeric ASCII to a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

# The number of consecutive extra words allowed in a match is a quarter of the template length, clamped to this range.
MIN_GAP, MAX_GAP = 1, 25


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
    text: str = "text",
) -> DataFrame:
    """Add the ``licenses`` found in each full text, best first, plus the top match's ``license`` and ``coverage``.

    Coverage is the fraction of a template's words matched in order and close together, ignoring case
    and punctuation. Each match holds the license, its ``terms``, its coverage and its ``start`` and
    ``end`` offsets in code points. Among matches that overlap or share a license, the one with the
    highest score (matched words minus missing words) is kept; ties go to the earlier match.

    Texts with no match, including null and empty texts, get an empty list, a null license and coverage
    0. Duplicate rows get the same result, and empty input gives empty output. Existing output columns
    are overwritten, and other columns pass through.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The least coverage must be above 0 and at most 1")
    corpus = Corpus(docs, text)
    scanned_df = with_arrow_columns(
        corpus.rows,
        _LicenseScanner(templates, min_coverage).scan,
        ["text"],
        LICENSE_MATCHES_SCHEMA,
    )
    best = get("licenses", 0)
    result_df = scanned_df.withColumns(
        {"license": best["license"], "coverage": coalesce(best["coverage"], lit(0.0))}
    )
    return corpus.restore(result_df, "license", "coverage", "licenses")


class _LicenseMatch(NamedTuple):
    deficit: int
    first_word: int
    last_word: int
    template: int
    coverage: float


class _LicenseScanner:
    """Matches texts against templates encoded as token IDs. Out-of-vocabulary words are encoded as -1."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self.templates = list(templates)
        tokenized = [
            _normalize_words(pa.array(re.split(r"[\[\]]", template.wording)))
            for template in templates
        ]
        if not tokenized or not all(len(words.starts) for words in tokenized):
            raise ValueError("Give at least one template, and none without words")
        base_vocab = pd.Index(
            np.unique(np.concatenate([words.hashes() for words in tokenized]))
        )
        self.wordings = [base_vocab.get_indexer(words.hashes()) for words in tokenized]
        self.required = [
            np.flatnonzero(segment_ids(words.counts) % 2) for words in tokenized
        ]
        self.needed = np.array(
            [
                math.ceil(min_coverage * len(token_ids) - 1e-9)
                for token_ids in self.wordings
            ]
        )
        self.counts = np.stack(
            [
                np.bincount(token_ids, minlength=len(base_vocab))
                for token_ids in self.wordings
            ]
        )

        variants, canonical = (
            _normalize_words(pa.array(side)).hashes()
            for side in zip(*SPELLING_VARIANTS.items())
        )
        is_new = base_vocab.get_indexer(variants) < 0
        self.vocabulary = base_vocab.append(pd.Index(variants[is_new]))
        self.numbers = np.concatenate(
            [
                np.arange(len(base_vocab)),
                base_vocab.get_indexer(canonical[is_new]),
                [-1],
            ]
        )

    def scan(self, texts: pa.Array) -> list[list]:
        words = _normalize_words(texts)
        token_ids = self.numbers[self.vocabulary.get_indexer(words.hashes())]
        row_matches = [[] for _ in range(len(texts))]
        for row, template_id in self._possible(token_ids, words.counts):
            row_matches[row] += self._aligned(
                token_ids[words.offsets[row] : words.offsets[row + 1]], template_id
            )
        data, _ = text_bytes(texts)
        return [
            [
                self._described(matches, words, row, data) if matches else []
                for row, matches in enumerate(row_matches)
            ]
        ]

    def _possible(
        self, token_ids: np.ndarray, n_words: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate (row, template) index pairs by bag-of-words overlap, an upper bound on any alignment."""
        vocab_size = self.counts.shape[1]
        flat_indices = (segment_ids(n_words) * vocab_size + token_ids)[token_ids >= 0]
        counts = np.bincount(flat_indices, minlength=len(n_words) * vocab_size).reshape(
            -1, vocab_size
        )
        for template_id, template_tokens in enumerate(self.wordings):
            rows = np.flatnonzero(
                counts[:, template_tokens[self.required[template_id]]].all(axis=1)
            )
            meets_coverage = (
                np.minimum(counts[rows], self.counts[template_id]).sum(axis=1)
                >= self.needed[template_id]
            )
            yield from ((row, template_id) for row in rows[meets_coverage])

    def _aligned(self, token_ids: np.ndarray, template_id: int) -> set[_LicenseMatch]:
        template_tokens = self.wordings[template_id].tolist()
        matches = set()
        max_gap = min(max(len(template_tokens) // 4, MIN_GAP), MAX_GAP)
        for start, stop in self._stretches(token_ids, template_id, max_gap):
            pairs = align(token_ids[start:stop].tolist(), template_tokens)
            shifts = [text_pos - template_pos for text_pos, template_pos in pairs]
            breaks = [
                i for i in range(1, len(pairs)) if shifts[i] - shifts[i - 1] > max_gap
            ]
            for low, high in pairwise([0, *breaks, len(pairs)]):
                matched = {template_pos for _, template_pos in pairs[low:high]}
                if len(matched) >= self.needed[template_id] and matched.issuperset(
                    self.required[template_id]
                ):
                    span = start + pairs[low][0], start + pairs[high - 1][0]
                    deficit = len(template_tokens) - 2 * len(matched)
                    coverage = len(matched) / len(template_tokens)
                    matches.add(_LicenseMatch(deficit, *span, template_id, coverage))
        return matches

    def _stretches(
        self, token_ids: np.ndarray, template_id: int, max_gap: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans with enough template words close together, splitting long spans into overlapping windows."""
        hits = np.flatnonzero(np.append(self.counts[template_id], 0)[token_ids])
        length = len(self.wordings[template_id])
        offsets = np.concatenate(
            [[0], np.flatnonzero(np.diff(hits) > 2 * max_gap + 1) + 1, [len(hits)]]
        )
        for run in np.flatnonzero(np.diff(offsets) >= self.needed[template_id]):
            run_start = int(hits[offsets[run]])
            run_end = int(hits[offsets[run + 1] - 1]) + 1
            for start in range(
                run_start, max(run_start + 1, run_end - 2 * length), length
            ):
                yield start, min(start + 3 * length, run_end)

    def _described(
        self, matches: list[_LicenseMatch], words: Words, row: int, data: np.ndarray
    ) -> list[tuple]:
        byte_start = words.bounds[row]
        word_start = words.offsets[row]
        char_offsets = sizes_to_offsets(
            data[byte_start : words.bounds[row + 1]] & 0xC0 != 0x80
        )
        covered = np.zeros(words.offsets[row + 1] - word_start, bool)
        best_by_license = {}
        for match in sorted(matches):
            span = covered[match.first_word : match.last_word + 1]
            template = self.templates[match.template]
            if not span.any():
                span[:] = True
                bounds = np.array(
                    [
                        words.starts[word_start + match.first_word],
                        words.ends[word_start + match.last_word],
                    ]
                )
                record = (
                    template.license,
                    template.terms,
                    match.coverage,
                    *char_offsets[bounds - byte_start].tolist(),
                )
                best_by_license.setdefault(template.license, record)
        return list(best_by_license.values())


def _normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts, lowercasing A-Z and dropping punctuation, including U+0080-U+00BF and U+2000-U+203F."""
    data, bounds = text_bytes(texts)
    normalized = np.frombuffer(bytearray(data).translate(NORMALIZATION_TABLE), np.uint8)
    two_byte = np.flatnonzero(normalized == 0xC2)
    three_byte = np.flatnonzero(normalized == 0xE2)
    three_byte = three_byte[normalized[three_byte + 1] == 0x80]
    normalized[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = SPACE
    return Words.within(normalized, bounds)
