"""Array-backed SentencePiece BPE model with vectorized merging and BPE-dropout.

SentencePiece keeps a priority queue of adjacent pairs that form a piece, and merges the best one
(leftmost on ties) until the queue is empty. With dropout (Provilkov, Emelianenko and Voita, 2020), a
popped pair may be discarded instead. Here that is decided by a hash of the text's key, the pair's
position and the pair itself, so the result is independent of batching, tasks and retries.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from forecourt.llm.arrays import (
    MIX_FIRST,
    MIX_SECOND,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from forecourt.llm.text import code_points

SPACE_MARK = "▁"

# Sentinel symbols for an out-of-vocabulary character and an empty position.
UNKNOWN, NOTHING = -1, -2

# A queue entry packs the rank in the high bits and the position in the low bits, so the minimum merges next.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_ENTRY = 1 << 62

# Runs of mergeable characters longer than this use a per-run heap instead of the vectorized path.
LONGEST_IN_STEP = 48

SAMPLE_TEXT = "  Re-encoding ﬁne\ttext:  1234 naïve words\nand 龘 🂡 "


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary and its merge rules.

    ``pairs`` maps two symbols to a rule, which has a rank and a merged piece. Characters that are adjacent
    only inside longer pieces have an unranked rule. No piece can span a pair that has no rule.
    """

    surfaces: pa.Array
    characters: dict[int, int]
    byte_pieces: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def load(cls, file: str | Path) -> "PieceModel":
        """Load a BPE model. It must use byte fallback and no normalization, so that encoding can be lossless."""
        processor = SentencePieceProcessor(model_file=str(file))
        surfaces, ids, byte_pieces = [], {}, {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_pieces[surfaces[-1]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(b"")
            else:
                ids[piece.replace(SPACE_MARK, " ")] = piece_id
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())

        rules = {
            _pair_key(ids[a], ids[b]): NOTHING
            for piece in ids
            for a, b in pairwise(piece)
            if a in ids and b in ids
        }
        for piece, piece_id in ids.items():
            splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            rules.update(
                {
                    _pair_key(ids[a], ids[b]): piece_id
                    for a, b in splits
                    if a in ids and b in ids
                }
            )
        merged = np.array([*rules.values(), NOTHING])
        _, piece_ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(len(surfaces))],
            return_inverse=True,
        )
        model = cls(
            surfaces=pa.array(surfaces, pa.large_binary()),
            characters={
                ord(piece): piece_id
                for piece, piece_id in ids.items()
                if len(piece) == 1
            },
            byte_pieces=np.array(
                [piece_id for _, piece_id in sorted(byte_pieces.items())]
            ),
            pairs=pd.Index(np.fromiter(rules, np.int64)),
            ranks=np.where(
                merged == NOTHING, NO_ENTRY, piece_ranks[merged] << POSITION_BITS
            ),
            merged=merged,
        )
        if len(byte_pieces) != 256 or model.encode([SAMPLE_TEXT], np.zeros(1, int), 0)[
            0
        ].tolist() != processor.encode(SAMPLE_TEXT):
            raise ValueError(
                f"{file} is not a BPE model with byte fallback that leaves text as it is"
            )
        return model

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of piece ids and per-text offsets."""
        # Add SentencePiece's leading space to each text, and an empty position to separate it from the next.
        codepoints, text_offsets = code_points(
            [f" {text}\0" if text else "\0" for text in texts]
        )
        symbol_lookup = np.full(int(codepoints.max()) + 1, UNKNOWN)
        present = np.flatnonzero(np.bincount(codepoints))
        symbol_lookup[present] = [
            self.characters.get(codepoint, UNKNOWN) for codepoint in present.tolist()
        ]
        symbols = symbol_lookup[codepoints]
        symbols[text_offsets[1:] - 1] = NOTHING
        _MergeQueue(
            self, symbols, mix64(concat_ranges(keys, np.diff(text_offsets))), dropout
        ).run()

        positions = np.flatnonzero(symbols != NOTHING)
        ids = symbols[positions]
        lengths = np.ones(len(positions), np.int64)
        oov_idx = np.flatnonzero(ids == UNKNOWN)
        oov_codepoints = codepoints[positions[oov_idx]]
        lengths[oov_idx] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_codepoints, "right"
        )
        ids = np.repeat(ids, lengths)
        ids[ids == UNKNOWN] = self.byte_pieces[
            list(oov_codepoints.tobytes().decode("utf-32-le").encode())
        ]
        return (
            ids.astype(np.int32),
            sizes_to_offsets(lengths)[np.searchsorted(positions, text_offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode piece ids into texts, removing the leading space."""
        data, starts = from_binary_array(self.surfaces.take(ids))
        raw_texts = (
            data[start:end].tobytes() for start, end in pairwise(starts[offsets])
        )
        return [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts]


def _pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    return left * 0x9E3779B1 + right


class _MergeQueue:
    """Merges ``symbols`` in place. They form a linked list, and each merge empties its right position.

    No piece spans two runs of mergeable characters, so runs are processed independently. All short
    runs process their next entry together in one vectorized step.
    """

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ):
        self.model = model
        self.symbols = symbols
        self.place_keys = position_keys
        self.skip_below = int(dropout * (1 << 32))
        positions = np.arange(len(symbols))
        self.after = positions + 1
        self.before = np.roll(positions, 1)
        self.rules = model.pairs.get_indexer(_pair_key(symbols, np.roll(symbols, -1)))
        self.entries = model.ranks[self.rules] + positions

    def run(self) -> None:
        ends = np.flatnonzero(self.rules < 0)
        starts = np.append(0, ends[:-1] + 1)
        is_long = ends - starts > LONGEST_IN_STEP
        for start, end in zip(starts[is_long], ends[is_long]):
            self._run_heap(self.entries[start:end])
        runs = np.stack([starts, ends], axis=1)[~is_long & (starts < ends)]
        while len(runs):
            min_entries = np.minimum.reduceat(self.entries, runs.ravel())[::2]
            active = np.flatnonzero(min_entries < NO_ENTRY)
            self._take(min_entries[active] & POSITION_MASK)
            runs = runs.take(active, axis=0)

    def _is_kept(
        self, position_keys: int | np.ndarray, rules: int | np.ndarray
    ) -> bool | np.ndarray:
        return (
            (position_keys ^ rules * MIX_FIRST) * MIX_SECOND >> 32
        ) & 0xFFFFFFFF >= self.skip_below

    def _take(self, left: np.ndarray) -> None:
        self.entries[left] = NO_ENTRY
        left = left[
            self._is_kept(self.place_keys[left], self.rules[left].view(np.uint64))
        ]
        right = self.after[left]
        following = self.after[right]
        preceding = self.before[left]
        pieces = self.model.merged[self.rules[left]]
        self.symbols[left], self.symbols[right], self.entries[right] = (
            pieces,
            NOTHING,
            NO_ENTRY,
        )
        self.after[left], self.before[following] = following, left
        self._propose(left, _pair_key(pieces, self.symbols[following]))
        self._propose(preceding, _pair_key(self.symbols[preceding], pieces))

    def _propose(self, positions: np.ndarray, pairs: np.ndarray) -> None:
        self.rules[positions] = rules = self.model.pairs.get_indexer(pairs)
        self.entries[positions] = self.model.ranks[rules] + positions

    def _run_heap(self, entries: np.ndarray) -> None:
        model, symbols = self.model, self.symbols
        heap = np.sort(entries[entries < NO_ENTRY]).tolist()
        while heap:
            entry = heapq.heappop(heap)
            left = entry & POSITION_MASK
            if self.entries[left] != entry:
                continue
            self.entries[left] = NO_ENTRY
            if not self._is_kept(self.place_keys.item(left), self.rules.item(left)):
                continue
            right = self.after[left]
            following = self.after[right]
            symbols[left], symbols[right], self.entries[right] = (
                model.merged[self.rules[left]],
                NOTHING,
                NO_ENTRY,
            )
            self.after[left], self.before[following] = following, left
            for pos, next_pos in ((left, following), (self.before.item(left), left)):
                pair = _pair_key(symbols.item(pos), symbols.item(next_pos))
                self.rules[pos] = rule = (
                    model.pairs.get_loc(pair) if pair in model.pairs else -1
                )
                self.entries[pos] = entry = model.ranks.item(rule) + pos
                if entry < NO_ENTRY:
                    heapq.heappush(heap, entry)
