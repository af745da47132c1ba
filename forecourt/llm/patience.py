"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the position pairs of matching words, increasing in both sequences.

    Words that occur exactly once on each side are anchors, and their longest common subsequence is kept.
    The gaps between anchors are aligned the same way, since other words become unique within a gap.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, tmpl_lo, tmpl_hi = gaps.pop()
        # Extend matches into the gap from the anchors on either side.
        while (
            0 < text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and text[text_lo] == template[tmpl_lo]
        ):
            pairs.append((text_lo, tmpl_lo))
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
        while (
            text_lo < text_hi < len(text)
            and tmpl_lo < tmpl_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            pairs.append((text_hi, tmpl_hi))
        if (
            text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and (
                anchors := _find_anchors(
                    text, range(text_lo, text_hi), template, range(tmpl_lo, tmpl_hi)
                )
            )
        ):
            pairs += anchors
            for (text_prev, tmpl_prev), (text_next, tmpl_next) in zip(
                [(text_lo - 1, tmpl_lo - 1), *anchors], [*anchors, (text_hi, tmpl_hi)]
            ):
                gaps.append((text_prev + 1, text_next, tmpl_prev + 1, tmpl_next))
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, top_pairs, predecessors = [], [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        predecessors[pair] = top_pairs[pile - 1] if pile else None
        pile_tops[pile : pile + 1], top_pairs[pile : pile + 1] = [pair[1]], [pair]
    subsequence = top_pairs[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _find_anchors(
    text: Sequence, text_range: range, template: Sequence, tmpl_range: range
) -> list[Pair]:
    text_index = _positions_by_word(text, text_range)
    tmpl_index = _positions_by_word(template, tmpl_range)
    common = [
        (text_hits, tmpl_index[word])
        for word, text_hits in text_index.items()
        if word in tmpl_index
    ]
    unique = [
        (text_hits[0], tmpl_hits[0])
        for text_hits, tmpl_hits in common
        if len(text_hits) == len(tmpl_hits) == 1
    ]
    if unique or not common:
        return longest_increasing_subsequence(unique)

    def count_matches(pair: Pair) -> int:
        shift = pair[0] - pair[1]
        return sum(
            pos + shift in text_range and text[pos + shift] == template[pos]
            for pos in tmpl_range
        )

    # Repetitive text may have no unique word. Anchor on the rarest one, at the offset with the most matches.
    text_hits, tmpl_hits = min(common, key=lambda hits: (len(hits[1]), len(hits[0])))
    return [max(((pos, tmpl_hits[0]) for pos in text_hits), key=count_matches)]


def _positions_by_word(words: Sequence, indices: range) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for pos in indices:
        positions[words[pos]].append(pos)
    return positions
