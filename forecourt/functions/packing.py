"""Bit packing of small integer codes to reduce row size in hash tables and shuffles."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from forecourt.functions.columns import quoted

WORD_BITS = 63


def pack_codes(
    cardinalities: Mapping[str, int],
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return expressions that pack the codes into as many bigints as needed, and expressions that unpack them.

    Each code must be null or an integer in ``[0, cardinality)``.
    """
    words, unpack_exprs, shift = [[]], {}, 0
    for name, cardinality in cardinalities.items():
        n_bits = cardinality.bit_length()
        if shift + n_bits > WORD_BITS:
            words, shift = [*words, []], 0
        words[-1].append(f"shiftleft(coalesce({quoted(name)} + 1L, 0L), {shift})")
        unpack_exprs[name] = expr(
            f"int(nullif(shiftright(_word_{len(words) - 1}, {shift}) & {2**n_bits - 1}, 0) - 1)"
        )
        shift += n_bits
    return {
        f"_word_{index}": expr(" | ".join(parts)) for index, parts in enumerate(words)
    }, unpack_exprs
