"""Recompression (Jeż, 2015), used to select a representative symbol for each token window.

Each round replaces every run of equal symbols with one symbol, partitions the symbols into left and
right sets, and replaces every adjacent left-right pair. Symbol names and sides are derived from
content hashes, so all tasks agree on them without sharing a dictionary.

Identical passages are parsed identically except near their boundaries. To bound that effect, each
symbol tracks its *context*: a token range sufficient to produce the symbol wherever it occurs.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from platemap.llm.arrays import mix64, find_runs

_UNBOUNDED_CONTEXT = 1 << 30


class Symbols(NamedTuple):
    """Symbols that cover the tokens ``[start, end)`` and have the context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column.take(indices) for column in self))


def recompress(tokens: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield the hashed ``tokens``, then each step's new symbols whose context fits in ``width``."""
    # Pad both ends with a sentinel token whose context is too wide for any window.
    tokens = np.pad(tokens, 1)
    positions = np.arange(-1, len(tokens) - 1, dtype=np.int32)
    symbols = Symbols(tokens, positions, positions + 1, positions.copy(), positions + 1)
    symbols.low[[0, -1]] = -_UNBOUNDED_CONTEXT
    yield _filter_by_context_width(symbols, width)
    for round_index in count():
        symbols, new_symbols = _compress_runs(symbols, tokens)
        yield _filter_by_context_width(new_symbols, width)
        symbols, new_symbols = _compress_pairs(symbols, round_index)
        yield _filter_by_context_width(new_symbols, width)
        if (symbols.high - symbols.low).min() > width:
            return


def window_symbols(tokens: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the longest symbol whose context fits in each window of ``width`` tokens.

    Returns a symbol occurrence index for each window start, and the names of all occurrences.
    Identical windows map to different occurrences with the same name.
    """
    levels = list(recompress(tokens, width))
    name, start, end, low, high = (np.concatenate(column) for column in zip(*levels))
    length = np.minimum(end - start, 255).astype(np.uint64)
    priority = length << 56 | name >> 40 << 32 | np.arange(len(name), dtype=np.uint64)

    # A symbol is eligible for the windows from ``first_window`` to ``low``. Cover that range with
    # two power-of-two intervals, as in a sparse table.
    first_window = np.maximum(high - width, 0)
    powers = np.frexp(low - first_window + 1)[1] - 1
    best = np.zeros(len(tokens), np.uint64)
    for power in reversed(range(width.bit_length())):
        size = 1 << power
        indices = np.flatnonzero(powers == power)
        best[size:] = np.maximum(best[size:], best[:-size])
        np.maximum.at(best, first_window[indices], priority[indices])
        np.maximum.at(best, low[indices] - size + 1, priority[indices])
    return (best & 0xFFFFFFFF).view(np.int64), name


def _compress_runs(
    symbols: Symbols, padded_tokens: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Collapse runs of equal symbols, returning the full sequence and the new symbols."""
    name, start, end, low, high = symbols
    # One extra token of context proves that a neighbour is different, unless both symbols have the
    # same boundary token. In that case the context must include the neighbour's context.
    extended = Symbols(
        name, start, end, np.minimum(low, start - 1), np.maximum(high, end + 1)
    )
    first_token = padded_tokens.take(start + 1)
    last_token = padded_tokens.take(end)
    ambiguous = np.flatnonzero(first_token[1:] == first_token[:-1])
    _extend_context(extended, ambiguous, symbols, ambiguous + 1)
    ambiguous = np.flatnonzero(last_token[1:] == last_token[:-1])
    _extend_context(extended, ambiguous + 1, symbols, ambiguous)

    run_starts, run_lengths = find_runs(name)
    merged = extended.take(run_starts)
    long_runs = np.flatnonzero(run_lengths > 1)
    bounds = np.column_stack(
        [run_starts[long_runs], run_starts[long_runs] + run_lengths[long_runs]]
    ).ravel()
    merged.name[long_runs] = mix64(
        merged.name[long_runs] + run_lengths[long_runs].view(np.uint64)
    )
    merged.end[long_runs] = end[bounds[1::2] - 1]
    merged.low[long_runs] = np.minimum.reduceat(np.pad(extended.low, (0, 1)), bounds)[
        ::2
    ]
    merged.high[long_runs] = np.maximum.reduceat(np.pad(extended.high, (0, 1)), bounds)[
        ::2
    ]
    return merged, merged.take(long_runs)


def _compress_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, Symbols]:
    """Merge this round's left-right pairs, returning the full sequence and the new symbols."""
    name, start, end, low, high = symbols
    is_left = mix64(name + np.uint64(round_index << 32)) >> 63 == 0
    neighbours = np.arange(len(name)) + 2 * is_left - 1
    low = np.minimum(low, low.take(neighbours, mode="clip"))
    high = np.maximum(high, high.take(neighbours, mode="clip"))

    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    paired = Symbols(name.copy(), start, end.copy(), low, high)
    paired.name[pair_starts], paired.end[pair_starts] = (
        mix64(mix64(name[pair_starts]) + name[pair_starts + 1]),
        end[pair_starts + 1],
    )
    return paired.take(np.delete(np.arange(len(name)), pair_starts + 1)), paired.take(
        pair_starts
    )


def _extend_context(
    target: Symbols, indices: np.ndarray, source: Symbols, source_indices: np.ndarray
) -> None:
    target.low[indices] = np.minimum(target.low[indices], source.low[source_indices])
    target.high[indices] = np.maximum(target.high[indices], source.high[source_indices])


def _filter_by_context_width(symbols: Symbols, width: int) -> Symbols:
    return symbols.take(np.flatnonzero(symbols.high - symbols.low <= width))
