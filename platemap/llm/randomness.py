"""Statistical randomness tests for strings, with false discovery rate (FDR) control.

The tests are vectorized over many strings. ``values`` holds the concatenated characters, each
encoded as an index into an alphabet of ``radix`` symbols, and ``sizes`` holds the string lengths.
Each test returns one p-value per string, under the null hypothesis that its characters were drawn
uniformly from that alphabet.
"""

import math

import numpy as np

from platemap.llm.arrays import sizes_to_offsets, concat_ranges, find_runs

# Lags for the serial correlation test. Strings must be longer than the largest lag.
LAGS = (1, 2)


def uniformity_test(values: np.ndarray, sizes: np.ndarray, radix: int) -> np.ndarray:
    """Test that all symbols are equally frequent, using Pearson's chi-squared test.

    Keys are short relative to their alphabet size, which skews the statistic. The p-value therefore
    comes from a chi-squared distribution with matching variance and skewness, evaluated with the
    Wilson-Hilferty cube root approximation.
    """
    string_indices = np.repeat(np.arange(len(sizes)), sizes)
    cells, counts = np.unique(string_indices * radix + values, return_counts=True)
    statistic = np.bincount(cells // radix, counts**2.0) * radix / sizes - sizes
    variance = 2 * (radix - 1) * (1 - 1 / sizes)
    third_moment = 2 * variance * (radix + 2 * sizes - 6) / sizes
    dof = 8 * variance**3 / third_moment**2
    ratio = 1 + (statistic - (radix - 1)) * np.sqrt(2 / (dof * variance))
    cbrt_variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (np.cbrt(ratio) - 1 + cbrt_variance) / np.sqrt(cbrt_variance)
    )


def runs_test(values: np.ndarray, sizes: np.ndarray, radix: int) -> np.ndarray:
    """Test that adjacent symbols switch between the alphabet's two halves with probability 1/2."""
    in_upper_half = values >= radix / 2
    transitions = sum_lagged_pairs(in_upper_half[1:] != in_upper_half[:-1], sizes)
    deviation = np.maximum(np.abs(2 * transitions - (sizes - 1)) - 1, 0)
    return 2 * _normal_upper_tail(deviation / np.sqrt(sizes - 1))


def serial_correlation_test(
    values: np.ndarray, sizes: np.ndarray, radix: int
) -> np.ndarray:
    """Test for autocorrelation at lags 1 and 2, with Bonferroni correction."""
    standardized = (values - (radix - 1) / 2) / math.sqrt((radix**2 - 1) / 12)
    z_scores = [
        np.abs(sum_lagged_pairs(standardized[lag:] * standardized[:-lag], sizes, lag))
        / np.sqrt(sizes - lag)
        for lag in LAGS
    ]
    return 2 * len(LAGS) * _normal_upper_tail(np.max(z_scores, axis=0))


def combined_randomness_test(
    values: np.ndarray, sizes: np.ndarray, radix: int
) -> np.ndarray:
    """Combine the three tests into one p-value per string using Simes' method."""
    tests = (uniformity_test, runs_test, serial_correlation_test)
    sorted_p_values = np.sort([test(values, sizes, radix) for test in tests], axis=0)
    return (sorted_p_values * len(tests) / np.arange(1, len(tests) + 1)[:, None]).min(
        axis=0
    )


def weighted_benjamini_hochberg(
    p_values: np.ndarray, weights: np.ndarray, families: np.ndarray, fdr: float
) -> np.ndarray:
    """Return a mask of hypotheses to reject, keeping each family's FDR at or below ``fdr``.

    Implements the weighted Benjamini-Hochberg procedure (Genovese, Roeder and Wasserman, 2006).
    """
    adjusted = p_values * np.bincount(families, weights)[families] / weights
    order = np.lexsort((adjusted, families))
    _, family_sizes = find_runs(families[order])
    below_threshold = order[adjusted[order] <= fdr * concat_ranges(1, family_sizes)]
    cutoffs = np.full(families.max(initial=0) + 1, -1.0)
    np.maximum.at(cutoffs, families[below_threshold], adjusted[below_threshold])
    return adjusted <= cutoffs[families]


def sum_lagged_pairs(
    pair_values: np.ndarray, sizes: np.ndarray, lag: int = 1
) -> np.ndarray:
    """Sum the values of character pairs ``lag`` apart per string, excluding cross-string pairs."""
    offsets = sizes_to_offsets(sizes)
    pair_values = np.append(pair_values, np.zeros(lag))
    pair_values[offsets[1:, None] - np.arange(1, lag + 1)] = 0
    return np.add.reduceat(pair_values, offsets[:-1])


def _normal_upper_tail(z_scores: np.ndarray) -> np.ndarray:
    return (
        np.fromiter(map(math.erfc, z_scores / math.sqrt(2)), float, len(z_scores)) / 2
    )
