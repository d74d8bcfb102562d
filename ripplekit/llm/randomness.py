"""Statistical tests for whether a string was drawn at random from an encoding's alphabet."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

# Alphabets commonly used to encode keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
}

# Per-symbol counts are too sparse in short strings, so uniformity is also tested on these character classes.
_CHAR_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    string.digits + "+/-_",
)

# Each character of a name, path or identifier typically adds at least this much to the combined test statistic.
TYPICAL_DEVIATION = 1.0

# The fraction of truly random strings allowed to fail the combined test.
_SIGNIFICANCE_LEVEL = 1e-3

_SYMBOL_RANKS = {
    name: {symbol: rank for rank, symbol in enumerate(alphabet)}
    for name, alphabet in ENCODINGS.items()
}
_CHAR_CLASS_BY_SYMBOL = {
    symbol: class_id
    for class_id, symbols in enumerate(_CHAR_CLASSES)
    for symbol in symbols
}
_CHAR_CLASS_SIZES = {
    name: Counter(map(_CHAR_CLASS_BY_SYMBOL.get, alphabet))
    for name, alphabet in ENCODINGS.items()
}


@dataclass(frozen=True)
class RandomnessTestResult:
    """Test results for one string. For a random string, the three statistics sum to a chi-squared variable."""

    encoding: str
    length: int
    uniformity: float
    runs: float
    serial_correlation: float
    degrees_of_freedom: int

    @property
    def statistic(self) -> float:
        return self.uniformity + self.runs + self.serial_correlation

    @property
    def p_random(self) -> float:
        """The p-value under the null hypothesis that the string is random (Wilson-Hilferty approximation)."""
        variance = 2 / (9 * self.degrees_of_freedom)
        return _normal_upper_tail(
            ((self.statistic / self.degrees_of_freedom) ** (1 / 3) - 1 + variance)
            / variance**0.5
        )

    @property
    def p_ordinary(self) -> float:
        """An upper bound on the probability that a non-random string scores this low, or 1 if randomness is rejected.

        Passing the tests is not evidence by itself, as short strings pass easily. The statistic of a non-random
        string is non-central chi-squared, with a non-centrality parameter that grows with its length.
        """
        if self.p_random < _SIGNIFICANCE_LEVEL:
            return 1.0
        return _normal_upper_tail(
            math.sqrt(TYPICAL_DEVIATION * self.length) - math.sqrt(self.statistic)
        )


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet covering the token, if any. Numbers and plain words give None."""
    if token.isdigit() or token.isalpha() and (token[1:].islower() or token.isupper()):
        return None
    symbols = set(token)
    return next(
        (name for name, ranks in _SYMBOL_RANKS.items() if symbols <= ranks.keys()), None
    )


def run_randomness_tests(token: str, encoding: str) -> RandomnessTestResult:
    """Run all randomness tests on a token, which must have at least two symbols and be in the given encoding."""
    size = len(ENCODINGS[encoding])
    centred = [_SYMBOL_RANKS[encoding][symbol] - (size - 1) / 2 for symbol in token]
    class_sizes = _CHAR_CLASS_SIZES[encoding]
    uniformity = (
        _char_class_chi_squared(token, class_sizes, size)
        + max(0.0, _symbol_frequency_z_score(token, size)) ** 2
    )
    return RandomnessTestResult(
        encoding,
        len(token),
        uniformity,
        _runs(centred) ** 2,
        _serial_correlation(centred) ** 2,
        len(class_sizes) + 2,
    )


def _char_class_chi_squared(token: str, class_sizes: Counter, size: int) -> float:
    observed = Counter(map(_CHAR_CLASS_BY_SYMBOL.get, token))
    return sum(
        observed[class_id] ** 2 * size / (len(token) * class_size)
        for class_id, class_size in class_sizes.items()
    ) - len(token)


def _symbol_frequency_z_score(token: str, size: int) -> float:
    """Return the z-score of Pearson's chi-squared statistic over symbol frequencies."""
    chi_squared = sum(count**2 for count in Counter(token).values()) * size / len(
        token
    ) - len(token)
    return (chi_squared - (size - 1)) / math.sqrt(2 * (size - 1) * (1 - 1 / len(token)))


def _runs(centred: list[float]) -> float:
    """Return the z-score of the number of runs in the upper and lower halves of the alphabet."""
    in_upper_half = [value > 0 for value in centred]
    n_pairs = len(in_upper_half) - 1
    return (
        2 * sum(map(operator.ne, in_upper_half, in_upper_half[1:])) - n_pairs
    ) / math.sqrt(n_pairs)


def _serial_correlation(values: list[float]) -> float:
    """Return the z-score of the lag-1 autocorrelation. A constant string is treated as fully correlated."""
    mean = sum(values) / len(values)
    deviations = [value - mean for value in values]
    sum_squares = sum(map(operator.mul, deviations, deviations))
    correlation = (
        sum(map(operator.mul, deviations, deviations[1:])) / sum_squares
        if sum_squares
        else 1.0
    )
    return (correlation + 1 / len(values)) * math.sqrt(len(values))


def _normal_upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2
