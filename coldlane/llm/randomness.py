"""Column expressions that test whether a token could be uniformly random in its encoding."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    exp,
    greatest,
    instr,
    least,
    lit,
    octet_length,
    replace,
    size,
    split,
    sqrt,
    transform,
    when,
)

from coldlane.llm.columns import let, map_sliding_windows, array_sum

# Token regex and alphabet for each encoding, most specific first. Single-case tokens without digits
# are treated as base 62. That alphabet puts the digits between the two cases so that the runs test,
# which splits the alphabet in half, detects how rarely words and identifiers change case.
_BASE_62 = ascii_uppercase + digits + ascii_lowercase
_ENCODINGS = {
    "[0-9]+": digits,
    "[0-9a-f]+": digits + "abcdef",
    "[0-9A-F]+": digits + "ABCDEF",
    "[A-Z]*+[2-7][A-Z2-7]*": ascii_uppercase + "234567",
    "[A-Z]*+[0-9][A-Z0-9]*": digits + ascii_uppercase,
    "[a-z]*+[0-9][a-z0-9]*": digits + ascii_lowercase,
    "[A-Za-z0-9]+": _BASE_62,
    "[A-Za-z0-9+/]+": _BASE_62 + "+/",
    "[A-Za-z0-9_-]+": _BASE_62 + "-_",
    "[A-Za-z0-9+/_-]+": _BASE_62 + "+/-_",
}


def randomness_p_value(token: Column) -> Column:
    """Return the p-value for the null hypothesis that the token is uniformly random in its encoding.

    This is the minimum p-value of the three tests, multiplied by three (a Bonferroni correction,
    since the tests are not independent).
    """

    def run_tests(alphabet: Column, values: Column) -> Column:
        radix = octet_length(alphabet)
        length = size(values).cast("double")
        p_values = (
            _uniformity_test(token, alphabet, radix, length),
            _runs_test(values, radix, length),
            _serial_correlation_test(values, radix, length),
        )
        return least(len(p_values) * least(*p_values), lit(1.0))

    def decode_and_test(alphabet: Column) -> Column:
        values = transform(split(token, ""), lambda symbol: instr(alphabet, symbol) - 1)
        return let(values, lambda decoded: run_tests(alphabet, decoded))

    matching_alphabets = (
        when(token.rlike(f"^{pattern}$"), symbols)
        for pattern, symbols in _ENCODINGS.items()
    )
    return let(coalesce(*matching_alphabets), decode_and_test)


def _uniformity_test(
    token: Column, alphabet: Column, radix: Column, length: Column
) -> Column:
    """Return the p-value of Pearson's chi-squared test for uniform symbol frequencies.

    Most tokens are shorter than their alphabet, which skews the statistic. To correct for this, its
    exact variance and skewness are matched to a chi-squared distribution, whose tail is computed
    with the Wilson-Hilferty approximation.
    """
    counts = transform(
        split(alphabet, ""),
        lambda symbol: length - octet_length(replace(token, symbol)),
    )
    statistic = (
        array_sum(counts, lambda count: (count * count).cast("long")) * radix / length
        - length
    )
    variance = 2 * (radix - 1) * (length - 1) / length
    skewness = 2 * (2 * length + radix - 6) / length / sqrt(variance)
    standardized = (statistic - (radix - 1)) / sqrt(variance)
    z_score = let(
        skewness,
        lambda skew: 6 / skew * (cbrt(1 + skew * standardized / 2) - 1) + skew / 6,
    )
    return _normal_upper_tail(z_score)


def _runs_test(values: Column, radix: Column, length: Column) -> Column:
    """Return the two-sided p-value of a runs test on transitions between the alphabet's halves."""
    transitions = map_sliding_windows(
        values, 2, lambda a, b: ((2 * a < radix) != (2 * b < radix)).cast("int")
    )
    return 2 * _normal_upper_tail(
        (F.abs(2 * array_sum(transitions) - (length - 1)) - 1) / sqrt(length - 1)
    )


def _serial_correlation_test(values: Column, radix: Column, length: Column) -> Column:
    """Return the two-sided p-value of a test for lag-1 autocorrelation of symbol values."""
    products = map_sliding_windows(
        values, 2, lambda a, b: (2 * a - radix + 1) * (2 * b - radix + 1)
    )
    return 2 * _normal_upper_tail(
        3 * F.abs(array_sum(products)) / (radix * radix - 1) / sqrt(length - 1)
    )


def _normal_upper_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.3% (Börjesson and Sundberg, 1979).

    Negative inputs are clamped to zero, giving about 0.5.
    """
    return let(
        greatest(z_score, lit(0.0)),
        lambda z: exp(-z * z / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * z + 0.339 * sqrt(z * z + 5.51)),
    )
