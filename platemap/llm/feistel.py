"""A keyed Feistel permutation of mixed-radix numbers, using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platemap.llm.columns import let

ROUNDS = 10

# Each round uses one SHA-512 digest, consuming 16 bits per digit of the half it updates.
MAX_DIGITS = 64


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply the permutation for ``key`` to an array of digits, each less than its radix.

    The two halves are the digits at even and odd positions. Each round adds a keyed digest of one
    half to the other, digit by digit modulo the radix, so every digit stays in range.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        def shift_digit(digest: Column, digit: Column, pos: Column) -> Column:
            bits = F.substring(digest, F.shiftright(pos, 1) * 4 + 1, 4)
            shift = F.conv(bits, 16, 10).cast("int")
            shifted = F.pmod(
                digit - shift if inverse else digit + shift, F.get(radices, pos)
            )
            return F.when((pos + round_num) % 2 == 0, shifted).otherwise(digit)

        unchanged_half = F.filter(state, lambda _, pos: (pos + round_num) % 2 == 1)
        message = [part.cast("string") for part in (round_num, radices, unchanged_half)]
        return let(
            F.sha2(F.concat_ws("|", key, *message), 512),
            lambda digest: F.transform(
                state, lambda digit, pos: shift_digit(digest, digit, pos)
            ),
        )

    first, last = (ROUNDS, 1) if inverse else (1, ROUNDS)
    return F.aggregate(
        F.sequence(F.lit(first), F.lit(last)), digits.cast("array<int>"), apply_round
    )
