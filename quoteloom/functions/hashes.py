"""The hash function Kafka producers use to assign keys to partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    lit,
    octet_length,
    sequence,
    shiftright,
    substring,
    when,
)

# The seed used by Kafka's default partitioner, and the MurmurHash2 multiplier.
_SEED = 0x9747B28C
_MULTIPLIER = 0x5BD1E995


def murmur2(text: Column) -> Column:
    """Return the 32-bit MurmurHash2 of a string's UTF-8 bytes, with the sign bit cleared."""
    data = text.cast("binary")
    size = octet_length(text)

    def multiply(value: Column) -> Column:
        return (value * _MULTIPLIER).bitwiseAND(2**32 - 1)

    def xor_shift(value: Column, bits: int) -> Column:
        return value.bitwiseXOR(shiftright(value, bits))

    def mix_block(state: Column, offset: Column) -> Column:
        hex_digits = concat(
            *(F.hex(substring(data, offset + pos, 1)) for pos in (4, 3, 2, 1))
        )
        word = conv(hex_digits, 16, 10).cast("long")
        return (
            when(
                offset + 4 <= size,
                multiply(state).bitwiseXOR(multiply(xor_shift(multiply(word), 24))),
            )
            .when(offset < size, multiply(state.bitwiseXOR(word)))
            .otherwise(state)
        )

    hash_value = aggregate(
        sequence(lit(0), size, lit(4)),
        size.cast("long").bitwiseXOR(_SEED),
        mix_block,
        lambda state: xor_shift(multiply(xor_shift(state, 13)), 15),
    )
    return hash_value.bitwiseAND(2**31 - 1).cast("int")
