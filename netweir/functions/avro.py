"""Column expressions that encode longs as Avro binary without Spark's optional Avro module."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, length, shiftrightunsigned, when


def encode_zigzag(col_name: str) -> Column:
    """Zigzag-encode a long column, moving the sign to the least significant bit."""
    return expr(
        f"shiftleft(BIGINT(`{col_name}`), 1) ^ shiftright(BIGINT(`{col_name}`), 63)"
    )


def varint_size(value: Column) -> Column:
    """Return the number of bytes that `encode_varint` produces for an unsigned long."""
    size = when(shiftrightunsigned(value, 7) == 0, 1)
    return size.otherwise(ceil(length(F.bin(value)) / 7))


def encode_varint(col_name: str, usual_bytes: int) -> Column:
    """Encode an unsigned long column as a minimal-length varint: seven bits per byte, least significant first.

    Values that fit in `usual_bytes` (1 to 8) use unrolled arithmetic that supports Spark codegen.
    Longer values fall back to a slower loop; unrolling all ten lengths would slow down query planning.
    """

    def shift_right_sql(shift: int | str) -> str:
        return f"shiftrightunsigned(`{col_name}`, {shift})"

    def pack_bytes_sql(size: int) -> str:
        continuation_bits = [128] * (size - 1) + [0]
        return " | ".join(
            f"shiftleft({shift_right_sql(7 * index)} & 127 | {continuation_bit}, {8 * (size - 1 - index)})"
            for index, continuation_bit in enumerate(continuation_bits)
        )

    unrolled_cases = " ".join(
        f"WHEN {shift_right_sql(7 * size)} = 0 THEN unhex(hex({pack_bytes_sql(size)}))"
        for size in range(1, usual_bytes + 1)
    )
    remaining = shift_right_sql("shift")
    next_byte = f"IF({remaining} = 0, X'', unhex(hex({remaining} & 127 | IF({remaining} & -128 = 0, 0, 128))))"
    fallback = f"aggregate(sequence(0, 63, 7), X'', (done, shift) -> concat(done, {next_byte}))"
    return expr(f"CASE {unrolled_cases} ELSE {fallback} END")
