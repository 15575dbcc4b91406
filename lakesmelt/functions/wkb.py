"""Encode and decode 2D points in well-known binary (WKB).

A point takes 21 bytes: a byte-order flag, the 32-bit geometry type 1, then x and y as IEEE 754 doubles.
Spark has no function to get the bit pattern of a double, but scaling by powers of two is exact, so it can be
computed arithmetically without falling back from codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_POINT_BYTES = 21
_LITTLE_ENDIAN_HEADER = bytes.fromhex("0101000000")
_BIG_ENDIAN_HEADER = bytes.fromhex("0000000001")
_X_START, _Y_START = 6, 14

_FRACTION_BITS = 52
_MIN_EXPONENT = -1022
_EXPONENT_MASK = 0x7FF


def double_to_bits(number: Column) -> Column:
    """Return the IEEE 754 bit pattern of a finite double as a bigint."""
    magnitude = F.abs(number)
    rounded_log2 = F.floor(F.log2(magnitude) + 0.5)
    exponent = F.greatest(
        rounded_log2 - (F.pow(2.0, rounded_log2) > magnitude).cast("int"),
        F.lit(_MIN_EXPONENT),
    )
    significand = (magnitude / F.pow(2.0, exponent) * 2.0**_FRACTION_BITS).cast(
        "bigint"
    )
    # Use the reciprocal so that the sign of negative zero is detected too.
    sign = F.shiftleft((F.pow(number, -1.0) < 0).cast("bigint"), 63)
    # The implicit leading bit of a normal significand carries into the exponent field; subnormals have none.
    return sign.bitwiseOR(
        F.shiftleft(exponent - _MIN_EXPONENT, _FRACTION_BITS) + significand
    )


def bits_to_double(bits: Column) -> Column:
    """Decode an IEEE 754 bit pattern as a double, returning null for NaN and infinite values."""
    biased_exponent = F.shiftright(bits, _FRACTION_BITS).bitwiseAND(_EXPONENT_MASK)
    fraction = bits.bitwiseAND(2**_FRACTION_BITS - 1) / 2.0**_FRACTION_BITS
    magnitude = (F.signum(biased_exponent) + fraction) * F.pow(
        2.0, F.greatest(biased_exponent - 1, F.lit(0)) + _MIN_EXPONENT
    )
    return F.when(
        biased_exponent < _EXPONENT_MASK,
        magnitude * F.when(bits < 0, -1.0).otherwise(1.0),
    )


def _little_endian_bytes(bits: Column) -> Column:
    reversed_hex = F.reverse(F.lpad(F.hex(bits), 16, "0"))
    return F.unhex(F.regexp_replace(reversed_hex, "(.)(.)", "$2$1"))


def encode_point(x: Column, y: Column) -> Column:
    """Encode finite coordinates ``x`` and ``y`` as a little-endian WKB point."""
    coordinates = [_little_endian_bytes(double_to_bits(value)) for value in (x, y)]
    return F.concat(F.lit(_LITTLE_ENDIAN_HEADER), *coordinates)


def coordinate_bits(geometry: Column) -> tuple[Column, Column]:
    """Extract the x and y bit patterns in either byte order. Both are null unless ``geometry`` is a single 2D point."""
    header = F.when(
        F.length(geometry) == _POINT_BYTES, geometry.substr(1, len(_BIG_ENDIAN_HEADER))
    )

    def read_bits(start: int) -> Column:
        reversed_bytes = F.concat(
            *[geometry.substr(start + offset, 1) for offset in reversed(range(8))]
        )
        big_endian_bytes = F.when(
            header == F.lit(_LITTLE_ENDIAN_HEADER), reversed_bytes
        ).when(header == F.lit(_BIG_ENDIAN_HEADER), geometry.substr(start, 8))
        return F.conv(F.hex(big_endian_bytes), 16, -10).cast("bigint")

    return read_bits(_X_START), read_bits(_Y_START)
