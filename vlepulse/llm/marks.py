"""Telling apart most rows by their hash before a join, so that only the others are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Bits for all marks together, 8 MB; the more of them are set, the more rows are marked by chance.
BITS = 1 << 26


def with_marks(rows: DataFrame, column: str, hashes: DataFrame, name: str) -> DataFrame:
    """Add the boolean ``name`` to ``rows``: true wherever the long ``column`` is in the column of that name in ``hashes``.

    It is true for a few other rows, too, so a join must still decide on those marked; rows that aren't need none.
    """
    place = F.pmod(F.col(column), F.lit(BITS)) + 1
    bits = hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("\x01bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("\x01bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("\x01bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("\x01bucket"), "left")
            .withColumn(name, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("\x01bucket", "\x01bits"))
