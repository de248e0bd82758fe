"""Fingerprints of documents as invertible Bloom lookup tables of their passages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: The kept table has three parts with ``2 ** KEPT_BITS`` cells each.
KEPT_BITS = 5
#: Passages end with their line, where a character comes again after one other, or at last after 900 characters; so an
#: edit changes only the passages near it. The first 80 characters of a text are cut finer to give short texts several.
PASSAGE = r"(?<=\A[\s\S]{0,80})[^\n]{1,12}|[^\n]{300,900}?([^\n])[^\n]\1|[^\n]{1,900}"
#: When the kept tables are too small, larger ones start with so many cells for each passage of the two documents; later
#: ones have twice and eight times as many.
ROOM, LARGER = 1.5, (1, 2, 8)
#: Bits of a digest that can place it in each of the three parts of a table, and steps of peeling at most.
PLACE_BITS, STEPS = 20, 36
_CELLS = "array<struct<n: int, key: bigint, mark: int>>"
_FOUND = "struct<left: array<bigint>, right: array<bigint>>"


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the passages of a text, sorted; a null text and one of line ends alone have none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0))
    return F.sort_array(F.array_distinct(F.transform(found, lambda passage: F.xxhash64(passage))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _cell(n: Column, key: Column, mark: Column) -> Column:
    return F.struct(n.alias("n"), key.alias("key"), mark.alias("mark"))


def _empty() -> Column:
    return _cell(F.lit(0), F.lit(0).cast("long"), F.lit(0))


def _less(cell: Column, other: Column) -> Column:
    """What stays of a cell without what another holds: numbers are subtracted, keys and marks cancel out by xor."""
    return _cell(cell["n"] - other["n"], cell["key"].bitwiseXOR(other["key"]), cell["mark"].bitwiseXOR(other["mark"]))


def _dealt(items: Column, part: Column, bits: Column, key: Callable[[Column], Column] = lambda x: x) -> Column:
    """The items of each of the ``2 ** bits`` cells of a part, halved bit by bit so that large tables stay cheap."""
    masks = F.array(*[F.array(*[F.lit(1 << (PLACE_BITS * p + b)).cast("long") for b in reversed(range(PLACE_BITS))]) for p in range(3)])
    return F.aggregate(F.slice(F.get(masks, part), -bits, bits), F.array(items), lambda lists, mask: F.flatten(
        F.transform(lists, lambda some: F.when(F.size(some) == 0, F.array(some, some)).otherwise(F.array(
            F.filter(some, lambda x: key(x).bitwiseAND(mask) == 0), F.filter(some, lambda x: key(x).bitwiseAND(mask) != 0))))))


def lookup_table(digests: Column, bits: Column | None = None) -> Column:
    """Three parts of ``2 ** bits`` cells (``2 ** KEPT_BITS`` by default); each digest lies in one cell of each part."""
    bits = F.lit(KEPT_BITS) if bits is None else bits

    def cell(keys: Column) -> Column:
        key = F.aggregate(keys, F.lit(0).cast("long"), lambda total, key: total.bitwiseXOR(key))
        mark = F.aggregate(keys, F.lit(0), lambda total, key: total.bitwiseXOR(F.hash(key)))
        return F.when(F.size(keys) == 0, _empty()).otherwise(_cell(F.size(keys), key, mark))

    return F.transform(F.array(*map(F.lit, range(3))), lambda part: F.transform(_dealt(digests, part, bits), cell))


def _peeled(table: Column, bits: Column) -> Column:
    """The items of a table that is the difference of two, by the side that has them; null if it is too full to tell.

    A cell with a single item shows it; each step takes such items of one part out of the other two. A cell that looks
    single by chance leaves the table filled, so it can't give a wrong result.
    """
    def pure(c: Column) -> Column:
        return (F.abs(c["n"]) == 1) & (c["mark"] == F.hash(c["key"]))

    def step(state: Column, t: Column) -> Column:
        own, others = state["parts"][0], [state["parts"][1], state["parts"][2]]

        def taken(found: Column) -> Column:
            dealt = [_dealt(found, F.pmod(t + i, F.lit(3)), bits, lambda x: x["key"]) for i in (1, 2)]
            left = [F.zip_with(cells, lists, lambda c, some: F.when(F.size(some) == 0, c).otherwise(F.aggregate(some, c, _less)))
                    for cells, lists in zip(others, dealt)]
            rest = F.transform(own, lambda c: F.when(pure(c), _empty()).otherwise(c))
            return F.when(F.size(found) > 0, F.struct(
                F.array(*left, rest).alias("parts"), F.concat(state["found"], found).alias("found"), F.lit(0).alias("idle"),
            )).otherwise(F.struct(F.array(*others, own).alias("parts"), state["found"].alias("found"),
                                  (state["idle"] + 1).alias("idle")))

        return F.when(state["idle"] < 3, _with(F.filter(own, pure), taken)).otherwise(state)

    def result(state: Column) -> Column:
        sides = [F.transform(F.filter(state["found"], lambda x: x["n"] == n), lambda x: x["key"]) for n in (1, -1)]
        filled = F.exists(F.flatten(state["parts"]), lambda c: (c["n"] != 0) | (c["key"] != 0))
        return F.when(~filled, F.struct(sides[0].alias("left"), sides[1].alias("right")))

    start = F.struct(table.alias("parts"), F.array().cast(_CELLS).alias("found"), F.lit(0).alias("idle"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(STEPS - 1)), start, step, result)


def recovered(left: Column, right: Column, bits: Column | None = None) -> Column:
    """The digests that only the left and only the right of two tables of one size holds, from the tables alone.

    Null if they differ in more than such tables can tell.
    """
    return _peeled(F.zip_with(left, right, lambda a, b: F.zip_with(a, b, _less)), F.lit(KEPT_BITS) if bits is None else bits)


def fingerprint(table: Column) -> Column:
    """A lookup table as text: number, key and mark of each cell in hexadecimal; nothing for an empty cell."""
    return F.array_join(F.transform(F.flatten(table), lambda c: F.when(c["n"] == 0, F.lit("")).otherwise(F.concat_ws(
        ".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["mark"].cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))))), "-")


def read_fingerprint(text: Column) -> Column:
    """The lookup table that a text written by :func:`fingerprint` holds."""
    def number(digits: Column) -> Column:
        return F.conv(digits, 16, -10).cast("long")

    def cell(written: Column) -> Column:
        parts = F.split(written, r"\.")
        mark = number(parts[2])
        return F.when(written == "", _empty()).otherwise(_cell(
            number(parts[0]).cast("int"), number(parts[1]),
            F.when(mark >= 1 << 31, mark - (1 << 32)).otherwise(mark).cast("int")))

    cells, size = F.split(text, "-"), 1 << KEPT_BITS
    return F.transform(F.array(*[F.lit(1 + size * p) for p in range(3)]), lambda at: F.transform(F.slice(cells, at, size), cell))


def differences(left: Column, right: Column, left_table: Column, right_table: Column) -> Column:
    """The digests that only the left and only the right of two documents has, given their digests and kept tables.

    The tables are subtracted and peeled; if that fails, larger tables follow. Should all fail, the whole lists are
    compared.
    """
    def larger(more: int) -> Column:
        cells = (F.size(left) + F.size(right)) * ROOM * more
        bits = F.least(F.greatest(F.ceil(F.log2(cells / 3)), F.lit(KEPT_BITS)), F.lit(PLACE_BITS)).cast("int")
        return _with(bits, lambda b: recovered(lookup_table(left, b), lookup_table(right, b), b))

    lists = F.struct(F.array_except(left, right).alias("left"), F.array_except(right, left).alias("right"))
    return F.when(left == right, F.struct(F.array().alias("left"), F.array().alias("right")).cast(_FOUND)).otherwise(
        F.coalesce(recovered(left_table, right_table), *[larger(more) for more in LARGER], lists))


def likeness(left: Column, right: Column, left_table: Column, right_table: Column) -> Column:
    """Shared passages of two documents as a part of all of theirs, from 0 to 1; 1 if neither has any."""
    return _with(differences(left, right, left_table, right_table), lambda only: F.coalesce(F.try_divide(
        F.size(left) - F.size(only["left"]), F.size(left) + F.size(only["right"])), F.lit(1.0)))
