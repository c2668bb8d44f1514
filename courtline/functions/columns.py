"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The two halves of a line's hash.
LINE_HASH = ("line_hash_a", "line_hash_b")


def _exact(field: T.StructField) -> Column:
    """The column in a form whose JSON text is equal only for equal values. Adding zero makes -0.0 equal 0.0."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return (c + F.lit(0.0)).alias(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c).alias(field.name)
    return c


def with_line_digest(lines: DataFrame) -> DataFrame:
    """Adds ``line_digest``, 32 bytes that only exact repeats of the whole line share."""
    text = F.to_json(F.struct(*map(_exact, lines.schema.fields)), {"ignoreNullFields": "false"})
    return lines.withColumn("line_digest", F.unhex(F.sha2(text, 256)))


def with_line_hash(lines: DataFrame) -> DataFrame:
    """Adds the columns of ``LINE_HASH``, 128 bits that only exact repeats of the whole line share.

    Far cheaper than ``with_line_digest``, as no value is written out as text. Hashing skips
    nulls, so which columns are null is hashed as well.
    """
    values = [*map(_exact, lines.schema.fields), *(F.col(name).isNull() for name in lines.columns)]
    return lines.withColumns({name: F.xxhash64(F.lit(name), *values) for name in LINE_HASH})


def sum0(column: str | Column) -> Column:
    """Sum that gives 0 rather than null when every value is missing."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def first_by_game(column: str) -> Column:
    """First non-null value of ``column`` in game order.

    Game order is (game_date, game_id); the value itself breaks any remaining
    tie, so the pick never depends on how rows were partitioned.
    """
    c = F.col(column)
    return F.min(F.when(c.isNotNull(), F.struct("game_date", "game_id", c.alias("value"))))["value"]


def published(column: str | Column, places: int = 6) -> Column:
    """A double as published: NaN becomes null, then rounded to ``places``."""
    c = F.col(column) if isinstance(column, str) else column
    return F.round(F.nanvl(c, F.lit(None)), places)


def id_text(*parts: str | Column) -> Column:
    """Integers joined by '-', for example athlete-team-sequence stint ids."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("-", *[c.cast("long").cast("string") for c in cols])


def sorted_names(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules that fire, in ascending name order, without nulls.

    ``rules`` pairs each name with the condition that breaks it. The names are
    placed in order when the expression is built, so no sort runs per row.
    """
    ordered = sorted(rules, key=lambda rule: rule[0])
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in ordered]))


def any_broken(rules: list[tuple[str, Column]]) -> Column:
    """True when at least one rule's condition holds; a null condition does not."""
    out = F.lit(False)
    for _, cond in rules:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def season_ordinal(order: list[Column], partition: str = "season") -> Column:
    """1, 2, ... within each ``partition`` in ``order``; rows are numbered, not ranked."""
    return F.row_number().over(Window.partitionBy(partition).orderBy(*order)).cast("long")


def by_ordinal(items: Column, value: str) -> Column:
    """The ``value`` fields of an array of (ordinal, value) structs, in ordinal order.

    Sorts on the ordinal alone, so the values need not be orderable.
    """
    def compare(left: Column, right: Column) -> Column:
        a, b = left["ordinal"], right["ordinal"]
        return F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(F.lit(0))

    return F.transform(F.array_sort(items, compare), lambda x: x[value])
