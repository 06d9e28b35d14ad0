"""Decode coded columns through a code-to-label lookup.

The lookups here come from codebooks and dictionaries.  One of at most
``INLINE_ENTRY_LIMIT`` entries is collected and inlined as literal maps, so
decoding all columns is one projection with no join and no shuffle.  A larger
one is joined, column by column, and Spark broadcasts or shuffles it by its own
size rules.  Both give the same columns, types and labels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most lookup entries (over all columns) inlined into one query plan.
INLINE_ENTRY_LIMIT = 50_000


@dataclass(frozen=True)
class Lookup:
    """Code-to-label pairs of ``columns``.

    ``table`` holds them in long form (``column``, ``code``, ``label``), and
    ``maps`` per column unless they are too many.  ``named`` are the columns
    with entries.
    """

    maps: dict[str, dict] | None
    table: DataFrame
    columns: tuple[str, ...]
    named: frozenset[str]


def build_lookup(entries: DataFrame, columns: list[str], limit: int = INLINE_ENTRY_LIMIT, empty_labels: bool = False) -> Lookup:
    """Lookup for ``columns`` from ``entries``: one row per (``column``,
    ``code``) with its ``label``.  A code listed with a null label counts as
    unlabelled, unless ``empty_labels`` are allowed."""
    entries = entries.where(F.col("column").isin(list(columns)))
    labelled = entries if empty_labels else entries.where(F.col("label").isNotNull())
    rows = entries.limit(limit + 1).collect()
    if len(rows) > limit:
        named = frozenset(r["column"] for r in entries.select("column").distinct().collect())
        return Lookup(None, labelled, tuple(columns), named)
    maps: dict[str, dict] = {r["column"]: {} for r in rows}
    for r in rows:
        if empty_labels or r["label"] is not None:
            maps[r["column"]][r["code"]] = r["label"]
    return Lookup(maps, labelled, tuple(columns), frozenset(maps))


def sql_ident(name: str) -> str:
    """``name`` quoted as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    """``value`` as Spark SQL literal text (strings escaped, doubles typed)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}L" if not -2**31 <= value < 2**31 else str(value)
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_map(mapping: dict) -> Column:
    """A literal SQL map of ``mapping``.  Written as one expression, so a map
    of thousands of entries costs one call to build rather than one per key
    and label."""
    items = sorted(mapping.items(), key=lambda kv: (kv[0] is None, kv[0]))
    if not items:
        return F.create_map()
    return F.expr("map(" + ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in items) + ")")


def decode_columns(df: DataFrame, lookup: Lookup, default: str | None,
                   key_of: Callable[[str], Column] = F.col, keep: bool = False) -> DataFrame:
    """Replace every column of the lookup that ``df`` has by its labels, as text.

    NULL stays NULL.  A code without a label becomes ``default``, or with
    ``keep`` its own text.  A column without any entry keeps its codes, as
    text.  ``key_of(column)`` turns a column into the form of the lookup's
    codes.  Other columns keep their values and types.
    """
    coded = [c for c in df.columns if c in lookup.columns]
    known = [c for c in coded if c in lookup.named]
    found: dict[str, Column] = {}
    out = df
    for k, c in enumerate(known):
        if lookup.maps is not None:
            pairs = lookup.maps[c]
            found[c] = F.try_element_at(literal_map(pairs), key_of(c)) if pairs else F.lit(None).cast("string")
        else:
            side = lookup.table.where(F.col("column") == c).select(F.col("code").alias(f"_code_{k}"), F.col("label").alias(f"_label_{k}"))
            out = out.join(side, key_of(c) == F.col(f"_code_{k}"), "left")
            found[c] = F.col(f"_label_{k}")
    labels = {c: F.when(F.col(c).isNotNull(), F.coalesce(f, F.col(c).cast("string") if keep else F.lit(default).cast("string"))) for c, f in found.items()}
    return out.select([labels.get(c, F.col(c).cast("string") if c in coded else F.col(c)).alias(c) for c in df.columns])


def unlabelled_codes(df: DataFrame, lookup: Lookup, key_of: Callable[[str], Column] = F.col) -> DataFrame:
    """(column, code, rows): codes of the lookup's columns that have no label,
    with how many rows hold them.  Counted before a large lookup is joined."""
    def unknown(c: str) -> Column:
        pairs = (lookup.maps or {}).get(c)
        return F.when(~F.map_contains_key(literal_map(pairs), key_of(c)), key_of(c)) if pairs else key_of(c)

    columns = [c for c in df.columns if c in lookup.columns]
    if not columns:
        return df.select(F.lit("").alias("column"), F.lit(None).alias("code"), F.lit(0).cast("long").alias("rows")).where(F.lit(False))
    counts = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), unknown(c).alias("code")) for c in columns])).alias("_a"))
              .select("_a.*").where(F.col("code").isNotNull()).groupBy("column", "code").agg(F.count(F.lit(1)).alias("rows")))
    return counts if lookup.maps is not None else counts.join(lookup.table.select("column", "code"), ["column", "code"], "left_anti")
