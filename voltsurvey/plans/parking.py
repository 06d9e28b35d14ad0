"""Home parking: option labels, the long form of the multi-select question,
and each household's best-ranked parking.

The question is stored as one yes/no column per option (``home_parking_<k>``);
the option's parking type is the snake-cased text after ``?: `` in its
codebook question text.  The option-to-type mapping is codebook metadata, so
it is collected once and inlined: every per-household step below is a narrow
projection or a map-side-combined aggregate on ``sampno``.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsurvey.functions.text import snake_case, text_after
from voltsurvey.plans.codebook import CLEAN_CODEBOOK_CTE
from voltsurvey.plans.inputs import HOUSEHOLD_SOURCE
from voltsurvey.sql import snake_case_sql, with_ctes

# Parking types, their parking level and its ranking (1 is best).  Types not
# listed have no ranking.
PARKING_RANKING = [
    ("driveway", "driveway", 4),
    ("on_the_street", "street", 9),
    ("attached_garage", "garage_attached", 1),
    ("detached_garage", "garage_detached", 2),
    ("unassigned_parking_in_lot_or_garage", "lot", 4),
    ("none_of_these_are_available_at_my_home", "street", 9),
    ("assigned_parking_in_lot_or_garage", "lot", 4),
    ("carport", "carport", 3),
    ("other", "street", 9),
]

PARKING_COLUMN = r"^home_parking_[0-9]+$"
LABEL_MARKER = "?: "
SELECTED_CODE = 1


def parking_levels(ranking=PARKING_RANKING) -> list[str]:
    """Distinct parking levels, best first (ties by name)."""
    best = {}
    for _, level, rank in ranking:
        best[level] = min(rank, best.get(level, rank))
    return sorted(best, key=lambda lv: (best[lv], lv))


def ranking_table(spark, ranking=PARKING_RANKING) -> DataFrame:
    return spark.createDataFrame(ranking, "parking_type string, parking_level string, parking_ranking int")


def parking_type_labels(codebook: DataFrame, ranking=PARKING_RANKING) -> DataFrame:
    """Each parking variable's question text, parsed type, level and ranking."""
    labels = (codebook.where((F.col("source") == HOUSEHOLD_SOURCE) & F.col("var_name").rlike(PARKING_COLUMN))
              .select("var_name", "var_label").distinct()
              .withColumn("parking_type", snake_case(text_after(F.col("var_label"), LABEL_MARKER))))
    ranks = F.broadcast(ranking_table(codebook.sparkSession, ranking))
    return labels.join(ranks, "parking_type", "left").select(
        "var_name", "var_label", "parking_type", "parking_level", "parking_ranking")


@dataclass
class ParkingOption:
    """One option column: its parsed types and the (level, ranking) pairs they
    give; ``unranked`` is true when a type has no ranking (or no label)."""

    column: str
    types: list = field(default_factory=list)
    pairs: set = field(default_factory=set)
    unranked: bool = False


def parking_options(codebook: DataFrame, columns: list[str], ranking=PARKING_RANKING) -> list[ParkingOption]:
    """Metadata for the option columns present in a household table."""
    import re

    rows = parking_type_labels(codebook, ranking).collect()
    options = []
    for col in columns:
        if not re.match(PARKING_COLUMN, col):
            continue
        opt = ParkingOption(col)
        mine = [r for r in rows if r["var_name"] == col]
        if not mine:
            opt.types, opt.unranked = [None], True
        for r in mine:
            opt.types.append(r["parking_type"])
            if r["parking_ranking"] is None:
                opt.unranked = True
            else:
                opt.pairs.add((r["parking_level"], r["parking_ranking"]))
        options.append(opt)
    return options


def _selected(col: str) -> Column:
    return F.coalesce(F.col(col) == SELECTED_CODE, F.lit(False))


def _any(cols: list[Column]) -> Column:
    return functools.reduce(operator.or_, cols) if cols else F.lit(False)


def parking_options_long(households: DataFrame, options: list[ParkingOption]) -> DataFrame:
    """One row per household answer row and selected option, with its type."""
    entries = [F.when(_selected(o.column), F.struct(F.lit(o.column).alias("var_name"),
                                                    F.lit(t).cast("string").alias("parking_type")))
               for o in options for t in o.types]
    if not entries:
        return households.select("sampno", "submitted_at", F.lit(None).cast("string").alias("var_name"),
                                 F.lit(None).cast("string").alias("parking_type")).where(F.lit(False))
    return (households.select("sampno", "submitted_at",
                              F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("_o"))
            .select("sampno", "submitted_at", "_o.var_name", "_o.parking_type"))


def best_parking(households: DataFrame, options: list[ParkingOption]) -> DataFrame:
    """Each household's parking levels at its best (lowest) ranking.

    All answer rows of a ``sampno`` count together.  A household that selected
    any option without a ranking is dropped, as its best ranking is unknown;
    households that selected nothing are absent.  Tied levels (such as a
    driveway and a lot) each give a row.  The work is one aggregate of
    boolean flags per ``sampno``, combined in each map task before the shuffle.
    """
    pairs = sorted({p for o in options for p in o.pairs}, key=lambda p: (p[1], p[0]))
    flags = [_any([_selected(o.column) for o in options if p in o.pairs]).alias(f"_p{i}")
             for i, p in enumerate(pairs)]
    unranked = _any([_selected(o.column) for o in options if o.unranked]).alias("_unranked")
    per_row = households.select("sampno", *flags, unranked)
    agg = per_row.groupBy("sampno").agg(
        *[F.bool_or(f"_p{i}").alias(f"_p{i}") for i in range(len(pairs))],
        F.bool_or("_unranked").alias("_unranked"))
    ranks = [F.when(F.col(f"_p{i}"), F.lit(p[1])) for i, p in enumerate(pairs)]
    if not ranks:
        best = F.lit(None).cast("int")
    elif len(ranks) == 1:
        best = ranks[0]
    else:
        best = F.least(*ranks)
    chosen = F.array(*[F.when(F.col(f"_p{i}") & (F.lit(p[1]) == F.col("_best")),
                              F.struct(F.lit(p[0]).alias("parking_level"),
                                       F.lit(p[1]).cast("int").alias("parking_ranking")))
                       for i, p in enumerate(pairs)]) if pairs else F.array()
    return (agg.withColumn("_best", best)
            .where(~F.col("_unranked") & F.col("_best").isNotNull())
            .select("sampno", F.explode(F.filter(chosen, lambda x: x.isNotNull())).alias("_b"))
            .select("sampno", "_b.parking_level", "_b.parking_ranking"))


def best_ranking(best: DataFrame) -> DataFrame:
    """One row per household with its best parking ranking."""
    return best.groupBy("sampno").agg(F.min("parking_ranking").alias("parking_ranking"))


# ---------------------------------------------------------------- reference SQL

RANKING_VALUES = ", ".join(f"('{t}', '{lv}', {r})" for t, lv, r in PARKING_RANKING)

PARKING_TYPES_CTE = f"""
parking_ranking AS (
  SELECT * FROM (VALUES {RANKING_VALUES}) r(parking_type, parking_level, parking_ranking)),
parking_labels AS (
  SELECT DISTINCT var_name, var_label FROM codebook
  WHERE source = 'survey_res_main' AND regexp_matches(var_name, '{PARKING_COLUMN}')),
parking_types AS (
  SELECT l.var_name, l.var_label, l.parking_type, r.parking_level, r.parking_ranking
  FROM (SELECT var_name, var_label,
               {snake_case_sql("CASE WHEN instr(var_label, '?: ') > 0 THEN substr(var_label, instr(var_label, '?: ') + 3) END")}
               AS parking_type
        FROM parking_labels) l
  LEFT JOIN parking_ranking r ON r.parking_type = l.parking_type)"""


def _options_cte(table: str = "survey_households") -> str:
    return f"""
parking_answers AS (
  SELECT sampno, submitted_at, var_name, present
  FROM (UNPIVOT (SELECT sampno, submitted_at, COLUMNS('{PARKING_COLUMN}') FROM {table})
        ON COLUMNS('{PARKING_COLUMN}') INTO NAME var_name VALUE present)
  WHERE present = {SELECTED_CODE})"""


def best_parking_cte(table: str = "survey_households") -> str:
    """CTEs ending in ``best_parking`` (sampno, parking_level, parking_ranking)
    for the household rows in ``table``."""
    return PARKING_TYPES_CTE + "," + _options_cte(table) + """,
parking_selected AS (
  SELECT a.sampno, t.parking_level, t.parking_ranking
  FROM parking_answers a LEFT JOIN parking_types t ON t.var_name = a.var_name),
best_parking AS (
  SELECT DISTINCT s.sampno, s.parking_level, s.parking_ranking
  FROM parking_selected s
  JOIN (SELECT sampno, min(parking_ranking) AS best, count(*) = count(parking_ranking) AS all_ranked
        FROM parking_selected GROUP BY sampno) m
    ON m.sampno = s.sampno AND m.all_ranked AND s.parking_ranking = m.best)"""


PARKING_TYPE_LABELS_SQL = with_ctes(CLEAN_CODEBOOK_CTE, PARKING_TYPES_CTE, "SELECT * FROM parking_types")

PARKING_OPTIONS_LONG_SQL = with_ctes(
    CLEAN_CODEBOOK_CTE, PARKING_TYPES_CTE, _options_cte(),
    """SELECT a.sampno, a.submitted_at, a.var_name, t.parking_type
       FROM parking_answers a LEFT JOIN parking_types t ON t.var_name = a.var_name""")

BEST_PARKING_SQL = with_ctes(CLEAN_CODEBOOK_CTE, best_parking_cte(), "SELECT * FROM best_parking")
