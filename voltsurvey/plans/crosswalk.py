"""Match the vehicle makes of an older survey to those of the current codebook."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsurvey.plans.inputs import VEHICLE_SOURCE

MOST_EDITS = 4  # one edit for every so many characters of the longer name


def plain_name(name: Column) -> Column:
    """Letters and digits of any script in lower case; NULL if there are none."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", ""), F.lit(""))


def name_parts(name: Column) -> Column:
    """A name's pairs of neighbouring characters, and the whole name.

    Two names that differ by at most a quarter of the longer one's characters
    share one of these: cut the longer name into one piece more than there are
    edits, and a piece of two or more characters stays whole.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - 1, F.lit(1))), lambda k: F.substr(name, k, F.lit(2)))
    return F.array_distinct(F.concat(F.array(name), pairs))


def vehicle_make_crosswalk(old_makes: DataFrame, codebook: DataFrame) -> DataFrame:
    """Pairs of makes with equal or similar names, and the makes left over.

    ``edits`` counts the characters that differ.  Names are paired off from the
    fewest edits up, then equal codes first, then by code; a make has at most
    one partner.  Only names that share a part are compared.
    """
    spark = codebook.sparkSession
    old = old_makes.select(F.col("id").alias("old_code"), F.trim("description").alias("old_name"), plain_name(F.col("description")).alias("_old"))
    new = (codebook.where((F.col("source") == VEHICLE_SOURCE) & (F.col("var_name") == "make_clean"))
           .groupBy(F.col("value").alias("new_code")).agg(F.trim(F.min_by("value_label", "row_no")).alias("new_name")).withColumn("_new", plain_name(F.col("new_name"))))
    edits = F.levenshtein("_old", "_new")
    near = (old.where("_old IS NOT NULL").withColumn("_part", F.explode(name_parts(F.col("_old"))))
            .join(new.where("_new IS NOT NULL").withColumn("_part", F.explode(name_parts(F.col("_new")))), "_part")
            .select("old_code", "new_code", edits.alias("edits"), F.greatest(F.length("_old"), F.length("_new")).alias("_longest")).distinct()
            .where(F.col("edits") * MOST_EDITS <= F.col("_longest")))
    pairs, used_old, used_new = [], set(), set()
    for r in sorted(near.collect(), key=lambda r: (r.edits, r.old_code != r.new_code, r.old_code, r.new_code)):  # makes, not vehicles
        if r.old_code not in used_old and r.new_code not in used_new:
            used_old.add(r.old_code)
            used_new.add(r.new_code)
            pairs.append((r.old_code, r.new_code, r.edits))
    taken = spark.createDataFrame(pairs, "old_code int, new_code int, edits int")
    status = (F.when(F.col("edits") == 0, "same").when(F.col("edits") > 0, "respelled").when(F.col("old_code").isNull(), "new only").otherwise("old only"))
    return (old.join(taken, "old_code", "left").join(new, "new_code", "full")
            .select("old_code", "old_name", "new_code", "new_name", status.alias("status"), "edits"))
