"""Models over household answers: a home-charging classifier and imputation
of skipped parking answers.

Both run on each household's latest answers.  The classifier is a Spark ML
pipeline (one-hot answer codes and a logistic regression), trained on the
households that a hash of their id picks and applied to all of them.  The
imputation is a hot-deck: a household that skipped the parking question draws
an answer pattern of households in the same region and housing type (then
region, then everyone), each as often as it occurs there, so the mix of
answers stays as it is.  The patterns are counted with one aggregate, so no
group is ever gathered in one task.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from voltsurvey.plans import parking
from voltsurvey.plans.estimation import can_charge
from voltsurvey.plans.facts import any_charging

CATEGORICAL = ["housing", "region", "hh_income"]
TRAIN_SHARE = 0.8


def _parking_columns(df: DataFrame) -> list[str]:
    return sorted((c for c in df.columns if re.match(parking.PARKING_COLUMN, c)), key=lambda c: int(c.rsplit("_", 1)[1]))


def charging_labels(latest: DataFrame, latest_decoded: DataFrame, options) -> DataFrame:
    """Latest answers (codes) with the label: could charge at home."""
    best = parking.best_ranking(parking.best_parking(latest, options))
    access = latest_decoded.select("sampno", any_charging(F.col("home_electricity_access")).alias("any_charging"))
    return (latest.join(access, "sampno").join(best, "sampno", "left")
            .withColumn("label", can_charge().cast("double")))


def feature_frame(df: DataFrame) -> DataFrame:
    """Codes as category strings (NULL as its own level), size, and one
    selected/skipped indicator per parking option."""
    cols = {c: F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in CATEGORICAL}
    cols.update({f"_{c}": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in _parking_columns(df)})
    cols["hh_size_f"] = F.col("hh_size").cast("double")
    return df.withColumns(cols)


def classifier_pipeline(df: DataFrame) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    parking_cols = [f"_{c}" for c in _parking_columns(df)]
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + parking_cols + ["hh_size_f"],
                                outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def charging_access_classifier(labelled: DataFrame) -> DataFrame:
    """Train on a fixed part of the households and score them all.

    The hash of ``sampno`` decides who is in training, so the split is the
    same however the rows are partitioned.  Returns sampno, the label, the
    predicted probability and class, and whether the household was in the
    training part.
    """
    in_training = F.pmod(F.xxhash64("sampno"), F.lit(100)) < 100 * TRAIN_SHARE
    frame = feature_frame(labelled).withColumn("in_training", in_training)
    model = classifier_pipeline(frame).fit(frame.where("in_training"))
    return model.transform(frame).select(
        "sampno", F.col("label").cast("int").alias("can_charge"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"), "in_training")


def _all(cols):
    return F.least(*cols) if len(cols) > 1 else cols[0]


def _any(cols):
    return F.greatest(*cols) if len(cols) > 1 else cols[0]


def impute_parking(latest: DataFrame, cells: tuple[tuple[str, ...], ...] = (("region", "housing"), ("region",), ("_everyone",))
                   ) -> DataFrame:
    """Fill the parking answers of households that skipped the question.

    Donors are households that answered every option.  For each recipient the
    finest cell (region and housing, then region, then all) with donors
    supplies an answer pattern: the hash of ``sampno`` draws one in
    proportion to the donors' counts.  A missing cell value matches donors
    with it missing too.  Adds ``parking_imputed`` and ``donor_cell``.
    A cell is one row with its at most 2**10 patterns, and there are as many
    cells as answer codes allow, so the cells are broadcast.
    """
    options = _parking_columns(latest)
    pattern = F.concat_ws(",", *[F.col(c).cast("string") for c in options])
    hh = (latest.withColumn("_everyone", F.lit(0)).withColumn("_skipped", ~_any([F.col(c).isNotNull() for c in options]))
          .withColumn("_complete", _all([F.col(c).isNotNull() for c in options])))
    donors = hh.where("_complete").withColumn("_pattern", pattern)
    out = hh.withColumn("_fill", F.lit(None).cast("string")).withColumn("donor_cell", F.lit(None).cast("string"))
    for keys in cells:
        keys = list(keys)
        counts = donors.groupBy(*keys, "_pattern").agg(F.count(F.lit(1)).alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_pattern"))
        decks = counts.withColumn("_upto", upto).groupBy(*[F.col(k).alias(f"_cell_{k}") for k in keys]).agg(
            F.array_sort(F.collect_list(F.struct("_upto", "_pattern"))).alias("_deck"), F.sum("_n").alias("_total"))
        same = [out[k].eqNullSafe(decks[f"_cell_{k}"]) for k in keys]
        drawn = F.pmod(F.xxhash64("sampno"), F.col("_total"))
        out = (out.join(F.broadcast(decks), same, "left")
               .withColumn("_drawn", F.filter("_deck", lambda d: d["_upto"] > drawn)[0]["_pattern"])
               .drop("_deck", "_total", *[f"_cell_{k}" for k in keys]))
        take = F.col("_skipped") & F.col("_fill").isNull() & F.col("_drawn").isNotNull()
        out = (out.withColumn("donor_cell", F.when(take, F.lit("+".join(keys).replace("_everyone", "all"))).otherwise(F.col("donor_cell")))
               .withColumn("_fill", F.when(take, F.col("_drawn")).otherwise(F.col("_fill"))).drop("_drawn"))
    parts = F.split(F.col("_fill"), ",")
    filled = {c: F.when(F.col("_fill").isNotNull(), F.get(parts, i).cast("int")).otherwise(F.col(c))
              for i, c in enumerate(options)}
    return (out.withColumns(filled).withColumn("parking_imputed", F.col("_fill").isNotNull())
            .drop("_skipped", "_complete", "_fill", "_everyone"))
