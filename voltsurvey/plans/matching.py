"""Match census dwellings with similar survey households (random hot deck).

A dwelling gets a donor that shares its housing class and number of vehicles,
or only its housing class where no household shares both.  Donors are numbered
within their housing class, and a hash of the dwelling's serial number draws
one of the numbers, so every donor is as likely as any other and the donors'
mix of answers carries over.  Neither row order nor partitioning changes a
match, and no task holds a whole class of donors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltsurvey.plans.census_estimates import housing_class_of_bld, occupied, vehicle_class
from voltsurvey.plans.estimation import can_charge, general_sample, survey_housing_class, vehicle_classes

BINS = 1024  # parts in which a class's donors are numbered


def donors(charging_households: DataFrame, vehicles: DataFrame) -> DataFrame:
    """General-sample households with their classes and whether they can charge."""
    households = general_sample(charging_households).select(
        "sampno", survey_housing_class(F.col("housing_code")).alias("housing_class"), can_charge().alias("can_charge"))
    return vehicle_classes(households.where(F.col("housing_class").isNotNull()), vehicles)


def numbered(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Donors with their ``place``, from 0 within their housing class, and the
    classes with the place of their first donor and their number of donors.

    Donors are dealt into bins by a hash; each bin is sorted on its own and
    starts where the ones before it end.  Classes and bins are few, whatever
    the number of donors.
    """
    binned = found.withColumn("_bin", F.pmod(F.xxhash64("sampno"), F.lit(BINS)))
    bins = binned.groupBy("housing_class", "vehicle_class", "_bin").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("housing_class").orderBy("vehicle_class", "_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    within = Window.partitionBy("housing_class", "vehicle_class", "_bin").orderBy("sampno")
    places = (binned.withColumn("_at", F.row_number().over(within) - 1)
              .join(bins.drop("_n"), ["housing_class", "vehicle_class", "_bin"])
              .select("housing_class", (F.col("_first") + F.col("_at")).alias("place"), "sampno", "can_charge"))
    return places, bins.groupBy("housing_class", "vehicle_class").agg(F.min("_first").alias("first"), F.sum("_n").alias("n"))


def census_survey_match(census: DataFrame, found: DataFrame) -> DataFrame:
    """Every occupied dwelling with its classes, kind of match, donor and the
    donor's ``can_charge``.  ``found``: donors, one row per household."""
    places, classes = numbered(found)
    both = F.broadcast(classes)
    housing = F.broadcast(classes.groupBy("housing_class").agg(F.sum("n").alias("n_housing")))
    dwellings = occupied(census, "BLD", "VEH").select(
        "SERIALNO", "PUMA", "WGTP", housing_class_of_bld(F.col("BLD")).alias("housing_class"), vehicle_class(F.col("VEH").cast("int")).alias("vehicle_class"))
    drawn = F.pmod(F.xxhash64("SERIALNO"), F.coalesce("n", "n_housing"))
    nowhere = -1 - F.pmod(F.xxhash64("SERIALNO"), F.lit(1_000_000))  # spreads dwellings without a donor over tasks
    return (dwellings.join(both, ["housing_class", "vehicle_class"], "left").join(housing, "housing_class", "left")
            .withColumn("match", F.when(F.col("n").isNotNull(), "both").when(F.col("n_housing").isNotNull(), "housing").otherwise("none"))
            .withColumn("place", F.coalesce(F.coalesce("first", F.lit(0)) + drawn, nowhere))
            .join(places, ["housing_class", "place"], "left")
            .select("SERIALNO", "PUMA", "WGTP", "housing_class", "vehicle_class", "match", "sampno", "can_charge"))
