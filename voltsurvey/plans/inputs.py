"""Lazily built inputs shared by the survey analyses.

``SurveyData(spark, folder)`` reads each table on first use with its typed
schema and derives the clean codebook and the decoded tables from them.  Only
query plans are cached here, never data, so every report still reads its own
columns from the files and Catalyst prunes what it does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voltsurvey.plans.codebook import clean_codebook
from voltsurvey.sources.tables import read_table

# Sheet (table) names of the residential questionnaire tables.
HOUSEHOLD_SOURCE = "survey_res_main"
PERSON_SOURCE = "survey_res_person"
VEHICLE_SOURCE = "survey_res_vehicle"


class SurveyData:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, with_order: bool = False) -> DataFrame:
        return read_table(self.spark, self.folder, name, with_order=with_order)

    @cached_property
    def codebook_rows(self) -> DataFrame:
        return self.table("codebook_rows")

    @cached_property
    def households(self) -> DataFrame:
        return self.table("survey_households")

    @cached_property
    def persons(self) -> DataFrame:
        return self.table("survey_persons")

    @cached_property
    def vehicles(self) -> DataFrame:
        return self.table("survey_vehicles")

    @cached_property
    def make_codes(self) -> DataFrame:
        return self.table("vehicle_make_codes")

    @cached_property
    def census(self) -> DataFrame:
        return self.table("census_households")

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.table("census_dictionary", with_order=True)

    @cached_property
    def codebook(self) -> DataFrame:
        """The clean codebook, kept in memory: it is small, fixed metadata that
        every decode and parking lookup reads, and Spark reuses the cached
        plan across reports.  A lost executor recomputes it from the file."""
        return clean_codebook(self.codebook_rows).cache()
