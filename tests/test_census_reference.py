"""Census jobs against their reference SQL on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from voltsurvey import jobs
from voltsurvey.plans import census, census_estimates, dictionary_audit

from tests.compare import assert_same_rows

CASES = [
    (jobs.column_cardinality_profile, census.COLUMN_CARDINALITY_SQL),
    (jobs.constant_columns, census.CONSTANT_COLUMNS_SQL),
    (jobs.census_variable_list, census.CENSUS_VARIABLE_LIST_SQL),
    (jobs.census_value_maps, census.CENSUS_VALUE_MAPS_SQL),
    (jobs.census_column_names, census.CENSUS_COLUMN_NAMES_SQL),
    (jobs.census_household_extract, census.CENSUS_HOUSEHOLD_EXTRACT_SQL),
    (jobs.census_household_extract_keep_values, census.CENSUS_HOUSEHOLD_EXTRACT_KEEP_VALUES_SQL),
    (jobs.census_unmapped_values, census.CENSUS_UNMAPPED_VALUES_SQL),
    (jobs.census_codebook_frequencies, dictionary_audit.CODEBOOK_FREQUENCIES_SQL),
    (jobs.census_replicate_weights, census.CENSUS_REPLICATE_WEIGHTS_SQL),
    (jobs.puma_weighted_household_counts, census_estimates.PUMA_WEIGHTED_HOUSEHOLD_COUNTS_SQL),
    (jobs.replicate_weight_standard_errors, census_estimates.REPLICATE_WEIGHT_STANDARD_ERRORS_SQL),
    (jobs.housing_class_weighted_counts, census_estimates.HOUSING_CLASS_WEIGHTED_COUNTS_SQL),
    (jobs.vehicles_available_distribution, census_estimates.VEHICLES_AVAILABLE_DISTRIBUTION_SQL),
    (jobs.puma_housing_summaries, census_estimates.PUMA_HOUSING_SUMMARIES_SQL),
    (jobs.census_tenure_by_housing_class, census_estimates.CENSUS_TENURE_BY_HOUSING_CLASS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_tables, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_duck, sql)


def test_ranges_and_overlaps(spark):
    census = spark.createDataFrame([("a", 5, "01", 3), ("b", 7, "1", 12), ("c", 1, None, -4), ("d", 1, "Z", None), ("e", 2, "02", 10)], "SERIALNO string, WGTP int, BLD string, RMSP int")
    dictionary = spark.createDataFrame([
        ("VAL", "BLD", "C", "01", "01", "one"), ("VAL", "BLD", "C", "01", "01", "one"), ("VAL", "BLD", "C", "01", "09", "some"), ("VAL", "BLD", "C", "bb", "bb", "blank"),
        ("VAL", "RMSP", "N", "-4", "10", "few"), ("VAL", "RMSP", "N", "10", "99", "many"), ("VAL", "RMSP", "N", "1", "x", "no number"), ("VAL", "RMSP", "N", "3", None, "no end"),
        ("VAL", "SERIALNO", "C", "a", "a", "id"), ("NAME", "BLD", "C", "Building", None, None)],
        "identifying_flag string, pums_variable string, variable_type string, starting_value string, ending_value string, description string")
    rows = dictionary_audit.codebook_frequencies(census, dictionary).where("pums_variable <> 'WGTP'").collect()
    assert {(r.description or r.starting_value, r.documented, r.dwellings, r.households) for r in rows} == {
        ("one", True, 1, 5), ("some", True, 2, 7), ("blank", True, 1, 1), ("1", False, 1, 7), ("Z", False, 1, 1),
        ("few", True, 3, 8), ("many", True, 2, 9), ("no number", True, 0, 0), ("no end", True, 0, 0), (None, False, 1, 1)}
    assert len(rows) == 10
