"""Survey jobs against their reference SQL, on the sf0.01 tables and on the
small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from voltsurvey import jobs
from voltsurvey.plans import charging, codebook, decoding, facts, parking

from tests.compare import assert_same_rows

CASES = [
    (jobs.survey_codebook_build, codebook.CLEAN_CODEBOOK_SQL),
    (jobs.survey_codebook_conflicts, codebook.CODEBOOK_CONFLICTS_SQL),
    (jobs.survey_codebook_collapse, codebook.CODEBOOK_COLLAPSE_SQL),
    (jobs.codebook_non_coded_variables, codebook.NON_CODED_VARIABLES_SQL),
    (jobs.survey_variable_dictionary, codebook.VARIABLE_DICTIONARY_SQL),
    (jobs.survey_households_decoded, decoding.SURVEY_HOUSEHOLDS_DECODED_SQL),
    (jobs.survey_persons_decoded, decoding.SURVEY_PERSONS_DECODED_SQL),
    (jobs.survey_vehicles_decoded, decoding.SURVEY_VEHICLES_DECODED_SQL),
    (jobs.survey_unknown_codes, decoding.UNKNOWN_CODES_SQL),
    (jobs.parking_type_labels, parking.PARKING_TYPE_LABELS_SQL),
    (jobs.parking_options_long, parking.PARKING_OPTIONS_LONG_SQL),
    (jobs.best_parking, parking.BEST_PARKING_SQL),
    (jobs.classify_powertrain, facts.CLASSIFY_POWERTRAIN_SQL),
    (jobs.household_vehicle_facts, facts.HOUSEHOLD_VEHICLE_FACTS_SQL),
    (jobs.charging_access_by_region, charging.CHARGING_ACCESS_BY_REGION_SQL),
    (jobs.charging_access_by_region_known, charging.CHARGING_ACCESS_BY_REGION_KNOWN_SQL),
    (jobs.housing_parking_crosstab, charging.HOUSING_PARKING_CROSSTAB_SQL),
    (jobs.parking_level_frequency, charging.PARKING_LEVEL_FREQUENCY_SQL),
    (jobs.impute_charging_rates, charging.IMPUTE_CHARGING_RATES_SQL),
    (jobs.charging_summary, charging.CHARGING_SUMMARY_SQL),
    (jobs.charging_by_vehicle_type, charging.CHARGING_BY_VEHICLE_TYPE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_tables, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_duck, sql)
