"""Household, vehicle and estimate jobs against their reference SQL."""

from __future__ import annotations

import pytest

from voltsurvey import jobs
from voltsurvey.plans import estimation, households, vehicles

from tests.compare import assert_same_rows

CASES = [
    (jobs.duplicate_submissions, households.DUPLICATE_SUBMISSIONS_SQL),
    (jobs.resubmission_changes, households.RESUBMISSION_CHANGES_SQL),
    (jobs.households_without_vehicles, households.HOUSEHOLDS_WITHOUT_VEHICLES_SQL),
    (jobs.orphan_vehicles, households.ORPHAN_VEHICLES_SQL),
    (jobs.vehicle_count_distribution, households.VEHICLE_COUNT_DISTRIBUTION_SQL),
    (jobs.sample_source_mix, households.SAMPLE_SOURCE_MIX_SQL),
    (jobs.electricity_access_by_housing, households.ELECTRICITY_ACCESS_BY_HOUSING_SQL),
    (jobs.household_analysis_file, households.HOUSEHOLD_ANALYSIS_FILE_SQL),
    (jobs.household_level_charging_shares, households.HOUSEHOLD_LEVEL_CHARGING_SHARES_SQL),
    (jobs.charging_access_by_income, households.CHARGING_ACCESS_BY_INCOME_SQL),
    (jobs.mileage_by_powertrain, vehicles.MILEAGE_BY_POWERTRAIN_SQL),
    (jobs.top_vehicle_makes, vehicles.TOP_VEHICLE_MAKES_SQL),
    (jobs.powertrain_mix_by_region, vehicles.POWERTRAIN_MIX_BY_REGION_SQL),
    (jobs.ev_adoption_by_housing, vehicles.EV_ADOPTION_BY_HOUSING_SQL),
    (jobs.ev_switch_candidates, vehicles.EV_SWITCH_CANDIDATES_SQL),
    (jobs.vehicle_primary_driver_commute, vehicles.VEHICLE_PRIMARY_DRIVER_COMMUTE_SQL),
    (jobs.commute_distance_by_mode, vehicles.COMMUTE_DISTANCE_BY_MODE_SQL),
    (jobs.long_commute_households, vehicles.LONG_COMMUTE_HOUSEHOLDS_SQL),
    (jobs.statewide_home_charging_estimate, estimation.STATEWIDE_HOME_CHARGING_ESTIMATE_SQL),
    (jobs.statewide_estimate_standard_error, estimation.STATEWIDE_ESTIMATE_STANDARD_ERROR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_tables, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_duck, sql)
