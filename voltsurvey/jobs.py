"""Report jobs: each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the report as a DataFrame.

Jobs whose purpose includes saving a table write it to a fresh folder below
the session's shared checkpoint folder (``spark.checkpoint.dir``) and return
the table as reloaded from there.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.operators import profile
from voltsurvey.plans import (
    census, charging, codebook, crosswalk, decoding, dictionary_audit, estimation, facts, households, matching, modeling,
    parking, uncertainty, upserts, vehicles,
)
from voltsurvey.streaming import households as streams
from voltsurvey.plans import census_estimates as estimates
from voltsurvey.plans.inputs import HOUSEHOLD_SOURCE, PERSON_SOURCE, VEHICLE_SOURCE, SurveyData
from voltsurvey.session import run_folder
from voltsurvey.sources.sinks import write_table, write_tsv_report
from voltsurvey.sources.records import typed_records
from voltsurvey.sources.tables import SCHEMAS, SURVEY_HOUSEHOLDS, SURVEY_VEHICLES, table_path


# ---------------------------------------------------------------- codebook

def survey_codebook_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean residential codebook, saved as a typed table and a CSV file."""
    return codebook.survey_codebook_build(spark, folder, out_dir or run_folder(spark, "codebook"))


def survey_codebook_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that carry different labels in different sheets."""
    return codebook.codebook_conflicts(SurveyData(spark, folder).codebook)


def survey_codebook_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """One list of code labels per variable over all sheets."""
    return codebook.codebook_collapse(SurveyData(spark, folder).codebook)


def codebook_non_coded_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Variables given only a unit or identifier, with no integer code."""
    return codebook.non_coded_variables(SurveyData(spark, folder).codebook_rows)


def survey_variable_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Question text and code counts of every residential variable."""
    return codebook.variable_dictionary(SurveyData(spark, folder).codebook)


# ---------------------------------------------------------------- decoding

def _decoded(data: SurveyData, table: str) -> DataFrame:
    source = {"survey_households": HOUSEHOLD_SOURCE, "survey_persons": PERSON_SOURCE,
              "survey_vehicles": VEHICLE_SOURCE}[table]
    return decoding.decode_survey(data.table(table), data.codebook, source)


def _saved(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = write_table(df, f"{out_dir or run_folder(spark, name)}/{name}")
    return spark.read.parquet(path).select(*df.columns)


def survey_households_decoded(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Household answers with every coded answer replaced by its label; saved."""
    return _saved(spark, _decoded(SurveyData(spark, folder), "survey_households"), "households_decoded", out_dir)


def survey_persons_decoded(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Person answers decoded; saved."""
    return _saved(spark, _decoded(SurveyData(spark, folder), "survey_persons"), "persons_decoded", out_dir)


def survey_vehicles_decoded(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Vehicle answers decoded; saved."""
    return _saved(spark, _decoded(SurveyData(spark, folder), "survey_vehicles"), "vehicles_decoded", out_dir)


def survey_unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Answer codes that the codebook does not label, per table and column."""
    data = SurveyData(spark, folder)
    parts = [decoding.unknown_codes(data.table(t), data.codebook, s, t) for t, s in
             [("survey_households", HOUSEHOLD_SOURCE), ("survey_persons", PERSON_SOURCE),
              ("survey_vehicles", VEHICLE_SOURCE)]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- parking and facts

def _options(data: SurveyData, households: DataFrame | None = None):
    return parking.parking_options(data.codebook, (households or data.households).columns)


def parking_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Parking question labels with parsed type, level and ranking."""
    return parking.parking_type_labels(SurveyData(spark, folder).codebook)


def parking_options_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per household answer row and selected parking option."""
    data = SurveyData(spark, folder)
    return parking.parking_options_long(data.households, _options(data))


def best_parking(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's best-ranked parking levels, ties kept."""
    data = SurveyData(spark, folder)
    return parking.best_parking(data.households, _options(data))


def classify_powertrain(spark: SparkSession, folder: str) -> DataFrame:
    """One powertrain category per vehicle row."""
    return facts.classify_powertrain(_decoded(SurveyData(spark, folder), "survey_vehicles"))


def fact_rows(data: SurveyData) -> DataFrame:
    """The vehicle-level fact table as a plan (not saved)."""
    best = parking.best_parking(data.households, _options(data))
    return facts.household_vehicle_facts(
        _decoded(data, "survey_households"), best,
        facts.classify_powertrain(_decoded(data, "survey_vehicles")))


def household_vehicle_facts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The vehicle-level fact table, saved for the reports to reload."""
    return _saved(spark, fact_rows(SurveyData(spark, folder)), "household_vehicle_facts", out_dir)


# ---------------------------------------------------------------- charging reports

def charging_access_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Regional shares of conventional and hybrid vehicles that could charge
    at home by parking quality; an unknown ranking blanks the region."""
    return charging.charging_access_by_region(fact_rows(SurveyData(spark, folder)))


def charging_access_by_region_known(spark: SparkSession, folder: str) -> DataFrame:
    """The same shares over rows whose condition is known."""
    return charging.charging_access_by_region(fact_rows(SurveyData(spark, folder)), skip_nulls=True)


def housing_parking_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Housing x best parking level counts with totals."""
    return charging.housing_parking_crosstab(fact_rows(SurveyData(spark, folder)))


def parking_level_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Housing x parking level frequency table, largest first."""
    return charging.parking_level_frequency(fact_rows(SurveyData(spark, folder)))


def impute_charging_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle rows with study charging rates and survey charging flags."""
    return charging.impute_charging_rates(fact_rows(SurveyData(spark, folder)))


def charging_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row means of the imputed rates and flags."""
    return charging.charging_summary(charging.impute_charging_rates(fact_rows(SurveyData(spark, folder))))


def charging_by_vehicle_type(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Charging shares by vehicle size and body as percent text, ordered and
    exported as a tab-separated report."""
    report = charging.charging_by_vehicle_type(
        charging.impute_charging_rates(fact_rows(SurveyData(spark, folder))))
    path = write_tsv_report(report, f"{out_dir or run_folder(spark, 'vehicle_type_report')}/report_tsv")
    return spark.read.option("header", True).option("sep", "\t").option("nullValue", "NA") \
        .schema("veh_size string, veh_body string, n bigint, lX_gar string, lX_lot string").csv(path)


def load_release(spark: SparkSession, release: str, out_dir: str) -> str:
    """Load a survey release into tables below ``out_dir``.

    ``release`` holds the answers as ``survey_res_main.csv``,
    ``survey_res_person.csv`` and ``survey_res_vehicle.csv``, and the codebook
    as one CSV file per sheet in the folder ``sheets``.
    """
    for table, source in (("survey_households", HOUSEHOLD_SOURCE), ("survey_persons", PERSON_SOURCE), ("survey_vehicles", VEHICLE_SOURCE)):
        write_table(typed_records(spark, f"{release}/{source}.csv", SCHEMAS[table]), table_path(out_dir, table))
    write_table(codebook.read_definition_sheets(spark, f"{release}/sheets"), table_path(out_dir, "codebook_rows"))
    return out_dir


def _figures(report: DataFrame, name: str, group: Column, measures: list[str]) -> DataFrame:
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return report.select(F.lit(name).alias("report"), group.cast("string").alias("group"), F.explode(values).alias("_v")).select("report", "group", "_v.*")


def charging_study(spark: SparkSession, release: str, out_dir: str | None = None) -> DataFrame:
    """The whole study on a new survey release, from its files to its reports.

    Writes the clean codebook, the fact table and the tab-separated report by
    vehicle type, and returns every figure of the other reports as
    (report, group, measure, value).
    """
    out = out_dir or run_folder(spark, "study")
    tables = load_release(spark, release, f"{out}/tables")
    survey_codebook_build(spark, tables, f"{out}/codebook")
    rows = household_vehicle_facts(spark, tables, out)
    write_tsv_report(charging.charging_by_vehicle_type(charging.impute_charging_rates(rows)), f"{out}/report_tsv")
    reports = {
        "long_commute_households": (long_commute_households(spark, tables), F.col("two_long_commutes"), ["two_long_commutes"]),
        "charging_access_by_region": (charging.charging_access_by_region(rows), F.col("region"), ["region"]),
        "housing_parking_crosstab": (charging.housing_parking_crosstab(rows), F.when(F.col("is_total"), "total").otherwise(F.col("housing")), ["housing", "is_total"]),
        "charging_summary": (charging.charging_summary(charging.impute_charging_rates(rows)), F.lit(None), []),
    }
    parts = [_figures(df, name, group, [c for c in df.columns if c not in labels]) for name, (df, group, labels) in reports.items()]
    return functools.reduce(DataFrame.union, parts)


# ---------------------------------------------------------------- census

def column_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values of every census dwelling column, NULL as a value."""
    return profile.distinct_counts(SurveyData(spark, folder).census)


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Census dwelling columns holding a single value (all-NULL included)."""
    return profile.constant_columns(SurveyData(spark, folder).census)


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every column, exact for small counts."""
    return profile.approx_distinct_counts(SurveyData(spark, folder).census)


def census_profile_by_year(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rows, NULLs and distinct values of every column per survey year, and a
    running distinct count, from stored profiles."""
    path = f"{out_dir or run_folder(spark, 'year_profiles')}/profiles"
    census.add_year_profiles(SurveyData(spark, folder).census, path)
    return census.profile_by_year(spark, path)


def census_variable_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Dictionary variables present and varying in the dwelling records,
    exported as a tab-separated list."""
    data = SurveyData(spark, folder)
    listing = census.variable_list(data.census, data.dictionary).drop("_file", "_row")
    write_tsv_report(listing, f"{out_dir or run_folder(spark, 'census_variables')}/variables_tsv")
    return listing


def census_value_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Code-to-label maps of the kept census columns."""
    data = SurveyData(spark, folder)
    return census.value_maps(data.census, data.dictionary)


def census_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Snake-case column names derived from dictionary descriptions."""
    data = SurveyData(spark, folder)
    return census.column_names(census.variable_list(data.census, data.dictionary))


def census_household_extract(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The decoded and renamed housing extract, saved as a compressed table."""
    data = SurveyData(spark, folder)
    extract = census.household_extract(data.census, data.dictionary)
    path = write_table(extract, f"{out_dir or run_folder(spark, 'census_extract')}/extract", compression="gzip")
    return spark.read.parquet(path).select(*extract.columns)


def census_household_extract_keep_values(spark: SparkSession, folder: str) -> DataFrame:
    """The extract with unlabelled values kept as their text."""
    data = SurveyData(spark, folder)
    return census.household_extract(data.census, data.dictionary, unmatched="keep")


def census_unmapped_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of decoded census columns that have no single-code label."""
    data = SurveyData(spark, folder)
    return census.unmapped_values(data.census, data.dictionary)


def census_codebook_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Dwellings behind every code and code range of the dictionary, and the
    values it doesn't document."""
    data = SurveyData(spark, folder)
    return dictionary_audit.codebook_frequencies(data.census, data.dictionary)


def census_replicate_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each dwelling's replicate weights as rows."""
    return census.replicate_weights(SurveyData(spark, folder).census)


def puma_weighted_household_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted occupied households, persons and mean vehicles per area."""
    return estimates.puma_weighted_household_counts(SurveyData(spark, folder).census)


def replicate_weight_standard_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate-weight standard errors of weighted household counts per area."""
    return estimates.replicate_weight_standard_errors(SurveyData(spark, folder).census)


def housing_class_weighted_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted occupied households per broad housing class."""
    return estimates.housing_class_weighted_counts(SurveyData(spark, folder).census)


def vehicles_available_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted distribution of households by vehicles at home, per area."""
    return estimates.vehicles_available_distribution(SurveyData(spark, folder).census)


def census_tenure_by_housing_class(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted housing class x tenure crosstab with totals."""
    return estimates.census_tenure_by_housing_class(SurveyData(spark, folder).census)


def puma_housing_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted households per area and category of every coded housing variable."""
    data = SurveyData(spark, folder)
    return estimates.puma_housing_summaries(data.census, data.dictionary)


def puma_property_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of owner property value per area."""
    return estimates.puma_property_value_quantiles(SurveyData(spark, folder).census)


# ---------------------------------------------------------------- households and vehicles

def _latest(data: SurveyData) -> DataFrame:
    """Latest answers per household with the raw housing code and size kept aside."""
    return households.latest_answers(data.households).withColumns({"housing_code": F.col("housing"), "stored_size": F.col("hh_size")})


def _charging_households(data: SurveyData) -> DataFrame:
    latest = _latest(data)
    decoded = decoding.decode_survey(latest, data.codebook, HOUSEHOLD_SOURCE)
    return households.household_charging(latest, decoded, _options(data))


def _powertrains(data: SurveyData) -> DataFrame:
    return facts.classify_powertrain(_decoded(data, "survey_vehicles"))


def duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Households with more than one questionnaire row."""
    return households.duplicate_submissions(SurveyData(spark, folder).households)


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Answers that changed between a household's first and latest rows."""
    return households.resubmission_changes(SurveyData(spark, folder).households)


def households_without_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Households that reported no vehicle."""
    data = SurveyData(spark, folder)
    return households.households_without_vehicles(data.households, data.vehicles)


def orphan_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle records without a household questionnaire."""
    data = SurveyData(spark, folder)
    return households.orphan_vehicles(data.households, data.vehicles)


def vehicle_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Households by number of distinct vehicles."""
    data = SurveyData(spark, folder)
    return households.vehicle_count_distribution(data.households, data.vehicles)


def sample_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Households by sample source and region (latest answers)."""
    data = SurveyData(spark, folder)
    latest = decoding.decode_survey(households.latest_answers(data.households), data.codebook, HOUSEHOLD_SOURCE)
    return households.sample_source_mix(latest)


def electricity_access_by_housing(spark: SparkSession, folder: str) -> DataFrame:
    """Households by housing type and electricity access (latest answers)."""
    data = SurveyData(spark, folder)
    latest = decoding.decode_survey(households.latest_answers(data.households), data.codebook, HOUSEHOLD_SOURCE)
    return households.electricity_access_by_housing(latest)


def household_analysis_file(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each household's latest answers, parking, members and vehicles, saved as a table."""
    data = SurveyData(spark, folder)
    rows = households.household_analysis_file(_charging_households(data), data.persons, _powertrains(data))
    return _saved(spark, rows, "household_analysis", out_dir)


def household_level_charging_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Regional charging-access shares of households rather than vehicles."""
    data = SurveyData(spark, folder)
    return households.household_level_charging_shares(_charging_households(data), data.vehicles)


def charging_access_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Household charging-access shares per decoded income bracket."""
    data = SurveyData(spark, folder)
    return households.household_level_charging_shares(_charging_households(data), data.vehicles, by="hh_income")


def approx_households_per_county(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct households per decoded county."""
    data = SurveyData(spark, folder)
    return households.approx_households_per_county(_decoded(data, "survey_households"))


def mileage_by_powertrain(spark: SparkSession, folder: str) -> DataFrame:
    """Mean annual mileage and fuel economy per powertrain."""
    return vehicles.mileage_by_powertrain(_powertrains(SurveyData(spark, folder)))


def top_vehicle_makes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common vehicle makes."""
    data = SurveyData(spark, folder)
    return vehicles.top_vehicle_makes(data.vehicles, data.make_codes)


def vehicle_make_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Makes of the older survey's lookup matched to those of the codebook."""
    data = SurveyData(spark, folder)
    return crosswalk.vehicle_make_crosswalk(data.make_codes, data.codebook)


def _vehicle_households(data: SurveyData) -> DataFrame:
    return vehicles.with_household(_powertrains(data), _charging_households(data)
                                   .select("sampno", "region", "housing", "any_charging", "parking_ranking"))


def powertrain_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles by home region and powertrain with regional shares."""
    return vehicles.powertrain_mix_by_region(_vehicle_households(SurveyData(spark, folder)))


def ev_adoption_by_housing(spark: SparkSession, folder: str) -> DataFrame:
    """Plug-in share by housing type and home-charging possibility."""
    return vehicles.ev_adoption_by_housing(_vehicle_households(SurveyData(spark, folder)))


def ev_switch_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Conventional vehicles with home charging and a long solo commute."""
    data = SurveyData(spark, folder)
    return vehicles.ev_switch_candidates(_vehicle_households(data), data.persons)


def vehicle_primary_driver_commute(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle with its primary driver's commute."""
    data = SurveyData(spark, folder)
    return vehicles.vehicle_primary_driver_commute(_powertrains(data), _decoded(data, "survey_persons"))


def commute_distance_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Workers and mean commute distance per travel mode."""
    return vehicles.commute_distance_by_mode(_decoded(SurveyData(spark, folder), "survey_persons"))


def long_commute_households(spark: SparkSession, folder: str) -> DataFrame:
    """Drive-alone households with and without two long commutes."""
    return vehicles.long_commute_households(_decoded(SurveyData(spark, folder), "survey_persons"))


# ---------------------------------------------------------------- population estimates

def statewide_home_charging_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Census households able to charge at home, by housing class."""
    data = SurveyData(spark, folder)
    return estimation.statewide_home_charging_estimate(
        estimates.housing_class_weighted_counts(data.census),
        estimation.survey_class_shares(_charging_households(data)))


def statewide_estimate_standard_error(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate-weight standard error of the statewide estimate."""
    data = SurveyData(spark, folder)
    return estimation.statewide_estimate_standard_error(
        estimates.replicate_census_counts(data.census),
        estimation.survey_class_shares(_charging_households(data)))


def home_charging_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Census households able to charge at home per area, by the survey's
    shares and by the study's rates, with standard errors."""
    data = SurveyData(spark, folder)
    return estimation.home_charging_by_area(data.census, estimation.survey_class_shares(_charging_households(data)))


def charging_access_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Regional charging shares of vehicles with standard errors and intervals."""
    return uncertainty.charging_access_intervals(fact_table_upsert(spark, folder))


def charging_access_by_county_and_housing(spark: SparkSession, folder: str) -> DataFrame:
    """Household charging shares per county and housing type, steadied where few answered."""
    return uncertainty.charging_access_by_county_and_housing(_charging_households(SurveyData(spark, folder)))


def charging_access_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Odds of charging at home by household trait, the other traits held equal."""
    data = SurveyData(spark, folder)
    return uncertainty.charging_access_odds(estimation.vehicle_classes(_charging_households(data), data.vehicles))


def rake_survey_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Survey household weights raked to census housing and vehicle totals."""
    data = SurveyData(spark, folder)
    return estimation.rake_survey_weights(households.latest_answers(data.households), data.vehicles, data.census)


def weighted_charging_shares_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Household charging shares per region with raked weights."""
    data = SurveyData(spark, folder)
    raked = estimation.rake_survey_weights(households.latest_answers(data.households), data.vehicles, data.census)
    return estimation.weighted_charging_shares_by_region(raked, _charging_households(data))


def census_survey_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every occupied census dwelling with a similar survey household as donor."""
    data = SurveyData(spark, folder)
    return matching.census_survey_match(data.census, matching.donors(_charging_households(data), data.vehicles))


# ---------------------------------------------------------------- merges, upserts and streams

def survey_vehicle_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Vehicle records merged into a table keyed by vehicle_num."""
    data = SurveyData(spark, folder)
    return upserts.merge_vehicles(spark, f"{out_dir or run_folder(spark, 'vehicles')}/vehicles", data.vehicles)


def survey_person_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Person records merged into a table keyed by (sampno, perno)."""
    data = SurveyData(spark, folder)
    return upserts.merge_persons(spark, f"{out_dir or run_folder(spark, 'persons')}/persons", data.persons)


def fact_table_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The fact table, loaded by one merge of all answers; later arrivals merge the same way."""
    data = SurveyData(spark, folder)
    state = out_dir or run_folder(spark, "fact_upsert")
    cars = upserts.merge_vehicles(spark, f"{state}/vehicles", data.vehicles)
    rebuilder = upserts.FactRebuilder(spark, state, data.households, cars, data.codebook)
    rebuilder.upsert(data.households)
    return rebuilder.fact_table()


def survey_household_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All versions of each household's answers, with the time that each held.

    The answers are one delivery to the table of versions; a later one adds
    only its own rows.  Small files are merged into larger ones, and files that
    left the table are removed a day later.
    """
    data = SurveyData(spark, folder)
    versions = upserts.household_versions(spark, f"{out_dir or run_folder(spark, 'history')}/versions", data.households.schema)
    versions.merge(data.households).tidy().clean_up()
    return upserts.household_history(versions.read())


def household_vehicle_stream_facts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The fact table from two streams, of households and of vehicles; saved."""
    data = SurveyData(spark, folder)
    state = out_dir or run_folder(spark, "fact_stream")
    arriving = [streams.table_stream(spark, f"{folder}/{name}.parquet", schema) for name, schema in
                (("survey_households", SURVEY_HOUSEHOLDS), ("survey_vehicles", SURVEY_VEHICLES))]
    streams.join_fact_streams(*arriving, f"{state}/pairs", f"{state}/checkpoint")
    return _saved(spark, upserts.facts_of_pairs(streams.vehicle_pairs(spark, f"{state}/pairs").read(), data.codebook), "facts", state)


def survey_household_stream_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Household answers read as a stream and upserted by sampno."""
    state = out_dir or run_folder(spark, "household_stream")
    stream = streams.household_stream(spark, f"{folder}/survey_households.parquet")
    streams.upsert_household_stream(stream, f"{state}/households", f"{state}/checkpoint")
    return streams.current_households(spark, f"{state}/households")


def daily_response_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Questionnaires and households per UTC day and region, from the stream."""
    data = SurveyData(spark, folder)
    state = out_dir or run_folder(spark, "daily_counts")
    lookup = decoding.survey_lookup(data.codebook, HOUSEHOLD_SOURCE, ["region"])
    stream = streams.household_stream(spark, f"{folder}/survey_households.parquet")
    streams.daily_response_stream(stream, lookup, f"{state}/partials", f"{state}/checkpoint")
    return streams.daily_response_counts(spark, f"{state}/partials")


# ---------------------------------------------------------------- models

def _labelled(data: SurveyData, latest: DataFrame) -> DataFrame:
    decoded = decoding.decode_survey(latest, data.codebook, HOUSEHOLD_SOURCE)
    return modeling.charging_labels(latest, decoded, _options(data))


def charging_access_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Home-charging classifier trained on part of the households; every
    household scored."""
    data = SurveyData(spark, folder)
    return modeling.charging_access_classifier(_labelled(data, households.latest_answers(data.households)))


def parking_answer_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Skipped parking answers imputed from similar households, with each
    household's resulting best ranking and charging label."""
    data = SurveyData(spark, folder)
    imputed = modeling.impute_parking(households.latest_answers(data.households))
    labelled = _labelled(data, imputed)
    parking_cols = [c for c in imputed.columns if c.startswith("home_parking_") and c[13:].isdigit()]
    return labelled.select("sampno", "region", "housing", "parking_imputed", "donor_cell", *parking_cols,
                           "parking_ranking", "any_charging", F.col("label").cast("boolean").alias("can_charge"))
