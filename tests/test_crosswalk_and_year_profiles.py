"""Makes matched by name, and column profiles that grow year by year."""

import random

import duckdb

from voltsurvey.plans.census import add_year_profiles, profile_by_year
from voltsurvey.plans.crosswalk import vehicle_make_crosswalk


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_crosswalk(old, new):
    """All pairs of names, taken greedily."""
    plain = lambda name: "".join(c for c in (name or "").lower() if c.isalpha() or c.isdigit())
    pairs = sorted((e, a != b, a, b) for a, x in old.items() for b, y in new.items() if plain(x) and plain(y)
                   for e in [edits(plain(x), plain(y))] if 4 * e <= max(len(plain(x)), len(plain(y))))
    out, left, right = [], dict(old), dict(new)
    for e, _, a, b in pairs:
        if a in left and b in right:
            out.append((a, left.pop(a).strip(), b, right.pop(b).strip(), "respelled" if e else "same", e))
    strip = lambda name: name and name.strip()
    return out + [(a, strip(x), None, None, "old only", None) for a, x in left.items()] + [(None, None, b, strip(y), "new only", None) for b, y in right.items()]


def crosswalk(spark, old, new):
    makes = spark.createDataFrame(list(old.items()), "id int, description string")
    codes = spark.createDataFrame([("survey_res_vehicle", "make_clean", k, v, b) for b, (k, v) in enumerate(new.items())]
                                  + [("survey_res_vehicle", "fuel_clean", 1, "Gas", 99)], "source string, var_name string, value int, value_label string, row_no int")
    return sorted(map(tuple, vehicle_make_crosswalk(makes, codes).collect()), key=str)


def test_planted_makes(spark):
    # Names made up for the test.
    old = {1: " Mercedes-Benz", 2: " Alfa", 3: " Toyotta", 4: " Saab", 5: None, 6: " VW", 7: " Kia", 8: " Élan"}
    new = {9: "Mercedes Benz", 2: "Alfa ", 3: "Toyota", 5: "Tesla", 6: "vw.", 7: "Kja", 8: "elan", 10: "--"}
    got = crosswalk(spark, old, new)
    assert got == sorted(plain_crosswalk(old, new), key=str)
    status = {r[0] or -r[2]: r[4] for r in got}
    assert status == {1: "same", 2: "same", 3: "respelled", 4: "old only", 5: "old only", 6: "same", 7: "old only", 8: "respelled", -5: "new only", -7: "new only", -10: "new only"}


def test_random_names(spark):
    rng = random.Random(7)
    names = lambda: {k: "".join(rng.choices("abc", k=rng.choice([1, 3, 4, 5, 8, 12, 13]))) for k in range(120)}
    old, new = names(), names()
    for k in range(0, 120, 3):  # respelled makes
        letters = list(old[k] * 2)
        for _ in range(len(letters) // 4):
            letters[rng.randrange(len(letters))] = rng.choice("abc")
        old[k], new[k + 1] = old[k] * 2, "".join(letters)
    assert crosswalk(spark, old, new) == sorted(plain_crosswalk(old, new), key=str)


def test_profiles_grow_year_by_year(spark, tables, tmp_path):
    census = spark.read.parquet(f"{tables}/census_households.parquet")
    year = census.SERIALNO.substr(1, 4)
    for part in (year == "2016", (year == "2014") & (census.NP > 2), year > "2016", (year == "2014") & (census.NP <= 2), year == "2015"):
        add_year_profiles(census.where(part), f"{tmp_path}/profiles")
    got = {(r.year, r.pums_variable): r for r in profile_by_year(spark, f"{tmp_path}/profiles").collect()}
    assert len(got) == 5 * len(census.columns)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW c AS SELECT *, substr(SERIALNO, 1, 4) AS year FROM '{tables}/census_households.parquet'")
    near = lambda estimate, exact: estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact
    for column in ("SERIALNO", "HINCP", "VALP", "BLD", "ELEP", "WGTP7", "FES"):
        for y, n, missing, distinct, so_far in con.sql(f"SELECT year, count(*), count(*) - count({column}), count(DISTINCT {column}), "
                                                       f"(SELECT count(DISTINCT {column}) FROM c e WHERE e.year <= c.year) FROM c GROUP BY year").fetchall():
            r = got[y, column]
            assert (r.records, r.missing) == (n, missing) and near(r.distinct_values, distinct) and near(r.distinct_so_far, so_far)
