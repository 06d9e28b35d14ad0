"""Approximate census profiles checked against exact answers computed by brute force."""

from __future__ import annotations

import pyarrow.parquet as pq

from voltsurvey import jobs


def test_approx_cardinality_within_bounds(spark, tables):
    got = {r["pums_variable"]: r for r in jobs.approx_column_cardinality(spark, tables).collect()}
    frame = pq.read_table(f"{tables}/census_households.parquet").to_pandas()
    assert set(got) == set(frame.columns)
    for col in frame.columns:
        exact = frame[col].dropna().nunique()
        est = got[col]["approx_uniques"]
        if exact <= 100:
            assert est == exact, col
        else:
            assert abs(est - exact) <= 0.05 * exact, col
        assert got[col]["constant_flag"] == (exact <= 1), col


def test_property_value_quartiles_within_rank_tolerance(spark, tables):
    frame = pq.read_table(f"{tables}/census_households.parquet", columns=["PUMA", "TYPE", "VALP"]).to_pandas()
    owners = frame[(frame["TYPE"] == "1") & frame["VALP"].notna()]
    got = {r["PUMA"]: r for r in jobs.puma_property_value_quantiles(spark, tables).collect()}
    assert set(got) == set(owners["PUMA"])
    for puma, grp in owners.groupby("PUMA"):
        values = sorted(grp["VALP"].astype(int))
        n = len(values)
        row = got[puma]
        assert row["owners"] == n
        assert row["p25"] <= row["p50"] <= row["p75"]
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            lo = values[max(0, int(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, int(q * n + 0.01 * n) + 1)]
            assert lo <= row[name] <= hi, (puma, name)
