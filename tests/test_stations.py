"""Day profiles of stations and their groups."""

import numpy as np
import pytest
from lathe.operators import rental as R
from lathe.operators.linear import fit_elastic_net
from lathe.operators.nearest import mean_of_nearest
from lathe.plans import stations as S
from lathe.plans.rental import current


def test_profiles_are_shares_of_hourly_means(spark):
    """Made-up stations: one complete, one seen twice at an hour, one without an hour, one without rentals, one unnamed."""
    rows = [(1, 1, h, h) for h in range(24)] + [(1, 2, h, 10) for h in range(24)] + [(1, 2, 0, 30)]
    rows += [(1, 3, h, 5) for h in range(23)] + [(1, 4, h, 0) for h in range(24)] + [(1, None, h, 5) for h in range(24)]
    got = {r["station_id"]: r[2:] for r in S.day_profiles(spark.createDataFrame(rows, "system_id long, station_id long, hr int, cnt int")).collect()}
    assert set(got) == {1, 2}
    assert got[1] == pytest.approx([h / 276 for h in range(24)])
    assert got[2] == pytest.approx([20 / 250] + [10 / 250] * 23)


@pytest.mark.parametrize("n_sites", [0, 3, 250])
def test_nearest_sites_equal_brute_force(spark, n_sites, tmp_path):
    """Crowded, remote and shared places; sites are places themselves."""
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(150, 2)), rng.normal(size=(120, 2)) * 0.01 + 5, np.full((20, 2), 5.0), [[900.0, -900.0]] * 2, rng.integers(0, 5, (30, 2))])
    order = rng.permutation(len(x))
    value = rng.random(len(x))
    rows = [(int(i), *map(float, x[i]), float(value[i])) for i in order]
    places = spark.createDataFrame(rows, "id long, x double, y double, value double")
    sites = sorted(order[:n_sites].tolist())
    got = dict(mean_of_nearest(places.drop("value"), places.where(places["id"].isin(sites)), 5, str(tmp_path)).collect())
    assert len(got) == len(x)
    for i, p in enumerate(x):
        near = sorted((float((p[0] - x[s][0]) ** 2 + (p[1] - x[s][1]) ** 2), s) for s in sites if s != i)[:5]
        assert got[i] == pytest.approx(np.mean([value[s] for _, s in near]) if near else 0.0)


def test_planned_stations(spark, sf01, tmp_path):
    rows = S.expect_demand(spark, sf01, str(tmp_path)).collect()
    records = current(spark, sf01).toPandas()
    stations = spark.read.parquet(f"{sf01}/rental_stations.parquet").toPandas().dropna().set_index(["system_id", "station_id"])
    means = records.groupby(["system_id", "station_id"])["cnt"].mean()
    stations["mean"] = means.reindex(stations.index)
    opened = stations.dropna()

    def around(key, row):
        others = opened[opened.index != key]
        far = (others.east_km - row.east_km) ** 2 + (others.north_km - row.north_km) ** 2
        return others["mean"].iloc[np.lexsort((others.index.get_level_values(1), far))[:5]].mean()

    stations["nearby_cnt"] = [around(k, r) for k, r in stations.iterrows()]
    planned = stations[stations["mean"].isna()]
    assert {(r["system_id"], r["station_id"]) for r in rows} == set(planned.index) and len(rows) == len(planned) > 0
    examples = records.merge(stations[["capacity", "nearby_cnt"]], left_on=["system_id", "station_id"], right_index=True)
    features = [*R.NUMERIC_FEATURES, "capacity", "nearby_cnt"]
    model = fit_elastic_net(spark.createDataFrame(examples[[*features, "cnt"]].astype(float)), features, "cnt", 0.3, 0.8)
    for r in rows:
        fields = [*examples[R.NUMERIC_FEATURES].astype(float).mean(), r["capacity"], r["nearby_cnt"]]
        assert r["nearby_cnt"] == pytest.approx(planned.loc[(r["system_id"], r["station_id"])].nearby_cnt)
        assert r["expected_cnt"] == pytest.approx(model.intercept + model.coefficients @ np.array(fields, float), rel=1e-6)


def test_planned_stations_of_odd_tables(spark, odd, tmp_path):
    rows = S.expect_demand(spark, odd, str(tmp_path)).collect()
    assert all(np.isfinite(r["expected_cnt"]) for r in rows)
