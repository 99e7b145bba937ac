"""Test random sampling and cluster centre initialisation."""

from collections import Counter

import pytest

from tests.compare import rows, sql_rows
from threadlens import (
    DEFAULT_LANGUAGES,
    DataQualityError,
    LanguageAxis,
    Settings,
    SettingsError,
)
from threadlens.operators.sampling import (
    sample_rows,
    sample_stratified,
    sample_uniform,
    seed_centres,
)
from threadlens.queries import points as point_queries
from threadlens.queries import quality, sql

AXIS = LanguageAxis()


def make_points_per_language(count, spread=50_000):
    return [(spread * index, y) for index in range(15) for y in range(count)]


def test_stratified_sample_returns_three_distinct_input_points_per_language(
    spark, site
):
    sample = rows(point_queries.sample_stratified(spark, site))
    assert [row[:2] for row in sample] == [
        (lang, number) for lang in sorted(DEFAULT_LANGUAGES) for number in (1, 2, 3)
    ]
    assert len({row[2:] for row in sample} & set(sql_rows(site, "FROM points"))) == 45
    assert all(
        DEFAULT_LANGUAGES[int(x / 50_000)] == lang for lang, _, _, x, _ in sample
    )


def test_uniform_sample_returns_45_distinct_input_points(spark, site):
    sample = rows(point_queries.sample_uniform(spark, site))
    assert [row[0] for row in sample] == list(range(1, 46))
    assert len({row[1:] for row in sample} & set(sql_rows(site, "FROM points"))) == 45


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning(points):
    points_df = points(make_points_per_language(300))
    sample = rows(sample_stratified(points_df, AXIS, 4))
    assert (
        rows(sample_stratified(points_df.orderBy("y").repartition(3), AXIS, 4))
        == sample
    )
    assert rows(sample_stratified(points_df, AXIS, 4, seed=1)) != sample


def test_uniform_sample_is_not_biased_by_id_or_coordinates(points):
    points_df = points([(0, 0)] * 15_000 + [(0, y) for y in range(5_000)])
    sample = rows(sample_uniform(points_df, 2_000))
    assert [row[0] for row in sample] == list(range(1, 2_001))
    decile_counts = Counter(row[1] // 2_000 for row in sample)
    assert all(150 < decile_counts[decile] < 250 for decile in range(10))


def test_sample_is_unchanged_when_prefilter_returns_too_few_rows(points):
    points_df = points(make_points_per_language(100))
    assert rows(sample_rows(points_df, 20, 42, supply=[10**9])) == rows(
        sample_rows(points_df, 20, 42, supply=[1500])
    )


def test_sample_size_can_equal_but_not_exceed_row_count(points):
    points_df = points(make_points_per_language(3))
    assert (
        sample_uniform(points_df, 45).count()
        == sample_stratified(points_df, AXIS, 3).count()
        == 45
    )
    with pytest.raises(DataQualityError, match="46 points from 45"):
        sample_uniform(points_df, 46)
    with pytest.raises(DataQualityError, match=": Clojure has 2, Groovy has 0"):
        sample_stratified(points(make_points_per_language(3)[:-4]), AXIS, 3)


def test_seeding_is_stratified_when_spread_is_at_least_500(points):
    stratified = seed_centres(
        points(make_points_per_language(9, 500)),
        Settings(LanguageAxis(spread=500), k=30),
    )
    assert rows(stratified.select("cluster_id", "cx")) == [
        (key, key // 2 * 500) for key in range(30)
    ]
    uniform = seed_centres(
        points([(499, 0)] * 40), Settings(LanguageAxis(spread=499), k=30)
    )
    assert rows(uniform.select("cluster_id", "cx")) == [(key, 499) for key in range(30)]


@pytest.mark.parametrize("spread", [10, 50_000])
@pytest.mark.parametrize("k", [2, 44, 0, -15])
def test_k_must_be_positive_multiple_of_language_count_only_when_seeding(
    points, spread, k
):
    settings = Settings(LanguageAxis(spread=spread), k=k)
    with pytest.raises(SettingsError, match="multiple of 15"):
        seed_centres(points(make_points_per_language(9, spread)), settings)


def test_each_valid_run_is_seeded_with_k_distinct_points_at_its_spread(spark, site):
    points_sql = (
        f"SELECT question_id, lang_index, y FROM {sql.select_question_points()}"
    )
    points_by_id = {key: (index, y) for key, index, y in sql_rows(site, points_sql)}
    valid_runs_sql = f"""
        SELECT run_name, seeding, spread, k
        FROM ({quality.CHECK_RUN_SETTINGS_SQL}) JOIN run_settings USING (run_name)
        WHERE verdict = 'ok'"""
    runs = sql_rows(site, valid_runs_sql)
    seeds = sorted(point_queries.seed_centroids(spark, site).collect())
    assert [seed[:3] for seed in seeds] == [
        (name, key, seeding) for name, seeding, _, k in runs for key in range(k)
    ]
    for name, seeding, spread, k in runs:
        run_seeds = [seed for seed in seeds if seed.run_name == name]
        assert len({seed.question_id for seed in run_seeds}) == k
        for seed in run_seeds:
            index, y = points_by_id[seed.question_id]
            assert (seed.cx, seed.cy) == (index * spread, y)
            assert seeding == "uniform" or index == seed.cluster_id // (k // 15)
