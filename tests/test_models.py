"""Tests for the models, using holdout accuracy or a brute-force reference implementation."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quartier.models import areas, social_class
from quartier.models.age import predict_ages
from quartier.models.neighbours import nearest_neighbours
from quartier.models.regression import fit_linear, is_held_out
from quartier.models.sex import SexModel
from quartier.plans import inputs_sql, models
from quartier.plans.inputs import Inputs
from tests import odd_tables
from tests.compare import assert_same_rows, run_sql


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def sql(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def standardized_areas(data_dir: str) -> pd.DataFrame:
    columns = ", ".join(
        f"{name}::DOUBLE AS {name}" for name in areas.SIMILARITY_INDICATORS
    )
    features = (
        sql(f"SELECT codgeo, {columns} FROM {inputs_sql.INDICATORS}", data_dir)
        .dropna()
        .set_index("codgeo")
    )
    return (features - features.mean()) / features.std(ddof=0)


def test_linear_model_recovers_coefficients_with_nulls_and_constant_features(table):
    df = table(
        "x double, same double, absent double, y double",
        *((x, 1.0, None, 3 * x + 2) for x in range(50)),
        (None,) * 4,
    )
    predictions = df.select(
        "x", fit_linear(df, F.col("y"), ["x", "same", "absent"]).prediction()
    ).collect()
    assert [y for _, y in predictions] == pytest.approx(
        [3 * (24.5 if x is None else x) + 2 for x, _ in predictions], abs=0.1
    )
    assert fit_linear(df, F.col("absent"), ["x"]) is None


def test_sex_model_outperforms_last_letter_baseline(spark, medium_dir):
    labels_sql = (
        f"SELECT id, prenom, {inputs_sql.DECLARED_SEX} AS sex FROM table_entree"
    )
    pdf = to_pandas_df(models.sex_model(spark, medium_dir)).merge(
        sql(labels_sql, medium_dir), how="outer", validate="1:1"
    )
    assert pdf.p_female.between(0, 1).all()
    assert (pdf.groupby(pdf.prenom.str.lower()).p_female.nunique() == 1).all()
    holdout = pdf[pdf.held_out & pdf.sex.notna()]
    baseline = np.where(
        holdout.prenom.str.lower().str.endswith("a", na=False), "F", "H"
    )
    assert (
        (holdout.predicted_sex == holdout.sex).mean()
        > 0.9
        > (baseline == holdout.sex).mean()
    )


def test_sex_model_ignores_holdout_labels(spark, small_dir, odd_dir, tmp_path):
    tables = odd_tables.build_tables(seed=1)
    tables["table_entree"] = [
        row if row["id"] % 5 else row | {"sexe": "F"} for row in tables["table_entree"]
    ]
    modified_dir = odd_tables.write(tmp_path, small_dir, tables)
    assert_same_rows(
        models.sex_model(spark, modified_dir), models.sex_model(spark, odd_dir)
    )


def test_sex_model_classifies_unseen_names_by_suffix(table):
    train_rows = [
        ("Martine", "F"),
        ("Pauline", "f"),
        ("Justine", "F"),
        ("Paul", "H"),
        ("Raoul", "m"),
        ("Luc", "?"),
    ]
    model = SexModel(
        table("prenom string, sexe string", *train_rows, *[("Antoine", "M")] * 9)
    )
    predictions = model.predict(
        table("prenom string", ("Céline",), ("Saul",), (" ANTOINE",), (None,))
    ).collect()
    assert {row.prenom: row.predicted_sex for row in predictions if row.prenom} == {
        "Céline": "F",
        "Saul": "H",
        " ANTOINE": "H",
    }
    assert all(0 < row.p_female < 1 for row in predictions)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_age_model_outperforms_rule_based_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = to_pandas_df(models.age_model(spark, data_dir)).merge(
        sql("SELECT id, age_declare FROM table_entree", data_dir), how="outer"
    )
    assert (
        pdf.id.is_unique
        and pdf.predicted_age.between(1, 110).all()
        and pdf.baseline_age.notna().all()
    )
    holdout = pdf[pdf.held_out & pdf.age_declare.between(1, 110)]
    assert (holdout.predicted_age - holdout.age_declare).abs().mean() < 0.9 * (
        holdout.baseline_age - holdout.age_declare
    ).abs().mean()


def test_age_model_ignores_holdout_ages(spark, odd_dir):
    inputs = Inputs.in_folder(spark, odd_dir)
    people_df = inputs.people()
    modified_df = people_df.withColumn(
        "age_declare", F.when(is_held_out(), 99).otherwise(F.col("age_declare"))
    )
    assert_same_rows(
        *(
            predict_ages(df, inputs.first_names, inputs.census, 2024, is_held_out())
            for df in (people_df, modified_df)
        )
    )


def test_income_model_outperforms_mean_imputation(spark, small_dir):
    pdf = to_pandas_df(models.income_imputation(spark, small_dir)).astype(
        {"rev": float}
    )
    assert pdf.codgeo.is_unique and np.isfinite(pdf.predicted_rev).all()
    assert pdf.rev_filled.equals(pdf.rev.fillna(pdf.predicted_rev))
    holdout = pdf[pdf.held_out].dropna()
    train_mean = pdf[~pdf.held_out].rev.mean()
    assert np.linalg.norm(holdout.rev - holdout.predicted_rev) < 0.5 * np.linalg.norm(
        holdout.rev - train_mean
    )


def test_income_model_ignores_holdout_and_taxable_income(spark, odd_dir):
    indicators_df = Inputs.in_folder(spark, odd_dir).indicators
    modified_df = indicators_df.withColumns(
        {"rev": F.when(~is_held_out(), F.col("rev")), "rfmd911": F.col("rev")}
    )
    assert_same_rows(
        *(
            areas.impute_income(df).select("codgeo", "predicted_rev")
            for df in (indicators_df, modified_df)
        )
    )


def test_demand_model_outperforms_constant_rate_baseline(spark, large_dir):
    pdf = to_pandas_df(models.area_demand_model(spark, large_dir))
    assert (
        pdf.codgeo.is_unique
        and np.isfinite(pdf.predicted_customers).all()
        and (pdf.predicted_customers > 0).all()
    )
    train = pdf[~pdf.held_out]
    holdout = pdf[pdf.held_out]
    baseline = holdout.population * train.n_customers.sum() / train.population.sum()
    assert (holdout.predicted_customers - holdout.n_customers).abs().mean() < (
        baseline - holdout.n_customers
    ).abs().mean()


def test_demand_model_ignores_customers_in_holdout_areas(spark, odd_dir):
    inputs = Inputs.in_folder(spark, odd_dir)
    predictions_df = models.area_demand_model(spark, odd_dir)
    assert all(0 < row.predicted_customers < np.inf for row in predictions_df.collect())
    augmented_df = (
        inputs.located()
        .select("codgeo")
        .union(predictions_df.where("held_out").select("codgeo"))
    )
    refit_df = areas.predict_demand(augmented_df, inputs.indicators, inputs.census)
    assert_same_rows(refit_df.drop("n_customers"), predictions_df.drop("n_customers"))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_similar_areas_has_high_recall_against_exact_knn(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = standardized_areas(data_dir)
    actual = to_pandas_df(models.similar_areas(spark, data_dir))
    assert (
        actual.groupby("codgeo").neighbour.nunique().reindex(points.index) == 5
    ).all()
    assert (actual.codgeo != actual.neighbour).all()
    diffs = (
        points.loc[actual.codgeo].to_numpy() - points.loc[actual.neighbour].to_numpy()
    )
    assert np.allclose(actual.distance, np.linalg.norm(diffs, axis=1), rtol=1e-9)
    assert (
        actual.sort_values("pos")
        .groupby("codgeo")
        .distance.is_monotonic_increasing.all()
    )
    matrix = points.to_numpy()
    kth_distance = pd.Series(
        [
            np.partition(np.linalg.norm(matrix - point, axis=1), 5)[5]
            for point in matrix
        ],
        points.index,
    )
    assert (
        actual.distance.to_numpy() <= kth_distance[actual.codgeo].to_numpy() + 1e-9
    ).mean() > 0.97


def test_nearest_neighbours_handles_duplicate_points_and_small_inputs(table):
    rows = [(f"same{n}", [0.0, 0.0]) for n in range(300)] + [("near", [3.0, 4.0])]
    actual = to_pandas_df(
        nearest_neighbours(table("key string, point array<double>", *rows), "key")
    )
    assert (actual.groupby("key").neighbour.nunique() == 5).all() and len(
        actual
    ) == 5 * len(rows)
    assert (actual.distance == np.where(actual.key == "near", 5.0, 0.0)).all() and (
        actual.key != actual.neighbour
    ).all()
    pair_df = nearest_neighbours(
        table("key string, point array<double>", *rows[-2:]), "key"
    )
    assert sorted(pair_df.collect()) == [
        ("near", "same299", 1, 5.0),
        ("same299", "near", 1, 5.0),
    ]


def test_nearest_neighbours_is_independent_of_tile_size(table):
    points_df = table(
        "key int, point array<double>",
        *enumerate(np.random.default_rng(0).normal(size=(400, 3)).tolist()),
    )
    assert_same_rows(
        nearest_neighbours(points_df, "key", tile_points=7),
        nearest_neighbours(points_df, "key"),
    )


def best_k_means_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_area_typology_has_low_k_means_cost_and_is_deterministic(spark, small_dir):
    points = standardized_areas(small_dir)
    actual = (
        to_pandas_df(models.area_typology(spark, small_dir))
        .set_index("codgeo")
        .loc[points.index]
    )
    assert set(actual.segment) == set(range(6))
    sq_distances = (
        (points.to_numpy()[:, None] - points.groupby(actual.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == actual.segment).mean() > 0.97
    assert sq_distances[
        np.arange(len(points)), actual.segment
    ].sum() < 1.1 * best_k_means_cost(points.to_numpy(), 6)
    customer_counts = sql(
        f"SELECT codgeo FROM {inputs_sql.LOCATED}", small_dir
    ).codgeo.value_counts()
    assert (
        actual.n_customers == customer_counts.reindex(points.index, fill_value=0)
    ).all()

    repartitioned_df = Inputs.in_folder(spark, small_dir).indicators.repartition(
        5, "rev"
    )
    refit = (
        to_pandas_df(areas.segment_areas(areas.build_area_vectors(repartitioned_df)))
        .set_index("codgeo")
        .loc[points.index]
    )
    assert refit.segment.equals(actual.segment)


@pytest.mark.parametrize("n_distinct", [1, 3, 6, 7])
def test_segment_areas_populates_as_many_clusters_as_possible(table, n_distinct):
    rows = [(f"a{n}", [float(min(n, n_distinct - 1)) ** 3, 0.0]) for n in range(60)]
    actual = to_pandas_df(
        areas.segment_areas(table("codgeo string, point array<double>", *rows))
    )
    assert len(actual) == 60 and set(actual.segment) == set(range(min(6, n_distinct)))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_raking_weights_match_row_level_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bands = [
        "age_18_24",
        "age_25_39",
        "age_40_54",
        "age_55_64",
        "age_65_79",
        "age_over_80",
    ]
    pdf = sql(
        f"SELECT id, age, sex, dept FROM {inputs_sql.PROFILES} WHERE age >= 18",
        data_dir,
    ).dropna()
    pdf["band"] = pd.cut(pdf.age, [17, 24, 39, 54, 64, 79, 999], labels=bands).astype(
        str
    )
    census = sql(
        f"FROM {inputs_sql.first_row_per_key('tbrefgeo', 'codgeo')} WHERE length(codgeo) = 9",
        data_dir,
    )
    counts = census[[*bands, "f", "m"]].astype(float).fillna(0).clip(lower=0)
    target_marginals = {
        "band": counts[bands].sum(),
        "sex": pd.Series({"F": counts.f.sum(), "H": counts.m.sum()}),
        "dept": counts[bands].sum(axis=1).groupby(census.codgeo.str[:2]).sum(),
    }
    pdf["expected"] = 1.0
    for _ in range(20):
        for dimension, target in target_marginals.items():
            target = target.reindex(pdf[dimension].unique(), fill_value=0)
            marginal = pdf.groupby(dimension).expected.transform("sum")
            pdf["expected"] *= (
                pdf[dimension].map(target * len(pdf) / target.sum()) / marginal
            ).where(marginal > 0, 1)

    merged = to_pandas_df(models.census_raking_weights(spark, data_dir)).merge(
        pdf, how="outer"
    )
    assert len(merged) == len(pdf) and np.allclose(
        merged.weight, merged.expected, rtol=1e-9
    )


def reference_birth_year_shares(
    data_dir: str, iterations: int
) -> tuple[list[float], int]:
    births_by_name = defaultdict(dict)
    births_by_year = Counter()
    for name, age, n_births in sql(
        f"FROM {inputs_sql.BIRTHS_BY_NAME}", data_dir
    ).itertuples(index=False):
        births_by_name[name][2024 - age] = float(n_births)
        births_by_year[2024 - age] += float(n_births)
    names = [
        name
        for name in sql(
            f"SELECT {inputs_sql.NORMALIZED_NAME} AS n FROM table_entree", data_dir
        ).n
        if name in births_by_name
    ]
    shares = dict.fromkeys(range(1913, 2015), 1 / 102)
    for _ in range(iterations):
        updated_shares = dict.fromkeys(shares, 0.0)
        for name in names:
            weights = {
                year: shares[year] * n_births / births_by_year[year]
                for year, n_births in births_by_name[name].items()
            }
            normalizer = sum(weights.values()) * len(names)
            for year, weight in weights.items():
                updated_shares[year] += weight / normalizer
        shares = updated_shares
    return list(shares.values()), len(names)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_birth_year_mix_matches_row_level_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected_shares, n_customers = reference_birth_year_shares(data_dir, 30)
    actual = to_pandas_df(models.birth_year_mix(spark, data_dir)).sort_values(
        "birth_year"
    )
    assert list(actual.birth_year) == list(range(1913, 2015))
    assert list(actual.share) == pytest.approx(expected_shares, rel=1e-9)
    assert actual.expected_customers.sum() == pytest.approx(n_customers)


def test_class_scores_match_hand_computed_values(table):
    indicators_df = table(
        "id bigint, codgeo string, rev double, locat double, propr double,"
        " tx_seul double, tx_fammono double, tx_coupsenf double",
        (1, "town", 10_000, 75, 25, 50, 0, 40),
        (2, "village", 30_000, 25, 75, 10, None, 80),
    )
    classes_df = table(
        "id bigint, dimension string, indicateur string, classe string,"
        " points int, part_nationale double, seuil double",
        (1, "tenure", "locat", "tenant", 0, 0.5, 1.0),
        (2, "tenure", "propr", "owner", 1, 0.5, None),
        (3, "household", "tx_seul", "alone", 0, 0.2, None),
        (4, "household", "tx_fammono", "single_parent", 1, 0.1, None),
        (5, "household", "tx_coupsenf", "couple", 1, 0.7, None),
        (6, "tenure", "propr", "repeated", 9, 0.5, None),
    )
    coefficients_df = table(
        "id bigint, dimension string, sexe string, age_min int, age_max int, coeff double",
        (1, "tenure", None, 40, 44, 2.0),
        (2, "tenure", None, 44, None, 0.1),
        (3, "household", "F", 40, 49, 1.5),
        (4, "income", None, 18, None, 2.0),
    )
    rows = [
        (1, "town", "H", 39),
        (2, "town", "F", 44),
        (3, "village", None, None),
        (4, "unknown", "H", 45),
    ]
    people_df = table("id bigint, codgeo string, sex string, age int", *rows)
    scores_df = social_class.compute_class_scores(
        people_df, indicators_df, coefficients_df, classes_df
    ).orderBy("id")
    columns = [
        "income",
        "income_class",
        "tenure_index",
        "tenure_class",
        "household_class",
        "household_probability",
    ]
    assert [tuple(row) for row in scores_df.select(columns).collect()] == [
        (20_000, "middle", 0.5, "tenant", "alone", pytest.approx(50 / 90)),
        (20_000, "middle", 1.0, "owner", "couple", pytest.approx(60 / 110)),
        (30_000, "affluent", 1.5, "owner", "couple", pytest.approx(0.7)),
        (40_000, "affluent", 0.1, "tenant", "couple", pytest.approx(0.7)),
    ]
    assert scores_df.where("education_class IS NOT NULL").isEmpty()


def test_class_scores_cover_every_customer(spark, small_dir, odd_dir):
    for data_dir in (odd_dir, small_dir):
        scores = to_pandas_df(models.individual_class_scores(spark, data_dir))
        assert sorted(scores.id) == sorted(
            sql("SELECT id FROM table_entree", data_dir).id
        )
    assert scores.drop(columns=["age", "sex"]).notna().all(axis=None)
    for dimension in social_class.ORDINAL_DIMENSIONS:
        ordered_classes = sql(
            f"SELECT classe FROM ref_classes WHERE dimension = '{dimension}' ORDER BY id",
            small_dir,
        ).classe
        assert list(
            scores.sort_values(f"{dimension}_index")[f"{dimension}_class"].unique()
        ) == list(ordered_classes.unique())
