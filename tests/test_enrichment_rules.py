"""Tests for geocoding, estimates and reports, using six synthetic customers with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from quartier import (
    AgeSexOptions,
    BestMatch,
    Roles,
    Store,
    attach_area_profile,
    estimate_age_sex,
    geocode,
)
from quartier.operators import reports
from quartier.operators.census import BAND_AGES
from quartier.operators.columns import normalize_columns
from quartier.operators.demographics import AGE_SEX_COLUMNS
from quartier.operators.geocode import GEOCODE_COLUMNS
from quartier.plans.geocoding import GEOCODES_TABLE, refresh_geocodes, store_geocodes
from quartier.sources.tables import nan_to_null
from quartier.toolkit.scratch import materialize


@pytest.fixture(scope="module")
def customers(table):
    return table(
        "id bigint, civilite string, prenom string, cp int, ville string, lieu_dit string, sexe string, age int",
        (1, "M.", "Jean", 1000, "Bourg-en-Bresse", "centre ville", "H", 41),
        (2, "Mme", "Léa", 42000, "Saint-Étienne", "PREFECTURE", "M", None),
        (3, "Mme", "Marie", 42000, "Saint-Étienne", "Préfecture", "F", 999),
        (4, "Mr", "Jean", 1000, "BOURG EN BRESSE", None, None, 30),
        (5, None, "Zoé", 42000, "St Étienne", None, "f", 30),
        (6, "M.", "Luca", 20000, "Ajaccio", None, "H", 30),
    ).selectExpr("*", "string(id) AS id_client", "'Martin' AS nom")


@pytest.fixture(scope="module")
def places(table):
    postcodes = table(
        "id bigint, code_commune_insee string, nom_de_la_commune string, code_postal int",
        (1, "1053", "BOURG EN BRESSE", 1000),
        (2, "42218", "SAINT ETIENNE", 42000),
        (3, "2A004", "AJACCIO", 20000),
        (4, "2A004", "AJACCIO", 20000),
    )
    neighbourhoods = table(
        "id bigint, code_iris string, lib_iris string, depcom string",
        (1, "010530101", "Centre-Ville", "01053"),
        (2, "422180102", "Préfecture", "42218"),
    )
    return postcodes, neighbourhoods


@pytest.fixture(scope="module")
def geocoded(customers, places):
    return materialize(geocode(customers, *places), "geocoded")


@pytest.fixture(scope="module")
def estimate(table, customers, geocoded):
    census = table(
        f"id bigint, codgeo string, {', '.join(f'{band} int' for band in BAND_AGES)}",
        (9, "010530101", *[1] * 8, 500),
        (1, "010530101", *[10] * 9),
        (2, "422180102", 0, 0, 0, 0, 10, 0, 0, 0, 0),
        (3, "010530000", *[0] * 9),
        (4, "2A0040000", None, *[10] * 8),
    )
    first_names = table(
        "id bigint, prenom string, n1950 int, n1984 int, n1990 int, n1992 int, n2000 int",
        (9, "JEAN", 0, 0, 0, 0, 7),
        (1, "JEAN", 900, 0, 100, None, 0),
        (2, "LEA", 0, 0, 5, 5, 0),
        (3, "MARIE", 0, 7, 0, 0, 0),
        (4, "ZOÉ", 0, 0, 0, 0, 3),
    )

    def run_estimate(df=customers, **options):
        return estimate_age_sex(
            df,
            geocoded,
            census,
            first_names,
            AgeSexOptions(**{"current_year": 2024} | options),
        )

    return run_estimate


def collect_column(df, column: str, order_by: str = "id") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def test_geocode_assigns_area_codes_and_match_quality(geocoded):
    assert sorted(
        geocoded.select(
            "id_client", "c_insee", "c_iris", "c_qualite_iris", "codgeo"
        ).collect()
    ) == [
        ("1", "01053", "0101", 1, "010530101"),
        ("2", "42218", "0102", 1, "422180102"),
        ("3", "42218", "0102", 1, "422180102"),
        ("4", "01053", "0000", 2, "010530000"),
        ("5", None, "0000", 8, "0000"),
        ("6", "2A004", "0000", 2, "2A0040000"),
        ("6", "2A004", "0000", 2, "2A0040000"),
    ]


def test_best_match_prefers_commune_with_matching_locality(table, places):
    postcodes = table(
        places[0].schema.toDDL(),
        (1, None, "A", 1),
        (2, "42218", "A", 1),
        (3, "1053", "a", 1),
        (4, "01053", "A", 1),
    )
    addresses = table(
        "id int, cp int, ville string, lieu_dit string",
        (1, 1, "A", "Centre Ville"),
        (2, 1, "A", "x"),
        (3, 2, "A", None),
    )
    result = BestMatch(postcodes, places[1])(addresses)
    assert sorted(
        result.select("id", "nom_de_la_commune", "codgeo", "n_candidates").collect()
    ) == [
        (1, "a", "010530101", 4),
        (2, "A", "422180000", 4),
        (3, None, "0000", 1),
    ]


def test_refresh_geocodes_applies_reference_update_idempotently(
    spark, table, customers, places
):
    postcodes, neighbourhoods = places
    updated = [
        (1, "1053", "BOURG EN BRESSE", 1000),
        (2, "42218", "ST ETIENNE", 42000),
        (3, "2A005", "AJACCIO", 20000),
    ]
    updated_matcher = BestMatch(
        table(postcodes.schema.toDDL(), *updated), neighbourhoods
    )
    store = Store(spark)
    store_geocodes(store, customers, BestMatch(postcodes, neighbourhoods))
    assert sorted(refresh_geocodes(store, customers, updated_matcher).collect()) == [
        (2, "422180102", "0000", 1, 8, "lost"),
        (3, "422180102", "0000", 1, 8, "lost"),
        (5, "0000", "422180000", 8, 2, "gained"),
        (6, "2A0040000", "2A0050000", 2, 2, "recoded"),
    ]
    assert collect_column(store.read(GEOCODES_TABLE), "c_insee") == [
        "01053",
        None,
        None,
        "01053",
        "42218",
        "2A005",
    ]
    assert refresh_geocodes(store, customers, updated_matcher).isEmpty()


def test_roles_map_arbitrary_column_names(table, places):
    input_df = table(
        "`Localité` string, `C.P.` string, unused int",
        ("Ajaccio", "20000", 1),
        ("Bourg en Bresse", "01000", 1),
        ("x", "2A", 1),
    )
    result = geocode(input_df, *places, Roles(cp="C.P.", ville="Localité"))
    assert result.columns == ["c_p_", "localit_", *GEOCODE_COLUMNS]
    assert collect_column(result, "codgeo", "c_p_") == [
        "010530000",
        "2A0040000",
        "2A0040000",
        "0000",
    ]


def test_mapped_columns_are_suffixed_on_collision_with_output_columns(table, places):
    input_df = table(
        "`Code Postal` int, `Nom de la commune` string", (1000, "Bourg-en-Bresse")
    )
    result = geocode(
        input_df, *places, Roles(cp="Code Postal", ville="Nom de la commune")
    )
    assert result.columns == [
        "code_postal_client",
        "nom_de_la_commune_client",
        *GEOCODE_COLUMNS,
    ]
    assert result.collect() == [
        (
            1000,
            "Bourg-en-Bresse",
            1000,
            "BOURG EN BRESSE",
            "01053",
            "0000",
            2,
            "010530000",
        )
    ]


def test_splits_full_names_and_preserves_input_columns(customers, places):
    input_df = customers.where("id <= 2").withColumn(
        "nom", F.expr("if(id = 1, 'M. Jean Le Gall', 'Martin')")
    )
    result = geocode(input_df, *places, full_names=True)
    assert result.columns == [*customers.columns, "gender", *GEOCODE_COLUMNS]
    assert sorted(result.select("id", "gender", "prenom", "nom").collect()) == [
        (1, "M.", "Jean", "Le"),
        (2, "Martin", None, None),
    ]


def test_errors_identify_missing_and_colliding_columns(
    table, customers, places, estimate
):
    with pytest.raises(ValueError, match="'ville'"):
        geocode(customers.drop("ville"), *places)
    with pytest.raises(ValueError, match="'Courriel'"):
        geocode(customers, *places, Roles(email="Courriel"))
    with pytest.raises(ValueError, match="'prenom'"):
        estimate(customers.drop("prenom"))
    with pytest.raises(ValueError, match="'genre', 'ans'"):
        estimate(declared_sex="genre", declared_age="ans")
    with pytest.raises(ValueError, match="'a_b'"):
        normalize_columns(table("`a b` int, `A-B` int"))


def test_estimates_age_and_sex(estimate):
    result = estimate()
    assert tuple(result.columns) == AGE_SEX_COLUMNS
    columns = (
        "id",
        "e_sexe",
        "e_age_geo",
        "e_age_prenom",
        "e_age",
        "e_top_age_ok",
        "e_annee_naissance",
        "indice_conf_age",
    )
    assert sorted(result.select(*columns).collect()) == [
        (1, "M", 341.5 / 9, 54, (341.5 / 9 + 54) / 2, 2, 1978, "Confiance"),
        (2, "F", 32, 33, 32.5, 2, 1992, "Confiance ++"),
        (3, "M", 32, 40, 36, 2, 1988, "Confiance +"),
        (4, "M", None, 54, 54, 2, 1970, "Confiance"),
        (5, "M", None, None, None, 3, 2024, "Confiance -"),
        (6, "F", None, None, None, 3, 2024, "Confiance -"),
        (6, "F", None, None, None, 3, 2024, "Confiance -"),
    ]
    assert result.select("sexe", "e_p_5ans", "pays").distinct().collect() == [
        ("NA", 0.9, None)
    ]


def test_ages_are_relative_to_current_year(estimate):
    assert AgeSexOptions().current_year == date.today().year
    assert collect_column(estimate(current_year=2030), "e_age_prenom")[:3] == [
        60,
        39,
        46,
    ]


def test_declared_values_override_estimates(estimate):
    result = estimate(declared_sex="sexe", declared_age="age")
    assert collect_column(result, "e_sexe") == ["H", "F", "F", "M", "M", "H", "H"]
    assert collect_column(result, "e_annee_naissance")[:3] == [1983, 2024, 1025]
    assert result.select(
        "e_top_age_ok", "indice_conf_age", "e_age_geo"
    ).distinct().collect() == [(1, "Confiance --", None)]


def test_graded_confidence(estimate):
    labels = collect_column(estimate(graded_confidence=True), "indice_conf_age")
    assert labels[:5] == [
        "Confiance",
        "Confiance ++",
        "Confiance +",
        "Confiance -",
        "Confiance --",
    ]


def test_shrinkage_uses_group_mean_or_falls_back_to_global_mean(customers, estimate):
    df = customers.where("id BETWEEN 2 AND 5")
    assert collect_column(estimate(df, shrink=True, shrink_by="ville"), "e_age") == [
        33.375,
        35.125,
        54,
        None,
    ]
    assert collect_column(estimate(df, shrink=True, shrink_by="lieu_dit"), "e_age") == [
        32.5,
        36,
        None,
        None,
    ]
    fallback_ages = [pytest.approx((age + 122.5 / 3) / 2) for age in (32.5, 36, 54)]
    assert collect_column(
        estimate(df, shrink=True, shrink_by="no such column"), "e_age"
    ) == [*fallback_ages, None]


def test_geocodes_join_on_row_number_unless_customer_key_is_set(customers, estimate):
    renumbered = (
        customers.where("id <= 2")
        .withColumn("id", F.col("id") * 4)
        .withColumnRenamed("prenom", "Pré.nom")
    )
    assert collect_column(estimate(renumbered, first_name="Pré.nom"), "codgeo") == [
        "010530000",
        None,
    ]
    joined_on_key = estimate(renumbered, first_name="Pré.nom", customer_key="id_client")
    assert sorted(
        joined_on_key.select("prenom", "codgeo", "e_age_prenom").collect()
    ) == [
        ("Jean", "010530101", 54),
        ("Léa", "422180102", 33),
    ]


def test_geocode_report_sheets(geocoded):
    def collect_sheet(name: str) -> list:
        return (
            reports.GEOCODE_SHEETS[name]
            .summarize(reports.with_title_sex(geocoded))
            .collect()
        )

    assert collect_sheet("count_by_title") == [("M.", 3), ("Mme", 2), ("Mr", 1)]
    assert collect_sheet("share_by_sex") == [("Homme", 4 / 7), ("Femme", 3 / 7)]
    assert collect_sheet("share_by_commune") == [
        ("01053", 1 / 3),
        ("2A004", 1 / 3),
        ("42218", 1 / 3),
    ]
    assert collect_sheet("sex_by_town")[:2] == [
        ("Ajaccio", 0, 2),
        ("BOURG EN BRESSE", 0, 1),
    ]


def test_age_report_sheets(estimate):
    df = reports.with_report_age(estimate())
    bands = reports.AGE_SHEETS["age_band_distribution"].summarize(df).collect()
    assert bands == [("20-40", 2), ("40-60", 2), ("60-80", 0), ("80+", 0), ("<20", 0)]
    assert reports.AGE_SHEETS["mean_age_by_sex"].summarize(df).collect() == [("NA", 23)]


def test_duplicate_area_key_fans_out_join_and_nan_is_treated_as_null(table, geocoded):
    areas = [
        (1, "422180102", 10.0),
        (2, "422180102", float("nan")),
        (3, "10530101", 99.0),
    ]
    enriched = attach_area_profile(
        geocoded, nan_to_null(table("id bigint, codgeo string, rev double", *areas))
    )
    assert (
        enriched.columns == [*geocoded.columns, "id", "rev"] and enriched.count() == 9
    )
    means = dict(
        reports.AREA_SHEETS["mean_income_by_town"].summarize(enriched).collect()
    )
    assert (means["Saint-Étienne"], means["Bourg-en-Bresse"]) == (10, None)
