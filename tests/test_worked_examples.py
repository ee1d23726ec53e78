"""Job tests with hand-computed results, covering ties, nulls and boundary values. All personal data is synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pytest import approx

from quartier import Store
from quartier.operators.census import BAND_AGES
from quartier.plans import (
    audits,
    customer_base,
    demographics,
    erasure,
    geocoding,
    identity,
)
from tests import odd_tables

LOOKUPS = {
    "refcp": (
        "code_postal nom_de_la_commune code_commune_insee",
        (1000, "BOURG", "1053"),
        (1000, "ST DENIS", "01344"),
        (1000, "SAINT-DENIS", "01345"),
        (1000, "BOURS", "01054"),
        (20000, "AJACCIO", "2A004"),
        (93200, "ST DENIS", "93066"),
    ),
    "ref_iris": (
        "depcom lib_iris code_iris",
        ("01053", "Centre", "010530101"),
        ("01053", "Gare", "010530102"),
        ("2A004", "Port", "2A0040101"),
    ),
}
ADDRESS_COLUMNS = "cp ville lieu_dit"
CENTRE = (1000, "Bourg", "centre")
STATION = (1000, "BOURG", "Gare")
PORT = (20000, "Ajaccio", "Port")
TOWN_ONLY = (1000, "Bourg", None)
NOWHERE = (5, "Nulle", None)


@pytest.fixture
def run(spark, tmp_path, small_dir):
    """Provide a job runner over ``LOOKUPS`` and extra tables, each given as (column names, *rows); ids start at 1."""

    def build_records(column_names: str, *rows: tuple) -> list[dict]:
        return [
            {"id": row_id} | dict(zip(column_names.split(), row, strict=True))
            for row_id, row in enumerate(rows, 1)
        ]

    def run_job(job, *args, **tables) -> list[tuple]:
        records_by_table = {
            name: build_records(*spec) for name, spec in (LOOKUPS | tables).items()
        }
        result_df = job(
            spark, odd_tables.write(tmp_path, small_dir, records_by_table), *args
        )
        return [tuple(row) for row in result_df.orderBy(result_df.columns).collect()]

    return run_job


def census(populations: dict[str, int]) -> tuple:
    """Build a census table with each area's entire population in the 25-39 age band."""
    rows = [
        (code, 0, 0, 0, 0, population, 0, 0, 0, 0)
        for code, population in populations.items()
    ]
    return f"codgeo {' '.join(BAND_AGES)}", *rows


def test_geocode_fallback_uses_first_matching_rule(run):
    towns = [
        (1000, "Bourg"),
        (1000, "St. Denis Cedex 2"),
        (None, "ajaccio"),
        (20000, None),
    ]
    towns += [(7, "St Denis"), (1000, "?")]
    assert run(geocoding.geocode_fallback, table_entree=("cp ville", *towns)) == [
        (1, "strict", "01053"),
        (2, "loose", "01344"),
        (3, "town_only", "2A004"),
        (4, "postcode_only", "2A004"),
        (5, "none", None),
        (6, "none", None),
    ]


def test_fuzzy_match_allows_edit_distance_two_and_breaks_ties_by_first_row(run):
    towns = [
        (1000, name) for name in ("Bour", "BOÜR", "Boursxx", "Boursxxx", "Bourg", None)
    ] + [(20000, "Bour")]
    assert run(geocoding.town_fuzzy_match, table_entree=("cp ville", *towns)) == [
        (1000, "bour", "BOURG", "01053", 1, 2),
        (1000, "boursxx", "BOURS", "01054", 2, 1),
    ]


def test_iris_from_street_uses_most_frequent_code_and_breaks_ties_by_lowest(run):
    labelled_rows = [
        (*STATION, "Lilas"),
        (*STATION, "LILAS"),
        (*CENTRE, "Lilas"),
        (*STATION, "Écoles"),
        (*CENTRE, "ecoles"),
    ]
    other_rows = [
        (*TOWN_ONLY, "lilas"),
        (*TOWN_ONLY, "Ecoles"),
        (*TOWN_ONLY, "Neuve"),
        (*CENTRE, ""),
        (*TOWN_ONLY, ""),
    ]
    assert run(
        geocoding.iris_from_street,
        table_entree=(f"{ADDRESS_COLUMNS} lib_voie", *labelled_rows, *other_rows),
    ) == [
        (6, "01053", "0102", "010530102", 2, approx(2 / 3)),
        (7, "01053", "0101", "010530101", 1, 0.5),
    ]


def test_geocode_repair_steps_are_chained(run):
    rows = [(1000, "Bourg Cedex", "Gare", "Lilas"), (1000, "Boürgh", None, "Lilas")]
    rows += [(*TOWN_ONLY, None), (*NOWHERE, "Lilas")]
    assert run(
        geocoding.geocode_repaired, table_entree=(f"{ADDRESS_COLUMNS} lib_voie", *rows)
    ) == [
        (1, "01053", "loose", "010530102", "locality"),
        (2, "01053", "nearest_name", "010530102", "street"),
        (3, "01053", "strict", "010530000", "none"),
        (4, None, "none", "0000", "none"),
    ]


def test_golden_record_uses_latest_values_and_address_from_single_row(run):
    rows = [
        ("7", "Léa", "a@x.example", "1 rue A", *CENTRE),
        ("7 ", "Lea", " ", None, *STATION),
        (" 7", None, "", "3 rue C", *TOWN_ONLY),
        ("007", "Max", None, None, *NOWHERE),
        (" ", "Nobody", None, None, *CENTRE),
    ]
    assert run(
        identity.customer_golden_record,
        table_entree=(f"id_client prenom email adresse {ADDRESS_COLUMNS}", *rows),
    ) == [
        ("007", 4, 1, None, "Max", None, None, None, None, 5, "Nulle", "0000", 8),
        (
            "7",
            1,
            3,
            None,
            "Lea",
            None,
            "a@x.example",
            None,
            None,
            1000,
            "BOURG",
            "010530102",
            1,
        ),
    ]


def test_household_groups_normalize_spelling_and_require_commune(run):
    rows = [
        ("Léa", "Le Roy", "1, rue A", *TOWN_ONLY),
        ("LEA", "LEROY", "1 RUE A", *CENTRE),
        ("Max", "le-roy", "1 rue a.", *CENTRE),
        ("-", "Leroy", "1 rue A", *PORT),
        ("Léa", "Leroy", "1 rue A", *NOWHERE),
        ("Léa", "?", "1 rue A", *CENTRE),
    ]
    assert run(
        identity.household_groups,
        table_entree=(f"prenom nom adresse {ADDRESS_COLUMNS}", *rows),
    ) == [
        (1, "01053", "010530000", 3, 2),
        (4, "2A004", "2A0040101", 1, 0),
    ]


def test_quality_rules_at_boundary_values(run):
    rows = [
        ("é" * 255, "B", "1", 1000, 110, "H"),
        ("é" * 256, "B", "1 ", 1000, 1, None),
        (" ", "", "1", None, 111, "h"),
        ("A", "\t", None, 5, 0, "F"),
        ("A", "\t", None, 5, 0, "F"),
    ]
    expected_violations = {
        2: "too_long",
        3: "bad_age bad_sex no_first_name no_town repeated_client_key unknown_postcode",
        4: "bad_age no_client_key unknown_postcode",
        5: "bad_age no_client_key repeated_row unknown_postcode",
    }
    actual = run(
        audits.customer_quality_check,
        table_entree=("prenom ville id_client cp age_declare sexe", *rows),
    )
    assert actual == [
        (row_id, rule)
        for row_id, rules in expected_violations.items()
        for rule in rules.split()
    ]


def test_geo_rollup_counts_distinct_clients_and_ignores_nulls(run):
    rows = [
        ("1", "F", 20, *CENTRE),
        ("1", "H", 40, *STATION),
        ("1", "f", 60, *PORT),
        (None, None, None, *NOWHERE),
    ]
    actual = run(
        customer_base.geo_rollup,
        table_entree=(f"id_client sexe age_declare {ADDRESS_COLUMNS}", *rows),
        maj_references=(
            "codgeo rev",
            ("010530101", 10),
            ("010530102", 20),
            ("2A0040101", 90),
            ("010530101", 999),
        ),
        dept_region=(
            "dept region region_9",
            ("01", "Rhône", "Sud"),
            ("2A", None, "Sud"),
        ),
    )
    bourg_stats = (2, 1, 0.5, 30, 15, 15)
    ajaccio_stats = (1, 1, 1, 60, 90, 90)
    unknown_stats = (1, 0, None, None, None, None)
    assert actual == [
        ("commune", "01053", *bourg_stats),
        ("commune", "2A004", *ajaccio_stats),
        ("commune", "unknown", *unknown_stats),
        ("dept", "01", *bourg_stats),
        ("dept", "2A", *ajaccio_stats),
        ("dept", "unknown", *unknown_stats),
        ("region", "Rhône", *bourg_stats),
        ("region", "unknown", 2, 1, 1, 60, 90, 90),
        ("total", "all", 4, 1, approx(2 / 3), 40, 40, 20),
        ("zone", "Sud", 3, 1, approx(2 / 3), 40, 40, 20),
        ("zone", "unknown", *unknown_stats),
    ]


def test_area_starting_on_decile_boundary_is_assigned_to_next_decile(run):
    incomes = {
        "010530102": 20,
        "010530101": 20,
        "a": 5,
        "b": 30,
        "2A0040101": None,
        "c": 1,
    }
    actual = run(
        customer_base.income_deciles,
        table_entree=(
            ADDRESS_COLUMNS,
            CENTRE,
            STATION,
            STATION,
            STATION,
            NOWHERE,
            PORT,
        ),
        maj_references=("codgeo rev", *incomes.items()),
        tbrefgeo=census(
            {
                "a": 9,
                "010530101": 21,
                "010530102": 50,
                "b": 20,
                "2A0040101": 500,
                "c": 0,
            }
        ),
    )
    assert actual == [
        (1, 2, 5, 20, 30, 1, approx(0.25 / 0.3)),
        (4, 1, 20, 20, 50, 3, 1.5),
        (9, 1, 30, 30, 20, 0, 0),
    ]


def test_prospect_areas_returns_top_five_shortfalls_per_dept_with_customers(run):
    populations = {"010530101": 40, "019990000": 20, "2A0040101": 9, "01053": 99}
    areas = census(populations | {f"01000000{n}": 10 for n in (4, 3, 2, 1)})
    assert run(
        customer_base.prospect_areas,
        table_entree=(ADDRESS_COLUMNS, CENTRE, CENTRE, STATION),
        tbrefgeo=areas,
    ) == [
        ("01", 1, "019990000", 20, 0, approx(0.4)),
        *(("01", 1 + n, f"01000000{n}", 10, 0, approx(0.2)) for n in (1, 2, 3, 4)),
    ]


def test_age_band_posterior_selects_most_likely_band_and_breaks_ties_by_youngest(run):
    actual = run(
        demographics.age_band_posterior,
        table_entree=(
            f"prenom {ADDRESS_COLUMNS}",
            ("Léa", *CENTRE),
            ("Max", *CENTRE),
            ("Léa", *STATION),
            ("Zoé", *CENTRE),
        ),
        table_prenoms=("prenom n2000 n1999", ("LEA", 3, 1), ("MAX", 1, 3)),
        tbrefgeo=(
            "codgeo age_18_24 age_25_39",
            ("010530101", 10, 30),
            ("010530102", -5, None),
        ),
    )
    assert actual == [(1, "age_18_24", 0.5), (2, "age_25_39", 0.9)]


def test_weighted_ages_merge_spelling_variants_and_use_lower_median(run):
    births = [("LEA", 3, None, 1, 4), ("Léa ", 0, 2, -9, None), ("MAX", 0, 0, 0, 0)]
    actual = run(
        demographics.name_age_weighted,
        table_entree=("prenom", (" lÉa",), ("Max",), (None,)),
        table_prenoms=("prenom n2010 n2004 n1999 n1964", *births),
    )
    assert actual == [
        (1, approx(34.7), 20, approx(0.3)),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_erasure_purges_all_data_for_closed_client(spark, run, tmp_path):
    early_ts = datetime(2024, 1, 1, tzinfo=UTC)
    late_ts = datetime(2024, 2, 1, tzinfo=UTC)
    events = [
        (1, "2", "S", late_ts),
        (2, "2", "M", early_ts),
        (3, "x", "S", late_ts),
        (4, "x", "C", late_ts),
        (5, None, "S", late_ts),
    ]
    customers = [("2", "Zoraide", *PORT), ("x", "Léa", *CENTRE), (None, "Max", *CENTRE)]
    actual = run(
        erasure.client_erasure,
        str(tmp_path / "out"),
        table_entree=(f"id_client prenom {ADDRESS_COLUMNS}", *customers),
        mouvements=("mvt_id id_client mvt_type event_ts", *events),
        maj_references=("codgeo rev", ("2A0040101", Decimal("90.5"))),
        tbrefgeo=census({"2A0040101": 5}),
    )
    metrics = {row[:2]: row[3:] for row in actual}
    assert metrics["mean_income_by_town", "Ajaccio"] == (90.5, None) and metrics[
        "count_by_town", "Bourg"
    ] == (2, 2)
    assert metrics["age_distribution", "31"] == (
        1,
        None,
    ), "the second customer had borrowed the erased geocode"

    store = Store(spark, str(tmp_path / "out"))
    output_dir = tmp_path / "out"
    assert sorted(row.id for row in store.read(erasure.CUSTOMER_TABLE).collect()) == [
        2,
        3,
    ]
    assert not any((output_dir / "staging").iterdir())
    assert not any(
        b"Zoraide" in path.read_bytes() or b"Ajaccio" in path.read_bytes()
        for path in output_dir.rglob("part-*")
    )
