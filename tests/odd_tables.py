"""Generate small edge-case tables from low-cardinality values to cover combinations of nulls, duplicates and ties.

All names, email addresses, phone numbers and malformed CSV records are synthetic.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quartier.operators.areas import PROFILE_INDICATORS
from quartier.operators.census import BAND_AGES
from quartier.operators.profile import CHILD_PROBABILITY_COLUMNS
from quartier.sources.tables import TABLE_NAMES, table_path

POSTCODES = [1000, 1000, 1000, 20000, 42000, 42100, 97100, 999, 100000, None]
COMMUNE_NAMES = [
    "SAINT FERAN",
    "SAINT FERAN",
    "CŒUR D'ILE",
    "STE ANNE",
    "Ajaccio",
    "BOURG",
    "NONE",
    "",
    None,
]
TOWNS = [
    *COMMUNE_NAMES,
    "Saint-Féran",
    "Saint-Fe\N{COMBINING ACUTE ACCENT}ran",
    "St Féran CEDEX 2",
    "Saint–Féran",
    "saint ferrand",
    "coeur d’île",
    "Sainte-Anne",
    "Bourg ",
    "Borg",
    "Cedex",
    " ",
    "Ailleurs",
]
COMMUNES = ["01053", "01054", "2A004", "42218", "97101"]
LOCALITIES = [
    "Centre-Ville",
    "centre ville",
    "Préfecture",
    "PREFECTURE",
    "Gare",
    "Gare\N{NO-BREAK SPACE}Sud",
    "Gare Sud",
    "",
    None,
]
SUFFIXES = ["0000", "0101", "0102", "0103"]
AREAS = [commune + suffix for commune in COMMUNES for suffix in SUFFIXES]
LOOKUP_NAMES = [
    "JEAN",
    "Jean",
    "LEA",
    "LÉA",
    "MARIE",
    "ZOÉ",
    "JEAN-PIERRE",
    "EMMA",
    " LUCA",
    "",
    None,
]
FIRST_NAMES = [
    *LOOKUP_NAMES,
    "Jean",
    "Léa",
    "léa ",
    "Zoé",
    "Jean Pierre",
    "Luca",
    "Xyz",
    "42",
    " ",
]
SURNAMES = ["Martin", "MARTIN", "d'Été", "D’ETE", "Strauß", "Le Gall", "-", "", None]
TITLES = ["M.", "Mr", "Monsieur", "M", "M. ", "Mme", "Mlle", "", None]
STREETS = ["des Lilas", "DES LILAS", "du Port", "", None]


def _make_person(rng: random.Random, n: int) -> dict:
    street = rng.choice(STREETS)
    return {
        "civilite": rng.choice(TITLES),
        "prenom": rng.choice(FIRST_NAMES),
        "nom": rng.choice(SURNAMES),
        "complement_adrs": rng.choice(
            [None, "", " NA ", "NA", 'Porte "B",\nau fond\\', "é" * 255, "x" * 256]
        ),
        "adresse": street and f"{rng.randint(1, 2)}, rue {street}",
        "num_voie": rng.choice([1, 2, None]),
        "type_voie_long": rng.choice(["Rue", "RUE", "", None]),
        "lib_voie": street,
        "lieu_dit": rng.choice(LOCALITIES),
        "cp": rng.choice(POSTCODES),
        "ville": rng.choice(TOWNS),
        "id_client": rng.choice(
            [
                str(n),
                str(n),
                str(rng.randint(1, 400)),
                "7",
                "7",
                f"{n} ",
                f"00{n}",
                " ",
                "",
                None,
            ]
        ),
        "pays": rng.choice(["France", "FR", None]),
        "email": rng.choice(
            [
                f"p{rng.randint(1, 150)}@a.example",
                f" P{n // 2}@A.example",
                "no@a.example",
                "broken",
                None,
            ]
        ),
        "tel": rng.choice(
            [
                f"+999 000 {rng.randint(100, 300)}",
                f"999000{n // 3 + 100}",
                "0000000000",
                "12345678",
                None,
            ]
        ),
    }


def _make_customers(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(1, 401):
        demographics = {
            "sexe": rng.choice(["H", "F", "M", "h", "f", "F ", "?", None]),
            "age_declare": rng.choice(
                [None, None, 0, -1, 1, 20, 21, 34, 80, 100, 110, 111, 1980]
            ),
        }
        rows.append(
            dict(rng.choice(rows))
            if rows and rng.random() < 0.05
            else _make_person(rng, n) | demographics
        )
    return rows


def _contacts(rng: random.Random) -> list[dict]:
    full_names = [
        "Mme Léa Martin",
        " M.\tJean\N{NO-BREAK SPACE} MARTIN fils ",
        "Martin",
        "Jean Martin",
        " ",
        None,
    ]
    rows = [
        _make_person(rng, n) | {"top_tnp": rng.choice([1, 1, 0, None])}
        for n in range(120)
    ]
    return [
        row | {"nom": rng.choice(full_names)} if row["top_tnp"] else row for row in rows
    ]


def _make_movements(rng: random.Random) -> list[dict]:
    rows = []
    for mvt_id in range(1, 401):
        base_ts = datetime(2024, rng.choice([1, 2, 3, 6]), 1, tzinfo=UTC)
        event_ts = base_ts + timedelta(
            minutes=rng.choice([-61, -30, 0, 0, 30, 60, 91]),
            microseconds=rng.choice([0, 0, 1]),
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                timedelta(days=45),
            ]
        )
        rows.append(
            _make_person(rng, mvt_id)
            | {
                "mvt_id": mvt_id,
                "id_client": rng.choice(
                    [
                        "COMPTOIR",
                        "COMPTOIR",
                        str(rng.randint(1, 25)),
                        f"N{rng.randint(1, 9)}",
                        "",
                        None,
                    ]
                ),
                "mvt_type": rng.choice(["C", "M", "M", "S", "s", None]),
                "event_ts": event_ts,
                "recu_ts": event_ts + delay,
            }
        )
    return rows + rng.sample(rows, 40) + [rows[0]] * 30


def _make_decimal_values(
    rng: random.Random, columns: list[str], null_rate: float
) -> dict:
    return {
        name: (
            None if rng.random() < null_rate else Decimal(rng.randint(-50, 9000)) / 100
        )
        for name in columns
    }


def _make_lookup_tables(rng: random.Random) -> dict[str, list[dict]]:
    codes = [*AREAS[1:-3], "10530000", "10540101", "0000", "999990000", None]
    indicators = [
        *PROFILE_INDICATORS,
        "c_indice_qualite_rev",
        "c_indice_qualite_logement",
        "age_etud",
    ]
    neighbourhoods = []
    for _ in range(40):
        commune = rng.choice([*COMMUNES, None])
        code = (
            f"{commune or '00000'}{rng.choice(SUFFIXES)}"
            if rng.random() < 0.85
            else None
        )
        neighbourhoods.append(
            {"depcom": commune, "code_iris": code, "lib_iris": rng.choice(LOCALITIES)}
        )
    return {
        "refcp": [
            {
                "code_postal": rng.choice([1000, 1000, 20000, 42000, None]),
                "nom_de_la_commune": rng.choice(COMMUNE_NAMES),
                "code_commune_insee": rng.choice([*COMMUNES, "1053", None]),
                "libelle_d_acheminement": rng.choice([*COMMUNE_NAMES, None, None]),
            }
            for _ in range(35)
        ]
        + [
            {
                "code_postal": 42100,
                "nom_de_la_commune": "AILLEURS",
                "code_commune_insee": "123",
            }
        ],
        "ref_iris": neighbourhoods,
        "tbrefgeo": [{"codgeo": AREAS[2]} | dict.fromkeys(BAND_AGES, Decimal(0))]
        + [
            {"codgeo": rng.choice(codes)}
            | _make_decimal_values(rng, [*BAND_AGES, "f", "m"], 0.02)
            for _ in range(35)
        ],
        "maj_references": [
            {"codgeo": rng.choice(codes)} | _make_decimal_values(rng, indicators, 0.05)
            for _ in range(35)
        ],
        "table_prenoms": [
            {"prenom": name}
            | _make_decimal_values(
                rng,
                [
                    f"n{rng.randint(1913, 2014)}"
                    for _ in range(0 if name == "EMMA" else 8)
                ],
                0.1,
            )
            for name in LOOKUP_NAMES * 2
        ],
        "dept_region": [
            {
                "dept": dept,
                "region": region,
                "region_9": rng.choice(["Est", "Sud", None]),
            }
            for dept, region in [
                ("01", "Rhône"),
                ("01", "Autre"),
                ("42", "Rhône"),
                ("2A", None),
                (None, "Nulle part"),
            ]
        ],
        "enfants": [
            {"sexe_age": key}
            | _make_decimal_values(rng, CHILD_PROBABILITY_COLUMNS, 0.1)
            for key in ("F34", "F34", "M34", "M21", "H20", None)
        ],
    }


def _make_csv_archive_tables(rng: random.Random) -> dict[str, list[dict]]:
    def format_csv_record(*values: object) -> str:
        fields = ["" if value is None else str(value) for value in values]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\n') else text
            for text in fields
        )

    columns = [
        "civilite",
        "prenom",
        "nom",
        "complement_adrs",
        "lieu_dit",
        "cp",
        "ville",
        "id_client",
    ]
    people = [_make_person(rng, n) for n in range(1, 121)]
    files = [
        (
            "Entree_Lot1.csv",
            ",".join(columns),
            [format_csv_record(*(row[name] for name in columns)) for row in people]
            + ["M.", None, " "],
        ),
        (
            "Entree_Lot2.csv",
            '"Ville",CP,Num_Voie,Autre',
            ["Bourg, 01000 ,5F,x", '"a\n\nb",99999999999,+7', "NA,1000.0,,"],
        ),
        (
            "Entree_Lot3.csv",
            "cp,num_voie,ville",
            ['1,2,"a', "1,2,3,4", "1,2", "x,y,z", "1,2.0,z", " 7 ,NA, z ", '1,2,"b'],
        ),
        ("Entree_Lot4.csv", None, ["1,2"]),
        (
            "Nombres Clés.csv",
            "Entier,Grand,Troué,Réel,Vide,Presque,a.b `c`",
            [
                "-007,3000000000,1,4.2e-05,,1,x",
                "+5,-123456789012345678,NA,-0.004,NULL,12F",
                ' 0 ,1,"3",-1234567890.125,"",20_24',
            ],
        ),
        ("NOMBRES CLÉS.csv", "x", ["1"]),
        ("doublon.csv", "Code,code", ["1,2"]),
        ("sans_nom.csv", "a,,b", ["1,2,3"]),
        ("large.csv", "a,b", ["1,2", "1,2,3"]),
        ("deux_ouverts.csv", "a,b", ['1,"x', '2,"y']),
        ("sans_lignes.csv", "a,b", []),
        ("vide.csv", None, []),
        ("vieux/a.csv", "a", ["1"]),
        ("AUTRE.CSV", "a", ["1"]),
    ]
    texts = [
        (file_id, text)
        for file_id, (_, _, records) in enumerate(files)
        for text in records
    ] + [(99, "orphan")]
    return {
        "csv_files": [
            {"file_id": n, "file_name": name, "header_line": header}
            for n, (name, header, _) in enumerate(files)
        ],
        "csv_records": [
            {"record_id": 3 * n - 5, "file_id": file_id, "record_text": text}
            for n, (file_id, text) in enumerate(texts)
        ],
    }


def build_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, assign sequential ``id`` values starting at 1, then shuffle the rows."""
    rng = random.Random(seed)
    input_tables = {
        "table_entree": _make_customers(rng),
        "fichier_tnp": _contacts(rng),
        "mouvements": _make_movements(rng),
    }
    tables = input_tables | _make_lookup_tables(rng) | _make_csv_archive_tables(rng)
    return {
        name: rng.sample([row | {"id": n} for n, row in enumerate(rows, 1)], len(rows))
        for name, rows in tables.items()
    }


def write(output_dir: Path, schema_dir: str, tables: dict[str, list[dict]]) -> str:
    """Write Parquet tables using the schemas in ``schema_dir``. Omitted tables are empty; omitted columns are null."""
    for name in TABLE_NAMES.values():
        schema = pq.ParquetDataset(table_path(schema_dir, name)).schema
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            table_path(str(output_dir), name),
        )
    return str(output_dir)
