"""Tests for column expressions against hand-computed values. All email addresses and phone numbers are synthetic."""

import csv
import io
import random
import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.types import DecimalType, IntegerType

from quartier.functions import base, contact, csv_text, geo, person, text

NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"

CASES = {
    "fold": (
        text.fold,
        "string",
        {
            "HÉLÈNE": "helene",
            f"Le{ACUTE}a": "lea",
            "Œ Æ ß Ø": "oe ae ss o",
            "Jean-Luc ": "jean-luc ",
            "İ": "i",
            None: None,
        },
    ),
    "fold_other_scripts": (
        text.fold,
        "string",
        {"ЙОШКАР": "йошкар", f"и{ACUTE}": f"и{ACUTE}", "Łódź 東京": "łodz 東京"},
    ),
    "town_key": (
        text.town_key,
        "string",
        {
            "Saint-Féran": "saint feran",
            " St  Féran": " st  feran",
            f"L’Île–d{NBSP}Or": "l'ile-d or",
            "": "",
            None: "none",
        },
    ),
    "locality_key": (
        text.locality_key,
        "string",
        {"Centre-Ville": "centre ville", None: ""},
    ),
    "loose_key": (
        text.loose_key,
        "string",
        {
            " St-Féran CEDEX 2": "saint feran",
            "Ste.Anne\nstade": "sainte anne stade",
            "Cedexville": "cedexville",
            "cedex 9": None,
        },
    ),
    "bare_key": (
        text.bare_key,
        "string",
        {"12, Rue d’Été": "12ruedete", "-": "", None: ""},
    ),
    "pooled_name": (
        text.pooled_name,
        "string",
        {f" Marie-Ève{NBSP}": "marie-eve", " ": None, None: None},
    ),
    "words": (
        text.words,
        "string",
        {
            f" M.\tJean{NBSP} Le  Gall ": ["M.", "Jean", "Le", "Gall"],
            "": [],
            None: None,
        },
    ),
    "is_blank": (
        text.is_blank,
        "string",
        {None: True, "": True, "  ": True, "\t": False, NBSP: False},
    ),
    "pad_commune_code": (
        geo.pad_commune_code,
        "string",
        {"1053": "01053", "2A004": "2A004", "123": "123", None: None},
    ),
    "iris_suffix": (
        geo.iris_suffix,
        "string",
        {"010530101": "0101", "12": "12", "": "", None: "0000"},
    ),
    "postal_dept": (
        geo.postal_dept,
        "int",
        {999: None, 1000: "01", 99999: "99", 100000: None},
    ),
    "sex_from_title": (
        person.sex_from_title,
        "string",
        {"M.": "Homme", "Mr": "Homme", "M": "Femme", None: "Femme"},
    ),
    "sex_from_first_name": (
        person.sex_from_first_name,
        "string",
        {"LUCA": "F", "Marie": "H", "Léa ": "H", "": None},
    ),
    "declared_sex": (
        person.declared_sex,
        "string",
        {"m": "H", "H": "H", "f": "F", "F ": None, "?": None},
    ),
    "birth_year": (
        partial(person.birth_year, current_year=2024),
        "double",
        {32.5: 1992, 33.5: 1990, 32.51: 1991, None: 2024},
    ),
    "age_band": (
        person.age_band,
        "int",
        {0: None, 1: "<20", 20: "<20", 21: "20-40", 100: "80+", 101: None, None: None},
    ),
    "mail_key": (
        contact.mail_key,
        "string",
        {" A@B.example ": "a@b.example", "a.example": None},
    ),
    "phone_key": (
        contact.phone_key,
        "string",
        {"+999 12.34.56": "999123456", "99912345": None},
    ),
    "utc_date": (
        base.utc_date,
        "timestamp",
        {
            datetime(2024, 1, 31, 23, 59, 59, 999999, UTC): date(2024, 1, 31),
            datetime(1969, 12, 31, 1, tzinfo=UTC): date(1969, 12, 31),
        },
    ),
    "split_fields": (
        csv_text.split_fields,
        "string",
        {
            ',"",': ["", "", ""],
            '"a,b" c,d': ["a,b c", "d"],
            'a "b" c,\\': ['a "b" c', "\\"],
            None: None,
        },
    ),
    "integer_field": (
        partial(csv_text.typed_value, data_type=IntegerType()),
        "string",
        {
            " +007 ": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "1.0": None,
            "5F": None,
            "5\n": None,
            "٣": None,
        },
    ),
    "decimal_field": (
        partial(csv_text.typed_value, data_type=DecimalType(10, 2)),
        "string",
        {
            "1.005": Decimal("1.01"),
            "-.125": Decimal("-0.13"),
            "5.": 5,
            " 1E+3 ": 1000,
            "1e-999999999": 0,
            "NaN": None,
            "1d": None,
        },
    ),
    "whole_number": (
        csv_text.whole_number,
        "string",
        {"01000": 1000, "1000.00": 1000, "1000.5": None, "2A": None, None: None},
    ),
}


@pytest.mark.parametrize(("function", "kind", "expected"), CASES.values(), ids=CASES)
def test_expression_returns_expected_values(table, function, kind, expected):
    df = table(f"place int, value {kind}", *enumerate(expected))
    assert [
        result for _, result in sorted(df.select("place", function("value")).collect())
    ] == list(expected.values())


def test_fold_normalizes_composed_and_decomposed_accents_identically(table):
    letters = [
        chr(code_point) for code_point in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]
    ]
    df = table(
        "composed string, combining string",
        *((letter, unicodedata.normalize("NFD", letter)) for letter in letters),
    )
    assert df.where(text.fold("composed") != text.fold("combining")).collect() == []


def test_split_fields_round_trips_csv_writer_output(table):
    rng = random.Random(0)
    records = []
    for _ in range(500):
        fields = [
            "".join(rng.choices('a é,"\\\n', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        csv.writer(buffer := io.StringIO()).writerow(fields)
        records.append((buffer.getvalue().removesuffix("\r\n"), fields))
    records.append(('"' + 'ab""' * 50_000 + '",z', ['ab"' * 50_000, "z"]))
    df = table("record string, fields array<string>", *records)
    assert df.where(csv_text.split_fields("record") != df["fields"]).collect() == []
    assert (
        df.where(
            csv_text.has_odd_quotes("record")
            | ~csv_text.has_valid_line_breaks("record")
        ).collect()
        == []
    )
