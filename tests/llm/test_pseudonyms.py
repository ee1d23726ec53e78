"""All personal data here, and the secret, are made up for the tests."""

import re
from datetime import date, datetime
from ipaddress import ip_address
from random import Random

import pytest

from quartier.llm.feistel import FeistelCipher
from quartier.llm.pseudonyms import (
    iban_residue,
    luhn_residue,
    pseudonymize,
    replace_pii,
    restore,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, get_executed_plan

SECRET = b"made up"
FORWARD = FeistelCipher(SECRET)
BACKWARD = FeistelCipher(SECRET, inverse=True)

VALUES = [
    ("card", "4111 1111 1111 1111"),
    ("card", "9807915762804491"),
    ("card", "3782-822463-10005"),
    ("iban", "FR14 2004 1010 0505 0001 3M02 606"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "123-45-6789"),
    ("date", "1984-02-29"),
    ("date", "31/12/2020"),
    ("date", "12/25/1984"),
    ("ip", "192.0.2.17"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "202-555-0113"),
    ("phone", "+33 6 39 98 12 34"),
    ("phone", "06.39.98.12.34"),
    ("email", "Zoé.Roy+news.12@mail.example.com"),
    ("email", "иван@example.org"),
]


def pseudonym(value):
    return replace_pii(value, FORWARD)[0]


def shape(text):
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "0", text))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    encrypted = [FORWARD(value, size, "t") for value in range(size)]
    assert (
        sorted(encrypted)
        == [BACKWARD(value, size, "t") for value in encrypted]
        == list(range(size))
    )


def test_secret_and_tweak_change_the_permutation():
    assert (
        len(
            {
                FORWARD(5, 10**12, "a"),
                FORWARD(5, 10**12, "b"),
                FeistelCipher(b"another")(5, 10**12, "a"),
            }
        )
        == 3
    )


@pytest.mark.parametrize("kind, value", VALUES)
def test_replace_pii_preserves_format_and_is_reversible(kind, value):
    text = f"é 😀 ({value}), then {value}."
    masked, spans = replace_pii(text, FORWARD)
    assert [
        (detected_kind, text[start:end]) for detected_kind, start, end in spans
    ] == [(kind, value)] * 2
    assert (
        value not in masked
        and shape(masked) == shape(text)
        and masked.count(pseudonym(value)) == 2
    )
    assert replace_pii(masked, BACKWARD) == (text, spans)


def test_pseudonyms_preserve_checksums_and_validity():
    assert (
        luhn_residue("4111111111111111")
        == 0
        == luhn_residue(pseudonym("4111111111111111"))
    )
    assert luhn_residue(pseudonym("4111111111111112")) == 1
    assert iban_residue(pseudonym("DE89370400440532013000")) == 1
    assert date.fromisoformat(pseudonym("1984-02-29")) and ip_address(
        pseudonym("255.10.0.99")
    )


def test_month_first_dates_stay_month_first_and_distinct():
    dates = [
        f"{month:02}/{day}/1999" for month in range(1, 13) for day in range(13, 29)
    ]
    masked = [pseudonym(value) for value in dates]
    assert all(datetime.strptime(value, "%m/%d/%Y").day > 12 for value in masked)
    assert [replace_pii(value, BACKWARD)[0] for value in masked] == dates


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("31.12.2020").split(".")[::-1] == pseudonym("2020-12-31").split(
        "-"
    )
    assert pseudonym("+33639981234")[3:] == pseudonym("0639981234")[1:]
    assert pseudonym("ANA@EXAMPLE.ORG").lower() == pseudonym("ana@example.org")


def test_non_pii_lookalikes_are_unchanged():
    text = "v2.0 12345 3.14159265358979323 2021-02-30 999.1.1.1 000-12-3456 DE00370400440532013000 @you 1.2.3.4.5"
    assert replace_pii(text, FORWARD) == (text, [])


def test_random_values_round_trip():
    rng = Random(1)
    for _ in range(1500):
        values = [
            re.sub(r"\d", lambda _: rng.choice("0112359"), value)
            for _, value in rng.choices(VALUES, k=3)
        ]
        text = rng.choice([" ", ", ", " and ", "\n"]).join(values)
        assert replace_pii(pseudonym(text), BACKWARD)[0] == text


def test_dataframe_round_trip_preserves_edge_case_rows(table):
    texts = [
        *EDGE_CASE_TEXTS,
        *["to ana@example.org"] * 2,
        "w " * 200_000 + "ana@example.org",
        "a" * 9000 + "@b.c",
    ]
    docs = table(
        f"{DOCUMENT_SCHEMA}, pii string, done int",
        *[(None, text, "old", 7) for text in texts],
    )
    masked_df = pseudonymize(docs, SECRET)
    assert masked_df.columns == [
        "doc_id",
        "text",
        "done",
        "pii",
    ] and "Exchange" not in get_executed_plan(masked_df)
    rows = masked_df.collect()
    assert [len(row.pii) for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1] * 4
    assert [row.text for row in rows] == [text and pseudonym(text) for text in texts]
    assert [row.text for row in restore(masked_df, SECRET).collect()] == texts
    assert pseudonymize(table(DOCUMENT_SCHEMA), SECRET).isEmpty()
