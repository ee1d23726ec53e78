"""Format-preserving pseudonymization of personally identifiable information (PII).

A keyed Feistel permutation maps each valid value to another valid value of the same kind. Equal values get the same
pseudonym in every document, regardless of punctuation, and distinct values never collide. No lookup table is built,
so no shuffle is needed, and anyone with the secret can restore the original text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable
from datetime import date, timedelta
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quartier.llm.feistel import FeistelCipher
from quartier.llm.frames import unpack_row, pack_row

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_MONTH_FIRST_FORMAT = "%m%d%Y"
_CHARS_PER_CHUNK = 256
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "pii": _SPANS_TYPE})


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), value)


def _permute_digits(permute: FeistelCipher, digits: str, tweak: str) -> str:
    return str(permute(int(digits), 10 ** len(digits), tweak)).zfill(len(digits))


def luhn_residue(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 when the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_residue(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 when the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _pseudonymize_card(permute: FeistelCipher, value: str) -> str:
    """Replace a card number, preserving its Luhn residue. Mistyped numbers still identify people, so are included."""
    digits = _extract_digits(value)
    payload = _permute_digits(permute, digits[:-1], "card")
    return _replace_digits(
        value, payload + str((luhn_residue(digits) - luhn_residue(payload + "0")) % 10)
    )


def _pseudonymize_iban(permute: FeistelCipher, value: str) -> str | None:
    iban = value.replace(" ", "")
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if (
        iban_residue(iban) != 1
        or not "02" <= check_digits <= "98"
        or not _extract_digits(account)
    ):
        return None
    digits = _permute_digits(permute, _extract_digits(account), f"iban {country}")
    return _replace_digits(
        value,
        f"{98 - iban_residue(f'{country}00{_replace_digits(account, digits)}'):02}{digits}",
    )


def _pseudonymize_ssn(permute: FeistelCipher, value: str) -> str | None:
    def is_valid_ssn(digits: str) -> bool:
        return (
            "001" <= digits[:3] < "900"
            and digits[:3] != "666"
            and digits[3:5] != "00"
            and digits[5:] != "0000"
        )

    if not is_valid_ssn(digits := _extract_digits(value)):
        return None
    while not is_valid_ssn(digits := _permute_digits(permute, digits, "ssn")):
        pass
    return _replace_digits(value, digits)


def _pseudonymize_phone(permute: FeistelCipher, value: str) -> str | None:
    """Permute up to nine trailing digits, so a number maps consistently with or without a country or trunk prefix."""
    if not 8 <= len(digits := _extract_digits(value)) <= 15:
        return None
    prefix_length = max(len(digits) - 9, 1)
    return _replace_digits(
        value,
        digits[:prefix_length]
        + _permute_digits(permute, digits[prefix_length:], "phone"),
    )


def _pseudonymize_ip_address(permute: FeistelCipher, value: str) -> str | None:
    """Replace an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    if any(int(octet) > 255 or octet != str(int(octet)) for octet in octets):
        return None
    ranges_by_length = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    new_octets = _permute_mixed_radix(
        permute,
        list(map(int, octets)),
        [ranges_by_length[len(octet)] for octet in octets],
        "ip",
    )
    return ".".join(map(str, new_octets))


def _pseudonymize_date(permute: FeistelCipher, value: str) -> str | None:
    """Replace a date, parsed as year-first or else day-first. An unambiguously month-first date maps to another one."""
    digits = _extract_digits(value)
    if value[:4].isdigit():
        date_format, iso_digits = "%Y%m%d", digits
    elif digits[2:4] <= "12":
        date_format = "%d%m%Y"
        iso_digits = digits[4:] + digits[2:4] + digits[:2]
    else:
        date_format = _MONTH_FIRST_FORMAT
        iso_digits = digits[4:] + digits[:4]
    try:
        day = date.fromisoformat(iso_digits)
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    while True:
        day = FIRST_DAY + timedelta(
            permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date")
        )
        if date_format != _MONTH_FIRST_FORMAT or day.day > 12:
            return _replace_digits(value, format(day, date_format))


def _permute_mixed_radix(
    permute: FeistelCipher, values: list, alphabets: list, tweak: str
) -> list:
    """Permute a sequence as a single mixed-radix number, with one alphabet per position."""
    number = 0
    for value, alphabet in zip(values, alphabets):
        number = number * len(alphabet) + alphabet.index(value)
    number = permute(number, math.prod(map(len, alphabets)), tweak)
    permuted = []
    for alphabet in reversed(alphabets):
        number, index = divmod(number, len(alphabet))
        permuted.append(alphabet[index])
    return permuted[::-1]


def _get_alphabet(character: str) -> str:
    """Return a character's valid substitutes: letters or digits of the same category and script, else only itself."""
    if character in ascii_lowercase:
        return ascii_lowercase
    if not character.isalnum():
        return character
    block_start = ord(character) & ~0x7F
    category = unicodedata.category(character)
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + 0x80))
        if unicodedata.category(char) == category
    )


def _pseudonymize_email(permute: FeistelCipher, value: str) -> str:
    """Replace an email's local part and keep its domain. ASCII case is preserved but does not affect the mapping."""
    local_part, _, domain = value.partition("@")
    lowercased, permuted = [
        character.lower() if character.isascii() else character
        for character in local_part
    ], []
    for start in range(0, len(local_part), _CHARS_PER_CHUNK):
        chunk = lowercased[start : start + _CHARS_PER_CHUNK]
        permuted += _permute_mixed_radix(
            permute,
            chunk,
            list(map(_get_alphabet, chunk)),
            f"email {start} {domain.lower()}",
        )
    return (
        "".join(
            new.upper() if "A" <= old <= "Z" else new
            for old, new in zip(local_part, permuted)
        )
        + "@"
        + domain
    )


class PiiKind(NamedTuple):
    """A PII regex and its replacement function, which returns a pseudonym, or None if the match fails validation."""

    pattern: str
    replace: Callable[[FeistelCipher, str], str | None]


# If two kinds match at the same position, the earlier entry takes precedence. All but the first are numeric.
PII_KINDS = {
    "email": PiiKind(
        r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++", _pseudonymize_email
    ),
    "iban": PiiKind(
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", _pseudonymize_iban
    ),
    "card": PiiKind(
        "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        _pseudonymize_card,
    ),
    "ssn": PiiKind("[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    "date": PiiKind(
        "[0-9]{4}[/-][0-9]{2}[/-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4}",
        _pseudonymize_date,
    ),
    "ip": PiiKind(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _pseudonymize_ip_address),
    "phone": PiiKind(
        r"(?:\+?1[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|(?:\+1[ .-]|1-)?[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}"
        r"|\+[0-9](?:[ .-]?[0-9]){7,14}|0[0-9](?:[ .-]?[0-9]{2}){4}",
        _pseudonymize_phone,
    ),
}
_EMAIL, *_NUMBERS = (f"(?P<{name}>{kind.pattern})" for name, kind in PII_KINDS.items())
# A number must not be part of a longer word or number. The first-character lookahead comes first because it is cheap.
_BEFORE_NUMBER = "(?=[0-9A-Z+(])(?<![0-9A-Za-z])(?<![0-9][.,/-])"
_AFTER_NUMBER = "(?![0-9A-Za-z]|[.,-][0-9])"
_CANDIDATE_PATTERN = re.compile(
    f"{_EMAIL}|{_BEFORE_NUMBER}(?:{'|'.join(_NUMBERS)}){_AFTER_NUMBER}"
)
# Every candidate contains this pattern. Most texts do not, so they can skip the full scan.
_PREFILTER_PATTERN = "@|[0-9][ .-]?[0-9]"


def replace_pii(
    text: str, permute: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and a (kind, start, end) span per replacement. Replacements preserve length."""
    spans = []

    def replace_match(match: re.Match) -> str:
        if (pseudonym := PII_KINDS[match.lastgroup].replace(permute, match[0])) is None:
            return match[0]
        spans.append((match.lastgroup, *match.span()))
        return pseudonym

    return _CANDIDATE_PATTERN.sub(replace_match, text), spans


def _apply_permutation(docs: DataFrame, permute: FeistelCipher) -> DataFrame:
    if not permute.secret:
        raise ValueError("the secret must not be empty")

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def replace_pii_udf(texts: pa.Array) -> pa.Array:
        texts, spans, new_texts = texts.cast(pa.binary()), [[]] * len(texts), []
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        for row in pc.indices_nonzero(candidate_mask).to_pylist():
            text, spans[row] = replace_pii(
                texts[row].as_py().decode(errors="surrogateescape"), permute
            )
            new_texts.append(text.encode(errors="surrogateescape"))
        texts = pc.replace_with_mask(
            texts, candidate_mask, pa.array(new_texts, pa.binary())
        )
        return pa.StructArray.from_arrays(
            [texts.view(pa.string()), pa.array(spans, _SPANS_TYPE)], type=_RESULT_TYPE
        )

    result = docs.select(
        pack_row(docs), replace_pii_udf(F.col("text").cast("string")).alias("done")
    )
    return unpack_row(
        result.select(
            F.col("row").withField("text", F.col("done.text")).alias("row"), "done.pii"
        ),
        "pii",
    )


def pseudonymize(docs: DataFrame, secret: bytes) -> DataFrame:
    """Pseudonymize ``PII_KINDS`` values in ``text`` and add ``pii``: each one's kind and start/end character offsets.

    Anyone with the ``secret`` can reverse this with ``restore``. Names and street addresses are not detected. A
    value may map to itself, with probability 1/N for a format with N possible values.

    Rows are processed independently and all are kept, regardless of id. Null text stays null and has no spans, and
    texts of any length are scanned in full. An existing ``pii`` column is overwritten and all others are preserved.
    Empty input produces an empty result.
    """
    return _apply_permutation(docs, FeistelCipher(secret))


def restore(docs: DataFrame, secret: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same secret."""
    return _apply_permutation(docs, FeistelCipher(secret, inverse=True))
