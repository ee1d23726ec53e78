"""Synthetic labelled findings to bootstrap secret detection without real labels. All values are randomly generated."""

from __future__ import annotations

import string
import uuid
from random import Random

from pyspark.sql import DataFrame, SparkSession

from quartier.toolkit.literal import create_literal_df

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# API key prefixes used by well-known services.
_KEY_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- xoxb- xoxp- sk- sk_live_ AIza hf_ npm_ SG.".split()
)
# Common variable names for secrets and for non-secret values.
_KEY_NAMES = (
    "key api_key access_key secret_key private_key client_secret secret token auth_token auth credential"
).split()
_PASSWORD_NAMES = "pwd pass passphrase password passwd db_pass admin_pwd".split()
_DIGEST_NAMES = "commit sha1 sha256 md5 checksum digest etag revision".split()
_PLAIN_NAMES = "id request_id name user host path file version mode type note see date order colour class ref".split()
_WORDS = (
    "the of and to in is for with on this use set your from as value config default example server client data"
    " request update release service manager module test build le de la des und der die el que para"
).split()
_PLACEHOLDERS = "your_{}_here YOUR-{} ${{{}}} os.environ.get({}) xxxxxxxxxxxx ************ [REDACTED]".split()


class _FindingGenerator(Random):
    """Generates the random components of a synthetic finding."""

    def characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        if self.random() < 0.5:
            return self.choice(_WORDS)
        syllables = (
            self.characters("bcdfghlmnprstvw", 1, 2) + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )
        return "".join(syllables)

    def words(self, min_words: int, max_words: int, separator: str = " ") -> str:
        return separator.join(
            self.word() for _ in range(self.randint(min_words, max_words))
        )

    def prose(self) -> str:
        noise = self.choice("!#$%&*") * self.randint(1, 3)
        text = self.words(
            0, 6, self.choice([" "] * 8 + [", ", ". ", "é ", " | ", f"{noise} "])
        )
        return text.upper() if self.random() < 0.1 else text

    def setting(self, names: list[str]) -> tuple[str, str]:
        """Return the prefix and suffix around a value assigned to one of ``names``."""
        name = self.choice(["", "", "", self.word() + "_"]) + self.choice(names)
        name = self.choice([name, name, name.upper(), name.title(), f'"{name}"'])
        quote = self.choice(["", '"', "'"])
        return name + self.choice(["=", " = ", ": ", ":"]) + quote, quote

    def identifier(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))

    def key(self) -> str:
        return self.choice(
            [
                self.characters(_ALPHANUMERIC, 20, 48),
                self.characters(_ALPHANUMERIC + "+/", 32, 86)
                + self.choice(["", "=", "=="]),
                self.characters(string.ascii_uppercase + string.digits, 20, 40),
                self.characters(string.ascii_lowercase + string.digits, 24, 40),
                self.choice(_KEY_PREFIXES)
                + self.characters(_ALPHANUMERIC + self.choice(["", "-_"]), 20, 48),
                ".".join(
                    "eyJ" + self.characters(_ALPHANUMERIC + "-_", 16, 40)
                    for _ in range(3)
                ),
            ]
        )

    def password(self) -> str:
        memorable = (
            self.word().title()
            + self.characters(string.digits, 2, 4)
            + self.word()
            + self.choice("!#$%*")
        )
        return self.choice(
            [memorable, self.characters(_ALPHANUMERIC + "!#$%*@^", 8, 20)]
        )

    def ordinary(self) -> str:
        number = self.characters(string.digits, 1, 4)
        return self.choice(
            [
                self.words(1, 3, ""),
                self.words(2, 4, "").upper(),
                self.words(3, 5).title().replace(" ", "") + self.choice(["", number]),
                self.words(2, 5, self.choice("_-.")) + self.choice("_-.") + number,
                "/"
                + self.words(2, 5, "/")
                + number
                + self.choice([".py", ".html", ".tar.gz", ""]),
                self.characters(string.digits, 6, 19),
                self.choice("-./").join(
                    self.characters(string.digits, 2, 4) for _ in range(4)
                ),
                f"20{self.randint(10, 30)}-0{self.randint(1, 9)}-{self.randint(10, 28)}T{self.randint(10, 23)}-00-00Z",
                self.identifier(),
            ]
        )

    def secret(self) -> tuple[tuple[str, str], str]:
        hex_key = self.characters(self.choice([_HEX, _HEX.upper()]), 16, 64)
        url_context = (
            f"{self.choice(['postgres', 'https', 'redis', 'amqp'])}://{self.word()}:",
            f"@{self.word()}.example",
        )
        cases = [
            (self.setting(_KEY_NAMES), self.key()),
            (self.setting(_KEY_NAMES), self.choice([hex_key, self.identifier()])),
            (self.setting(_PASSWORD_NAMES), self.password()),
            ((self.choice(["", "", "Authorization: Bearer ", "key "]), ""), self.key()),
            (url_context, self.password()),
        ]
        return self.choices(cases, [3, 2, 3, 4, 1])[0]

    def look_alike(self) -> tuple[tuple[str, str], str]:
        digest = self.characters(self.choice([_HEX, _HEX.upper()]), 7, 64)
        placeholder = self.choice(_PLACEHOLDERS).format(self.choice(_KEY_NAMES))
        cases = [
            (self.setting(_PLAIN_NAMES + [self.word()] * 5), self.ordinary()),
            (("", ""), self.ordinary()),
            (
                self.choice(
                    [
                        self.setting(_DIGEST_NAMES),
                        (self.choice(_DIGEST_NAMES) + " ", ""),
                    ]
                ),
                digest,
            ),
            (self.setting(_KEY_NAMES + _PASSWORD_NAMES), placeholder),
            (
                ("", f"@{self.word()}.example"),
                f"{self.words(1, 3, self.choice(['', '.']))}.{self.randint(1, 99)}",
            ),
            (
                (f"{self.word()}.{self.randint(1, 99)}@", ""),
                f"{self.word()}{self.randint(0, 9)}.{self.word()}.com",
            ),
        ]
        return self.choices(cases, [4, 5, 2, 2, 1, 1])[0]

    def finding(self, is_secret: bool) -> tuple[str, str, str, bool]:
        (prefix, suffix), value = self.secret() if is_secret else self.look_alike()
        before = (self.prose() + self.choice(" \n")).lstrip() + prefix
        return before, value, suffix + self.choice(" \n,;.") + self.prose(), is_secret


def generate_example_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate balanced synthetic secrets and false positives in ``FINDINGS_SCHEMA``, deterministic for a seed."""
    generator = _FindingGenerator(seed)
    return create_literal_df(
        spark, [generator.finding(i % 2 == 0) for i in range(count)], FINDINGS_SCHEMA
    )
