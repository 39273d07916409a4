"""Synthetic true and false positive findings, for training when no reviewed findings are available.

All values are derived from row ids; none is a real credential.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.secrets.candidates import DICTIONARY

# Context that precedes a finding, grouped by the type of value it indicates.
_CREDENTIAL_PREFIXES = [
    "password=",
    'db_password = "',
    "passwd: ",
    "the password is ",
    "api_key: '",
    '"apiKey": "',
    "export SECRET_KEY=",
    "client_secret=",
    'access_token = "',
    "?token=",
    "Authorization: Bearer ",
    "postgres://app:",
]
_IDENTIFIER_PREFIXES = [
    "commit ",
    "sha256=",
    "md5: ",
    '"checksum": "',
    "request_id=",
    "ETag: ",
    "public_key: ",
    "token_id = ",
]
_SETTING_PREFIXES = [
    "name: ",
    'title = "',
    "url=",
    "class=",
    "Note: ",
    "order: ",
    "result = ",
]
_PROSE_PREFIXES = [
    "",
    "as shown in ",
    "and then ",
    "see ",
    "we got it. ",
    "was sent with ",
]
_SUFFIXES = ["", "", '"', "';", " and so on", ", which was", " # for example"]
_PATHS = [
    "",
    "",
    "",
    "crawl",
    "src/app.py",
    "notes.txt",
    ".env",
    "config/prod.yaml",
    "tests/test_api.py",
    "README.md",
]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 8000, first: int = 0
) -> DataFrame:
    """Generate ``count`` labelled findings ``(value, before, after, path, is_secret)``, starting at row id ``first``."""
    base_strings = _generate_random_strings(
        spark.range(first, first + count, numPartitions=1)
    )
    _, hexadecimal, base64, alphanumeric, digits, plain_word, word_0, word_1, word_2 = (
        map(F.col, base_strings.columns)
    )

    random_string = _random_choice(
        "alphabet",
        [
            _random_length_prefix(hexadecimal, 12, 64),
            _random_length_prefix(alphanumeric, 10, 48),
            _random_length_prefix(base64, 20, 88),
        ],
    )
    provider_credential = _random_choice(
        "provider",
        [
            _join(
                "",
                _random_choice("prefix", ["AKIA", "ASIA"]),
                F.upper(_random_length_prefix(alphanumeric, 16, 16)),
            ),
            _join(
                "",
                _random_choice(
                    "prefix", ["ghp_", "sk_live_", "sk-", "AIza", "glpat-", "hf_"]
                ),
                _random_length_prefix(alphanumeric, 20, 48),
            ),
            _join(
                "-",
                "xoxb",
                _random_length_prefix(digits, 10, 13),
                _random_length_prefix(alphanumeric, 24, 24),
            ),
            _join(
                ".",
                _join("", "eyJ", _random_length_prefix(alphanumeric, 17, 33)),
                F.reverse(alphanumeric),
                _random_length_prefix(base64, 43, 43),
            ),
            _join(
                "\n",
                "-----BEGIN PRIVATE KEY-----",
                F.repeat(base64, 9),
                "-----END PRIVATE KEY-----",
            ),
        ],
    )
    user_password = _join(
        "",
        F.initcap(_random_length_prefix(plain_word, 5, 9)),
        _random_length_prefix(digits, 1, 4),
        _random_choice("mark", ["", "!", "#"]),
    )
    placeholder = _random_choice(
        "placeholder",
        [
            F.upper(_join("_", "your", word_0, word_1, "here")),
            _join("", "${", F.upper(_join("_", word_0, word_1)), "}"),
            _join("", word_0, ".get", F.initcap(word_1), "("),
            _join(
                "",
                _random_choice("prefix", ["", "sk-", "ghp_"]),
                _random_length_prefix(
                    F.repeat(_random_choice("fill", [*"xX*0"]), 40), 8, 40
                ),
            ),
            _join(".", word_0, word_1, word_2),
            _join("", word_0, word_1),
        ],
    )
    benign_value = _random_choice(
        "ordinary",
        [
            plain_word,
            F.upper(plain_word),
            _random_length_prefix(digits, 6, 19),
            _join(
                "",
                word_0,
                F.initcap(word_1),
                F.initcap(word_2),
                _random_length_prefix(digits, 0, 2),
            ),
            _join(
                "/",
                word_0,
                _random_length_prefix(digits, 2, 4),
                _join("-", plain_word, word_1),
            ),
            F.regexp_replace(
                hexadecimal, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
            ),
        ],
    )
    cases = [
        (random_string, _CREDENTIAL_PREFIXES, True),
        (random_string, _CREDENTIAL_PREFIXES, True),
        (user_password, _CREDENTIAL_PREFIXES, True),
        (provider_credential, _CREDENTIAL_PREFIXES + _SETTING_PREFIXES, True),
        (provider_credential, _PROSE_PREFIXES, True),
        (random_string, _IDENTIFIER_PREFIXES, False),
        (random_string, _SETTING_PREFIXES + _PROSE_PREFIXES, False),
        (placeholder, _CREDENTIAL_PREFIXES + _PROSE_PREFIXES, False),
        (benign_value, _IDENTIFIER_PREFIXES + _SETTING_PREFIXES, False),
        (benign_value, _PROSE_PREFIXES, False),
    ]
    case_index = (F.col("id") % len(cases)).cast("int")
    return base_strings.select(
        F.elt(case_index + 1, *[value for value, _, _ in cases]).alias("value"),
        F.elt(
            case_index + 1,
            *[_random_choice("before", prefixes) for _, prefixes, _ in cases],
        ).alias("before"),
        _random_choice("after", _SUFFIXES).alias("after"),
        _random_choice("path", _PATHS).alias("path"),
        F.lit([is_secret for _, _, is_secret in cases])[case_index].alias("is_secret"),
    )


def _generate_random_strings(ids: DataFrame) -> DataFrame:
    """Add pseudorandom strings in five alphabets and three dictionary words for each ``id``."""
    hexadecimal = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.regexp_replace(F.base64(F.unhex(hexadecimal)), r"\s", "")
    return ids.withColumns(
        {
            "hexadecimal": hexadecimal,
            "base64": base64,
            "letters": F.regexp_replace(base64, "[+/=]", ""),
            "digits": F.translate(hexadecimal, "abcdef", "135790"),
            "plain_word": _random_length_prefix(
                F.translate(hexadecimal, "0123456789", "eioulmnrst"), 6, 22
            ),
            **{
                f"word_{index}": _random_choice(f"word {index}", DICTIONARY)
                for index in range(3)
            },
        }
    )


def _random_index(salt: str, num_choices: int) -> Column:
    return F.pmod(F.hash("id", F.lit(salt)), F.lit(num_choices))


def _random_choice(salt: str, choices: list[str] | list[Column]) -> Column:
    """Pick one choice per row. Strings use a literal array lookup; for columns, only the selected one is evaluated."""
    index = _random_index(salt, len(choices))
    return (
        F.lit(choices)[index]
        if isinstance(choices[0], str)
        else F.elt(index + 1, *choices)
    )


def _random_length_prefix(text: Column, min_length: int, max_length: int) -> Column:
    return F.substring(
        text, 1, min_length + _random_index("length", max_length - min_length + 1)
    )


def _join(separator: str, *parts: str | Column) -> Column:
    return F.concat_ws(separator, *map(F.lit, parts))
