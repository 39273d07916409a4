"""Tests that PII surrogates preserve format and map one-to-one. All people, places and numbers are synthetic."""

import ipaddress
import re
from itertools import product

import pytest

from starmart.llm.pii.names import GIVEN_NAMES
from starmart.llm.pii.replacement import replace_personal_data
from tests.llm.support import EDGE_CASE_ROWS, VERY_LONG_TEXT, make_documents_df
from tests.support import collect_sorted_rows

KEY = b"a key for the tests"

TEXTS = {
    "email": "Write to Jo.Doe7@mail.example.org, or JO.DOE7@MAIL.EXAMPLE.ORG.",
    "phone": "Call +1 (415) 555-0132, 415.555.0132 or +49 30 5550 1234.",
    "card": "Pay by 4111 1111 1111 1111, 4111111111111111 or 4111111111111112.",
    "network": "From 203.0.113.7 and 2001:db8:85a3::8a2e:370.",
    "numbers": "SSN 078-05-1120, IBAN DE89 3704 0044 0532 0130 00.",
    "latin": "Anna Lindqvist met Peter Lindqvist and Dr. Okafor. Later Lindqvist thanked Anna.",
    "long_names": "Dr. Chidi Nwosu, John F. Halloran, Hans van der Brock and Juan Olmedo Barrios. Barrios left.",
    "streets": "2218 Old Quarry Road, Birkenstraße 145a, 127 rue de la Forge, Calle Olivar, 93; 2218 Old Quarry Road",
    "cyrillic": "Иван Петров и Ольга Петрова",
    "greek": "Ο Νίκος Παπαδόπουλος",
    "again": f"{VERY_LONG_TEXT} \U0001f600 jo.doe7@mail.example.org of Ms Lindqvist",
    "clean": "Version 1.2.3.4.5 of 2024-01-15 costs 1,234.56 @ 10:30:45; see std::vector on Wall Street.",
}


def pseudonymize_texts(spark, texts, key=KEY, partitions=3):
    """Return each pseudonymized text paired with the surrogates it contains."""
    rows = sorted(
        replace_personal_data(
            make_documents_df(spark, enumerate(texts), partitions), key
        ).collect()
    )
    return [
        (
            row.text,
            [
                row.text[span.start : span.start + span.length]
                for span in row.surrogates
            ],
        )
        for row in rows
    ]


def layout(text):
    """Return the character-class pattern. Given names are normalized, as they map to real names of any length."""
    text = re.sub(rf"\b({'|'.join(sum(GIVEN_NAMES.values(), []))})\b", "Name", text)
    return re.sub(
        r"\d",
        "0",
        re.sub(r"[^\W\d]", lambda match: "A" if match[0].isupper() else "a", text),
    )


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def results(spark):
    return dict(zip(TEXTS, pseudonymize_texts(spark, TEXTS.values())))


@pytest.fixture(scope="module")
def found(results):
    return {case: surrogates for case, (_, surrogates) in results.items()}


@pytest.mark.parametrize("case", sorted(TEXTS.keys() - {"network", "clean"}))
def test_replaces_values_and_preserves_format(results, case):
    text, surrogates = results[case]
    assert layout(text) == layout(TEXTS[case])
    assert surrogates
    assert [surrogate for surrogate in surrogates if surrogate in TEXTS[case]] == []


def test_text_without_pii_is_unchanged(results):
    assert results["clean"] == (TEXTS["clean"], [])


def test_same_entity_gets_same_surrogate_across_formats(found):
    assert found["email"][0].lower() == found["email"][1].lower() == found["again"][0]
    assert re.sub(r"\D", "", found["phone"][0]) == re.sub(r"\D", "", found["phone"][1])
    assert found["card"][0].replace(" ", "") == found["card"][1] != found["card"][2]
    (
        given_name,
        surname,
        _,
        shared_surname,
        other_surname,
        standalone_surname,
        repeated_given_name,
    ) = found["latin"]
    assert (given_name, surname, surname, surname) == (
        repeated_given_name,
        shared_surname,
        standalone_surname,
        found["again"][1],
    )
    assert other_surname != surname


def test_surrogates_are_valid_values_of_their_type(results, found):
    assert [passes_luhn(number) for number in found["card"][1:]] == [True, False]
    assert [ipaddress.ip_address(address).version for address in found["network"]] == [
        4,
        6,
    ]
    assert re.search(r"\+1 \(.* \+49 ", results["phone"][0])
    iban = found["numbers"][1].replace(" ", "")
    assert (
        iban[:2],
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97,
    ) == ("DE", 1)


def test_name_surrogates_preserve_gender_and_script(found):
    assert found["latin"][0] in GIVEN_NAMES["LATIN", "female"]
    assert found["latin"][2] in GIVEN_NAMES["LATIN", "male"]
    male_given_name, male_surname, female_given_name, female_surname = found["cyrillic"]
    assert male_given_name in GIVEN_NAMES["CYRILLIC", "male"]
    assert female_given_name in GIVEN_NAMES["CYRILLIC", "female"]
    assert male_surname == female_surname
    assert re.fullmatch(
        "[А-Я][а-я]+ [Α-Ω][α-ω]+", f"{male_surname} {found['greek'][1]}"
    )


def test_fully_replaces_multipart_names(results):
    text, surrogates = results["long_names"]
    assert re.findall("Chidi|Nwosu|Halloran|Brock|Olmedo|Barrios", text) == []
    assert " van der " in text
    assert surrogates[-1] == surrogates[-2]


def test_address_surrogates_preserve_only_generic_words(found):
    patterns = [
        r"[1-9]\d+ \w+ \w+ Road",
        r"\w+straße [1-9]\d+[a-z]",
        r"[1-9]\d+ rue de la \w+",
        r"Calle \w+, [1-9]\d",
    ]
    assert [
        pattern
        for pattern, address in zip(patterns, found["streets"])
        if not re.fullmatch(pattern, address)
    ] == []
    assert re.findall("Quarry|Birken|Forge|Olivar", " ".join(found["streets"])) == []
    assert found["streets"][0] == found["streets"][4]


def test_uses_longer_house_numbers_when_value_space_is_exhausted(spark):
    addresses = [f"{house_number} Plaza Road" for house_number in range(1, 10)]
    [(_, surrogates)] = pseudonymize_texts(spark, ["; ".join(addresses)])
    assert len(set(surrogates) - set(addresses)) == len(addresses)
    assert all(
        re.fullmatch(r"[1-9]\d+ Plaza Road", surrogate) for surrogate in surrogates
    )


def test_surrogates_depend_on_key_but_not_partitioning(spark):
    texts = [TEXTS["email"], TEXTS["phone"]]
    assert (
        pseudonymize_texts(spark, texts)
        == pseudonymize_texts(spark, texts, partitions=1)
        != pseudonymize_texts(spark, texts, b"another key")
    )


def test_mapping_is_one_to_one_in_dense_value_space(spark):
    addresses = [".".join(octets) for octets in product("12345", *["123456789"] * 3)]
    texts = [" ".join(addresses[offset::7]) for offset in range(7)] + [
        " ".join(addresses[:500])
    ]
    pairs = {
        pair
        for text, (new_text, _) in zip(texts, pseudonymize_texts(spark, texts))
        for pair in zip(text.split(), new_text.split())
    }
    surrogates = {surrogate for _, surrogate in pairs}
    assert len(pairs) == len(surrogates) == len(addresses)
    assert surrogates.isdisjoint(addresses)


def test_handles_edge_case_rows(odd_documents, no_documents):
    result_df = replace_personal_data(odd_documents, KEY)
    assert collect_sorted_rows(result_df, "doc_id", "text") == collect_sorted_rows(
        odd_documents, "doc_id", "text"
    )
    assert collect_sorted_rows(result_df, "surrogates", "new", "text_hash") == [
        ([], "extra", "extra")
    ] * len(EDGE_CASE_ROWS)
    assert replace_personal_data(no_documents, KEY).collect() == []
