"""Tests for employee and customer matching. All names and identifiers are fictional, and typos are intentional."""

import random
from collections import defaultdict
from string import ascii_lowercase

import pytest

from starmart.matching.customers import customer_fuzzy_matching
from starmart.matching.employees import employee_identity_clusters
from tests.support import order, collect_sorted_rows

# Each person is a (first name, middle name, last name, home territory) tuple.
SAME_PERSON = {
    "case, accents and spaces": [
        ("Zoëlla", None, "Brändquist", 1),
        ("ZOELLA ", "", " brandquist", 2),
    ],
    "a missing letter": [
        ("Marisolde", "K.", "Tennquist", 1),
        ("Marisolde", "K", "Tenquist", 2),
    ],
    "swapped letters": [
        ("Thorvald", None, "Ekwarden", 1),
        ("Throvald", None, "Ekwarden", None),
    ],
    "a wrong letter": [
        ("Ildefons", None, "Varnhagel", None),
        ("Ildefons", None, "Varnhogel", None),
    ],
    "another script": [
        ("Милорад", None, "Зварников", 1),
        ("милорад", None, "Зварнков", 1),
    ],
    "shortened names": [
        ("Bartholomea", "Quill", "Ostrevik", 1),
        ("Barth", "Q.", "Ostrevik", 2),
    ],
    "an initial at home": [
        ("Wendelin", None, "Pfarrkamp", 2),
        ("W.", None, "Pfarrkamp", 2),
    ],
}
DIFFERENT_PEOPLE = {
    "relatives": [("Annika", None, "Drevenholt", 1), ("Osvald", None, "Drevenholt", 1)],
    "short names one letter apart": [
        ("Jan", None, "Morquelle", 1),
        ("Jon", None, "Morquelle", 1),
    ],
    "an initial elsewhere": [
        ("Gunhilde", None, "Sarrazeen", 1),
        ("G.", None, "Sarrazeen", 2),
    ],
    "an ambiguous short name": [
        (first_name, None, "Ulvestrand", 1)
        for first_name in ("Christabel", "Christoffer", "Chris")
    ],
    "no names": [
        (None, None, None, 1),
        (None, None, None, 1),
        ("", None, "-", 1),
        ("", None, "-", 1),
    ],
    "names among many look-alikes": [
        ("Alex", None, f"Berg{letter}son", 1) for letter in ascii_lowercase
    ],
    "a very common name": [("Alex", None, "Sample", 1)] * 200,
}
CASES = SAME_PERSON | DIFFERENT_PEOPLE


@pytest.fixture(scope="module")
def masters(spark, source_of):
    """Return the master customer IDs for each case, after matching all cases alongside random customers."""
    rng = random.Random(0)

    def make_random_name():
        return "".join(rng.choices(ascii_lowercase, k=7))

    random_people = [
        (
            make_random_name(),
            rng.choice([None, make_random_name()]),
            make_random_name(),
            rng.choice([1, 2]),
        )
        for _ in range(400)
    ]
    persons = []
    customers = []
    headers = []
    ids_by_case = defaultdict(list)
    for case, people in (CASES | {"crowd": random_people}).items():
        for first_name, middle_name, last_name, home_territory in people:
            customer_id = len(persons)
            ids_by_case[case].append(customer_id)
            persons.append(
                {
                    "person_id": customer_id,
                    "first_name": first_name,
                    "middle_name": middle_name,
                    "last_name": last_name,
                }
            )
            customers.append({"customer_id": customer_id, "person_id": customer_id})
            headers += (
                [
                    order(
                        customer_id,
                        customer_id=customer_id,
                        territory_id=home_territory,
                    )
                ]
                if home_territory
                else []
            )
    matched_df = customer_fuzzy_matching(
        spark, source_of(person=persons, customer=customers, order_header=headers)
    )
    master_by_customer = dict(
        collect_sorted_rows(matched_df, "customer_id", "master_customer_id")
    )
    return {
        case: [master_by_customer[customer_id] for customer_id in customer_ids]
        for case, customer_ids in ids_by_case.items()
    }


@pytest.mark.parametrize("case", SAME_PERSON)
def test_name_variants_are_merged(masters, case):
    assert len(set(masters[case])) == 1


@pytest.mark.parametrize("case", [*DIFFERENT_PEOPLE, "crowd"])
def test_different_people_are_not_merged(masters, case):
    assert len(set(masters[case])) == len(masters[case])


def test_account_with_most_orders_becomes_master(spark, source_of):
    customers = [
        {"customer_id": n, "person_id": person_id}
        for n, person_id in enumerate([1, 1, None, None, 9, 9])
    ]
    matched_df = customer_fuzzy_matching(
        spark, source_of(customer=customers, order_header=[order(1)])
    )
    assert collect_sorted_rows(matched_df, *matched_df.columns[:4]) == [
        (0, 1, 2, 1),
        (1, 1, 2, 1),
        *[(n, n, 1, 0) for n in (2, 3, 4, 5)],
    ]


@pytest.mark.parametrize(("scale", "is_ambiguous"), [(1, False), (100, True)])
def test_known_duplicate_pair_is_reported_regardless_of_dataset_size(
    spark, source_of, scale, is_ambiguous
):
    background_names = [
        ("Marisolde", "Okafor"),
        ("Thorvald", "Tennquist"),
        ("Ildefons", "Tenquist"),
    ] + [("Alex", "Sample")] * 97
    names = [
        ("Marisolde", "Tennquist"),
        ("Marisolde", "Tenquist"),
        *background_names * scale,
    ]
    persons = [
        {"person_id": n, "first_name": first_name, "last_name": last_name}
        for n, (first_name, last_name) in enumerate(names)
    ]
    customers = [{"customer_id": n, "person_id": n} for n in range(len(names))]
    matched_df = customer_fuzzy_matching(
        spark, source_of(person=persons, customer=customers)
    )
    pair = collect_sorted_rows(
        matched_df.filter("candidate_group_id = 0"),
        "customer_id",
        "master_customer_id",
        "is_ambiguous",
    )
    assert pair == [(0, 0, is_ambiguous), (1, int(is_ambiguous), is_ambiguous)]


def test_employees_are_linked_transitively_by_either_identifier(spark, source_of):
    identifiers = [
        ("11", "ann"),
        ("22", "ANN "),
        ("22", None),
        ("ann", "11"),
        ("", " "),
        ("", " "),
        (None, "ánn"),
    ]
    employees = [
        {
            "employee_id": employee_id,
            "national_id_number": national_id,
            "login_id": login,
        }
        for employee_id, (national_id, login) in enumerate(identifiers)
    ]
    clusters = collect_sorted_rows(
        employee_identity_clusters(spark, source_of(employee=employees))
    )
    assert clusters == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
        *[(n, n, 1) for n in (3, 4, 5, 6)],
    ]
