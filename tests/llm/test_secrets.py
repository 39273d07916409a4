"""Tests that secrets are masked and similar-looking non-secrets are preserved. All credentials are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from starmart.llm.secrets.candidates import features
from starmart.llm.secrets.examples import generate_synthetic_findings
from starmart.llm.secrets.scan import MASK, fit_secret_forest, scan_for_secrets
from tests.llm.support import EDGE_CASE_ROWS, VERY_LONG_TEXT, make_documents_df
from tests.support import get_physical_plan, collect_sorted_rows


def random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = random_string(40, "0123456789abcdef")
PEM_MARKER_TEMPLATE = "-----{} RSA PRIVATE KEY-----"
SECRETS = [
    ("log in with password={} today", HEX[:18]),
    ('token = "{}"', HEX),
    (
        "it was {}, I think",
        "AKIA" + random_string(16, string.ascii_uppercase + "234567"),
    ),
    ("curl -H 'Authorization: Bearer {}'", random_string(44)),
    ('{{"client_secret": "{}"}}', random_string(31) + "/+="),
    ("GITHUB={}", "ghp_" + random_string(36)),
    ("mysql://root:{}@db.internal:3306/shop", random_string(14)),
    ("The password: {}.", "Tr0ubadour7!"),
    (
        "key:\n{}\ndone",
        "\n".join(
            [
                PEM_MARKER_TEMPLATE.format("BEGIN"),
                *[random_string(64)] * 12,
                PEM_MARKER_TEMPLATE.format("END"),
            ]
        ),
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX}",
    f"sha256={HEX}{HEX[:24]}",
    "request_id: 3f2b8c1e-9d4a-4f6b-8a7c-5e1d2c3b4a59",
    "api_key = YOUR_API_KEY_HERE",
    "password=${DB_PASSWORD}",
    "secret: xxxxxxxxxxxxxxxxxxxx",
    "token = request.getSessionToken()",
    "call AbstractFactoryProviderManager2 first",
    "order 4501042323994846 has shipped",
    "Donaudampfschifffahrtsgesellschaft",
    "see https://example.org/2024/annual-report-of-the-board",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_masks_and_locates_secrets_without_changing_other_text(spark, forest):
    texts = [template.format(secret) for template, secret in SECRETS] + NON_SECRETS
    expected = [template.format(MASK) for template, _ in SECRETS] + NON_SECRETS
    combined_text = "Ünï \U0001f600\n" + "\n".join(texts)
    *rows, combined_row = sorted(
        scan_for_secrets(
            make_documents_df(spark, enumerate([*texts, combined_text])), forest
        ).collect()
    )
    assert [row.text for row in rows] == expected
    assert [
        combined_text[span.start :][: span.length] for span in combined_row.secrets
    ] == [secret for _, secret in SECRETS]
    assert combined_row.n_candidates >= len(SECRETS) + 9


def test_accuracy_on_held_out_findings(spark, forest):
    findings_df = generate_synthetic_findings(spark, 2000, first=10**6)
    features_df = findings_df.withColumn(
        "measured", F.array(features(*map(F.col, findings_df.columns[:4])))
    )
    predictions = collect_sorted_rows(
        features_df.select("is_secret", forest.probabilities("measured")[0] >= 0.5)
    )
    assert sum(label == prediction for label, prediction in predictions) >= 0.98 * len(
        predictions
    )


def test_full_text_recall_on_held_out_findings(spark, forest):
    findings_df = generate_synthetic_findings(spark, 2000, first=10**6)
    scanned_df = scan_for_secrets(
        findings_df.withColumn("text", F.concat("before", "value", "after")),
        forest,
        "path",
    )
    covered_expr = "exists(secrets, s -> s.start <= length(before) AND s.start + s.length >= length(before || value))"
    rows = scanned_df.selectExpr(
        "is_secret",
        "before",
        f"{covered_expr} AS covered",
        "size(secrets) > 0 AS masked",
    ).collect()
    secrets_detected = [row.covered for row in rows if row.is_secret]
    prefixed_secrets_detected = [
        row.covered
        for row in rows
        if row.is_secret and row.before.endswith((" is ", "Bearer "))
    ]
    non_secrets_preserved = [not row.masked for row in rows if not row.is_secret]
    for outcomes in (
        secrets_detected,
        prefixed_secrets_detected,
        non_secrets_preserved,
    ):
        assert sum(outcomes) >= 0.98 * len(outcomes) > 0


def redact_texts(spark, forest, texts):
    return [
        row.text
        for row in sorted(
            scan_for_secrets(
                make_documents_df(spark, enumerate(texts)), forest
            ).collect()
        )
    ]


def test_masks_short_values_after_secret_keywords_but_not_prose(spark, forest):
    templates = [
        "the password is {}",
        "Note: Password was '{}', I think",
        "log in with password {} today",
        "my apiKey is `{}`.",
        "Authorization: Bearer {}",
        'db_password   =   "{}"',
        "passwd:\t{}",
        "auth password={}",
    ]
    prose = [
        "the password is incorrect.",
        "a key well-known to all",
        "Turkey 2019-2020",
        "a token (usually short)",
    ]
    # The password is synthetic test data.
    texts = [template.format("Hunter42!") for template in templates]
    assert (
        redact_texts(spark, forest, texts + prose)
        == [template.format(MASK) for template in templates] + prose
    )


def test_fully_masks_private_key_blocks_of_any_length(spark, forest):
    # The keys are synthetic test data.
    begin, end = (
        f"-----{marker} PGP PRIVATE KEY BLOCK-----" for marker in ("BEGIN", "END")
    )
    blocks = [
        [begin, "", *[random_string(64)] * 400, "=" + random_string(4), end],
        [
            begin,
            "Comment: Nobody (test) <nobody@example.org>",
            "",
            *[random_string(64)] * 20_000,
            end,
        ],
        [begin, *[random_string(64)] * 400],
    ]
    texts = ["key:\n{}\ndone".format("\n".join(block)) for block in blocks]
    begin_markers_only = f"{begin}\n" * 20_000
    assert redact_texts(spark, forest, [*texts, begin_markers_only]) == [
        f"key:\n{MASK}\ndone"
    ] * 3 + [begin_markers_only]


def test_learns_safe_paths_from_reviewed_findings(spark):
    reviewed_rows = [
        (random_string(20 + n), "key=", None, path, path == ".env")
        for n in range(30)
        for path in (".env", "tests/a")
    ]
    schema = "value string, before string, after string, path string, is_secret boolean"
    findings_df = spark.createDataFrame(
        [*reviewed_rows, (None, None, None, None, True), ("x", "", "", "", None)],
        schema,
    )
    files_df = spark.createDataFrame(
        [(path, f"key={HEX}") for path in ("deploy/.env", "tests/b.py")],
        ["file", "text"],
    )

    def count_secrets_per_file(training_df):
        return collect_sorted_rows(
            scan_for_secrets(files_df, fit_secret_forest(training_df), "file").select(
                "file", F.size("secrets")
            )
        )

    assert count_secrets_per_file(findings_df) == [
        ("deploy/.env", 1),
        ("tests/b.py", 0),
    ]
    assert count_secrets_per_file(findings_df.limit(0)) == [
        ("deploy/.env", 1),
        ("tests/b.py", 1),
    ]


def test_scan_plan_has_no_python_udfs_or_shuffles(odd_documents, forest):
    plan = get_physical_plan(scan_for_secrets(odd_documents, forest))
    assert [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "UDF", "Exchange")
        if keyword in plan
    ] == []


def test_very_long_texts_and_tokens(spark, forest):
    texts = [
        f"{VERY_LONG_TEXT} password={HEX}",
        "a" * 10**6,
        "a:" * 10**5,
        f"token={HEX}\n" * 3000,
    ]
    scanned_df = scan_for_secrets(make_documents_df(spark, enumerate(texts)), forest)
    assert collect_sorted_rows(scanned_df.select("doc_id", F.size("secrets"))) == [
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 3000),
    ]


def test_handles_edge_case_rows(odd_documents, no_documents, forest):
    scanned_df = scan_for_secrets(odd_documents, forest, path="doc_id")
    assert collect_sorted_rows(scanned_df, "doc_id", "text") == collect_sorted_rows(
        odd_documents, "doc_id", "text"
    )
    assert collect_sorted_rows(
        scanned_df, "n_candidates", "secrets", "values", "path"
    ) == [(0, [], "extra", "extra")] * len(EDGE_CASE_ROWS)
    assert scan_for_secrets(no_documents, forest).collect() == []
