"""Patterns that match candidate secrets, and the features a random forest uses to classify them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48

# Matches a private key of any length, through its END line or, if truncated, its last base64 line.
# Matching stops at the next BEGIN, so input with many unterminated blocks still takes linear time.
_KEY_BLOCK = r"""
    -----BEGIN[A-Z\ ]{0,20}\ PRIVATE\ KEY[A-Z\ ]{0,10}----- (?: \r?\n\h*+[\w-]++:\ (?:(?!-----)[^\r\n])*+ )*+
    (?: (?: [\w+/=\s\\:,.]++ | -(?!----(?:BEGIN|END)) )*+ -----END[A-Z\ ]{0,50}----- | (?: [\s\\]*+[\w+/=]{16,}+ )++ )
"""
# A longer lookbehind would not help, since the classifier only sees this much context.
_BLANKS = rf"\h{{0,{CONTEXT_CHARS}}}"
_ASSIGNED_VALUE = rf"""
    (?<!\w\ ) (?<=[=:]{_BLANKS}["']?|=>{_BLANKS}["'])
    (?: [^\s"'@/]{{6,}}+(?=@[\w.-]+[:/]) | (?![/=])[^\s"'<>,;]{{5,}}[^\s"'<>,;.)] )
"""
# Matches values in prose such as "the password is ...". Requiring a digit, inner capital or symbol avoids matching
# "the password is incorrect". If the value is itself an assignment or URL, only its inner value is a candidate.
_PROSE_VALUE = rf"""
    (?<=[\h"'`]|\h\() (?![A-Z]?+[a-z]++[\s,]) (?!\()
    (?=[^\s"'`<>,;]*?(?:[\d@\#$%^&+=~]|[a-z][A-Z]|[A-Z]{{2}}[a-z]{{2}}|\w[!?*_]++\w))
    (?<=(?:(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|bearer|apikey|(?<![a-z])(?:key|auth|pass))|Key)s?
        ["'`]? (?:\h{_BLANKS}(?i:is|was|-))? \h{_BLANKS}["'`(]?)
    (?![^\s=:]*+[=:]\S{{6}}) [^\s"'`<>,;]{{5,}}[^\s"'`<>,;.:)]
"""
_LONG_TOKEN = r"""
    (?=[\w+/-]{16}) (?![A-Z]?[a-z]++(?![\w+/-]))
    (?: eyJ[\w+/-]++ (?:\.[\w+/-]{10,}+)++ | [\w+/-]++ (?:\.[\w-]{10,}+){0,2} ) (?:==?(?![\w"'$<{]))?
"""

# Deliberately permissive: matches private key blocks, any value of six or more characters that is assigned
# or follows a secret keyword, and any long token that isn't a plain word.
CANDIDATE_PATTERN = rf"(?x) {_KEY_BLOCK} | (?<![\w+/-]) (?=\S{{6}}) (?: {_ASSIGNED_VALUE} | {_PROSE_VALUE} | {_LONG_TOKEN})"

# Well-known, provider-specific credential prefixes.
_KNOWN_SECRET_PREFIXES = r"^(AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|eyJ|-----BEGIN)"
# Context keywords that indicate a secret, a harmless identifier or a placeholder.
_SECRET_WORDS = (
    r"passw|passphrase|pwd|secret|token|key|credential|auth(?!or\b)|bearer|\bpass\b"
)
_IDENTIFIER_WORDS = r"commit|sha\d|md5|hash|checksum|digest|etag|uuid|(\b|_)id\b|revision|version|public|base64|serial"
_PLACEHOLDER_WORDS = r"example|sample|dummy|placeholder|fake|replace"
# Path patterns for low-risk files (fixtures, documentation, lock files) and for live configuration.
_LOW_RISK_PATHS = r"test|spec|fixture|example|sample|docs?/|readme|\.md$|lock|\.sum$"
_CONFIG_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.(ya?ml|ini|properties|pem)$"
)

# Words commonly used in identifiers and placeholders.
DICTIONARY = """
    access account admin api app array auth base buffer build cache change check class client code com config connect
    content context create data default demo document dummy element empty enter env environ error event example factory
    false file find format from function get handler hash here host html http image index input insert item json key
    length list load local main manager message method model module name none null number object optional org output
    page param parse pass password path placeholder process property provider read redacted replace request required
    response result sample secret server service session set settings source src store string system test text the
    this time todo token true type undefined update url user util value variable version view with word write xxx your
""".split()
_DICTIONARY_WORD = "|".join(sorted(DICTIONARY, key=len, reverse=True))


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature array from its value, the same-line text ``before`` and ``after`` it, and its ``path``."""
    length = F.greatest(F.length(value), F.lit(1))

    def match_fraction(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    before = F.lower(F.substring_index(F.right(before, F.lit(CONTEXT_CHARS)), "\n", -1))
    after = F.lower(F.substring_index(F.left(after, F.lit(CONTEXT_CHARS)), "\n", 1))
    key_name = F.regexp_extract(before, r"([\w-]*)(\W+(?:is|was))?\W*$", 1)
    path = F.lower(F.coalesce(path, F.lit("")))
    feature_cols = [
        length,
        # Character class frequencies, and class transitions, which are common in random strings.
        match_fraction("[0-9]"),
        match_fraction("[A-Z]"),
        match_fraction("[._/-]"),
        match_fraction(r"[$(){}\[\]*]"),
        match_fraction("[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_fraction(r"(.)(?=\1)"),
        # Dictionary coverage.
        1 - F.length(F.regexp_replace(F.lower(value), _DICTIONARY_WORD, "")) / length,
        value.rlike(_KNOWN_SECRET_PREFIXES),
        # Context keywords.
        key_name.rlike(_SECRET_WORDS) | before.rlike(r"://[^\s/:]*:$"),
        key_name.rlike(_IDENTIFIER_WORDS),
        before.rlike(r"""[=:>] ?["']?$"""),
        F.concat_ws(" ", before, after).rlike(_PLACEHOLDER_WORDS),
        # Path features.
        path.rlike(_LOW_RISK_PATHS),
        path.rlike(_CONFIG_PATHS),
    ]
    return F.array(*[feature.cast("double") for feature in feature_cols])
