"""Keyed, format-preserving surrogate generation for individual entities.

An entity is identified by an HMAC digest of its normalised value, which ignores case and separators. Its
surrogate depends only on that digest, its format mask and an attempt number. Any task can therefore
generate it, and neither collision resolution nor its intermediate tables ever see the raw PII.
"""

import hmac
import ipaddress
import random
import re
import string
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

from starmart.llm.pii.names import (
    ALPHABETS,
    GIVEN_NAMES,
    PARTICLES,
    STREET_ENDINGS,
    STREET_SUFFIX_WORDS,
    STREET_PREFIX_WORDS,
    get_unicode_script,
)

# After this many collisions a format is considered saturated, and its surrogates may grow longer.
ATTEMPTS_PER_FORMAT = 8

_GROUPED_KINDS = ("phone", "card", "ssn", "iban")
_OCTETS_BY_DIGITS = {1: (1, 9), 2: (10, 99), 3: (100, 223)}
# Non-identifying parts of an address, which are preserved.
_COMMON_WORDS = "|".join(STREET_SUFFIX_WORDS + STREET_PREFIX_WORDS + PARTICLES).lower()
_COMMON_IN_ADDRESS = re.compile(
    rf"(\b(?:{_COMMON_WORDS})\b|(?:{'|'.join(STREET_ENDINGS)})\b)"
)


@dataclass(frozen=True)
class SurrogateGenerator:
    """Derives deterministic digests and surrogates from a secret key."""

    key: bytes = field(repr=False)

    def digest(self, kind: str, normalised: str) -> bytes:
        """Return the HMAC digest that identifies a real or surrogate value during collision resolution."""
        return hmac.digest(self.key, f"{kind}:{normalised}".encode(), "sha256")[:16]

    def make(self, kind: str, mask: str, digest: bytes, attempt: int) -> str:
        """Generate the normalised surrogate for the given attempt number."""
        rng = random.Random(
            hmac.digest(self.key, digest + attempt.to_bytes(4), "sha256")
        )
        expansion = attempt // ATTEMPTS_PER_FORMAT
        if kind == "ipv4":
            ranges = [
                (1, 254) if expansion else _OCTETS_BY_DIGITS[len(octet)]
                for octet in mask.split(".")
            ]
            return ".".join(str(rng.randint(*bounds)) for bounds in ranges)
        if kind == "ipv6":
            return re.sub(r"\w", lambda _: rng.choice("123456789abcdef"), mask)
        if kind == "email":
            name, dot, tld = mask.rpartition(".")
            return _sample_from_mask("ba" * expansion + name, rng) + dot + tld
        if kind == "surname":
            vowels, consonants = _alphabet_for(mask[0])
            return _sample_from_mask(
                mask + (vowels[0] + consonants[0]) * expansion, rng
            )
        if kind == "address":
            address = _transform_address_parts(
                mask.replace("9", "9" * (1 + expansion), 1),
                lambda part: _sample_from_mask(part, rng),
            )
            return re.sub(r"\b0", lambda _: rng.choice("123456789"), address)
        if kind == "card":
            digits = mask[0] + _sample_from_mask(mask[1:-1], rng)
            return digits + str((int(mask[-1]) - _luhn_sum(digits + "0")) % 10)
        if kind == "iban":
            return _build_iban(mask[:2], _sample_from_mask(mask[4:], rng))
        return (
            mask[0] if mask[0] == "0" else rng.choice("2345678")
        ) + _sample_from_mask(mask[1:], rng)

    def given_name(self, name: str) -> str:
        """Return the next name of the same script and gender in a keyed cycle, so the mapping is one-to-one."""
        return _build_given_name_mapping(self)[name]


def normalise_mention(kind: str, mention: str) -> str:
    """Return the canonical form shared by all mentions of an entity."""
    if kind == "ipv6" and mention.count(":") <= 7:
        return ipaddress.IPv6Address(mention).compressed
    return (
        re.sub(r"\W", "", mention.lower())
        if kind in _GROUPED_KINDS
        else mention.lower()
    )


def get_format_mask(kind: str, normalised: str) -> str:
    """Return the format a surrogate preserves: character classes, plus literals that only indicate type or country."""
    if kind == "address":
        return _transform_address_parts(normalised, _to_class_mask)
    mask = _to_class_mask(normalised)
    if kind == "email":
        return mask[: normalised.rindex(".")] + normalised[normalised.rindex(".") :]
    if kind == "card":
        # The last position encodes Luhn validity, so the surrogate is valid exactly when the original is.
        return normalised[0] + mask[1:-1] + ("1" if _luhn_sum(normalised) % 10 else "0")
    if kind == "iban":
        return normalised[:2] + mask[2:]
    return "0" + mask[1:] if kind == "phone" and normalised[0] == "0" else mask


def apply_mention_format(kind: str, mention: str, surrogate: str) -> str:
    """Apply a mention's separators and capitalisation to a normalised surrogate."""
    if kind in _GROUPED_KINDS:
        characters = iter(surrogate)
        surrogate = re.sub(r"\w", lambda _: next(characters), mention)
    if kind == "address":
        # Match case word by word, since the house number may have grown longer.
        return " ".join(map(_match_case, mention.split(), surrogate.split()))
    return _match_case(mention, surrogate)


def _match_case(mention: str, surrogate: str) -> str:
    padded_mention = mention.ljust(len(surrogate))
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(padded_mention, surrogate)
    )


def _transform_address_parts(address: str, transform: Callable[[str], str]) -> str:
    """Apply ``transform`` to the house number and street name, preserving street types and particles."""
    parts = _COMMON_IN_ADDRESS.split(address)
    parts[::2] = map(transform, parts[::2])
    return "".join(parts)


def _to_class_mask(text: str) -> str:
    return "".join(_get_character_class(character)[0] for character in text)


def _sample_from_mask(mask: str, rng: random.Random) -> str:
    return "".join(rng.choice(_get_character_class(character)) for character in mask)


@cache
def _get_character_class(character: str) -> str:
    """Return a character's possible replacements: digits, or the vowels or consonants of its script."""
    if character.isdigit():
        return "9876543210"
    if not character.isalpha():
        return character
    vowels, consonants = _alphabet_for(character)
    return (
        vowels if unicodedata.normalize("NFD", character)[0] in vowels else consonants
    )


def _alphabet_for(letter: str) -> tuple[str, str]:
    return (
        ALPHABETS.get(script := get_unicode_script(letter))
        or (_get_script_letters(script),) * 2
    )


@cache
def _get_script_letters(script: str) -> str:
    letters = (
        letter
        for letter in map(chr, range(0x20000))
        if letter.isalpha() and letter == letter.lower()
    )
    return (
        "".join(letter for letter in letters if get_unicode_script(letter) == script)
        or string.ascii_lowercase
    )


def _build_iban(country: str, account: str) -> str:
    as_number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{country}{98 - as_number % 97:02}{account}"


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


@cache
def _build_given_name_mapping(surrogates: SurrogateGenerator) -> dict[str, str]:
    mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(names, key=lambda name: surrogates.digest("given_name", name))
        mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping
