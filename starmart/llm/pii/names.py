"""Reference data for PII handling: names by script and gender, and street type keywords."""

import unicodedata

# Common given names, used to detect person mentions. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary Monika Nathalie Olivia
        Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "LATIN",
        "male",
    ): """Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Henry Jacques
        James Javier John José Joseph Juan Jürgen Klaus Luis Lukas Matthew Michael Miguel Nicolas Oliver Paul Peter
        Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "CYRILLIC",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "GREEK",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία".split(),
    (
        "GREEK",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics; a capitalised word that follows one is treated as a surname.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

# Particles that may precede a surname.
PARTICLES = [
    "de la",
    "van der",
    "von der",
    *"al bin da de del della di dos du van von".split(),
]

# Street types, by position: after the street name, attached to its end, and before it.
STREET_SUFFIX_WORDS = "Avenue Boulevard Drive Lane Road Street Terrace".split()
STREET_ENDINGS = "allee gasse platz strasse straße weg".split()
STREET_PREFIX_WORDS = "avenida avenue boulevard calle chemin paseo plaza rue".split()

# Gendered surname endings, as (male, female) pairs.
GENDERED_ENDINGS = [
    ("ский", "ская"),
    ("ов", "ова"),
    ("ев", "ева"),
    ("ин", "ина"),
    ("ος", "ου"),
    ("ης", "η"),
]

# The (vowels, consonants) of each script, used to generate surrogate words.
ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуыя", "бвгдзклмнпрстфхчш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνξπρστφχ"),
}


def get_unicode_script(letter: str) -> str:
    """Return a letter's script, taken from the first word of its Unicode name."""
    return unicodedata.name(letter, "").partition(" ")[0]


def stem_length(surname: str) -> int:
    """Return the length of a surname, excluding any gendered ending."""
    endings = (
        ending
        for pair in GENDERED_ENDINGS
        for ending in pair
        if surname[2:].endswith(ending)
    )
    return len(surname) - max(map(len, endings), default=0)
