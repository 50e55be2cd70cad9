"""Detect mentions of personal data (PII) and credentials in text using regular expressions.

A *mention* is a span of text. Mentions of the same *entity* may differ in case or punctuation, and
each word of a person's name is a separate entity, so "Mary Smith" and "Mrs SMITH" share one.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdshort.llm.names import FEMALE, MALE, NAME_STOPWORDS, SCRIPTS, SURNAME, TITLES

NAME_KIND = "name"
COUNTRY_CODE_PATTERN = r"^\+(?:[17]|\d{3}(?=[ .(-])|\d\d)"

_BEFORE = r"(?<![\p{L}\p{N}])"
_AFTER = r"(?![\p{L}\p{N}])"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME_WORD_PATTERN = (
    f"(?!(?i:{'|'.join(NAME_STOPWORDS)}){_AFTER})" + r"\p{Lu}(?:['’]\p{Lu})?\p{L}{1,24}"
)

# Entities identifiable by format alone. The first matching pattern determines the kind.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ip": rf"(?=\d)(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|[2-6]\d{3}(?:\d{10,15}|[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?=[+(\d])(?:(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d(?:[ -]?\d){6,11})"
    ),
    "access_key": r"AKIA[0-9A-Z]{16}",
}
# Secrets are detected by the key they are assigned to. A required digit separates them from names.
_SECRET_PATTERN = (
    r"(?=[A-Za-z_-]{0,127}+\d)(?<=(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?)"
    r"[A-Za-z0-9][\w-]{7,127}"
)


def regex_alternation(choices: Iterable[str]) -> str:
    return f"(?:{'|'.join(choices)})"


def map_value(value: Column, mapping: Mapping[str, Column]) -> Column:
    """Look up `value` in `mapping`, returning null if it is missing."""
    return F.coalesce(
        *(F.when(value == key, result) for key, result in mapping.items())
    )


def _given_names(gender: str) -> list[str]:
    return [name for script in SCRIPTS.values() for name in script.given[gender]]


_TITLE_PATTERN = (
    regex_alternation(title for titles in TITLES.values() for title in titles) + r"\.? "
)
_GIVEN_NAME_PATTERN = f"(?iu:{'|'.join(_given_names(FEMALE) + _given_names(MALE))})[ -]"
# The lookahead rejects most words before they are checked against the name list.
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{L}}{{1,15}}+\.?[ -]\p{{Lu}})(?:(?:{_TITLE_PATTERN}){{1,3}}|{_GIVEN_NAME_PATTERN})"
    rf"(?:\p{{Lu}}\. ){{0,2}}{_NAME_WORD_PATTERN}(?:[ -]{_NAME_WORD_PATTERN}){{0,2}}"
)
_FIXED_FORMAT_PATTERN = "|".join([*ENTITY_PATTERNS.values(), _SECRET_PATTERN])


def has_mention(text: Column) -> Column:
    return F.coalesce(
        text.rlike(f"{_BEFORE}(?:{_FIXED_FORMAT_PATTERN}|{_PERSON_PATTERN}){_AFTER}"),
        F.lit(False),
    )


def extract_name_words(text: Column) -> Column:
    """Extract (`word`, `role`) pairs from distinct names starting with a title or known given name.

    The role is the gender of a known given name, the title's gender for an unknown given name,
    and surname otherwise.
    """

    def parse_name(full_name: Column) -> Column:
        words = F.regexp_extract_all(
            F.regexp_replace(full_name, f"^(?:{_TITLE_PATTERN})+", ""),
            F.lit(_BEFORE + _NAME_WORD_PATTERN),
            0,
        )

        def assign_role(word: Column, index: Column) -> Column:
            genders = (FEMALE, MALE)
            gender_from_name = (
                F.when(F.lower(word).isin(_given_names(g)), g) for g in genders
            )
            is_first_name = (index == 0) & (F.size(words) > 1)
            gender_from_title = (
                F.when(
                    is_first_name
                    & full_name.rlike(rf"^{regex_alternation(TITLES[g])}\.? "),
                    g,
                )
                for g in genders
            )
            role = F.coalesce(*gender_from_name, *gender_from_title, F.lit(SURNAME))
            return F.struct(word.alias("word"), role.alias("role"))

        return F.transform(words, assign_role)

    full_names = F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"{_BEFORE}{_PERSON_PATTERN}{_AFTER}"), 0)
    )
    return F.flatten(F.transform(full_names, parse_name))


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex for all mentions, including standalone words from `extract_name_words`."""
    name_pattern = F.array_join(
        F.array_append(F.array_distinct(name_words["word"]), "(?!)"), "|"
    )
    return F.concat(
        F.lit(rf"{_BEFORE}(?:{_FIXED_FORMAT_PATTERN}|(?=\p{{Lu}})(?iu:"),
        name_pattern,
        F.lit(f")){_AFTER}"),
    )


def classify_mention(mention: Column) -> Column:
    kind_from_format = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in ENTITY_PATTERNS.items()
    )
    return F.coalesce(
        *kind_from_format, F.when(mention.rlike(r"\d"), "secret"), F.lit(NAME_KIND)
    )


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form shared by all mentions of the same entity."""
    digits = F.regexp_replace(mention, rf"{COUNTRY_CODE_PATTERN}|\D", "")
    return (
        F.when(kind.isin("card", "ssn", "phone"), digits)
        .when(kind.isin("email", NAME_KIND), F.lower(mention))
        .otherwise(mention)
    )
