"""PII detection: find mentions of people, addresses, account numbers and secrets in text."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("LATIN", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima "
        "Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María "
        "Marie Mary Michelle Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("LATIN", "male"): (
        "Ahmed Andrew Antonio Bob Carlos Charles Daniel David Edward François George Giovanni Hans Henry "
        "Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel "
        "Mohammed Nicolas Paul Pedro Peter Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "CYRILLIC",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Honorifics, keyed by the gender they imply.
_TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra".split(),
    "male": "Mr Herr Monsieur Señor Sr".split(),
    "surname": "Dr Prof".split(),
}
_KIND_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_KIND_BY_TITLE = {title: kind for kind, titles in _TITLES.items() for title in titles}

_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*\b"
_NAME_START_PATTERN = "|".join([*_KIND_BY_NAME, *_KIND_BY_TITLE])
_PERSON_PATTERN = regex.compile(
    rf"\b(?=\p{{Lu}})(?:(?P<title>\L<titles>)\.?|(?P<name>\L<given>))(?: (?P<name>{_NAME_PATTERN})){{1,2}}",
    titles=list(_KIND_BY_TITLE),
    given=list(_KIND_BY_NAME),
)
_CAPITALISED_WORD_PATTERN = regex.compile(
    r"\b\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*"
)

_SECRET_NAME_PATTERN = r"token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key"
_SECRET_PREFIX_PATTERN = (
    r"AKIA|ASIA|gh[pousr]_|github_pat_|xox[abps]-|sk-|[sr]k_(?:live|test)_|AIza|Bearer "
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUPS_PATTERN = r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4})"

# An RE2 prefilter that matches any text in which ``find_mentions`` could find PII, at a much lower cost.
PII_PREFILTER_PATTERN = rf"[0-9@]|(?i:{_SECRET_NAME_PATTERN})|{_SECRET_PREFIX_PATTERN}|PRIVATE KEY|(?:{_NAME_START_PATTERN})\.? \p{{Lu}}"

_MASK_CHAR = "\0"


class Mention(NamedTuple):
    """A code point span and its entity kind. For a given name, the kind is its gender."""

    start: int
    end: int
    kind: str


def luhn_residue(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 when the check digit is valid."""
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10


def iban_residue(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 when the check digits are valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_iban(value: str) -> bool:
    return iban_residue(value) == 1


def _is_card(value: str) -> bool:
    """Check for a card number. Any 16 digits pass regardless of checksum, since a mistyped number is still PII."""
    digits = re.sub(r"\D", "", value)
    return len(digits) == 16 or (digits[0] in "23456" and luhn_residue(digits) == 0)


class _Detector(NamedTuple):
    """A regex detector for one entity kind.

    The last matched group of ``expression`` is an entity if it passes the ``accepts`` validator.
    Texts that do not contain the substring ``needs`` are skipped.
    """

    kind: str
    needs: str
    expression: str
    accepts: Callable[[str], bool] = bool


_ASSIGNED_VALUE_PATTERN = (
    r"""["']? ?[:=] ?(?:["']([^\s"'\0]{6,})|(?=[^\s\d]{0,64}\d)([\w+/=-]{8,}))"""
)
_IPV6_PATTERN = rf"{_HEX_GROUPS_PATTERN}{{7}}|{_HEX_GROUPS_PATTERN}{{0,5}}::{_HEX_GROUPS_PATTERN}{{0,5}}"
_US_PHONE_PATTERN = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
_CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"

# In order of precedence.
_DETECTORS = (
    _Detector(
        "secret",
        "PRIVATE KEY",
        r"(?a)PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\s]+)-----END",
    ),
    _Detector("secret", "://", r"(?a)://[^\s:/@]+:([^\s/@]+)@"),
    _Detector(
        "email", "@", r"(?<![\w.%+-])[.%+-]*(\w[\w.%+-]*@(?:[\w-]+\.)+[^\W\d_]{2,})"
    ),
    _Detector(
        "secret",
        "",
        rf"(?a)\b(?:{_SECRET_PREFIX_PATTERN})([\w+/=-]{{16,}}(?:\.[\w-]+)*)",
    ),
    _Detector(
        "secret", "", rf"(?ai)(?:{_SECRET_NAME_PATTERN}){_ASSIGNED_VALUE_PATTERN}"
    ),
    _Detector(
        "iban",
        "",
        r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _is_iban,
    ),
    _Detector(
        "ipv4",
        ".",
        rf"(?a)(?=\d)(?<!\d)(?<!\d\.)(?<![Vv]ersion )({_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}})(?!\.?\d)",
    ),
    _Detector(
        "ipv6", ":", rf"(?ai)(?<![\w:])(?=[a-f:]{{0,40}}\d)({_IPV6_PATTERN})(?![\w:])"
    ),
    _Detector("phone", "", rf"(?a)(?=[\d(+])(?<![\d-])({_US_PHONE_PATTERN})(?!\d)"),
    _Detector("national_id", "-", r"(?a)(?=\d)(?<![\w-])(\d{3}-\d\d-\d{4})(?![\d-])"),
    _Detector(
        "card",
        "",
        rf"(?a)(?=\d)(?<![\w+])(?<!\d\.)({_CARD_PATTERN})(?![a-fA-F.]?\d)",
        _is_card,
    ),
    _Detector(
        "phone",
        "+",
        r"(?a)(?<![\w+])(\+[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,12})(?!\d)",
    ),
)


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Yield every capitalised occurrence of the parts of names that follow a title or start with a known given name."""
    kind_by_token = {}
    for match in _PERSON_PATTERN.finditer(text):
        *given_names, surname = match.captures("name")
        for name in given_names:
            kind_by_token.setdefault(
                name.lower(),
                _KIND_BY_NAME.get(name)
                or _KIND_BY_TITLE.get(match["title"], "surname"),
            )
        kind_by_token.setdefault(surname.lower(), "surname")
    for word in _CAPITALISED_WORD_PATTERN.finditer(text) if kind_by_token else ():
        if kind := kind_by_token.get(word[0].lower()):
            yield Mention(*word.span(), kind)


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in the full text, sorted by position."""
    mentions = []
    for detector in _DETECTORS:
        if detector.needs not in text:
            continue
        segments, position = [], 0
        for match in re.finditer(detector.expression, text):
            start, end = match.span(match.lastindex)
            if _MASK_CHAR not in text[start:end] and detector.accepts(text[start:end]):
                mentions.append(Mention(start, end, detector.kind))
                segments += [text[position:start], _MASK_CHAR * (end - start)]
                position = end
        text = "".join([*segments, text[position:]])
    return sorted([*mentions, *_find_person_mentions(text)])
