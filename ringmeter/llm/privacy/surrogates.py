"""Keyed, format-preserving surrogate generation.

A value is encoded as a mixed-radix number with one digit per character, each drawn from its own alphabet: digits,
or the vowels or consonants of one script. A keyed Feistel network orders all values of that format in a single
secret cycle, and a value's surrogate is a later element of the cycle. Distinct values therefore never share a
first surrogate, in any document, and no global entity lookup table is needed.
"""

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Callable, Sequence

from ringmeter.llm.privacy.entities import GIVEN_NAMES, iban_residue, luhn_residue

# Substitution alphabets: digits, and the Latin, Cyrillic and Greek vowels and consonants.
_ALPHABETS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_ALPHABET_BY_CHAR = {
    character: alphabet for alphabet in _ALPHABETS for character in alphabet
}
_HEX_ALPHABET_BY_CHAR = {
    character: alphabet
    for alphabet in (string.digits, "abcdef")
    for character in alphabet
}
# Slavic and Greek surname suffixes that indicate gender.
_GENDERED_SUFFIX_PATTERN = re.compile(
    r"(?i)(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[oe]va?|sk[ia]|[οηα]ς|ου)$"
)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGE_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_FEISTEL_PASSES = 8
_BLOCK_SYMBOLS = 48


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _get_alphabet(character: str) -> str | None:
    """Return the substitution alphabet for a lower-case character, or None if it has none.

    Unlisted alphanumerics use the characters of the same script and Unicode category in their 128-code-point block.
    """
    if character not in _ALPHABET_BY_CHAR and character.isalnum():
        block_start = ord(character) & ~0x7F
        char_class = (_get_script(character), unicodedata.category(character))
        block = [
            chr(code)
            for code in range(block_start, block_start + 0x80)
            if chr(code) not in _ALPHABET_BY_CHAR
        ]
        candidates = [
            char
            for char in block
            if (_get_script(char), unicodedata.category(char)) == char_class
        ]
        alphabet = "".join(char for char in candidates if char.upper().lower() == char)
        return alphabet if character in alphabet else None
    return _ALPHABET_BY_CHAR.get(character)


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, digits: str) -> str:
    """Replace the digits in ``value`` with ``digits``, preserving its formatting."""
    digit_iter = iter(digits)
    return re.sub(r"\d", lambda _: next(digit_iter), value)


def _national_number(phone: str) -> str:
    """Return a phone number's trailing digits, so that it matches with or without a country code."""
    return _extract_digits(re.sub(r"^\+\d{1,3}(?=\D)", "", phone))[-10:]


def normalise_entity(kind: str, value: str) -> str:
    """Return the canonical value shared by all surface forms of an entity."""
    if kind == "phone":
        return _national_number(value)
    if kind in ("card", "national_id"):
        return _extract_digits(value)
    return value if kind == "secret" else value.replace(" ", "").lower()


class SurrogateGenerator:
    """Generates deterministic surrogates from a secret key. Anyone with the key can reverse them."""

    def __init__(self, key: bytes) -> None:
        self._key = hashlib.blake2b(key).digest()

    def candidate(self, kind: str, value: str, step: int) -> str:
        """Return the surrogate ``step`` positions after ``value`` in its cycle, in the same format as ``value``."""
        match kind:
            case "female" | "male":
                return self._given_name(value, kind, step)
            case "surname":
                suffix = (
                    suffix_match[0]
                    if (suffix_match := _GENDERED_SUFFIX_PATTERN.search(value))
                    else ""
                )
                return self._respelled(value.removesuffix(suffix), step) + suffix
            case "email":
                # Substitute each part separately so that shared domains and embedded surnames map consistently.
                address, dot, tld = value.rpartition(".")
                return (
                    re.sub(
                        r"[^\W_]+", lambda part: self._respelled(part[0], step), address
                    )
                    + dot
                    + tld
                )
            case "phone":
                national = _national_number(value)
                return _replace_digits(
                    value,
                    _extract_digits(value).removesuffix(national)
                    + self._respelled(national, step),
                )
            case "card":
                return self._card(value, step)
            case "iban":
                account = self._respelled(value[4:], step)
                return f"{value[:2]}{98 - iban_residue(f'{value[:2]}00{account}'):02d}{account}"
            case "ipv4":
                return self._address(value, step)
        is_hex = kind == "ipv6" or re.fullmatch(r"(?i)[0-9a-f-]+", value)
        return self._respelled(
            value, step, _HEX_ALPHABET_BY_CHAR.get if is_hex else _get_alphabet
        )

    def _given_name(self, name: str, gender: str, step: int) -> str:
        """Return another name of the same gender and script, or a synthetic one once the list is exhausted."""
        names = GIVEN_NAMES.get((_get_script(name[0]), gender), [])
        if step >= len(names):
            return self._respelled(name, step)
        capitalised = name.capitalize()
        index = (
            names.index(capitalised)
            if capitalised in names
            else self._draw(capitalised.encode()) % len(names)
        )
        surrogate = names[self._later([index], [len(names)], step)[0]]
        return surrogate.upper() if name.isupper() else surrogate

    def _card(self, value: str, step: int) -> str:
        """Return a surrogate card number, preserving the first digit (the card network) and Luhn validity."""
        digits = _extract_digits(value)
        payload = digits[0] + self._respelled(digits[1:-1], step)
        return _replace_digits(
            value,
            payload + str((luhn_residue(digits) - luhn_residue(payload + "0")) % 10),
        )

    def _address(self, value: str, step: int) -> str:
        octets = value.split(".")
        ranges = [_OCTET_RANGE_BY_LENGTH[len(str(int(octet)))] for octet in octets]
        indices = self._later(
            [values.index(int(octet)) for values, octet in zip(ranges, octets)],
            [*map(len, ranges)],
            step,
        )
        return ".".join(
            str(values[index]).zfill(len(octet))
            for values, index, octet in zip(ranges, indices, octets)
        )

    def _respelled(
        self,
        value: str,
        step: int,
        get_alphabet: Callable[[str], str | None] = _get_alphabet,
    ) -> str:
        """Substitute letters and digits within their alphabets, preserving case and all other characters."""
        characters = list(value)
        lowered = [character.lower() for character in value]
        symbols = [
            (pos, charset)
            for pos, char in enumerate(lowered)
            if len(char) == 1 and (charset := get_alphabet(char))
        ]
        for start in range(0, len(symbols), _BLOCK_SYMBOLS):
            block = symbols[start : start + _BLOCK_SYMBOLS]
            indices = [alphabet.index(lowered[pos]) for pos, alphabet in block]
            for (pos, alphabet), index in zip(
                block, self._later(indices, [len(chars) for _, chars in block], step)
            ):
                characters[pos] = (
                    alphabet[index].upper() if value[pos].isupper() else alphabet[index]
                )
        return "".join(characters)

    def _later(
        self, digits: Sequence[int], radices: Sequence[int], step: int
    ) -> list[int]:
        """Advance a mixed-radix number by ``step`` positions along the keyed cycle of its domain."""
        number, domain_size = 0, math.prod(radices)
        for digit, radix in zip(digits, radices):
            number = number * radix + digit
        rounds = range(_FEISTEL_PASSES)
        number = self._shuffled(
            (self._shuffled(number, domain_size, rounds) + step) % domain_size,
            domain_size,
            rounds[::-1],
        )
        result = []
        for radix in reversed(radices):
            number, digit = divmod(number, radix)
            result.append(digit)
        return result[::-1]

    def _shuffled(self, number: int, domain_size: int, rounds: Sequence[int]) -> int:
        """Apply a keyed Feistel permutation of ``range(domain_size)`` with cycle walking; reverse ``rounds`` to invert."""
        half_bits = (domain_size.bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        while True:
            halves = [number >> half_bits, number & mask]
            for round_idx in rounds:
                halves[round_idx % 2] ^= (
                    self._draw(
                        b"%d %d %d"
                        % (domain_size, round_idx, halves[1 - round_idx % 2])
                    )
                    & mask
                )
            number = halves[0] << half_bits | halves[1]
            if number < domain_size:
                return number

    def _draw(self, message: bytes) -> int:
        return int.from_bytes(hashlib.blake2b(message, key=self._key).digest())
