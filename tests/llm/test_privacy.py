"""Tests for replacing PII with surrogates. All names, numbers, addresses and credentials are synthetic."""

import ipaddress
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ringmeter.llm import queries
from ringmeter.llm.privacy.entities import (
    GIVEN_NAMES,
    PII_PREFILTER_PATTERN,
    find_mentions,
    iban_residue,
    luhn_residue,
)
from ringmeter.llm.privacy.replacement import replace_in_text, with_surrogates
from ringmeter.llm.privacy.surrogates import SurrogateGenerator
from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents

KEY = b"made up for the tests"
ENTITIES = [
    ("email", "", "Jo.Doe+news81@mail7.example.com"),
    ("email", "", "ñandú.07@пример.рф"),
    ("phone", "", "+1 (017) 555-0113"),
    ("phone", "", "202-555-0199"),
    ("phone", "", "+44 20 7946 0958"),
    ("card", "", "4111 1111 1111 1111"),
    ("card", "", "0759539412582376"),
    ("card", "", "378282246310005"),
    ("iban", "", "GB82 WEST 1234 5698 7654 32"),
    ("national_id", "", "000-12-3456"),
    ("ipv4", "", "203.0.113.45"),
    ("ipv6", "", "2001:db8::8a2e:370:7334"),
    ("secret", 'token = "', "00ff" * 10),
    ("secret", "PASSWORD: ", "Made4Tests"),
    ("secret", "ghp_", "MadeUpForTheTests"),
    ("secret", "ftp://user:", "madeup"),
]
PII_FREE_TEXT = (
    "Version 1.2.3.4 of 2025-03-08 12:30:45 costs 1,234,567.89, that is 3.1415926535897932 or +5%. "
    "See std::vector, 999.1.1.1, order 1234567890123 and the token: something. New York is big. @home"
)


def replaced(text, key=KEY):
    return replace_in_text(text, SurrogateGenerator(key))[0]


def shape(text):
    return [
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else char
        )
        for char in text
    ]


@pytest.mark.parametrize(("kind", "before", "value"), ENTITIES)
def test_surrogate_preserves_entity_type_and_format_and_depends_on_key(
    kind, before, value
):
    after = {'token = "': '"', "ftp://user:": "@host"}.get(before, ".")
    text = f"Use {before}{value}{after} Thanks"
    start = len(before) + 4
    assert pc.match_substring_regex(pa.array([text]), PII_PREFILTER_PATTERN)[0].as_py()
    assert (
        find_mentions(text)
        == find_mentions(replaced(text))
        == [(start, start + len(value), kind)]
    )
    assert value not in replaced(text) and shape(replaced(text)) == shape(text)
    assert replaced(text) != replaced(text, b"another key")


def test_check_digits_and_address_ranges_stay_valid():
    assert luhn_residue(replaced("4111111111111111")) == 0
    assert iban_residue(replaced("DE89370400440532013000")) == 1
    assert all(ipaddress.ip_address(replaced(f"192.0.2.{host}")) for host in range(256))
    assert replaced("+44 20 7946 0958").startswith("+44 ")


def test_name_surrogates_preserve_gender_and_script_and_match_across_mentions():
    words = re.findall(
        r"\w+",
        replaced("Mary Holt met Mr. Zebulon Holt. Later Mary wrote to HOLT, Zebulon."),
    )
    mary, holt, zebulon = words[0], words[1], words[4]
    assert words == [
        mary,
        holt,
        "met",
        "Mr",
        zebulon,
        holt,
        "Later",
        mary,
        "wrote",
        "to",
        holt.upper(),
        zebulon,
    ]
    assert (
        mary in GIVEN_NAMES["LATIN", "female"]
        and zebulon in GIVEN_NAMES["LATIN", "male"]
    )
    assert not {"Mary", "Holt"} & {*words}

    anna, female_surname, ivan, male_surname = re.findall(
        r"\w+", replaced("Анна Петрова, Иван Петров")
    )
    assert (
        anna in GIVEN_NAMES["CYRILLIC", "female"]
        and ivan in GIVEN_NAMES["CYRILLIC", "male"]
    )
    assert (
        female_surname == male_surname + "а"
        and re.fullmatch("[А-Я][а-я]+ов", male_surname)
        and male_surname != "Петров"
    )


def test_format_variants_share_a_surrogate_within_and_across_texts():
    first, second = replaced("+1 (202) 555-0199 or 202.555.0199").split(" or ")
    assert re.sub(r"\D", "", first) == "1" + re.sub(r"\D", "", second)
    assert replaced("JO@EXAMPLE.COM") == replaced("jo@example.com").upper()


def test_surrogates_do_not_collide_with_values_in_the_text():
    original = "203.0.113.45"
    surrogate = replaced(original)
    assert len({original, surrogate, *replaced(f"{original} {surrogate}").split()}) == 4


def test_surrogates_stay_distinct_when_candidate_pool_is_exhausted():
    addresses = [
        f"1.{a}.{b}.{c}" for a in range(3) for b in range(10) for c in range(10)
    ]
    assert (
        len({*map(replaced, addresses)})
        == len(set(replaced(" ".join(addresses)).split()))
        == 300
    )
    names = GIVEN_NAMES["GREEK", "female"]
    given_names = replaced(", ".join(f"{name} Παππά" for name in names)).split()[::2]
    assert len({*given_names} - {*names}) == len(names)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(max_size=4)
        | st.sampled_from(
            [" ", "Dr. ", "Anna Lee", *(entity[2] for entity in ENTITIES)]
        )
    )
)
def test_text_outside_mentions_is_unchanged(fragments):
    def split_on_mentions(text, mentions):
        offsets = [
            0,
            *(offset for start, end, _ in mentions for offset in (start, end)),
            len(text),
        ]
        return [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]

    text = "".join(fragments)
    assert split_on_mentions(
        *replace_in_text(text, SurrogateGenerator(KEY))
    ) == split_on_mentions(text, find_mentions(text))


def test_scans_full_text_and_leaves_pii_free_documents_unchanged(spark):
    pii_free_texts = [
        *EDGE_CASE_TEXTS,
        PII_FREE_TEXT,
        "1" * 50_000,
        "a." * 25_000 + "@",
        "a@" * 25_000,
    ]
    docs = make_documents(
        spark, [*pii_free_texts, EDGE_CASE_TEXTS[-1] + " jo@example.com"]
    )
    result_df = with_surrogates(
        docs.withColumns({"entities": lit(1), "replaced": lit("own")}), KEY
    )
    rows = collect_by_doc_id(result_df, "text", "entities", "replaced")
    assert rows[:-1] == [(text, [], "own") for text in pii_free_texts]
    text, (entity,), _ = rows[-1]
    assert text[entity["start"] : entity["end"]] == replaced("jo@example.com")
    duplicates_df = with_surrogates(
        make_documents(spark, [(None, "jo@example.com")] * 2), KEY
    )
    assert collect_tuples(duplicates_df, "text") == [(replaced("jo@example.com"),)] * 2
    assert with_surrogates(make_documents(spark, []), KEY).isEmpty()


def test_surrogate_key_is_read_from_session_config(spark, configured, caplog):
    with configured({queries.SURROGATE_KEY_SETTING: KEY.decode()}):
        assert queries.get_surrogate_key(spark) == KEY and not caplog.records
    assert queries.get_surrogate_key(spark) != KEY and "is not set" in caplog.text
