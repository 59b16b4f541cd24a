"""Tests that pseudonymization is format-preserving, consistent and reversible.

All keys, numbers and addresses here are synthetic test data.
"""

import re
from datetime import date, datetime
from ipaddress import IPv4Address, IPv6Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callgauge.llm import defaults, jobs
from callgauge.llm.feistel import KeyedPermutation
from callgauge.llm.pii import Pseudonymizer, pseudonymize
from callgauge.session import session_settings
from tests.llm.support import TEXT_SCHEMA, generate_text, read_sample_rows
from tests.support import get_data_dir, physical_plan, to_tuples

KEY = b"made-up key"
FORWARDS = Pseudonymizer(KEY)
BACKWARDS = Pseudonymizer(KEY, backwards=True)
PII_SAMPLES = {
    "4111 1111 1111 1111": "card",
    "4111.1111.1111.1111": "card",
    "378282246310005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "BE68 5390 0754 7034": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "078-05-1120": "ssn",
    "(202) 555 0143": "phone",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "192.0.2.1-192.0.2.99": "ip",
    "2000-02-29": "date",
    "2019-01-01-2019-02-02": "date",
    "31.12.1999": "date",
    "07/04/1976": "date",
    "25/12/2020": "date",
    "Jo.Doe+7@mail.example.com": "email",
    "jo@bücher.example": "email",
}


def pseudonym(text):
    return FORWARDS.rewrite(text)[0]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_bijective_with_no_fixed_points(size):
    permuted = [
        KeyedPermutation(KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert all(output != value for value, output in enumerate(permuted))
    restored = [
        KeyedPermutation(KEY, backwards=True).number(n, size, "tweak") for n in permuted
    ]
    assert restored == list(range(size))


@pytest.mark.parametrize("value, kind", PII_SAMPLES.items())
def test_pseudonym_preserves_format_and_is_reversible(value, kind):
    text, spans = FORWARDS.rewrite(f"é: {value}.")
    assert value not in text and shape(text) == shape(f"é: {value}.")
    assert spans == [(kind, 3, 3 + len(value))]
    assert BACKWARDS.rewrite(text) == (f"é: {value}.", spans)
    assert Pseudonymizer(b"another made-up key").rewrite(value)[0] != pseudonym(value)


def test_pseudonyms_pass_luhn_and_iban_checksums():
    card = [int(digit) for digit in reversed(pseudonym("4111111111111111"))]
    assert (sum(card[::2]) + sum(2 * d - 9 * (d > 4) for d in card[1::2])) % 10 == 0
    iban = pseudonym("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


@pytest.mark.parametrize("first", PII_SAMPLES)
def test_adjacent_values_are_pseudonymized_independently(first):
    for second in PII_SAMPLES:
        assert (
            pseudonym(f"{first} {second}") == f"{pseudonym(first)} {pseudonym(second)}"
        )


def test_pseudonyms_are_consistent_across_formats():
    def pseudonym_digits(text):
        return re.sub(r"\D", "", pseudonym(text))

    assert pseudonym_digits("4111-1111-1111-1111") == pseudonym_digits(
        "4111111111111111"
    )
    assert (
        pseudonym_digits("+12025550143")
        == pseudonym_digits("+1 (202) 555-0143")
        == "1" + pseudonym_digits("202.555.0143")
    )
    assert pseudonym("JO.DOE@EXAMPLE.COM").lower() == pseudonym("jo.doe@example.com")


@settings(deadline=None)
@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)), st.ip_addresses(v=4))
def test_dates_and_ipv4_addresses_get_valid_pseudonyms(day, address):
    formats = "%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"
    [pseudonymized] = {
        datetime.strptime(pseudonym(f"{day:{fmt}}"), fmt).date() for fmt in formats
    }
    assert pseudonymized != day
    assert IPv4Address(pseudonym(str(address))) != address


@pytest.mark.parametrize("after", [" BANK", " 2019", " 12 times"])
def test_spaced_iban_match_stops_at_country_specific_length(after):
    assert (
        pseudonym(f"BE68 5390 0754 7034{after}")
        == pseudonym("BE68 5390 0754 7034") + after
    )


@settings(deadline=None)
@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonyms_are_consistent_across_short_formats(day):
    def format_variants(d):
        suffix = (
            "th"
            if 10 < d.day < 14
            else {1: "st", 2: "nd", 3: "rd"}.get(d.day % 10, "th")
        )
        return f"{d:%b}. {d.day}, {d.year} or {d.day}{suffix} {d:%B %Y}"

    pseudonymized = date.fromisoformat(pseudonym(str(day)))
    assert pseudonym(format_variants(day)) == format_variants(pseudonymized)
    assert (
        date(*map(int, pseudonym(f"{day.year}-{day.month}-{day.day}").split("-")))
        == pseudonymized
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 0xFFFF), min_size=5, max_size=5), st.integers(1, 0xFFFF))
def test_ipv6_pseudonyms_are_consistent_across_formats_and_reversible(groups, last):
    address = IPv6Address(
        "2001:db8:" + ":".join(f"{group:x}" for group in [*groups, last])
    )
    variants = str(address), address.exploded, str(address).upper()
    [pseudonymized] = {IPv6Address(pseudonym(variant)) for variant in variants}
    assert pseudonymized != address and len(str(pseudonymized)) == len(str(address))
    assert IPv6Address(BACKWARDS.rewrite(str(pseudonymized))[0]) == address


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE00370400440532013000",
        "666-05-1120",
        "256.1.1.1",
        "1.2.3.4.5",
    ]
    + [
        "2001-02-29",
        "version 2.0, page 12",
        "3.4111111111111111",
        "me @ home",
        "0" * 5000,
    ]
    + [
        "2019:12:30",
        "face::add",
        "2000::0",
        "1990-1995",
        "192.0.2.1-192.0.2.256",
        "Feb 30, 2019",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert FORWARDS.rewrite(text) == (text, [])


def test_replaces_only_selected_pii_kinds():
    text, spans = Pseudonymizer(KEY, ["ip"]).rewrite("2000-02-29 192.0.2.17")
    assert text.startswith("2000-02-29") and spans == [("ip", 11, 21)]
    with pytest.raises(ValueError, match="kinds"):
        Pseudonymizer(KEY, ["name"])


def test_pseudonymize_handles_edge_case_rows(frame):
    long_text = f"{generate_text(200_000, 1)} 192.0.2.17"
    rows = [
        (None, text, 1, 2) for text in (None, "", "192.0.2.17", "192.0.2.17", long_text)
    ]
    docs = frame(f"{TEXT_SCHEMA}, pii_spans int, rewritten int", rows)
    result = pseudonymize(docs, KEY)
    expected = [(text and pseudonym(text), int(bool(text)), 2) for _, text, *_ in rows]
    assert (
        to_tuples(result.selectExpr("text", "size(pii_spans)", "rewritten")) == expected
    )
    assert "Exchange" not in physical_plan(result)
    restored = pseudonymize(result, KEY, backwards=True)
    assert to_tuples(restored.select("text")) == to_tuples(docs.select("text"))
    assert to_tuples(pseudonymize(docs.limit(0), KEY)) == []


def test_job_uses_session_key_and_preserves_text_without_pii(spark):
    with session_settings(spark, {defaults.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        result = to_tuples(jobs.pseudonymized_documents(spark, get_data_dir("sf0.01")))
    originals = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows("documents", "sf0.01")
    }
    pii_pattern = re.compile(r"\S+@\S+|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    assert len(result) == len(originals) and sum(row[2] for row in result) > 20
    for doc_id, text, n_replaced, _ in result:
        assert not any(
            value in text for value in pii_pattern.findall(originals[doc_id])
        )
        assert (text == originals[doc_id]) == (n_replaced == 0)
        assert BACKWARDS.rewrite(text)[0] == originals[doc_id]
