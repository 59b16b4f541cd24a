"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each format's function takes the matched text and returns its pseudonym, or None if it is invalid.
Pseudonyms depend on the value rather than its formatting, so "4111 1111..." and "4111-1111..." get
the same digits.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from ipaddress import IPv6Address
from string import ascii_lowercase, digits

from callgauge.llm.feistel import KeyedPermutation

PseudonymFunction = Callable[[str, KeyedPermutation], str | None]

_ALPHANUMERIC_PATTERN = re.compile("[0-9A-Za-z]")
# Value range of an IPv4 octet, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Value range of a nonzero IPv6 group, keyed by number of hex digits.
_HEXTET_RANGES = {
    length: range(16 ** (length - 1), 16**length) for length in (1, 2, 3, 4)
}
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH_PATTERN = rf"(?:{'|'.join(_MONTHS)}|(?:{'|'.join(_SHORT_MONTHS)})\.?)"
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# Country codes, keyed by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
# Calling codes are prefix-free: 1 and 7, the two-digit codes listed here, otherwise three digits.
_CALLING_CODE_PATTERN = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)


@dataclass(frozen=True)
class PiiFormat:
    """The regex and pseudonym function for one format of a ``kind`` of PII."""

    kind: str
    pattern: str
    pseudonym: PseudonymFunction


def _extract_alphanumerics(text: str) -> str:
    """Return the ASCII letters and digits of ``text``, lowercased."""
    return "".join(_ALPHANUMERIC_PATTERN.findall(text)).lower()


def _replace_alphanumerics(text: str, replacements: Iterable[str]) -> str:
    """Replace the ASCII letters and digits of ``text``, preserving separators and case."""
    chars = iter(replacements)
    return _ALPHANUMERIC_PATTERN.sub(
        lambda match: next(chars).upper() if match[0].isupper() else next(chars), text
    )


def _permute(chars: str, permutation: KeyedPermutation, tweak: str) -> str:
    """Apply the permutation to ``chars``, mapping digits to digits and letters to letters."""
    alphabets = [digits if char in digits else ascii_lowercase for char in chars]
    return "".join(permutation.choices(chars, alphabets, tweak))


def luhn_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to a card number's ``payload``."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits that make an IBAN congruent to 1 modulo 97."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _pseudonymize_email(text: str, permutation: KeyedPermutation) -> str | None:
    local_part, _, domain = text.partition("@")
    if not (chars := _extract_alphanumerics(local_part)):
        return None
    return f"{_replace_alphanumerics(local_part, _permute(chars, permutation, f'@{domain.lower()}'))}@{domain}"


def _pseudonymize_card(text: str, permutation: KeyedPermutation) -> str | None:
    number = _extract_alphanumerics(text)
    if number[0] == "0" or luhn_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute(number[1:-1], permutation, f"card {number[0]}")
    return _replace_alphanumerics(text, payload + luhn_digit(payload))


def _pseudonymize_iban(text: str, permutation: KeyedPermutation) -> str | None:
    iban = _extract_alphanumerics(text)
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if (
        not 11 <= len(account) <= 30
        or iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _permute(account, permutation, f"iban {country}")
    return _replace_alphanumerics(
        text, country + iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(text: str, permutation: KeyedPermutation) -> str | None:
    def is_valid_ssn(number: int) -> bool:
        area = number // 10**6
        group = number // 10**4 % 100
        serial = number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    if not is_valid_ssn(number := int(_extract_alphanumerics(text))):
        return None
    return _replace_alphanumerics(
        text, f"{permutation.number(number, 10**9, 'ssn', is_valid_ssn):09d}"
    )


def _pseudonymize_phone(text: str, permutation: KeyedPermutation) -> str | None:
    number = _extract_alphanumerics(text)
    if not 8 <= len(number) <= 15:
        return None
    # Treat a number without a plus sign as North American, with an optional leading 1.
    code = (
        _CALLING_CODE_PATTERN.match(number)[0] if text.startswith("+") else number[:-10]
    )
    return _replace_alphanumerics(
        text, code + _permute(number[len(code) :], permutation, f"phone {code or 1}")
    )


def _pseudonymize_ipv4(text: str, permutation: KeyedPermutation) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    ranges = [_OCTET_RANGES[len(octet)] for octet in text.split(".")]
    if not all(octet in valid_range for octet, valid_range in zip(octets, ranges)):
        return None
    return ".".join(map(str, permutation.choices(octets, ranges, "ip")))


def _pseudonymize_ipv6(text: str, permutation: KeyedPermutation) -> str | None:
    try:
        groups = [group.lstrip("0") for group in IPv6Address(text).exploded.split(":")]
    except ValueError:
        return None
    # Preserve the first group (it identifies the address type) and zeros (they may be omitted).
    if not (nonzero := [group for group in groups[1:] if group]):
        return None
    values = [int(group, 16) for group in nonzero]
    ranges = [_HEXTET_RANGES[len(group)] for group in nonzero]
    permuted = iter(permutation.choices(values, ranges, f"ip {groups[0]}"))
    hex_format = "X" if text.isupper() else "x"
    first, *rest = text.split(":")
    rest = [
        f"{next(permuted):0{len(group)}{hex_format}}" if group.strip("0") else group
        for group in rest
    ]
    return ":".join([first, *rest])


def _make_date_pseudonymizer(order: str, least_day: int = 1) -> PseudonymFunction:
    """Build a pseudonymizer for dates in field ``order`` (e.g. "dmy") with day >= ``least_day``."""

    def is_allowed(day_index: int) -> bool:
        return date.fromordinal(_DATE_ORDINALS[day_index]).day >= least_day

    def pseudonymize_date(text: str, permutation: KeyedPermutation) -> str | None:
        fields = dict(zip(order, re.findall(r"\w+", text)))
        has_month_name = fields["m"].isalpha()
        day_digits = fields["d"].rstrip(ascii_lowercase)
        month_names = (
            _MONTHS if fields["m"] in _MONTHS and "." not in text else _SHORT_MONTHS
        )
        month = (
            month_names.index(fields["m"]) + 1 if has_month_name else int(fields["m"])
        )
        try:
            day_index = _DATE_ORDINALS.index(
                date(int(fields["y"]), month, int(day_digits)).toordinal()
            )
        except ValueError:
            return None
        if not is_allowed(day_index):
            return None
        new_date = date.fromordinal(
            _DATE_ORDINALS[
                permutation.number(day_index, len(_DATE_ORDINALS), "date", is_allowed)
            ]
        )
        width = 1 if has_month_name else min(len(fields["m"]), len(fields["d"]))
        suffix = (
            ""
            if fields["d"] == day_digits
            else _ORDINAL_SUFFIXES.get(new_date.day, "th")
        )
        new_fields = {
            "y": str(new_date.year),
            "m": (
                month_names[new_date.month - 1]
                if has_month_name
                else f"{new_date.month:0{width}d}"
            ),
            "d": f"{new_date.day:0{width}d}{suffix}",
        }
        field_keys = iter(order)
        return re.sub(r"\w+", lambda _: new_fields[next(field_keys)], text)

    return pseudonymize_date


def _make_range_format(
    kind: str, pattern: str, pseudonymize_value: PseudonymFunction
) -> PiiFormat:
    """Build a format for dash-separated pairs, which would otherwise look like one long number."""

    def pseudonymize_range(text: str, permutation: KeyedPermutation) -> str | None:
        endpoints = [
            pseudonymize_value(value, permutation)
            for value in re.findall(pattern, text)
        ]
        return "-".join(endpoints) if all(endpoints) else None

    return PiiFormat(kind, f"{pattern}-{pattern}{_END_BOUNDARY}", pseudonymize_range)


# A match must not be followed by a letter or digit, or end inside a grouped or decimal number.
_END_BOUNDARY = r"(?![0-9A-Za-z]|[.-][0-9])"
_CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
_IBAN_PATTERN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
# The country-specific length is the only way to separate a space-grouped IBAN from the next word.
_IBAN_BY_COUNTRY_PATTERN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_IPV4_PATTERN = r"\d{1,3}(?:\.\d{1,3}){3}"
_IPV6_PATTERN = r"(?i:(?:[23][\da-f]|f[c-e])[\da-f]{2}(?:::?[\da-f]{1,4}){1,7})"
_YEAR_FIRST_DATE_PATTERN = r"\d{4}[/-]\d\d?[/-]\d\d?"
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
)
_EMAIL_PATTERN = r"\w[\w.%+\-À-ɏ]{0,63}@(?:[A-Za-z\d\-À-ɏ]{1,63}\.){1,8}[A-Za-z]{2,24}"
# An opening parenthesis is allowed only in the first digits; a later one starts the next number.
_INTERNATIONAL_PHONE_PATTERN = (
    r"\+[1-9](?:[ .-]?\(?\d\)?){6}(?:[ .-]?\d\)?){0,7}[ .-]?\d(?!/\d)"
)

# If multiple formats match at the same position, the first valid one takes precedence.
FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _pseudonymize_email),
    PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_BY_COUNTRY_PATTERN}){_END_BOUNDARY}",
        _pseudonymize_iban,
    ),
    PiiFormat("iban", _IBAN_PATTERN + _END_BOUNDARY, _pseudonymize_iban),
    PiiFormat("card", f"(?:{_CARD_PATTERN}){_END_BOUNDARY}", _pseudonymize_card),
    PiiFormat("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}", _pseudonymize_ssn),
    PiiFormat("ip", _IPV4_PATTERN + _END_BOUNDARY, _pseudonymize_ipv4),
    _make_range_format("ip", _IPV4_PATTERN, _pseudonymize_ipv4),
    PiiFormat("ip", _IPV6_PATTERN + _END_BOUNDARY, _pseudonymize_ipv6),
    PiiFormat(
        "phone", _NORTH_AMERICAN_PHONE_PATTERN + _END_BOUNDARY, _pseudonymize_phone
    ),
    PiiFormat(
        "phone", _INTERNATIONAL_PHONE_PATTERN + _END_BOUNDARY, _pseudonymize_phone
    ),
    PiiFormat(
        "date",
        rf"{_YEAR_FIRST_DATE_PATTERN}(?:(?=T\d)|{_END_BOUNDARY})",
        _make_date_pseudonymizer("ymd"),
    ),
    _make_range_format(
        "date", _YEAR_FIRST_DATE_PATTERN, _make_date_pseudonymizer("ymd")
    ),
    PiiFormat(
        "date",
        rf"\d\d?\.\d\d?\.\d{{4}}{_END_BOUNDARY}",
        _make_date_pseudonymizer("dmy"),
    ),
    PiiFormat(
        "date",
        rf"\d\d?[/-]\d\d?[/-]\d{{4}}{_END_BOUNDARY}",
        _make_date_pseudonymizer("mdy"),
    ),
    # Parse as day-first only if the first field cannot be a month; the pseudonym must do the same.
    PiiFormat(
        "date",
        rf"\d\d[/-]\d\d?[/-]\d{{4}}{_END_BOUNDARY}",
        _make_date_pseudonymizer("dmy", least_day=13),
    ),
    PiiFormat(
        "date",
        rf"{_DAY_PATTERN} {_MONTH_PATTERN} \d{{4}}{_END_BOUNDARY}",
        _make_date_pseudonymizer("dmy"),
    ),
    PiiFormat(
        "date",
        rf"{_MONTH_PATTERN} {_DAY_PATTERN}, \d{{4}}{_END_BOUNDARY}",
        _make_date_pseudonymizer("mdy"),
    ),
)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))
