"""Detection patterns and format-preserving permutations for the supported PII types.

Each type's function returns the pseudonym of a matched value, or None if it fails validation.
Pseudonyms also pass validation, preserve length and punctuation, and do not depend on punctuation.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from stockpot.llm.feistel import Feistel

_FIRST_DAY = dt.date(1900, 1, 1)
_LAST_DAY = dt.date(2099, 12, 31)

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]

# Supported date formats: year first, US, European, and with English month names.
_DATE_NOTATIONS = (
    "{year}-{month}-{day}",
    "{year}/{month}/{day}",
    "{month}/{day}/{year}",
    "{day}.{month}.{year}",
    "{day} {name} {year}",
    "{day}-{name}-{year}",
    "{name} {day}, {year}",
)
_DATE_FIELDS = {
    "year": r"\d{4}",
    "month": r"\d\d?",
    "day": r"\d\d?",
    "name": f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})",
}
_DATE_PATTERNS = {
    n: n.replace(".", r"\.").format(**_DATE_FIELDS) for n in _DATE_NOTATIONS
}

# Valid SSNs exclude areas 000, 666 and 900-999, group 00 and serial 0000.
_SSN_AREAS = [area for area in range(1, 900) if area != 666]


def _pseudonymize_card(value: str, cipher: Feistel) -> str | None:
    """Permute a card number, preserving the leading industry digit and recomputing the Luhn digit."""
    number = _extract_digits(value)
    if not 13 <= len(number) <= 19 or luhn_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_alphanumeric(
        number[1:-1], cipher, f"card {number[0]}"
    )
    return _replace_digits(value, payload + luhn_digit(payload))


def _pseudonymize_iban(value: str, cipher: Feistel) -> str | None:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if (
        not 15 <= len(compact) <= 34
        or iban_check_digits(country, account) != compact[2:4]
    ):
        return None
    account = _permute_alphanumeric(account, cipher, f"iban {country}")
    characters = iter(country + iban_check_digits(country, account) + account)
    return re.sub(r"\S", lambda _: next(characters), value)


def _pseudonymize_ssn(value: str, cipher: Feistel) -> str | None:
    area, group, serial = map(int, value.split("-"))
    if area not in _SSN_AREAS or not group or not serial:
        return None
    rank = (_SSN_AREAS.index(area) * 99 + group - 1) * 9999 + serial - 1
    rank, serial = divmod(
        cipher.permute(rank, len(_SSN_AREAS) * 99 * 9999, "ssn"), 9999
    )
    area, group = divmod(rank, 99)
    return f"{_SSN_AREAS[area]:03}-{group + 1:02}-{serial + 1:04}"


def _pseudonymize_phone(value: str, cipher: Feistel) -> str | None:
    """Permute the national number only, so it maps consistently with or without a country code."""
    country_code = re.match(r"\+(?:[17]|\d\d)|", value)[0]
    number = value[len(country_code) :]
    if not 7 <= len(_extract_digits(number)) <= 14:
        return None
    return country_code + _permute_alphanumeric(number, cipher, "phone")


def _pseudonymize_ipv4(value: str, cipher: Feistel) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    if any(int(octet) > 255 or octet != str(int(octet)) for octet in octets):
        return None
    domains = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    return ".".join(
        map(str, _permute_choices(list(map(int, octets)), domains, cipher, "ipv4"))
    )


def _pseudonymize_date(value: str, cipher: Feistel) -> str | None:
    """Permute a valid date within 1900-2099, consistently across all fixed-width formats.

    For variable-width formats such as "March 5, 1980", cycle-walk until the field widths match.
    """
    date_format = next(
        fmt for fmt, pattern in _DATE_PATTERNS.items() if re.fullmatch(pattern, value)
    )
    fields = dict(zip(re.findall(r"\w+", date_format), re.findall(r"\w+", value)))
    month = fields.get("month") or _SHORT_MONTHS.index(fields["name"][:3]) + 1
    try:
        date = dt.date(int(fields["year"]), int(month), int(fields["day"]))
    except ValueError:
        return None
    if not _FIRST_DAY <= date <= _LAST_DAY:
        return None
    while True:
        rank = cipher.permute(
            (date - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, "date"
        )
        date = _FIRST_DAY + dt.timedelta(rank)
        formatted = {
            field: _format_date_field(date, field, len(text))
            for field, text in fields.items()
        }
        if all(len(formatted[field]) == len(text) for field, text in fields.items()):
            return date_format.format(**formatted)


def _format_date_field(date: dt.date, field: str, width: int) -> str:
    if field == "name":
        return (_SHORT_MONTHS if width == 3 else _MONTHS)[date.month - 1]
    return f"{getattr(date, field):0{width}}"


def _pseudonymize_email(value: str, cipher: Feistel) -> str:
    """Permute an address case-insensitively, preserving the top-level domain and letter case."""
    prefix, dot, tld = value.rpartition(".")
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), prefix)
    permuted = _permute_alphanumeric(lowered, cipher, f"email {tld.lower()}")
    cased = (
        new.upper() if old in ascii_uppercase else new
        for old, new in zip(prefix, permuted)
    )
    return "".join(cased) + dot + tld


def _pseudonymize_access_key(value: str, cipher: Feistel) -> str:
    return value[:4] + _permute_alphanumeric(value[4:], cipher, "access key")


def _pseudonymize_secret(value: str, cipher: Feistel) -> str | None:
    """Permute a secret. Require both letters and digits to avoid matching ordinary words."""
    if not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
        return None
    return _permute_alphanumeric(value, cipher, "secret")


class PiiType(NamedTuple):
    """A PII type's value regex, pseudonymization function and required prefix regex."""

    pattern: str
    pseudonym: Callable[[str, Feistel], str | None]
    lead_in: str = ""


# Boundary assertions that prevent matching inside a word or a longer number.
_BEGINS = r"(?<![\w+])(?<!\d[-./])"
_ENDS = r"(?![-./]?\d|\w)"
_STANDALONE_TEMPLATE = _BEGINS + "(?:{})" + _ENDS

# Order matters: if two types match at the same position, the earlier one takes precedence.
PII_TYPES = {
    "email": PiiType(
        r"(?u:(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8})[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "secret": PiiType(
        r"[\w+/-]{8,4096}",
        _pseudonymize_secret,
        lead_in=r"""(?i:password|passwd|secret|token|api[_-]?key)["']? {0,2}[:=] {0,2}["']?""",
    ),
    "access_key": PiiType(r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b", _pseudonymize_access_key),
    "iban": PiiType(
        r"\b[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)\b",
        _pseudonymize_iban,
    ),
    "card": PiiType(
        _STANDALONE_TEMPLATE.format(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    "ssn": PiiType(_STANDALONE_TEMPLATE.format(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "date": PiiType(
        rf"{_BEGINS}(?:{'|'.join(_DATE_PATTERNS.values())})(?=T\d\d:|{_ENDS})",
        _pseudonymize_date,
    ),
    "ipv4": PiiType(
        r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d|\w)", _pseudonymize_ipv4
    ),
    "phone": PiiType(
        _STANDALONE_TEMPLATE.format(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1 \d{3} \d{3} \d{4}"
            r"|\+[1-9]\d{7,14}|\+[2-9]\d{0,2}(?: \(\d{1,4}\))?(?:[ .-]\d{1,8}){1,5}"
        ),
        _pseudonymize_phone,
    ),
}


def luhn_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to ``payload``."""
    values = [
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    ]
    return str(-sum(value // 10 + value % 10 for value in values) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    number = "".join(str(int(character, 36)) for character in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, replacement: str) -> str:
    new_digits = iter(replacement)
    return re.sub("[0-9]", lambda _: next(new_digits), value)


def _permute_alphanumeric(value: str, cipher: Feistel, tweak: str) -> str:
    """Permute ASCII digits and letters, preserving each position's character class and case."""
    alphabets = (digits, ascii_lowercase, ascii_uppercase)
    domains = [
        next((a for a in alphabets if character in a), character) for character in value
    ]
    return "".join(_permute_choices(list(value), domains, cipher, tweak))


def _permute_choices(values: list, domains: list, cipher: Feistel, tweak: str) -> list:
    """Map ``values`` into the Cartesian product of ``domains`` by permuting its mixed-radix rank."""
    rank, size = 0, 1
    for element, domain in zip(values, domains):
        rank = rank + size * domain.index(element)
        size = size * len(domain)
    rank = cipher.permute(rank, size, tweak)
    permuted = []
    for domain in domains:
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted
