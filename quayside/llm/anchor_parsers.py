"""Parsers that expand an anchor match into a span of personal data (PII) and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the earliest offset at which
a span may start. It returns ``(start, end, is_valid)`` for the parsed span, or None if there is no match.
Patterns are only applied at or just before an anchor and never scan the full text.
"""

import ipaddress
import re
import string
from collections.abc import Callable

ParseResult = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], ParseResult | None]

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9]++")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HEXTETS = re.compile(r"[0-9A-Fa-f:]++")
_USER_AND_PASSWORD = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
_STREET_ADDRESS = re.compile(r"\b[0-9]{1,5}[A-Za-z]? (?:[A-Z][\w'.-]* ){1,4}\Z")
# Separators between a keyword and its value, in mentions ("account no. 1", "tel:1") and assignments ("token = 'a'").
_MENTION_SEPARATOR = r"(?i: (?:number|no\.?|id))?[\"']?(?: ?[:=#] ?| is | )[\"']?"
_ASSIGNMENT_SEPARATOR = r"[\"']? ?[:=] ?[\"']?"
# The IBAN checksum maps the letters A-Z to 10-35.
_LETTER_NUMBERS = {
    ord(letter): str(number) for number, letter in enumerate(string.ascii_uppercase, 10)
}

_MAX_ADDRESS_CHARACTERS = 80

# Country codes from the IBAN registry, each followed by its IBAN length.
_IBAN_LENGTHS = """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29
    ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28
    LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25
    QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30
"""
_IBAN_DIGITS = {
    entry[:2]: re.compile(
        rf"[0-9]{{2}}(?: ?[A-Z0-9]){{{int(entry[2:]) - 4}}}(?![A-Za-z0-9])"
    )
    for entry in _IBAN_LENGTHS.split()
}


def _expand_left(
    text: str, start: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an email address around an ``@``: a local part and a domain of two or more labels."""
    span_start = _expand_left(text, start, floor, _MAILBOX_CHARACTERS)
    domain = _DOMAIN.match(text, end)
    return (span_start, domain.end(), True) if domain and span_start < start else None


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IPv4 address starting at a digit: four dot-separated octets, each at most 255."""
    match = _DOTTED_QUAD.match(text, start)
    if not match:
        return start, _DIGITS.match(text, start).end(), False
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return (
        start,
        match.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a card number starting at a digit: 12 to 19 digits, optionally grouped, that pass the Luhn check."""
    match = _DIGIT_GROUPS.match(text, start)
    if not match:
        return None
    digits = _extract_digits(match[0])
    return start, match.end(), 12 <= len(digits) <= 19 and _passes_luhn(digits)


def phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an international phone number of 9 to 15 digits, starting at a plus sign."""
    match = _INTERNATIONAL_PHONE.match(text, start)
    return match and (start, match.end(), 9 <= len(_extract_digits(match[0])) <= 15)


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a standalone IPv6 address around a colon, requiring at least three explicit groups."""
    span_start = _expand_left(text, start, floor, _IPV6_CHARACTERS)
    span_end = _HEXTETS.match(text, start).end()
    address = text[span_start:span_end]
    if (
        len(address.replace(":", " ").split()) < 3
        or {text[span_start - 1 : span_start], text[span_end : span_end + 1]}
        & _ALPHANUMERIC
    ):
        return span_start, span_end, False
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return span_start, span_end, False
    return span_start, span_end, True


def login(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the ``user:password`` credentials between a URL scheme and the host."""
    match = _USER_AND_PASSWORD.match(text, end)
    return match and (end, match.end(), True)


def iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IBAN anchored at the digit after its country code, checking the country's length and mod-97 checksum."""
    span_start = max(start - 2, floor)
    country = text[span_start:start]
    match = country in _IBAN_DIGITS and _IBAN_DIGITS[country].match(text, start)
    if not match or text[span_start - 1 : span_start] in _ALPHANUMERIC:
        return None
    rotated = match[0][2:].replace(" ", "") + country + match[0][:2]
    return span_start, match.end(), int(rotated.translate(_LETTER_NUMBERS)) % 97 == 1


def street_address(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an address ending in a street suffix, preceded by a house number and up to four capitalised words."""
    match = _STREET_ADDRESS.search(
        text, max(start - _MAX_ADDRESS_CHARACTERS, floor), start
    )
    return (
        match and (match.start(), end, True)
        if text[end : end + 1] not in _ALPHANUMERIC
        else None
    )


def make_keyword_parser(
    separator: str, value: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for the value that follows a keyword. ``separator`` and ``value`` are regex patterns."""
    pattern = re.compile(rf"{separator}(?P<value>{value})(?![A-Za-z0-9])")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = (
            None
            if text[max(start - 1, 0) : start].isalnum()
            else pattern.match(text, end)
        )
        return match and (*match.span("value"), is_valid(match["value"]))

    return parse


def _is_valid_ssn(value: str) -> bool:
    digits = _extract_digits(value)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


ssn = make_keyword_parser(
    _MENTION_SEPARATOR, r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_valid_ssn
)
account = make_keyword_parser(
    _MENTION_SEPARATOR, r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,33}+"
)
local_phone = make_keyword_parser(
    _MENTION_SEPARATOR,
    r"\(?[0-9][ ().0-9-]{5,22}[0-9]",
    lambda value: 7 <= len(_extract_digits(value)) <= 15,
)
secret = make_keyword_parser(
    _ASSIGNMENT_SEPARATOR,
    r"[^\s\"',;]{8,}+",
    lambda value: not value.rstrip(".").isalpha(),
)
