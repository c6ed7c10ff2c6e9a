"""Parsers that expand an anchor match into a candidate PII span and validate it.

Each parser takes the text, the anchor's ``start`` and ``end``, and ``floor``, the end offset of its
previous candidate. It returns a ``Candidate`` if the surrounding text has the expected format.
Invalid candidates are not reported, but still consume their characters, which keeps a scan linear.
"""

from __future__ import annotations

import ipaddress
import string
from collections.abc import Callable
from typing import NamedTuple

DIGITS = frozenset(string.digits)
CAPITALS = frozenset(string.ascii_uppercase)
LETTERS = frozenset(string.ascii_letters)
ALPHANUMERIC = DIGITS | LETTERS
MAILBOX_CHARS = ALPHANUMERIC | set("._%+-")
HOST_LABEL_CHARS = ALPHANUMERIC | {"-"}
PHONE_CHARS = DIGITS | set(" ().-")
URL_AUTHORITY_CHARS = ALPHANUMERIC | set("-._~%!$&*+=:@")
IPV6_CHARS = frozenset(string.hexdigits + ":")
SECRET_CHARS = ALPHANUMERIC | set("-_+/=!#$%&*@^~")
KEYWORD_SEPARATOR_CHARS = frozenset(" \t:=#.\"'")

LONGEST_IPV6, LONGEST_IBAN = 39, 34


class Candidate(NamedTuple):
    """A text span that matches an identifier's format. ``end`` is exclusive."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[str, int, int, int], Candidate | None]


def email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an email address around an ``@``: a local part and a domain of two or more labels."""
    left = _scan_backward(text, start, MAILBOX_CHARS, floor)
    label_ends = _find_group_ends(text, end, HOST_LABEL_CHARS, ".")
    return (
        Candidate(left, label_ends[-1])
        if left < start and len(label_ends) > 1
        else None
    )


def ip(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an IPv4 address at a digit and a dot. Valid if all four octets are at most 255."""
    left = _scan_backward(text, start, DIGITS, floor)
    octet_ends = _find_group_ends(text, left, DIGITS, ".", most=4)
    if len(octet_ends) < 4:
        return None
    octets = [octet.lstrip("0") for octet in text[left : octet_ends[-1]].split(".")]
    return Candidate(
        left, octet_ends[-1], all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def card(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a card number at a digit, allowing single spaces or hyphens as separators.

    Valid if it has 12 to 19 digits and passes the Luhn check.
    """
    right = _find_group_ends(text, start, DIGITS, " -")[-1]
    digits = _filter_chars(DIGITS, text[start:right])
    return Candidate(start, right, 12 <= len(digits) <= 19 and _passes_luhn(digits))


def phone(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an international phone number at a ``+`` and a digit. Valid with 9 to 15 digits."""
    right = _scan_backward(
        text, _scan_forward(text, end, PHONE_CHARS), PHONE_CHARS - DIGITS, end
    )
    return Candidate(
        start, right, 9 <= len(_filter_chars(DIGITS, text[start:right])) <= 15
    )


def local_phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a phone number with no ``+`` after a keyword or ``tel:``. Valid with 7 to 15 digits."""
    left = _scan_forward(text, end, KEYWORD_SEPARATOR_CHARS)
    right = _scan_backward(
        text, _scan_forward(text, left, PHONE_CHARS), PHONE_CHARS - DIGITS, left
    )
    valid = (
        _is_word_start(text, start)
        and 7 <= len(_filter_chars(DIGITS, text[left:right])) <= 15
    )
    return Candidate(left, right, valid)


def ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an IPv6 address at a colon. Requires at least 3 groups to exclude code like ``a::b``."""
    left = _scan_backward(text, start, IPV6_CHARS, floor)
    right = _scan_forward(text, end, IPV6_CHARS)
    groups = list(filter(None, text[left:right].split(":")))
    is_delimited = (
        _is_word_start(text, left) and text[right : right + 1] not in ALPHANUMERIC
    )
    if not is_delimited or len(groups) < 3 or right - left > LONGEST_IPV6:
        return Candidate(left, right, False)
    try:
        ipaddress.IPv6Address(text[left:right])
    except ValueError:
        return Candidate(left, right, False)
    return Candidate(left, right)


def login(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse ``user:password`` credentials between the ``://`` of any URL scheme and the host."""
    userinfo, _, host = text[
        end : _scan_forward(text, end, URL_AUTHORITY_CHARS)
    ].rpartition("@")
    return (
        Candidate(end, end + len(userinfo))
        if ":" in userinfo.strip(":") and host
        else None
    )


def street(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an address backwards from a street suffix: 1 to 3 capitalised words, then a number."""
    if text[start + 1] not in CAPITALS or text[end : end + 1] in ALPHANUMERIC:
        return None
    word_end = start
    for n_words in range(4):
        word_start = _scan_backward(text, word_end, ALPHANUMERIC, floor)
        if n_words and text[word_start:word_end].isdigit():
            return Candidate(word_start, end, word_end - word_start <= 5)
        if (
            word_start <= floor
            or text[word_start] not in CAPITALS
            or text[word_start - 1] != " "
        ):
            break
        word_end = word_start - 1
    return None


def iban(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an IBAN after a keyword: the longest run of A-Z/0-9 groups passing the mod-97 check."""
    left = _scan_forward(text, end, KEYWORD_SEPARATOR_CHARS)
    window = text[left : left + 2 * LONGEST_IBAN]
    for length in reversed(_find_group_ends(window, 0, CAPITALS | DIGITS, " ")):
        code = window[:length].replace(" ", "")
        if (
            15 <= len(code) <= LONGEST_IBAN
            and code[:2].isalpha()
            and code[2:4].isdigit()
        ):
            if (
                int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97
                == 1
            ):
                return Candidate(left, left + length)
    return None


def account(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an account number after a keyword. Valid with 6 to 20 digits."""
    left = _scan_forward(text, end, KEYWORD_SEPARATOR_CHARS)
    right = max(_find_group_ends(text, left, DIGITS, " -"), default=left)
    return Candidate(
        left, right, 6 <= len(_filter_chars(DIGITS, text[left:right])) <= 20
    )


def ssn(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a Social Security number after a keyword. Valid if it is in an issuable range."""
    left = _scan_forward(text, end, KEYWORD_SEPARATOR_CHARS)
    right = max(_find_group_ends(text, left, DIGITS, " -", most=3), default=left)
    digits = _filter_chars(DIGITS, text[left:right])
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    is_issuable = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return Candidate(
        left, right, _is_word_start(text, start) and len(digits) == 9 and is_issuable
    )


def secret(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a secret after a keyword and ``=`` or ``:``.

    Valid if it has at least 8 characters, including a digit.
    """
    left = _scan_forward(text, end, KEYWORD_SEPARATOR_CHARS)
    if not _filter_chars(frozenset("=:"), text[end:left]):
        return None
    right = max(_find_group_ends(text, left, SECRET_CHARS, "."), default=left)
    return Candidate(
        left, right, right - left >= 8 and not DIGITS.isdisjoint(text[left:right])
    )


def access_key(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an access key at a provider prefix. Valid if it has that provider's key length."""
    expected_length = ACCESS_KEY_LENGTHS.get(text[start:end])
    if not expected_length or not _is_word_start(text, start):
        return None
    right = _scan_forward(text, end, ALPHANUMERIC)
    return Candidate(start, right, right - start == expected_length)


# Documented access key prefixes and lengths for selected providers.
ACCESS_KEY_LENGTHS = {
    "AKIA": 20,
    "ASIA": 20,
    "ghp_": 40,
    "gho_": 40,
    "ghs_": 40,
    "hf_": 37,
}

# Parser and lowercase anchors per PII kind. This order breaks ties between spans with equal starts.
KINDS: dict[str, tuple[Parser, list[str]]] = {
    "email": (email, ["@"]),
    "ip": (ip, [f"{digit}." for digit in string.digits]),
    "card": (card, list(string.digits)),
    "phone": (phone, [f"+{digit}" for digit in string.digits]),
    "local_phone": (
        local_phone,
        ["tel:", "fax:", "phone:", "telephone:", "phone number"],
    ),
    "ipv6": (ipv6, [":"]),
    "login": (login, ["://"]),
    "street": (street, [" street", " avenue", " road", " boulevard", " lane"]),
    "iban": (iban, ["iban"]),
    "account": (
        account,
        ["account number", "account no", "account #", "routing number"],
    ),
    "ssn": (ssn, ["ssn", "social security number"]),
    "secret": (
        secret,
        ["password", "passwd", "secret", "token", "api_key", "apikey", "api key"],
    ),
    "access_key": (access_key, [prefix.lower() for prefix in ACCESS_KEY_LENGTHS]),
}


def _scan_forward(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_backward(
    text: str, position: int, allowed: frozenset[str], floor: int
) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _find_group_ends(
    text: str,
    position: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> list[int]:
    """Return the end offsets of runs of ``allowed`` characters delimited by single separators."""
    ends = []
    while (end := _scan_forward(text, position, allowed)) > position:
        ends.append(end)
        if len(ends) == most or end == len(text) or text[end] not in separators:
            break
        position = end + 1
    return ends


def _is_word_start(text: str, position: int) -> bool:
    return position == 0 or not text[position - 1].isalnum()


def _filter_chars(allowed: frozenset[str], characters: str) -> str:
    return "".join(filter(allowed.__contains__, characters))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
