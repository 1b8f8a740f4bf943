"""Detection, validation and format-preserving permutation for each supported PII format.

Each format's ``replace`` takes a candidate value and returns its pseudonym, or None if it is invalid.
"""

import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from typing import NamedTuple

from wattsite.llm.feistel import FeistelCipher

# English month names, and the range within which dates are permuted.
_MONTHS = "January February March April May June July August September October November December".split()
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)

_MONTH_NAME_PATTERN = "|".join(_MONTHS)
_DATE_PATTERNS = [
    r"(?P<year>[0-9]{4})-(?P<month>[0-9]{2})-(?P<day>[0-9]{2})",
    r"(?P<month>[0-9]{1,2})/(?P<day>[0-9]{1,2})/(?P<year>[0-9]{4})",
    r"(?P<day>[0-9]{1,2})\.(?P<month>[0-9]{1,2})\.(?P<year>[0-9]{4})",
    rf"(?P<month>{_MONTH_NAME_PATTERN}) (?P<day>[0-9]{{1,2}}),? (?P<year>[0-9]{{4}})",
    rf"(?P<day>[0-9]{{1,2}}) (?P<month>{_MONTH_NAME_PATTERN}) (?P<year>[0-9]{{4}})",
]

# Valid IPv4 octet values, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Character classes for keys and tokens, chosen so that hexadecimal stays hexadecimal.
_TOKEN_CLASSES = [
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
]


class PiiFormat(NamedTuple):
    """A PII format's value regex, replacement function, and regex for the required preceding context."""

    pattern: str
    replace: Callable[[str, FeistelCipher], str | None]
    lead: str = ""


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _replace_digits(value: str, digits: Iterable) -> str:
    """Replace the digits of ``value`` in order, preserving punctuation."""
    replacements = iter(digits)
    return "".join(
        str(next(replacements)) if char in string.digits else char for char in value
    )


def _permute_within_classes(
    value: str, get_char_class: Callable[[str], str], cipher: FeistelCipher, tweak: str
) -> str:
    """Permute ``value`` as a whole, preserving the character class at each position."""
    alphabets = [get_char_class(char) for char in value]
    indices = [alphabet.index(char) for alphabet, char in zip(alphabets, value)]
    permuted = cipher.digits(indices, [len(alphabet) for alphabet in alphabets], tweak)
    return "".join(alphabet[index] for alphabet, index in zip(alphabets, permuted))


def _letter_class(char: str) -> str:
    """Return the letters or digits with the same Unicode category and 128-code-point block as ``char``."""
    if not char.isalnum():
        return char
    block_start = ord(char) // 128 * 128
    category = unicodedata.category(char)
    return "".join(
        other
        for other in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(other) == category
    )


def _token_class(char: str) -> str:
    return next((alphabet for alphabet in _TOKEN_CLASSES if char in alphabet), char)


def _luhn_check_digit(payload: list[int]) -> int:
    doubled = (sum(divmod(2 * digit, 10)) for digit in payload[::-2])
    return -(sum(doubled) + sum(payload[-2::-2])) % 10


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the Luhn check digit."""
    *payload, check_digit = _extract_digits(value)
    if _luhn_check_digit(payload) != check_digit:
        return None
    payload[1:] = cipher.digits(payload[1:], [10] * (len(payload) - 1), "card")
    return _replace_digits(value, [*payload, _luhn_check_digit(payload)])


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(char, 36)) for char in f"{account}{country}00" if char != " ")
    )
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_within_classes(account, _letter_class, cipher, "iban")
    return country + _iban_check_digits(country, account) + account


def _is_issued_ssn(number: int) -> bool:
    area = number // 10**6
    group = number // 10**4 % 100
    serial = number % 10**4
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    number = int(value.replace("-", ""))
    if not _is_issued_ssn(number):
        return None
    return _replace_digits(
        value, f"{cipher.number(number, 10**9, 'ssn', _is_issued_ssn):09}"
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a phone number, preserving the leading digits of the country code.

    A North American number therefore maps to the same digits with or without "+1".
    """
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = 1 if value.startswith("+1") else 2 if value.startswith("+") else 0
    return _replace_digits(
        value,
        digits[:prefix_len]
        + cipher.digits(
            digits[prefix_len:], [10] * (len(digits) - prefix_len), "phone"
        ),
    )


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = [(int(octet), _OCTET_RANGES[len(octet)]) for octet in value.split(".")]
    if any(octet not in values for octet, values in octets):
        return None
    permuted = cipher.digits(
        [values.index(octet) for octet, values in octets],
        [len(v) for _, v in octets],
        "ipv4",
    )
    return ".".join(str(values[index]) for (_, values), index in zip(octets, permuted))


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date, preserving its format. A given date maps to the same date in every format."""
    match = next(
        filter(None, (re.fullmatch(pattern, value) for pattern in _DATE_PATTERNS))
    )
    has_month_name = match["month"] in _MONTHS
    month = _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        parsed = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    if not _FIRST_DAY <= parsed <= _LAST_DAY:
        return None

    permuted = _FIRST_DAY + timedelta(
        cipher.number(
            (parsed - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, "date"
        )
    )
    width = 2 if len(match["month"]) == len(match["day"]) == 2 else 1
    for field in sorted(("year", "month", "day"), key=match.start, reverse=True):
        text = (
            _MONTHS[permuted.month - 1]
            if has_month_name and field == "month"
            else f"{getattr(permuted, field):0{width}}"
        )
        value = value[: match.start(field)] + text + value[match.end(field) :]
    return value


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an email address, preserving punctuation, letter case and the top-level domain."""
    address, dot, tld = value.rpartition(".")
    return _permute_within_classes(address, _letter_class, cipher, "email") + dot + tld


def _pseudonymize_token(value: str, cipher: FeistelCipher) -> str | None:
    return _permute_within_classes(value, _token_class, cipher, "token")


# Reject a match that is only a prefix of a longer dot- or dash-separated number.
_NUMBER_END_PATTERN = r"(?![.\-][0-9])"

# Order matters: if several formats match at the same position, the first valid one takes precedence.
FORMATS = {
    "email": PiiFormat(
        r"\w[\w.%+\-]{0,63}@(?:[\w\-]{1,63}\.){1,8}[A-Za-z]{2,24}", _pseudonymize_email
    ),
    "secret": PiiFormat(
        r"(?=[A-Za-z_+/\-]{0,511}[0-9])[A-Za-z0-9_+/\-]{16,512}",
        _pseudonymize_token,
        lead=r"""\w{0,32}?(?i:token|secret|password|api[_\-]?key)["']? ?[=:] ?["']?""",
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        r"[0-9]{13,19}|[0-9]{4}(?:[ \-][0-9]{4}){3}|[0-9]{4}[ \-][0-9]{6}[ \-][0-9]{4,5}",
        _pseudonymize_card,
        lead=r"(?<![0-9]\.)",
    ),
    "ssn": PiiFormat(
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _NUMBER_END_PATTERN,
        _pseudonymize_ssn,
        lead=r"(?<![0-9]-)",
    ),
    "ipv4": PiiFormat(
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _pseudonymize_ipv4,
        lead=r"(?<![0-9]\.)",
    ),
    "ipv6": PiiFormat(r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}", _pseudonymize_token),
    "phone": PiiFormat(
        r"(?:(?:\+1[ .\-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.\-])[0-9]{3}[ .\-][0-9]{4}"
        r"|\+1[ .\-]?[0-9]{3} ?[0-9]{3}[ \-]?[0-9]{4}"
        r"|\+[2-9](?:[ \-]?[0-9]){7,14})" + _NUMBER_END_PATTERN,
        _pseudonymize_phone,
        lead=r"(?<![0-9][.\-])",
    ),
    "date": PiiFormat(
        re.sub(r"\?P<\w+>", "?:", f"(?:{'|'.join(_DATE_PATTERNS)})")
        + _NUMBER_END_PATTERN,
        _pseudonymize_date,
    ),
}

# Every value matched above contains this pattern and extends at most TRIGGER_RADIUS characters from it.
TRIGGER_PATTERN = "[0-9@:]"
TRIGGER_RADIUS = 640
