"""Detect direct identifiers (PII) in text: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Identifier(NamedTuple):
    """A PII match. Offsets are in code points, ``end`` is exclusive, and ``entity`` is the normalized identifier."""

    kind: str
    start: int
    end: int
    entity: str


def _normalize_email(found: str) -> str | None:
    return found.lower() if "@" in found else None


def _normalize_ip(found: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card(found: str) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    if not 16 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalize_phone(found: str) -> str | None:
    digits = re.sub("[^0-9]", "", found)
    return digits if 8 <= len(digits) <= 15 else None


# Maps each kind to its regex and a normalizer that returns None for invalid matches. The patterns never retry
# inside a run that failed to match, so long runs of letters or digits take linear time.
_DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        _normalize_email,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _normalize_ip),
    "card": (re.compile(r"[0-9]++(?:[ -][0-9]++)*"), _normalize_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalize_phone),
}

KINDS = tuple(_DETECTORS)

# Only text that matches this pattern can contain an identifier.
PREFILTER_PATTERN = "[0-9@]"


def find_identifiers(text: str) -> list[Identifier]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start offset."""
    return [
        Identifier(kind, match.start(), match.end(), f"{kind}:{value}")
        for kind, (pattern, normalize) in _DETECTORS.items()
        for match in pattern.finditer(text)
        if (value := normalize(match[0]))
    ]
