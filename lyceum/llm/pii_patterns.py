"""Regex-based PII detection. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from lyceum.llm.tagger import Span

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind. Invalid matches are dropped and not rescanned."""
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Match the host, then scan backwards for the mailbox. Matching the mailbox first is quadratic in word length."""
    min_start = 0
    for host in _MAIL_HOST.finditer(text):
        start = min_start + len(
            text[min_start : host.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < host.start():
            yield Span("email", start, host.end())
        min_start = host.end() if start < host.start() else host.start()


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Return whether ``number`` has 12 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(number))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= len(_DIGIT.findall(number)) <= 15
