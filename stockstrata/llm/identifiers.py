"""Extract PII from a single text: identifiers recognized by format, and candidates that need context to classify.

Every search runs in time linear in the text length, regardless of content.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Kind assigned to values that match the IP address or card number format but fail validation.
NOT_PII = ""

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate identifiers: email addresses (including obfuscated ones), long numbers and alphanumeric codes.
_CANDIDATE = re.compile(
    r"""(?<![\w.%+-])(?:
        (?P<address>[\w.%+-]++(?:@|\ ?[\[(]at[\])]\ ?)[\w-]++(?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]++)++)
      | (?P<code>(?=[0-9_-]*+[A-Za-z])(?=(?:[A-Za-z_-]*+[0-9]){3})[A-Za-z0-9_-]{6,}+)
      | (?P<number>[+(]?[0-9](?:[\ ()./-]{0,2}+[0-9]){6,}+)
    )""",
    re.VERBOSE,
)

# A text that does not match this pattern contains no identifiers or candidates.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORD = re.compile(r"[^\W\d]+")


class Mention(NamedTuple):
    """An identifier at ``text[start:end]``. Its ``kind`` is one of ``PII_KINDS``, ``NOT_PII``, or None if unknown."""

    start: int
    end: int
    form: str
    kind: str | None


def extract_mentions(text: str) -> list[Mention]:
    """Return the confirmed PII mentions in ``text``, followed by ``NOT_PII`` mentions and unclassified candidates.

    The latter two are included only if they contain a letter or digit not covered by an earlier mention.
    """
    classified = [*_find_emails(text), *_find_numeric_identifiers(text)]
    candidates = [
        Mention(*match.span(), match.lastgroup, None)
        for match in _CANDIDATE.finditer(text)
    ]
    mentions, covered = [], bytearray(len(text))
    for mention in (
        sorted(classified, key=lambda mention: mention.kind == NOT_PII) + candidates
    ):
        start, end = mention.start, mention.end
        if mention.kind in PII_KINDS or any(
            text[pos].isalnum() and not covered[pos] for pos in range(start, end)
        ):
            mentions.append(mention)
            covered[start:end] = b"\1" * (end - start)
    return mentions


def extract_context_patterns(text: str, mention: Mention) -> list[str]:
    """Return a mention's lexical patterns: its ``<form>`` placeholder after one or two words, or between two."""
    before = _CONTEXT_WORD.findall(
        text[max(mention.start - _CONTEXT_CHARACTERS, 0) : mention.start].lower()
    )[-2:]
    after = _CONTEXT_WORD.findall(
        text[mention.end : mention.end + _CONTEXT_CHARACTERS].lower()
    )[:1]
    placeholder = f"<{mention.form}>"
    contexts = (
        [*before[-1:], placeholder],
        [*before, placeholder],
        [*before[-1:], placeholder, *after],
    )
    return sorted({" ".join(words) for words in contexts if len(words) > 1})


def _find_emails(text: str) -> Iterator[Mention]:
    """Find emails by scanning backwards from each domain, which avoids trying a local-part match at every letter."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Mention(start, domain.end(), "address", "email")
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_numeric_identifiers(text: str) -> Iterator[Mention]:
    for match in _IP.finditer(text):
        is_valid = all(
            octet.lstrip("0").zfill(4) <= "0255" for octet in match[0].split(".")
        )
        yield Mention(*match.span(), "number", "ip" if is_valid else NOT_PII)
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19:
            yield Mention(
                *match.span(), "number", "card" if _passes_luhn(digits) else NOT_PII
            )
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Mention(*match.span(), "number", "phone")


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0
