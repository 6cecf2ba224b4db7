"""Detect and mask PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

The detectors run on the original text, and again after transducers have normalized homoglyphs, spelled-out digits and
"at" and "dot" obfuscations. Matches from the second pass are mapped back to offsets in the original text.
"""

import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tenorbook.llm.batches import with_text_columns
from tenorbook.llm.corpus import unique_column_name
from tenorbook.llm.transducers import DEOBFUSCATION, Transducer

PII_TYPES = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_SPANS_DDL = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)

# The patterns avoid backtracking over runs of characters, so matching time is linear in the text length.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9][0-9]*+(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]")


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each "@domain" and extending left over the local part."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = _NOT_DIGITS.sub("", candidate)
    if not 13 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", candidate)) <= 15


def _detect_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type. Matches that fail validation are not retried."""
    yield from _find_emails(text)
    for pii_type, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (pii_type, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_pii_spans(
    text: str, transducers: Sequence[Transducer] = DEOBFUSCATION
) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a text as (kind, start, end, disguised), ordered by `PII_TYPES` and then by position."""
    is_obfuscated = dict.fromkeys(_detect_spans(text), False)
    steps, normalized = [], text
    for transducer in transducers:
        steps.append(transducer(normalized))
        normalized = steps[-1].text
    if normalized != text:
        for pii_type, start, end in _detect_spans(normalized):
            for step in reversed(steps):
                start, end = step.source_span(start, end)
            is_obfuscated.setdefault((pii_type, start, end), True)
    return [
        (*span, is_obfuscated[span])
        for span in sorted(
            is_obfuscated, key=lambda span: (PII_TYPES.index(span[0]), span)
        )
    ]


def mask_text(text: str, transducers: Sequence[Transducer] = DEOBFUSCATION) -> str:
    """Replace each PII span with a tag such as `<EMAIL>`. Overlapping spans are merged and use the first span's tag."""
    parts, cursor = [], 0
    for pii_type, start, end, _ in sorted(
        find_pii_spans(text, transducers), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{pii_type.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    documents: DataFrame, transducers: Sequence[Transducer] = DEOBFUSCATION
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, exclusive `end` and `disguised` flag of each PII match.

    Offsets are in code points. Each row is scanned independently, regardless of its id. A null or empty text has no
    spans. An existing `spans` column is replaced, and all other columns are preserved.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [find_pii_spans(text, transducers) for text in texts.to_pylist()],
                pa.list_(_SPAN_TYPE),
            )
        ]

    return with_text_columns(documents, scan_batch, f"spans {_SPANS_DDL}")


def mask_personal_data(
    documents: DataFrame, transducers: Sequence[Transducer] = DEOBFUSCATION
) -> DataFrame:
    """Replace each PII match in `text` with the tag for its type. Nulls and all other data are left unchanged."""

    def mask_batch(texts: pa.Array) -> list[pa.Array]:
        pairs = ((text, mask_text(text, transducers)) for text in texts.to_pylist())
        return [
            pa.array(
                [masked if masked != original else None for original, masked in pairs],
                pa.string(),
            )
        ]

    temp_column = unique_column_name(documents, "masked_text")
    with_masked_text = with_text_columns(documents, mask_batch, f"{temp_column} string")
    return with_masked_text.withColumn("text", coalesce(temp_column, "text")).drop(
        temp_column
    )
