"""Deobfuscate text while tracking character offsets back to the original input."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

# Maps Cyrillic and Greek letters, and Unicode punctuation, to their ASCII look-alikes.
_HOMOGLYPH_MAP = {
    **dict(zip("аеіјорѕсухԁһ", "aeijopscyxdh")),
    **dict(zip("АВЕІЈКМНОРЅСТХ", "ABEIJKMHOPSCTX")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("。｡·−", "...-")),
}

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME = f"(?:{'|'.join(_DIGITS)})"

_AT = "(?:at|ät|arobase|arroba|@)"
_DOT = r"(?:dot|punkt|point|punto|\.)"
_LABEL = "[a-z0-9-]{1,63}"
_OBFUSCATED_DOT = rf"(?: ?[\[({{<] ?{_DOT} ?[\])}}>] ?| dot |_dot_|-dot-| \. )"
# A bare "at" is a common word, so treat it as "@" only before an obfuscated domain, or between a plain domain and
# a local part that ends in a digit or has a dot or underscore near its end.
_NAME_LIKE = "|".join(
    [
        "(?<=[a-z][0-9])",
        "(?<=[a-z][0-9]{2})",
        *(f"(?<=[a-z][._][a-z]{{{n}}})" for n in range(2, 13)),
    ]
)
_BARE_AT = (
    rf" at (?!(?:the|an?) )(?=(?:{_LABEL}\.){{0,8}}{_LABEL}{_OBFUSCATED_DOT}[a-z])"
    rf"|(?= at {_LABEL}\.[a-z]{{2}})(?:{_NAME_LIKE}) at "
)
_OBFUSCATED_AT = (
    rf"(?: ?[\[({{<] ?{_AT} ?[\])}}>] ?|(?:_at_|-at-| @ )(?=[a-z])|{_BARE_AT})"
)


@dataclass(frozen=True)
class RewriteResult:
    """Transducer output: the rewritten text and its edits, each (output start, output end, input start, input end)."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the input span that produced `text[start:end]`."""
        return self._source(start)[0], self._source(end - 1)[1]

    def _source(self, position: int) -> tuple[int, int]:
        edits_before = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[edits_before - 1] if edits_before else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces pattern matches from left to right, leaving all other text unchanged."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def __call__(self, text: str) -> RewriteResult:
        edits, offset_delta = [], 0

        def replace(match: re.Match) -> str:
            nonlocal offset_delta
            replacement = self.output(match)
            # A one-for-one character replacement does not shift offsets, so it needs no edit.
            if not len(replacement) == len(match[0]) == 1:
                start = match.start() + offset_delta
                edits.append((start, start + len(replacement), *match.span()))
                offset_delta += len(replacement) - len(match[0])
            return replacement

        return RewriteResult(self.pattern.sub(replace, text), edits)


def _fold_to_ascii(match: re.Match) -> str:
    character = match[0]
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category in ("Cf", "Pd"):
        return "" if category == "Cf" else "-"
    folded = _HOMOGLYPH_MAP.get(character) or unicodedata.normalize("NFKC", character)
    return folded if folded.isascii() else character


# Folds homoglyphs, full-width and styled forms, non-ASCII digits and dashes to ASCII, and strips invisible characters.
HOMOGLYPHS = Transducer(re.compile(r"[^\x00-\x7f\xc0-\xff]"), _fold_to_ascii)

# Converts spelled-out digits and drops the separator before the next digit: "one nine 2" becomes "192".
SPELLED_DIGITS = Transducer(
    re.compile(
        rf"\b(?=\w{{2,6}}\b)({_DIGIT_NAME})\b(?:[ -](?={_DIGIT_NAME}\b|[0-9]))?",
        re.IGNORECASE,
    ),
    lambda match: _DIGITS.get(match[1].lower(), match[0]),
)

# Converts spelled-out "at", "dot" and "plus" to their symbols.
SPELLED_SIGNS = Transducer(
    re.compile(
        rf"(?=[ \[({{<_p-])(?:(?<=[a-z0-9])(?:(?P<at>{_OBFUSCATED_AT})|(?P<dot>{_OBFUSCATED_DOT}))(?=[a-z0-9])"
        r"|(?P<plus>\bplus ?)(?=[0-9]))",
        re.IGNORECASE | re.ASCII,
    ),
    lambda match: {"at": "@", "dot": ".", "plus": "+"}[match.lastgroup],
)

DEOBFUSCATION = (HOMOGLYPHS, SPELLED_DIGITS, SPELLED_SIGNS)
