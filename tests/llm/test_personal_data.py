"""Tests for detecting and masking plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenorbook.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    mask_text,
    find_pii_spans,
)
from tenorbook.llm.transducers import DEOBFUSCATION
from tests.llm.corpora import (
    assert_extra_columns_kept,
    make_documents_df,
    sort_rows,
    edge_case_rows,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@._-+ (0é😀\u200b１",
    "b.c",
    "1.2",
    "256",
    "0007",
    "4111 1111",
    "11111111",
    "+49",
    " dot ",
    "one",
    "[at]",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@given(TEXTS)
def test_unobfuscated_spans_match_reference_patterns(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DEFINITIONS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [span[:3] for span in find_pii_spans(text) if not span[3]] == expected


@given(TEXTS, st.sampled_from(DEOBFUSCATION))
def test_rewritten_characters_map_to_source_spans(text, transducer):
    source_spans, prev_end = [], 0
    for match in transducer.pattern.finditer(text):
        source_spans += [(i, i + 1) for i in range(prev_end, match.start())]
        source_spans += [match.span()] * len(transducer.output(match))
        prev_end = match.end()
    source_spans += [(i, i + 1) for i in range(prev_end, len(text))]
    rewritten = transducer(text)
    assert [
        rewritten.source_span(i, i + 1) for i in range(len(rewritten.text))
    ] == source_spans


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo dot li AT mail DOT example DOT org"),
        ("email", "jo.li at example.org"),
        ("email", "jo(at)example.org"),
        ("email", "jo_at_example_dot_org"),
        ("email", "jо\u200bhn＠exаmple．org"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "four one one one 1111 1111 ONE one one one"),
        ("card", "４１１１–１１１１–𝟏𝟏𝟏𝟏–١١١١"),
        ("phone", "plus vier neun 30 fünf fünf fünf 0100"),
    ],
)
def test_obfuscated_pii_is_detected_at_original_offsets(kind, written):
    text = f"😀 ﬁve\u200b or two words, {written}, then more"
    start = text.index(written)
    assert (kind, start, start + len(written), True) in find_pii_spans(text)
    assert mask_text(text) == text.replace(written, f"<{kind.upper()}>")


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org now",
        "She worked at the dot com",
        "one or two plus 3 at noon. Un, dos, tres",
        "Привет",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_pii_spans(text) == []


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    assert [
        find_pii_spans(fragment * 200_000)
        for fragment in ("a", "1", "1 ", "@", "+1", "a at ")
    ] == [[]] * 6
    assert time.process_time() - start_time < 20


def test_detects_and_masks_pii_in_every_row(spark):
    rows = edge_case_rows("jo@example.org")
    detected_df = find_personal_data(make_documents_df(spark, rows))
    masked_df = mask_personal_data(make_documents_df(spark, rows))
    span_texts = [
        (row.doc_id, [row.text[span.start : span.end] for span in row.spans])
        for row in detected_df.collect()
    ]
    assert sort_rows(span_texts) == sort_rows(
        (doc_id, re.findall("jo@example.org", text or "")) for doc_id, text in rows
    )
    assert sort_rows(masked_df.select("doc_id", "text").collect()) == sort_rows(
        (doc_id, text and text.replace("jo@example.org", "<EMAIL>"))
        for doc_id, text in rows
    )
    assert_extra_columns_kept(detected_df, "spans")
    assert_extra_columns_kept(masked_df)


def test_handles_empty_input(spark):
    assert (
        find_personal_data(make_documents_df(spark, [])).collect()
        == mask_personal_data(make_documents_df(spark, [])).collect()
        == []
    )
