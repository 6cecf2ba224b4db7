"""Compare the trigram-indexed secret scan with a brute-force regex scan. All credentials here are fake."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenorbook.llm import secret_scan
from tenorbook.llm.secret_scan import (
    DEFAULT_RULES,
    find_candidates,
    scan_secrets,
    trigram_postings,
)
from tenorbook.llm.trigram_query import MATCH_ALL, TrigramQuery, trigram_query
from tests.comparing import physical_plan
from tests.llm.corpora import (
    assert_extra_columns_kept,
    make_documents_df,
    sort_rows,
    edge_case_rows,
)

FRAGMENTS = [
    *" :='\"\n😀İé",
    *"token PassWord passwd SECRET apikey api_key ſecret abc abcdef AKIA EXAMPLE1 0123456789ab".split(),
]
SECRET_EXAMPLES = [
    "-----BEGIN RSA PRIVATE KEY-----",
    f"ghp_{'X' * 36} xoxb-{'0-' * 6} sk_live_{'X' * 20} AIza{'X' * 35}",
    f"eyJ{'X' * 9}.eyJ{'X' * 9}.{'X' * 9} db://user:madeup@example.org",
]

PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", "é", r"\b"]),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.builds("(?:{}|{})".format, children, children),
        st.builds(
            "({}){}".format,
            children,
            st.sampled_from(["?", "*", "+", "{2}", "{2,}", "{4}"]),
        ),
    ),
    max_leaves=6,
)


def matches_query(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "b", "B", "abc", "cab", "é", " "]), max_size=8).map(
        "".join
    ),
)
def test_regex_matches_satisfy_trigram_query(pattern, text):
    for match in re.finditer(pattern, text):
        assert matches_query(trigram_query(pattern), match[0])


@pytest.mark.parametrize(
    "pattern",
    [r"[0-9a-f]{24,}", r"abc|\d+", r"(?:abc)?x", r"\p{Lu}abc", r"(?iu)secret"],
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_candidates_require_all_trigrams_of_an_alternative(spark):
    postings = trigram_postings(
        make_documents_df(
            spark, enumerate(["a TOKEN", "toke", "okenné tok", "AKIA", ""])
        )
    )
    candidates = find_candidates(
        postings, {7: trigram_query("token|secret"), 8: trigram_query("AKIA[A-Z]+")}
    ).collect()
    assert sorted((row.row_key[0], row.rules) for row in candidates) == [
        ("0", [7]),
        ("2", [7]),
        ("3", [8]),
    ]


def brute_force_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *SECRET_EXAMPLES,
        "token:token:abcdefg",
        "😀 secret=abcdef " * 5000,
        *(" " * (4090 + offset) + "token=abcdef" for offset in range(8)),
        *("".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)),
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(f'token = "{"0123456789ab" * 2}" AKIA{"EXAMPLE1" * 2}'),
    ]
    scanned_df = scan_secrets(make_documents_df(spark, rows))
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in scanned_df.collect()]
    assert sort_rows(actual) == sort_rows(
        (doc_id, brute_force_secret_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert_extra_columns_kept(scanned_df, "spans")
    assert not re.search("Python|Pandas|Arrow", physical_plan(scanned_df))


def test_prebuilt_index_is_reused_with_trigram_filter_pushdown(spark, monkeypatch):
    rows = [*enumerate(SECRET_EXAMPLES), *edge_case_rows("token=abcdef")]
    postings = trigram_postings(make_documents_df(spark, rows))
    monkeypatch.delattr(secret_scan, "trigram_postings")
    scanned_df = scan_secrets(make_documents_df(spark, rows), postings=postings)
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in scanned_df.collect()]
    assert sort_rows(actual) == sort_rows(
        (doc_id, brute_force_secret_spans(text)) for doc_id, text in rows
    )
    assert "PushedFilters: [In(trigram" in physical_plan(
        find_candidates(postings, {0: trigram_query("token")})
    )


def test_handles_empty_input_and_empty_rules(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []
    assert (
        scan_secrets(make_documents_df(spark, [(1, "token=abcdef")]), rules=[])
        .first()
        .spans
        == []
    )
