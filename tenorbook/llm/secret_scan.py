"""Finding credentials in a corpus through a trigram inverted index. It uses no Python in tasks.

Each rule's regular expression gives a Boolean query over trigrams. The postings answer these queries, and a rule is
then verified only on its candidates. A rule without mandatory trigrams is run on every text.
"""

import functools
import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tenorbook.llm.corpus import (
    row_key,
    store,
    unique_column_name,
    sanitized_text,
    join_annotations,
)
from tenorbook.llm.trigram_query import MATCH_ALL, TrigramQuery, trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the matches of `pattern`, in Java's syntax, whose `group` has at least `min_length` characters.

    Matches are taken from the left and do not overlap; one that is too short is dropped without a second try. The
    pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "github", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_login", r"://[^\s:/@]{1,256}:[^\s/@]{3,256}@"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES

_CHUNK_BYTES = 4096
_NO_SPANS = "array<struct<start: int, rule: int, end: int, kind: string>>"


def trigram_postings(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """The stored index: one row per `trigram` (three bytes of the lower-case text) and `row_key` that has it.

    With `trigrams`, only the postings of these are kept, which is all that a known set of rules reads.
    """
    texts = documents.select(
        row_key().alias("row_key"),
        lower(sanitized_text()).cast("binary").alias("bytes"),
    )
    # Chunks that overlap by two bytes keep the list of positions short, however long the text is.
    starts = sequence(
        lit(1), greatest(octet_length("bytes") - 2, lit(1)), lit(_CHUNK_BYTES)
    )
    pieces = transform(
        starts, lambda start: substring("bytes", start, _CHUNK_BYTES + 2)
    )
    chunks = texts.select("row_key", explode_outer(pieces).alias("chunk")).filter(
        octet_length("chunk") >= 3
    )
    positions = chunks.withColumn(
        "position", explode(sequence(lit(1), octet_length("chunk") - 2))
    )
    postings = positions.select(
        substring("chunk", "position", 3).cast("string").alias("trigram"), "row_key"
    )
    if trigrams is not None:
        postings = postings.filter(col("trigram").isin(sorted(trigrams)))
    return store(
        postings.distinct().sortWithinPartitions("trigram"), "trigram-postings"
    )


def _matches_query(query: TrigramQuery | str) -> Column:
    """An aggregate over a document's postings: whether it is in the query's intersections and unions."""
    if isinstance(query, str):
        return bool_or(col("trigram") == query)
    terms = [_matches_query(term) for term in sorted(query.terms, key=str)]
    return functools.reduce(operator.and_ if query.needs_all else operator.or_, terms)


def _collect_trigrams(queries: dict[int, TrigramQuery]) -> list[str]:
    return sorted(set().union(*(query.trigrams() for query in queries.values())))


def find_candidates(postings: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """For each `row_key` that satisfies some of the numbered queries, their numbers as `rules`."""
    satisfied = array_compact(
        array(
            *(when(_matches_query(query), number) for number, query in queries.items())
        )
    )
    asked_for = postings.filter(col("trigram").isin(_collect_trigrams(queries)))
    return (
        asked_for.groupBy("row_key")
        .agg(satisfied.alias("rules"))
        .filter(size("rules") > 0)
    )


def _prefix_sums(values: Column) -> Column:
    """The prefix sums of an array, by doubling strides, because appending to an array copies all of it."""

    def add_stride(sums: Column, stride: Column) -> Column:
        widened = transform(
            sums, lambda total, at: total + coalesce(get(sums, at - stride), lit(0))
        )
        return when(size(sums) > stride, widened).otherwise(sums)

    return aggregate(lit([2**power for power in range(31)]), values, add_stride)


def _find_rule_spans(text: Column, rule: SecretRule, number: int) -> Column:
    """Where a rule matches. The lengths of the matches and of the gaps between them add up to the positions."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def span(part: Column, end: Column) -> Column:
        fields = {
            "start": end - length(part["match"]),
            "rule": lit(number),
            "end": end,
            "kind": lit(rule.kind),
        }
        found = struct(*(column.alias(name) for name, column in fields.items()))
        return when(length(part["value"]) >= rule.min_length, found)

    def locate(matches: Column) -> Column:
        ends = _prefix_sums(
            transform(matches, lambda part: length(part["gap"]) + length(part["match"]))
        )
        return array_compact(zip_with(matches, ends, span))

    # Passing the parts through a lambda has them computed once.
    return transform(array(parts), locate)[0]


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add `spans`: the `kind`, `start` and exclusive `end`, in code points, of every match, by start and then by rule.

    A null or empty text has no spans. Every row gets the spans of its own text, also if its id is null or repeated.
    Other columns are kept, but one named `spans` is replaced.

    The documents' full `trigram_postings` serve any rules. Without `postings`, the trigrams of these rules are indexed.
    """
    queries = {number: trigram_query(rule.pattern) for number, rule in enumerate(rules)}
    indexed = {number: query for number, query in queries.items() if query != MATCH_ALL}
    column = unique_column_name(documents, "candidate_rules")
    if indexed:
        postings = (
            trigram_postings(documents, _collect_trigrams(indexed))
            if postings is None
            else postings
        )
        found = store(find_candidates(postings, indexed), "secret-candidates")
        documents = join_annotations(
            documents, found.withColumnRenamed("rules", column)
        )

    text = sanitized_text()
    nothing = array().cast(_NO_SPANS)
    verified = []
    for number, rule in enumerate(rules):
        is_candidate = (
            coalesce(array_contains(column, number), lit(False))
            if number in indexed
            else lit(True)
        )
        verified.append(
            when(
                is_candidate & text.rlike(rule.pattern),
                _find_rule_spans(text, rule, number),
            ).otherwise(nothing)
        )
    in_order = sort_array(concat(nothing, *verified))
    spans = transform(
        in_order,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return documents.withColumn("spans", spans).drop(column)
