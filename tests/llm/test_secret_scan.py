import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries
from martwright.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    find_secrets,
)
from martwright.llm.trigrams import MATCH_ALL, build_trigram_query, build_trigram_index
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_document_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted

RULES = BASE_RULES + FORMAT_RULES

# All credentials here are fake test values.
TEXTS = [
    '😀 é Password = \'example-value-1\' and API_KEY":"0123456789abcdef0123" end',
    "token=short secret:exactly12chr apikey=elevenchars",
    "token=secret = value-that-the-failed-match-cuts-off",
    "toKen\t= no-match-across-a-tab, toKen=kelvin-sign-is-no-k",
    "AKIA"
    + "X" * 13
    + " AKIA"
    + "X" * 14
    + " akia"
    + "X" * 16
    + " AKIAAKIA"
    + "0" * 16,
    "0" * 15 + " " + "0" * 16 + "g" + "f" * 17 + " " + "A" * 20,
    "-----BEGIN TEST PRIVATE KEY----- ghp_"
    + "x" * 36
    + " xoxb-"
    + "x" * 12
    + " sk_live_"
    + "x" * 24,
    "eyJxxxxxxxxx.eyJxxxxxxxxx.xxxxxxxxx https://user:example@example.org",
    "deadbeefdeadbeef " * 5000,
]


def brute_force_scan(text, rules=RULES):
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query, text):
    term_matches = (
        term in text.lower() if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_spans_match_full_scan(spark):
    results = find_secrets(
        with_conflicting_columns(
            make_documents_df(spark, make_document_rows(TEXTS) + EDGE_CASE_ROWS)
        )
    ).collect()
    assert len(results) == len(TEXTS) + len(EDGE_CASE_ROWS)
    assert all(row.secrets == brute_force_scan(row.text) for row in results)
    assert {span.kind for row in results for span in row.secrets} == {
        rule.kind for rule in RULES
    }
    by_id = {row.doc_id: row.secrets for row in results}
    assert [by_id[0], by_id[1], by_id[2]] == [
        [("assign", 4, 31), ("assign", 37, 67), ("hex", 47, 67)],
        [("assign", 12, 31)],
        [],
    ]
    assert_conflicting_columns_preserved(results)


def test_full_index_supports_new_rules_and_prefilters_documents(spark):
    docs = make_documents_df(spark, make_document_rows(["a Ticket-42", "nothing 7"]))
    rules = [SecretRule("t", r"Ticket-\d+"), SecretRule("n", r"\d")]
    postings = build_trigram_index(docs)
    assert collect_sorted(find_secrets(docs, rules, postings), "secrets.kind") == [
        (["n"],),
        (["t", "n", "n"],),
    ]
    incomplete_postings = postings.filter("trigram != 'ket'")
    assert collect_sorted(
        find_secrets(docs, rules, incomplete_postings), "secrets.kind"
    ) == [(["n"],), (["n", "n"],)]


def test_job_hashes_base_rule_spans_in_sample(spark, data_root):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for doc_id, text, _ in read_sample_rows(data_root, "sf0.01"):
        base_spans = brute_force_scan(text, BASE_RULES)
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialize_spans(base_spans).encode()).hexdigest(),
                serialize_spans(brute_force_scan(text)),
            )
        )
    assert collect_sorted(
        queries.secret_spans(spark, str(data_root / "sf0.01"))
    ) == sorted(expected)


def test_empty_table(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_only_rules_without_required_trigram_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert build_trigram_query("ab_?c|xyz").trigrams() == {"abc", "ab_", "b_c", "xyz"}
    for pattern in (
        "abc|d",
        "(abc)?",
        "a.c",
        "[^a]bc",
        r"\p{L}abc",
        "[a[b]]cd",
        r"\Qabc\E",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


regex_strategy = st.recursive(
    st.sampled_from(
        ["a", "bc", "abc", "Cab", "[ab]", "[a-c]", "[^a]", ".", r"\b", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{0}", "{1,3}", "{4}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    regex_strategy,
    st.lists(st.sampled_from(["a", "b", "c", " ", "abc", "Cab"]), max_size=8).map(
        "".join
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert all(
        matches_query(build_trigram_query(pattern), match[0])
        for match in re.finditer(pattern, text)
    )
