"""Test secret scanning and that the trigram index never drops a match. All credentials are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import secret_spans
from tallyhouse.llm.secret_scan import RULES, redact_secrets, scan_secrets
from tallyhouse.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows, values

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
EXAMPLES = {
    "assign": "PassWord' : 'made-up-value'",
    "access": ACCESS,
    "hex": HEX,
    "private_key": f"-----BEGIN PRIVATE KEY-----\n{'X' * 64}\nXX==\n-----END PRIVATE KEY-----",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "stripe_key": "sk_live_" + "X" * 16,
    "google_key": "AIza" + "X" * 35,
    "jwt": ".".join(["eyJ" + "X" * 8] * 3),
    "bearer": "Bearer " + "X" * 20,
    "url_password": "https://user:madeup@example.com",
}

REGEX_TEMPLATES = (
    "{}{} ({}|{}) ({})?{} ({})+{} {}({})* ({}){{2,3}}{} (?i:{}){} (?!{}){}".split()
)
PATTERNS = st.recursive(
    st.sampled_from(
        ["abc", "b", "Ca", "é", "[ab]", "[^a]", "[a-c]", ".", r"\w", r"\b", "$", ""]
    ),
    lambda children: st.builds(
        str.format,
        st.sampled_from(REGEX_TEMPLATES),
        children,
        children,
    ),
    max_leaves=6,
)
TEXTS = st.lists(
    st.sampled_from(["abc", "a", "b", "Ca", "cA", "é", " "]), max_size=6
).map("".join)


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    index = TrigramIndex([query])
    index.load(pa.array(texts, pa.string()))
    return index.candidates(query).tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(PATTERNS, st.lists(TEXTS, max_size=12))
def test_every_matching_text_is_a_candidate(pattern, texts):
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_postings_are_intersected_per_document():
    texts = [
        "my TOKEN",
        "tok",
        "en",
        "token secret",
        "sec ret",
        "tok oke ken",
        "secret",
    ]
    assert candidates("token|secret", texts) == [0, 3, 5, 6]
    assert candidates("token.*secret", texts) == [3]


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n    ", " ", r"\n", r"\r\n"])
@pytest.mark.parametrize(
    "headers", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: DES-CBC,00FF", ""]]
)
@pytest.mark.parametrize("last_line", [[], ["XX=="]])
def test_matches_entire_private_key_across_formats(line_end, headers, last_line):
    begin, end = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    key = line_end.join([begin, *headers, "X" * 64, "Y" * 64, *last_line, end])
    (rule,) = (rule for rule in RULES if rule.kind == "private_key")
    text = f'"{key}" and more'
    assert candidates(rule.pattern, [text]) == [0]
    assert [text[hit.secret_start : hit.secret_end] for hit in rule.find(text)] == [key]


def test_findings_match_full_scan(spark):
    secret_texts = [f"😀 é {secret} tail" for secret in EXAMPLES.values()]
    rows = [
        *edge_case_rows(),
        *enumerate(
            [*secret_texts, " ".join(secret_texts), f"{LONG_TEXT} {ACCESS}"], 200
        ),
    ]
    actual = scan_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    for row, (doc_id, findings) in zip(rows, actual, strict=True):
        expected = [hit for rule in RULES for hit in rule.find(row[1] or "")]
        assert (doc_id, findings) == (
            row[0],
            sorted(expected, key=lambda hit: hit.start),
        )
    assert {hit.kind for row in actual for hit in row.findings} == {
        rule.kind for rule in RULES
    }
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_spans_match_hand_computed_offsets(spark, tmp_path):
    cases = {
        None: "",
        f'😀 token = "{HEX}"': "assign:2:43,hex:11:43",
        "token: token: abcdefg": "",
        "apikey=12345 API_KEY=123456": "assign:13:27",
        "ſecret=abcdefg": "",
        f"{ACCESS[:-1]} {ACCESS} {HEX[:23]}": "access:20:40",
    }
    documents(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(collect_rows(secret_spans(spark, str(tmp_path)))) == [
        (
            doc_id,
            *(spans.count(kind) for kind in ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, spans in enumerate(cases.values())
    ]


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        (f'😀 token = "{HEX}" and {ACCESS}.', '😀 token = "[SECRET]" and [SECRET].'),
        (ACCESS + HEX, "[SECRET]"),
        (f"key:\n{EXAMPLES['private_key']}\nend", "key:\n[SECRET]\nend"),
    ],
)
def test_redaction_masks_only_secrets(spark, text, masked):
    docs = with_conflicting_columns(documents(spark, [*edge_case_rows(), (500, text)]))
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert values(redacted_df.filter("doc_id = 500"), "text") == [masked]
    assert (collect_multiset(docs) - collect_multiset(redacted_df)).total() == 1
