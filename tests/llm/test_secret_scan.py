"""Secret scanning tests against a brute-force scan with every rule. All credentials are fake."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm import queries
from basketlens.llm.kernels.arrays import Ragged
from basketlens.llm.kernels.trigrams import MATCH_ALL, TrigramIndex, trigram_query
from basketlens.llm.secret_scan import RULES, find_secrets, redact_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    read_rows,
    sha256,
)

HEX_SECRET = "0123456789abcdef" * 2
ACCESS_KEY_PREFIX = "AKIA" + "X" * 12
SAMPLE_TOKENS = {
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "0" * 10,
    "stripe": "sk_test_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": ".".join(["eyJ" + "x" * 8] * 3),
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
}

regex_patterns = st.recursive(
    st.sampled_from(r"a b ab Aba é [ab] [^a] [a-c] . \w \b (?!a)".split()),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds("(?i:{})".format, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{2,5}", "{4}"]),
        ),
    ),
    max_leaves=7,
)


def find_candidates(pattern, texts):
    query = trigram_query(pattern)
    index = TrigramIndex(
        Ragged.of_bytes(pa.array(texts, pa.string())), query.trigrams()
    )
    return set(index.search(query).tolist())


def full_scan(text):
    spans = [
        (rule.kind, *match.span(0 if rule.kind == "assign" else rule.group))
        for rule in RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=400)
@given(
    regex_patterns, st.lists(st.text("abABé ", max_size=9), min_size=20, max_size=30)
)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    matching_ids = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_ids <= find_candidates(pattern, texts)


def test_trigram_index_prunes_candidates_unless_no_trigram_is_required():
    texts = ["a pass word", "my API_KEY", "took en", "secretive", "nothing"]
    assert find_candidates(RULES[0].pattern, texts) == {1, 3}
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_find_secrets_returns_code_point_offsets(spark):
    cases = {
        f'🌿é Token = "{HEX_SECRET}"': [("assign", HEX_SECRET), ("hex", HEX_SECRET)],
        f"'apikey':{ACCESS_KEY_PREFIX} {ACCESS_KEY_PREFIX[:-1]} {HEX_SECRET[1:]}": [
            ("assign", ACCESS_KEY_PREFIX),
            ("access", ACCESS_KEY_PREFIX),
        ],
        "passwd=1234567 PASSWORD : '12345678'": [("assign", "12345678")],
        "token: secret: swallowed_by_a_short_match": [],
        "to\u212aen=not_an_ascii_k token\t=no_tab_allowed": [],
        "db://app:hunter2@host": [("url_password", "hunter2")],
        "Bearer " + "x" * 20: [("bearer", "x" * 20)],
        " ".join(SAMPLE_TOKENS.values()): [*SAMPLE_TOKENS.items()],
        f"{make_random_text(150_000, 0)} {HEX_SECRET}": [("hex", HEX_SECRET)],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    rows = find_secrets(
        make_documents(spark, [*cases] * 2, ids=[None] * 2 * len(cases))
    ).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert [
            (kind, row.text[start:end]) for kind, start, end in row.secrets
        ] == cases[row.text]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs_df = make_documents(
        spark, [f'é token="x{HEX_SECRET}y", {ACCESS_KEY_PREFIX}.', *EDGE_CASE_TEXTS]
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = ['é token="[REDACTED]", [REDACTED].', *EDGE_CASE_TEXTS]
    assert [row.text for row in sorted(redacted_df.collect())] == expected
    assert not any(map(full_scan, expected))


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(redact_secrets(make_documents(spark, []))).collect() == []


def test_query_matches_full_scan(spark, larger_sample_dir):
    spans = {
        row["doc_id"]: full_scan(row["text"]) for row in read_rows(larger_sample_dir)
    }
    actual = queries.secret_scan(spark, larger_sample_dir).collect()
    assert len(actual) == len(spans) and any(spans.values())
    for doc_id, *values in actual:
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans[doc_id])
        assert values == [
            *map(serialized_spans.count, ("assign", "access", "hex")),
            sha256(serialized_spans),
            serialized_spans,
        ]


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    docs_df = make_documents(spark, [f'🌿 Token = "{HEX_SECRET}" password=short'])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:43,hex:11:43"
    actual = queries.secret_scan(spark, str(tmp_path)).first()
    assert actual[1:] == (1, 0, 1, sha256(serialized_spans), serialized_spans)
