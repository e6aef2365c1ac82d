"""Credential detection and redaction, using a trigram index as a regex prefilter.

Each rule is compiled to a Boolean trigram query. The index is partitioned by document, as in code
search engines: each batch builds posting lists for the trigrams used by the rules, the queries
intersect those lists, and each regex runs only on the resulting candidates. Posting lists and texts
are therefore colocated in one task, so common trigrams do not become hot keys. A rule with no
required trigram runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.batches import map_texts
from basketlens.llm.kernels.arrays import Ragged
from basketlens.llm.kernels.trigrams import TrigramIndex, trigram_query


class Rule(NamedTuple):
    """A detection rule that captures ``group`` from each leftmost, non-overlapping regex match.

    Captures shorter than ``min_length`` are ignored. The reported span covers the group, or the
    entire match if ``whole_match`` is set. Patterns use Python regex syntax in ASCII mode.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    Rule("github", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer\x20+([\w.~+/-]{20,}=*)", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:[\sA-Za-z0-9+/=]*-----END [A-Z ]*PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{32,})*)",
    ),
)

RULES = BASE_RULES + FORMAT_RULES

# (kind, start, end)
_Span = tuple[str, int, int]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are 0-based code points, end exclusive. Secrets are sorted by start, then by rule order;
    matches from different rules may overlap. Null and empty texts have no secrets.

    Requires no shuffle. Duplicate rows and other columns are preserved, an existing ``secrets``
    column is overwritten, and empty input gives empty output.
    """
    scan = _build_scanner(rules)
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    secrets_col = map_texts(
        lambda texts: pa.array(scan(texts), spans_type),
        "text",
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.withColumn("secrets", secrets_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scan = _build_scanner(rules)

    def redact(texts):
        redacted = [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in zip(texts, scan(texts))
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", F.coalesce(map_texts(redact, "text", "string"), "text")
    )


def _build_scanner(rules: Sequence[Rule]) -> Callable[[pa.Array], list[list[_Span]]]:
    queries = [trigram_query(rule.pattern) for rule in rules]
    regexes = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    trigrams = set().union(*(query.trigrams() for query in queries))

    def scan(texts):
        index = TrigramIndex(Ragged.of_bytes(texts), trigrams)
        spans_by_row = [[] for _ in range(len(texts))]
        for rule, query, regex in zip(rules, queries, regexes):
            candidates = index.search(query)
            for row_idx, text in zip(candidates, texts.take(candidates).to_pylist()):
                for match in regex.finditer(text):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        span = match.span() if rule.whole_match else (start, end)
                        spans_by_row[row_idx].append((rule.kind, *span))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    return scan


def _mask_spans(text: str, spans: list[_Span], mask: str) -> str:
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join([*parts, text[position:]])
