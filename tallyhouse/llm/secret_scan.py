"""Detect and redact credentials, using a trigram index to prefilter texts for regex matching.

The index is sharded by document: each task indexes the block it has just read, so neither texts nor
postings are shuffled, and a trigram that appears in every document cannot cause skew. A rule's
regex runs only on the candidates returned by its trigram query. A rule with no required trigrams,
such as a plain run of hex digits, falls back to a full scan.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.text import quoted
from tallyhouse.llm.blocks import BlockFunction, map_blocks, text_or_empty
from tallyhouse.llm.trigrams import TrigramIndex, build_trigram_query


class Finding(NamedTuple):
    """The spans of a match and its secret, as zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


@dataclass(frozen=True)
class SecretRule:
    """An ASCII-mode regex whose capture group ``secret`` needs ``min_length`` or more characters."""

    kind: str
    pattern: str
    secret: int = 0
    min_length: int = 1

    def find(self, text: str) -> Iterator[Finding]:
        """Yield the leftmost non-overlapping matches, skipping those whose secret is too short."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.secret)
            if end - start >= self.min_length:
                yield Finding(self.kind, *match.span(), start, end)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Separator between private key lines: whitespace, or an escaped newline as in JSON and source code.
_WHITESPACE_PATTERN = r"(?:\s|\\[rn])"
# Documented formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        rf"(?:{_WHITESPACE_PATTERN}+(?:(?:Proc-Type|DEK-Info): [\w,-]+|[A-Za-z0-9+/=]{{16,}}))*"
        rf"(?:(?:{_WHITESPACE_PATTERN}+[A-Za-z0-9+/=]{{1,15}})?{_WHITESPACE_PATTERN}*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer ([\w.~+/-]{20,}=*)", secret=1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", secret=1),
)

_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        [("kind", pa.string()), *((name, pa.int32()) for name in Finding._fields[1:])]
    )
)
_FINDINGS_DDL = (
    "array<struct<kind string, start int, end int, secret_start int, secret_end int>>"
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` and each row's ``findings``, sorted by start, then rule order.

    Findings from different rules may overlap. Null and empty texts have no findings, and long texts
    are not truncated. Null ids and duplicate rows are preserved, other columns are ignored, and
    empty input yields empty output.
    """

    def make_block_fn() -> BlockFunction:
        scan = _make_scanner(rules)
        return lambda texts: [pa.array(scan(texts), _FINDINGS_ARROW_TYPE)]

    return map_blocks(
        docs,
        text_or_empty(),
        make_block_fn,
        f"findings {_FINDINGS_DDL}",
        passthrough_cols,
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns of ``docs``.

    Overlapping or adjacent secrets share one mask. Null texts and texts without secrets are
    unchanged.
    """

    def make_block_fn() -> BlockFunction:
        scan = _make_scanner(rules)

        def redact(texts: pa.Array) -> list[pa.Array]:
            scan_results = zip(texts.to_pylist(), scan(texts.fill_null("")))
            masked = [
                _mask_findings(text, findings, mask) if findings else text
                for text, findings in scan_results
            ]
            return [pa.array(masked, texts.type)]

        return redact

    redacted = map_blocks(docs, col("text"), make_block_fn, "text string", docs.columns)
    return redacted.select(*map(quoted, docs.columns))


def _make_scanner(
    rules: Sequence[SecretRule],
) -> Callable[[pa.Array], list[list[Finding]]]:
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    index = TrigramIndex(queries)

    def scan(texts: pa.Array) -> list[list[Finding]]:
        index.load(texts)
        findings_by_row: list[list[Finding]] = [[] for _ in range(len(texts))]
        for rule, query in zip(rules, queries):
            for row in index.candidates(query):
                findings_by_row[row] += rule.find(texts[row].as_py())
        return [
            sorted(findings, key=lambda finding: finding.start)
            for findings in findings_by_row
        ]

    return scan


def _mask_findings(text: str, findings: Sequence[Finding], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.secret_end) for finding in findings
    ):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])
