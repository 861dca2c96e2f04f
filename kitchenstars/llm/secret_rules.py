"""Regex rules for secret detection: base rules always apply, and the model scores candidates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 24


class Rule(NamedTuple):
    """A rule that extracts the last group of each ``pattern`` match, if at least ``shortest`` long.

    ``hint`` is a prefilter regex that must match every text containing such a match. It is only an
    optimization. If ``whole`` is set, the span covers the full match, such as a key and its value.
    """

    pattern: str
    shortest: int
    hint: str | None = None
    whole: bool = False


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        shortest=12,
        whole=True,
    ),
    "access": Rule("AKIA[A-Z0-9]+", shortest=18),
    "hex": Rule("[0-9a-f]{16,}", shortest=16),
}
# Passwords in URLs, any config or header value, and long strings that are not plain words.
CANDIDATE_RULES = {
    "login": Rule(r"://[^\s/:@]+:([^\s/@]+)@", shortest=6),
    "value": Rule(
        r"""(?:[\w"'] ?[:=] ?|Bearer |Basic )["']?(?!/)((?:(?!@[\w-]+[.:/])[^\s"',;&])++)""",
        shortest=8,
        hint="[:=]|Bearer |Basic ",
    ),
    "opaque": Rule(
        r"(?<![\w+/.-])(?=[\w+/.-]{16})(?=[\w+/.-]*?(?:\d|[a-z][A-Z]))[\w+/.-]*\w=*",
        shortest=16,
        hint=r"\d|[a-z][A-Z]",
    ),
}
RULES = BASE_RULES | CANDIDATE_RULES


class Finding(NamedTuple):
    """A match: its 0-based, end-exclusive character span, trailing value and that value's context."""

    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str

    @property
    def value_span(self) -> slice:
        """The slice of the source text that contains the value."""
        return slice(self.end - len(self.value), self.end)


def find_all(texts: pa.Array) -> list[list[Finding]]:
    """Return the findings for each text, sorted by start offset and then by rule order.

    Candidates fully covered by a value from an earlier rule are skipped.
    """
    findings_by_row: list[list[Finding]] = [[] for _ in range(len(texts))]
    coverage_by_row: dict[int, np.ndarray] = {}
    for kind, rule in RULES.items():
        prefilter_mask = pc.match_substring_regex(texts, rule.hint or rule.pattern)
        for row in pc.indices_nonzero(prefilter_mask).to_pylist():
            text = texts[row].as_py()
            is_covered = coverage_by_row.setdefault(row, np.zeros(len(text), bool))
            for finding in _apply_rule(kind, rule, text):
                if kind in BASE_RULES or not is_covered[finding.value_span].all():
                    findings_by_row[row].append(finding)
                    is_covered[finding.value_span] = True
    return [
        sorted(findings, key=lambda finding: finding.start)
        for findings in findings_by_row
    ]


def _apply_rule(kind: str, rule: Rule, text: str) -> Iterator[Finding]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        start, end = match.span(match.re.groups)
        if end - start >= rule.shortest:
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            span_start = match.start() if rule.whole else start
            yield Finding(kind, span_start, end, before, text[start:end], after)
