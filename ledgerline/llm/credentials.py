"""Secrets in texts, and credentials whose parts only together give them away.

Some strings are secrets by their own form: a password that is assigned, an access key id, a
long run of hex digits.  Others are weak candidates: a login name, an opaque string or an
address means nothing alone.  A text is cut into scopes at its blank lines.  Within a scope the
parts, widened by a reach, are interval-joined: a login name counts once a secret is near, an
opaque string once an access identifier is near, an address once both are.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"
#: Kind, role, pattern, group whose length counts, least length.  These count wherever they are.
STRONG = [
    ("assign", SECRET, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", IDENTIFIER, re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", SECRET, re.compile(r"[0-9a-f]+"), 0, 24),
]
#: These count only beside parts that complete them.
WEAK = [
    ("login", IDENTIFIER, re.compile(r"""\b(user(?:name)?|login|client_?id|account)["']?[ \t]*[:=][ \t]*["']?([\w.@+-]+)""", re.I | re.A), 2, 3),
    ("opaque", SECRET, re.compile(r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}"), 0, 32),
    ("endpoint", ENDPOINT, re.compile(r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|\b(?:host|endpoint|server)["']?[ \t]*[:=][ \t]*["']?[\w.:-]+""", re.I | re.A), 0, 6),
]
NEEDS = {IDENTIFIER: (SECRET,), SECRET: (IDENTIFIER,), ENDPOINT: (IDENTIFIER, SECRET)}
KINDS = [kind for kind, *_ in STRONG + WEAK]
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")
#: Characters between two parts that may still belong to one credential.
REACH = 300

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
CREDENTIAL = pa.struct([(SECRET, SPAN), (IDENTIFIER, SPAN), (ENDPOINT, SPAN)])
SPAN_DDL = "struct<kind string, start long, end long>"
RESULT_DDL = f"doc_id long, spans array<{SPAN_DDL}>, credentials array<struct<secret {SPAN_DDL}, identifier {SPAN_DDL}, endpoint {SPAN_DDL}>>"

Span = tuple[str, int, int]


def matches(text: str, kinds: list) -> list[tuple[str, Span]]:
    """(role, span) of every match that is long enough."""
    return [(role, (kind, m.start(), m.end())) for kind, role, pattern, group, least in kinds for m in pattern.finditer(text) if len(m[group]) >= least]


class Side:
    """The parts of one role in one scope, ordered so that the nearest one to any span is found by bisection."""

    def __init__(self, spans: list[Span]):
        self.spans = sorted(spans, key=lambda s: s[1])
        self.starts = [s[1] for s in self.spans]
        self.furthest = list(accumulate(self.spans, lambda a, b: b if b[2] > a[2] else a))  # the latest end so far

    def nearest(self, span: Span, reach: int) -> Span | None:
        """The part with the fewest characters between it and ``span``, ties to the earlier one; None beyond ``reach``."""
        at = bisect_right(self.starts, span[1])
        near = [(max(0, span[1] - s[2]), s) for s in self.furthest[max(at - 1, 0):at]] + [(max(0, s[1] - span[2]), s) for s in self.spans[at:at + 1]]
        gap, found = min(near, key=lambda pair: pair[0], default=(reach + 1, None))
        return found if gap <= reach else None


def link(parts: list[tuple[str, Span, bool]], reach: int) -> tuple[list[Span], list[tuple[Span, Span | None, Span | None]]]:
    """What to report of one scope's parts (role, span, weak), and for each reported secret what completes it."""
    sides = {role: Side([span for r, span, _ in parts if r == role]) for role in NEEDS}
    kept = [(role, span) for role, span, weak in parts if not weak or all(sides[other].nearest(span, reach) for other in NEEDS[role])]
    joined = [(span, sides[IDENTIFIER].nearest(span, reach), sides[ENDPOINT].nearest(span, reach)) for role, span in kept if role == SECRET]
    return [span for _, span in kept], [c for c in joined if c[1]]


def credentials_in(text: str | None, reach: int = REACH) -> tuple[list[Span], list[tuple[Span, Span | None, Span | None]]]:
    """All spans to report in a text, by start and kind, and the credentials that they make up."""
    if not text:
        return [], []
    strong, weak = matches(text, STRONG), matches(text, WEAK)
    if not weak and len(strong) < 2:
        return [span for _, span in strong], []
    told = Side([span for _, span in strong])
    # A name or string that lies in a secret found above is reported already.
    weak = [(role, s) for role, s in weak if role == ENDPOINT or not ((n := told.nearest(s, 0)) and n[1] < s[2] and s[1] < n[2])]
    ends = [m.end() for m in BLANK_LINE.finditer(text)]
    scopes: dict[int, list] = {}
    for found, is_weak in ((strong, False), (weak, True)):
        for role, span in found:
            scopes.setdefault(bisect_right(ends, span[1]), []).append((role, span, is_weak))
    spans, credentials = [], []
    for _, parts in sorted(scopes.items()):
        reported, joined = link(parts, reach)
        spans += reported
        credentials += joined
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))), sorted(credentials, key=lambda c: (c[0][1], KINDS.index(c[0][0])))


def find_credentials(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``doc_id``, ``spans`` (kind, start, end in characters, end exclusive) and ``credentials`` of each row of ``docs``.

    ``spans`` come by start, then by kind in the order of ``KINDS``.  ``credentials`` has one
    entry per secret with an access identifier within ``reach`` characters of the same scope,
    with the nearest identifier and, if there is one, the nearest endpoint.  Null and empty texts
    give empty lists; repeated rows are searched each for itself; an empty table gives an
    empty result; columns other than ``doc_id`` and ``text`` are not used.
    """

    def as_span(span):
        return span and dict(zip(("kind", "start", "end"), span, strict=True))

    def search(batches):
        for batch in batches:
            found = [credentials_in(text, reach) for text in batch.column(1).to_pylist()]
            spans = [[as_span(s) for s in spans] for spans, _ in found]
            credentials = [[dict(zip((SECRET, IDENTIFIER, ENDPOINT), map(as_span, c), strict=True)) for c in joined] for _, joined in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(SPAN)), pa.array(credentials, pa.list_(CREDENTIAL))], names=["doc_id", "spans", "credentials"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, RESULT_DDL)
