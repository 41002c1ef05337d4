"""Text spans found by scanners: their wire form and order."""

from __future__ import annotations

import hashlib
from typing import NamedTuple


class Span(NamedTuple):
    """A stretch of text in code points, end exclusive."""

    kind: str
    start: int
    end: int


def joined(spans: list[Span], order: dict[str, int]) -> str:
    """``kind:start:end`` by start, then by the kinds' order, comma-joined."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, order[s.kind], s.end)))


def sha256_text(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(start < s.end and s.start < end for s in spans)
