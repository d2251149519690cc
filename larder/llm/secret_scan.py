"""Secret scan: fixed patterns plus literals that source or configuration assigns to sensitive names.

The lexer reads every assignment of a text (``name = "literal"``,
``name: type = "literal"``, ``"name": value``, ``name := other``) into
name-literal pairs. A name that is
assigned another name takes over its literals, so a constant is found where
it ends up: in ``K = "..."`` followed by ``password = K``, the literal of
``K`` is scored as a password. A literal's score is the weight of its target
name times how random the literal looks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "named")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

OPERATOR = re.compile(r"(?<![=!<>:+*/-])(?::=|=>|=(?![=~])|:(?![:/]))")
#: The name before an operator, read backwards: quoted, or an identifier with its path.
TARGET = re.compile(r"""\n?[ \t]*(?:["']([\w .$-]{1,80})["']|([\w$.-]{0,79}[A-Za-z_$]))""")
TARGET_REACH = 100
#: A type with its arguments, nested once at most, such as ``Optional[str]``, ``&'static str`` or ``String?``.
TYPE = (
    r"(?:&[ \t]*(?:'\w+[ \t]+)?(?:mut[ \t]+)?)?[A-Za-z_][\w.]*(?:::[\w.]+)*"
    r"(?:\[[^][;\n]*(?:\[[^][;\n]*\][^][;\n]*)*\]|<[^<>;\n]*(?:<[^<>;\n]*>[^<>;\n]*)*>)*[?!]?"
)
#: The name before a type annotation that ends at the operator.
TYPED_TARGET = re.compile(rf"([A-Za-z_$][\w$.-]{{0,79}})[?!]?[ \t]*:[ \t]*{TYPE}(?:[ \t]*\|[ \t]*{TYPE})*[ \t]*$")
TYPED_REACH = 200
#: Types of texts. They are no constants, though a literal may follow them.
TEXT_TYPES = frozenset({"&str", "Any", "String", "String?", "any", "bytes", "str", "string"})
#: The value after an operator, or after "+": a quoted literal, or a name or bare literal.
VALUE = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|(?=([^\s"',;(){}\[\]])))""")
BARE_END = re.compile(r"""[\s"',;(){}\[\]]|\Z""")
JOINED = re.compile(r"[ \t]*\+")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

#: How strongly a word in a name says that its value is secret.
SENSITIVE = {
    "apikey": 1.0,
    "auth": 0.6,
    "bearer": 0.8,
    "credential": 0.9,
    "credentials": 0.9,
    "key": 0.6,
    "passphrase": 1.0,
    "passwd": 1.0,
    "password": 1.0,
    "private": 0.6,
    "pwd": 0.9,
    "secret": 1.0,
    "token": 0.9,
}
#: What stands for a value that is filled in elsewhere: a template field, a variable, asterisks, or plain words.
PLACEHOLDER = re.compile(
    r"""
    (?:(?:\$\{[^{}]*\}|\$\([^()]*\)|\{\{[^{}]*\}\}|\{[\w.]*\}|<[^<>]*>|%\([^()]*\)[a-z]|%[a-z_]+%)[-_.:/@]*)+
    | \$[a-z]*\d*(?:_[a-z]*\d*)*(?:(?:->|::|\.)[a-z]+\d*(?:_[a-z]*\d*)*)*
    | \*+
    | (?=.*(?:example|change|your|xxx|none|null|true|false))
      (?:(?:example|change|your|x|none|null|true|false|access|api|auth|client|enter|here|insert|key|me|my|passwd|password
        |please|replace|secret|the|this|token|user|value|with)[-_.]*)+
    """,
    re.IGNORECASE | re.VERBOSE,
)
#: Characters up to which a literal can be a placeholder.
LONGEST_PLACEHOLDER = 200
#: Bits of a literal from which it counts as fully random.
RANDOM_BITS = 40.0
LEAST_SCORE = 0.5


def name_weight(name: str) -> float:
    """Weight of the most telling word of ``name``."""
    return max((SENSITIVE.get(part.lower(), 0.0) for part in NAME_PART.findall(name)), default=0.0)


def literal_score(literal: str) -> float:
    """0 to 1: how much ``literal`` looks like a random string."""
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    if kinds < 2 or len(literal) < 8 or re.search(r"\s", literal):
        return 0.0
    if len(literal) <= LONGEST_PLACEHOLDER and PLACEHOLDER.fullmatch(literal):
        return 0.0
    bits = -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / RANDOM_BITS)


def span_score(text: str, start: int, end: int) -> float:
    """Score of the literal ``text[start:end]``, without reading very long ones again and again.

    More characters never make a literal less random, and unquoted ones hold no
    white space, so the first characters mostly settle it.
    """
    if end - start > LONGEST_PLACEHOLDER:
        if text[start - 1] in "\"'" and re.search(r"\s", text[start:end]):
            return 0.0
        if literal_score(text[start : start + LONGEST_PLACEHOLDER]) == 1.0:
            return 1.0
    return literal_score(text[start:end])


class Assignment:
    """The names that one operator gives a value to, its literals, and the earlier assignments it refers to."""

    __slots__ = ("weight", "literals", "sources")

    def __init__(self, names: list[str]) -> None:
        self.weight = max(map(name_weight, names))
        self.literals: list[tuple[int, int]] = []
        self.sources: list[Assignment] = []


def assignments(text: str) -> list[Assignment]:
    """Every assignment of ``text``, in order."""
    found: list[Assignment] = []
    constants: dict[str, Assignment] = {}
    bare_end = 0
    for operator in OPERATOR.finditer(text):
        names, end = [], operator.start()
        if target := TARGET.match(text[max(0, end - TARGET_REACH) : end][::-1]):
            names.append((target[1] or target[2])[::-1])
        line = max(0, end - TYPED_REACH, text.rfind("\n", max(0, end - TYPED_REACH), max(0, end - 1)) + 1)
        if operator[0] == "=" and ":" in text[line:end] and (typed := TYPED_TARGET.search(text, line, end)):
            # The name after the colon stays: it is no type in "if debug: password = ...".
            names.append(typed[1])
        if not names:
            continue
        at, made = operator.end(), Assignment(names)
        while value := VALUE.match(text, at):
            start, end = value.span(value.lastindex)
            if value.lastindex == 3:
                if start >= bare_end:  # else it ends where the bare literal around it does
                    bare_end = BARE_END.search(text, start).start()
                end = bare_end
            named = constants.get(text[start:end]) if value.lastindex == 3 and end - start <= TARGET_REACH else None
            if named:
                made.sources.append(named)
            else:
                made.literals.append((start, end))
            joined = JOINED.match(text, max(end, value.end()))
            if not joined:
                break
            at = joined.end()
        if made.literals or made.sources:
            constants |= {name: made for name in names if name not in TEXT_TYPES}
            found.append(made)
    return found


def literal_weights(text: str) -> dict[tuple[int, int], float]:
    """(start, end) of every literal, with the highest weight of the names that it reaches, directly or through others."""
    weights: dict[tuple[int, int], float] = {}
    # Names refer to earlier assignments only, so one pass from the end hands every weight on.
    for made in reversed(assignments(text)):
        for source in made.sources:
            source.weight = max(source.weight, made.weight)
        for literal in made.literals:
            weights[literal] = max(made.weight, weights.get(literal, 0.0))
    return weights


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the value) of every finding, by start and kind; ends are exclusive."""
    found = [("access", *m.span(), m.start()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [
            ("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_CHARS
        ]
        known = sorted((start, end) for _, start, end, _ in found)
        starts, reached = [start for start, _ in known], list(accumulate((end for _, end in known), max))

        def is_known(start: int, end: int) -> bool:
            before = bisect_right(starts, start)
            return before > 0 and reached[before - 1] >= end

        found += [
            ("named", start, end, start)
            for (start, end), weight in literal_weights(text).items()
            if weight >= LEAST_SCORE and not is_known(start, end) and weight * span_score(text, start, end) >= LEAST_SCORE
        ]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redacted(text: str, mark: str) -> str:
    """``text`` with the value of every finding replaced by ``mark``; overlapping values share one."""
    parts, at = [], 0
    for start, end in sorted((value, end) for _, _, end, value in find_secrets(text)):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column) -> Column:
    """Findings of ``text`` as an array of (kind, start, end) in code points; empty for NULL and empty texts."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(
            (
                [{"kind": kind, "start": start, "end": end} for kind, start, end, _ in find_secrets(x.as_py())]
                for x in texts
            ),
            pa.list_(kind),
        )

    return scan(F.coalesce(text, F.lit("")))


def redact_secrets(text: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret value replaced by ``mark``; NULL stays NULL, clean texts stay as they are."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array((None if (t := x.as_py()) is None else redacted(t, mark) for x in texts), pa.string())

    return redact(text)
