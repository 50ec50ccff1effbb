"""Secrets in texts: assignment-aware lexing next to fixed credential patterns.

The lexer reads a text as source or configuration code. Around every ``=``,
``:``, ``:=`` or ``=>`` it takes the name before (past a type, as in
``password: str = ``) and the expression after it: quoted literals with any
prefix or quotes, in brackets or on the next line too, and bare words, all joined
by ``+`` or by standing side by side. A bare word is the value of an earlier
constant of that name; built like a name in code, or called, it is no literal.
Attributes that go in pairs (``key="Password" value="..."``) and elements
(``<password>...</password>``) name their values as well.

Constants are propagated, so in ``a = "x81k"; password = a + "q77p"`` both
literals are found. A literal counts as a secret when the sensitivity of the
name it reaches times the literal's own randomness is high enough.

Fixed patterns find what needs no such context: well-known names with a long
value (``assign``), access key ids (``access``) and long hexadecimal strings
(``hex``). Literals found by the lexer are of kind ``literal``.

Masking leaves alone what a fixed pattern took for a value but is a name in code,
as in ``token = self.next_token()``.

Null texts count as empty and hold nothing. Repeated rows each get their own
result. Extra columns are kept by :func:`mask_secrets` and ignored otherwise.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.tables import load

KINDS = ("assign", "access", "hex", "literal")
MASK = "[secret]"

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

OPERATOR = re.compile(r"=>|:=|(?<![=!<>:])=(?![=>])|(?<!:):(?![:/=])")
STRING = r"""([A-Za-z]{0,2})(?:\"{3}(.*?)\"{3}|'{3}(.*?)'{3}|"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|`([^`]*)`)"""
# A literal may follow after brackets or a line break, in which case more of them may do so too.
QUOTED = re.compile(r"[ \t]*(\\?\r?\n[ \t]*)?([(\[]\s*)*" + STRING, re.DOTALL)
BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>+]+""")
BLANKS = re.compile(r"[ \t]*")
# What a plus sign may join to an expression: a bare word here ends before an operator.
JOINED = re.compile(r"""[ \t]*\+\s*(?:%s|([^\s"'`,;(){}\[\]<>+=:]+))""" % STRING, re.DOTALL)
BESIDE = re.compile(r"[ \t]*" + STRING, re.DOTALL)
BESIDE_IN_BRACKETS = re.compile(r"\s*" + STRING, re.DOTALL)
TYPE = re.compile(r"[\w\s.&'|<>\[\],?*]+")
TYPE_WORDS = {"string", "str", "bytes", "text", "byte"}  # some languages put the type after the name
ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*)>\s*([^<>\s]+)\s*</")
NAMING, VALUED = {"key", "name", "id"}, {"value", "val", "content"}  # attributes that go in pairs
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

CODE_NAME = re.compile(r"[$@&*]*[A-Za-z_]\w*(?:(?:\.|->|::)[A-Za-z_]\w*)*")

# How strongly a word within a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "auth": 0.7, "private": 0.6, "key": 0.6,
}
# Values that stand in for a secret in examples.
PLACEHOLDER = re.compile(r"(?i)x{4,}|\*{3,}|\.{3}|your|example|changeme|placeholder|redacted|<|\$\{|\{\{|%[sdr(]|^[0-9.]+$")

BORDER = 10  # characters of a placeholder that may stand on one side of a plus sign
ENOUGH_BITS = 40
MOST_COUNTED = 1 << 40  # a constant may be doubled over and over


def name_sensitivity(name: str) -> float:
    words = {w.lower() for w in NAME_WORD.findall(name)}
    return max((SENSITIVE.get(w, 0.0) for w in words), default=0.0)


@dataclass(eq=False, slots=True)
class Value:
    """A literal, or what is joined from several, with all that its strength depends on."""

    parts: list[Value] | tuple[int, int]  # of a literal, its span
    counts: Counter  # of characters; no more are added once ``bits`` reach ENOUGH_BITS
    bits: float
    flawed: bool  # holds a blank or stands in for a secret
    plain: bool  # only letters, or built like a name
    ends: str  # the whole value if short, else both ends
    reported: bool = False

    def strength(self) -> float:
        """0 to 1: entropy of the characters over 40 bits, halved for plain values."""
        if self.flawed or sum(self.counts.values()) < 8:
            return 0.0
        return min(1.0, self.bits / ENOUGH_BITS) * (0.5 if self.plain else 1.0)

    def report(self, found: set[tuple[int, int]]) -> None:
        """Add the spans of all literals in it, each value once."""
        left = [self]
        while left:
            value = left.pop()
            if not value.reported:
                value.reported = True
                if isinstance(value.parts, tuple):
                    if value.parts[0] < value.parts[1]:
                        found.add(value.parts)
                else:
                    left += value.parts


def _entropy(counts: Counter) -> float:
    n = sum(counts.values())
    return -sum(c * math.log2(c / n) for c in counts.values())


def _ends(text: str) -> str:
    return text if len(text) <= 2 * BORDER else f"{text[:BORDER]}\0{text[-BORDER:]}"


def literal(text: str, span: tuple[int, int]) -> Value:
    value = text[slice(*span)]
    flawed = bool(PLACEHOLDER.search(value)) or any(c.isspace() for c in value)
    counts = Counter() if flawed else Counter(value)
    plain = not value or value.isalpha() or like_a_name(text, *span)
    return Value(span, counts, _entropy(counts), flawed, plain, _ends(value))


def joined(parts: list[Value]) -> Value:
    """One value of several, at a cost that does not depend on how long these are."""
    ends = "".join(p.ends for p in parts)
    flawed = any(p.flawed for p in parts) or bool(PLACEHOLDER.search(ends))
    most = max(parts, key=lambda p: p.bits)
    counts, bits = most.counts, most.bits
    if bits < ENOUGH_BITS and not flawed:
        counts = Counter()
        for part in parts:
            counts.update(part.counts)
        counts = Counter({c: min(n, MOST_COUNTED) for c, n in counts.items()})
        bits = _entropy(counts)
    return Value(parts, counts, bits, flawed, all(p.plain for p in parts), _ends(ends))


def like_a_name(text: str, start: int, end: int) -> bool:
    """Whether a word is built like a name in code: of whole words, with one number at most."""
    name = CODE_NAME.match(text, start)
    if not name or name.end() != end:
        return False
    parts = NAME_WORD.findall(name[0])
    return len(re.findall("[0-9]+", name[0])) < 2 and sum(map(len, parts)) >= 2.5 * len(parts)


def _name_before(text: str, at: int, floor: int) -> tuple[str, int]:
    """The name that ends before ``at``, and where it starts."""
    end = at
    while end > floor and text[end - 1] in " \t\"'[]?+":
        end -= 1
    start = end
    while start > floor and (text[start - 1].isalnum() or text[start - 1] in "_-."):
        start -= 1
    if text[start:end] in TYPE_WORDS and start > floor and text[start - 1] == " ":
        return _name_before(text, start, floor)
    return text[start:end], start


def _literals(text: str, at: int) -> tuple[list[tuple[int, int]], int, bool]:
    """Spans of the quoted literals that start an expression, where they end, and whether one is a template."""
    first = QUOTED.match(text, at)
    if not first:
        return [], at, False
    beside = BESIDE_IN_BRACKETS if first[2] else BESIDE
    spans, end, template = [first.span(first.lastindex)], first.end(), "f" in first[3].lower() and "{" in first[first.lastindex]
    while more := beside.match(text, end):
        spans.append(more.span(more.lastindex))
        end, template = more.end(), template or "f" in more[1].lower() and "{" in more[more.lastindex]
    return spans, end, template


def assigned_secrets(text: str, threshold: float = 0.5) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants.

    Assignments within a literal that was found are not looked at again.
    """
    constants: dict[str, Value | tuple[int, int]] = {}  # single literals as spans until their value is needed
    literals: dict[tuple[int, int], Value] = {}

    def value_of(part: Value | tuple[int, int]) -> Value:
        if isinstance(part, Value):
            return part
        if part not in literals:
            literals[part] = literal(text, part)
        return literals[part]

    found: set[tuple[int, int]] = set()
    longest = done = word_end = found_end = 0
    typed = paired = None  # the name before the last colon; the value of the last naming attribute, and its end
    for op in OPERATOR.finditer(text):
        if op.start() < found_end:
            continue
        name, _ = _name_before(text, op.start(), done)
        if typed and op[0] == "=" and TYPE.fullmatch(text, done, op.start()) and "\n" not in text[done : op.start()]:
            name = typed
        typed = name if op[0] == ":" else None
        done = op.end()
        if not name:
            continue
        parts, end, template = _literals(text, done)
        if not parts:
            at = BLANKS.match(text, done).end()
            if at >= word_end:  # else still within the word that an earlier operator met
                word = BARE.match(text, at)
                word_end = word.end() if word else at
            if at == word_end:
                continue
            known = constants.get(text[at:word_end]) if word_end - at <= longest else None
            if not known and (text[word_end : word_end + 1] in ("(", "[") or like_a_name(text, at, word_end)):
                if name.lower() in NAMING:
                    paired = text[at:word_end], word_end
                continue
            parts, end = [known or (at, word_end)], word_end
        while more := JOINED.match(text, end):
            word = more[7]
            if word and word not in constants and like_a_name(text, *more.span(7)):
                break
            parts.append(constants.get(word) or more.span(7) if word else more.span(more.lastindex))
            end = more.end()
        kind = name.lower()
        if kind in NAMING and len(parts) == 1 and isinstance(parts[0], tuple):
            paired = text[slice(*parts[0])], end
        elif kind in VALUED and paired:
            if not re.search("[<>{}]", text[paired[1] : op.start()]):
                name = paired[0]
            paired = None
        value = constants[name] = parts[0] if len(parts) == 1 else joined([*map(value_of, dict.fromkeys(parts))])
        longest = max(longest, len(name))
        weight = 0.0 if template else name_sensitivity(name)
        if weight:
            value = value_of(value)
            if weight * value.strength() >= threshold:
                value.report(found)
                found_end = end
    for element in ELEMENT.finditer(text) if "</" in text else ():
        if name_sensitivity(element[1]) * literal(text, element.span(2)).strength() >= threshold:
            found.add(element.span(2))
    return sorted(found)


def names_code(text: str, start: int, end: int) -> bool:
    """Whether the unquoted value of an assignment is a name in code, not a setting."""
    if text[start - 1] in "\"'":
        return False
    if text[end : end + 1] in ("(", "["):
        return True
    alone = text[end : end + 1] in ("", "\n", "\r") and text[start - 1] in "=:"  # as in a file of settings
    return like_a_name(text, start, end) and not (alone and text[start:end].isalnum())


def find_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, kind number, end, start of the secret value)`` of every finding, in order."""
    found = [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        found += [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
        found += [(a, 3, b, a) for a, b in assigned_secrets(text)]
    return sorted(found)


def _digest(found) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in found)


def secret_spans(text: Column) -> Column:
    """A struct of counts by kind and of spans: those of fixed patterns, and all."""
    counts = [f"n_{kind}" for kind in KINDS]
    shape = pa.struct([(c, pa.int64()) for c in counts] + [("base_spans", pa.string()), ("spans", pa.string())])

    @F.arrow_udf(f"struct<{','.join(f'{c}:bigint' for c in counts)},base_spans:string,spans:string>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            found = find_secrets(value or "")
            kinds = Counter(k for _, k, _, _ in found)
            spans = _digest(x for x in found if x[1] < 3), _digest(found)
            rows.append(dict(zip(shape.names, [*(kinds[i] for i in range(len(KINDS))), *spans])))
        return pa.array(rows, shape)

    return scan(text)


def mask(text: str) -> str:
    """The text with every secret value replaced by a fixed marker."""
    out, done = [], 0
    values = ((v, b) for _, kind, b, v in find_secrets(text) if kind or not names_code(text, v, b))
    for start, end in sorted(values):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; null texts stay null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask(t) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text, masked(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and spans (code points, end exclusive)."""
    found = load(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("s"))
    return found.select(
        "doc_id", "s.n_assign", "s.n_access", "s.n_hex",
        F.sha2(F.col("s.base_spans"), 256).alias("base_sha256"), "s.spans", "s.n_literal",
    )
