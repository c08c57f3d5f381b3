"""Finding credentials in texts, source code and configuration.

Three patterns find credentials by their form. Beside them, assignments are
read as pairs of a name and what it is given: quoted or bare literals, other
names, and these joined by ``+``. Constants are followed from name to name, and
a literal that reaches a name such as ``db_password`` is reported if it looks
like a credential, whatever the name it was first given to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import documents, whole_text

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_TARGET = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?[ \t]*+(?:=>|:=|=(?!=)|:(?!:))[ \t]*+""", re.ASCII)
# A bare literal ends before an equals sign that gives a value, so that each stretch of a text is read once.
_TERM = re.compile(
    r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|\$?\{?([\w./+-]++(?:={1,2}(?![\w./+=-]))?)\}?""", re.ASCII
)
_JOIN = re.compile(r"[ \t]*+\+[ \t]*+")

# How far a name says that its value is secret.
_SENSITIVE = {
    1.0: ("password", "passwd", "passphrase", "secret", "token", "apikey", "privatekey", "accesskey", "credential"),
    0.6: ("pwd", "auth", "key", "signature", "salt", "session"),
}
_PLACEHOLDER = re.compile(r"example|changeme|placeholder|your|xxx|\*\*\*|^(?:true|false|null|none)$", re.IGNORECASE)
_WORD_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ENOUGH = 0.3
_PLAIN_WORDS = 0.35  # what plain words count beside random characters
_STRONG_BITS = 64


def _sensitivity(name: str) -> float:
    plain = re.sub(r"[^a-z]", "", name.lower())
    return next((weight for weight, words in _SENSITIVE.items() if any(w in plain for w in words)), 0.0)


def _strength(literal: str) -> float:
    """From 0 to 1: how much information a literal holds; less for plain words, 0 for placeholders."""
    size = len(literal)
    if size < 6 or _PLACEHOLDER.search(literal):
        return 0.0
    bits = sum(n * log2(size / n) for n in Counter(literal).values())
    plain = not any(c.isdigit() for c in literal) and size >= 3 * len(_WORD_PART.findall(literal))
    return min(1.0, bits / _STRONG_BITS) * (_PLAIN_WORDS if plain else 1.0)


def _literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name."""
    values: dict[str, list] = {}  # name: literal spans and the values of other names
    reached: dict[int, float] = {}
    for target in _TARGET.finditer(text):
        value, at = [], target.end()
        while term := _TERM.match(text, at):
            group = term.lastindex or 3
            known = values.get(term[3]) if group == 3 else None
            value.append(known if known is not None else term.span(group))
            if not (more := _JOIN.match(text, term.end())):
                break
            at = more.end()
        values[target[1]] = value
        if weight := _sensitivity(target[1]):
            waiting = [value]
            while waiting:
                item = waiting.pop()
                if isinstance(item, tuple):
                    if weight * _strength(text[item[0] : item[1]]) >= _ENOUGH:
                        yield item
                elif reached.get(id(item), 0.0) < weight:
                    reached[id(item)] = weight
                    waiting += item
        reached.setdefault(id(value), 0.0)
        values.setdefault("", []).append(value)  # keeps every value alive, so that its id stays its own


def secrets(text: str) -> list[str]:
    """All spans of one text as ``kind:start:end``, in code points, ordered by start and kind."""
    found = set()
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found |= {(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6}
    if "AKIA" in text:
        found |= {(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)}
    found |= {(m.start(), 2, m.end()) for m in _HEX.finditer(text)}
    if "=" in text or ":" in text:
        found |= {(start, 3, end) for start, end in _literals(text)}
    return [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found)]


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; spans is an array of ``kind:start:end``.

    Kinds are assign, access, hex and literal; ends are exclusive. Null texts
    count as empty and give an empty array. One row per input row.
    """

    @F.pandas_udf("array<string>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([secrets(t) for t in batch], dtype=object)

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), find(whole_text(docs)).alias("spans"))


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda span: span.startswith(kind + ":"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in all stored documents."""
    base = F.filter("spans", lambda span: ~span.startswith("literal:"))
    return secret_spans(documents(spark, root)).select(
        "doc_id",
        *(F.size(_of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
    )
