"""Secrets in texts, found by regular expressions behind a trigram index.

Every rule's expression yields a Boolean query over trigrams that any match must
contain.  A task indexes its block of texts by those trigrams, combines the
postings as the query says, and runs the expression on the candidates only.  An
expression without mandatory trigrams is run on every text.  Postings live as
long as their block, so the index costs no shuffle and no disk.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import blocks
from ticklens.session import ship_package


class Rule(NamedTuple):
    """A kind of secret.  Matches count when ``measured`` (a group) has ``least`` characters or more."""

    kind: str
    pattern: str
    measured: int
    least: int


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: What stands between the lines of a key, also where it is quoted or its line ends are written as \\n.
_BREAK = r"""(?:[\s>"']|\\[nr])++"""
#: A key in PEM form with its body: through the END line, or without one over the header and base64 lines that follow.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):\x20?[^\s\\]++)*+(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+=*+)*+"
    rf"(?:(?<=[A-Za-z0-9+/]{{16}}){_BREAK}[A-Za-z0-9+/]++=*+(?=\s*?(?:[\r\n\\\"']|\Z)))?)"
)
#: Published token formats of common services.
SERVICE_RULES = (
    Rule("private_key", _PRIVATE_KEY, 0, 1),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
)
RULES = BASE_RULES + SERVICE_RULES

#: The most alternative strings that are followed before they are turned into trigrams.
_MOST_STRINGS = 64

#: A query is True (anything may match), a trigram, or ("and" | "or", operands).
Query = bool | str | tuple


def _combine(kind: str, parts: list[Query]) -> Query:
    """``and`` drops operands that are always true; ``or`` with such an operand is always true."""
    if kind == "or" and True in parts:
        return True
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    return (kind, tuple(parts)) if len(parts) > 1 else parts[0] if parts else True


def _of_strings(strings: set[str]) -> Query:
    """One of the strings occurs: all trigrams of the first, or all of the second, and so on."""
    return _combine("or", [_combine("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _node(op, value) -> tuple[set[str] | None, Query]:
    """The strings that a part of an expression can match if they are few, else what it must contain."""
    if op is ops.LITERAL:
        return {chr(value).lower()}, True
    if op is ops.IN and all(o is ops.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}, True
    if op is ops.SUBPATTERN:
        return _sequence(value[3])
    if op is ops.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in found):
            return set().union(*(strings for strings, _ in found)), True
        return None, _combine("or", [q if s is None else _of_strings(s) for s, q in found])
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, query = _sequence(inner)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, True
        return None, True if least == 0 else query if strings is None else _of_strings(strings)
    return ({""}, True) if op is ops.AT else (None, True)


def _sequence(nodes) -> tuple[set[str] | None, Query]:
    current, needed, exact = {""}, [], True
    for op, value in nodes:
        strings, query = _node(op, value)
        if strings is not None and len(current) * len(strings) <= _MOST_STRINGS:
            current = {a + b for a in current for b in strings}
            continue
        exact = False
        needed.append(_of_strings(current))
        current = {""} if strings is None else strings
        needed.append(query)
    if exact:
        return current, True
    return None, _combine("and", [*needed, _of_strings(current)])


def trigram_query(pattern: str) -> Query:
    """What every match of ``pattern`` contains, as a query over trigrams in lower case."""
    strings, query = _sequence(parser.parse(pattern, re.ASCII))
    return query if strings is None else _of_strings(strings)


def _trigrams(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(_trigrams, query[1]))
    return {query} if isinstance(query, str) else set()


def candidates(query: Query, postings: dict[str, np.ndarray], everything: np.ndarray) -> np.ndarray:
    """Positions of the texts that satisfy the query."""
    if query is True:
        return everything
    if isinstance(query, str):
        return postings[query]
    found = [candidates(part, postings, everything) for part in query[1]]
    merge = np.intersect1d if query[0] == "and" else np.union1d
    result = found[0]
    for more in found[1:]:
        result = merge(result, more)
    return result


def find_spans(texts: Sequence[str], rules: Sequence[Rule]) -> list[list[tuple[int, int, int]]]:
    """Per text, its (start, rule position, end) in order of start and then of the rules."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    lowered = [text.encode("utf-8", "surrogatepass").translate(blocks.LOWER) for text in texts]
    postings = {}
    for gram in set().union(*map(_trigrams, queries)):
        wanted = gram.encode()
        postings[gram] = np.fromiter((i for i, text in enumerate(lowered) if wanted in text), np.int64)
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for k, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        search = re.compile(rule.pattern, re.ASCII).finditer
        for i in candidates(query, postings, np.arange(len(texts))):
            spans[i] += [
                (m.start(), k, m.end()) for m in search(texts[i]) if m.end(rule.measured) - m.start(rule.measured) >= rule.least
            ]
    return [sorted(found) for found in spans]


_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, spans) of every row of ``docs``: an array of (kind, start, end) in code points, end exclusive.

    Matches of one kind do not overlap; those of different kinds may.  A null or
    empty text has no spans, and rows that repeat a doc_id each give a row.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rules = tuple(rules)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            spans = [
                [{"kind": rules[k].kind, "start": start, "end": end} for start, k, end in found]
                for first, last in blocks.blocks(texts, 4 * blocks.BLOCK_BYTES)
                for found in find_spans(texts[first:last], rules)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPAN)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scanned, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>"
    )


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mark``; overlapping spans get one mark.

    Texts without secrets, null texts and all other columns stay as they are.
    """
    ship_package(docs.sparkSession)
    rules = tuple(rules)
    place = docs.columns.index("text")

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            known = [text or "" for text in texts]
            for first, last in blocks.blocks(known, 4 * blocks.BLOCK_BYTES):
                for i, found in enumerate(find_spans(known[first:last], rules), first):
                    if found:
                        parts, end = [], 0
                        for start, _, stop in found:
                            if start >= end:
                                parts += [known[i][end:start], mark]
                            end = max(end, stop)
                        texts[i] = "".join(parts) + known[i][end:]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(redacted, docs.schema)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret spans of every document, with counts and digests of the basic kinds."""
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )
    base = F.filter("spans", lambda s: s.kind.isin([rule.kind for rule in BASE_RULES]))
    return found.select(
        "doc_id",
        *(of_kind(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
