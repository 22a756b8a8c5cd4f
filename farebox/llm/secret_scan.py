r"""Secret scan with a trigram index.

Each rule's regular expression is turned into alternatives of trigrams that any match must
contain.  A task indexes the texts it reads (trigram to the sorted list of texts holding
it, for trigrams that some rule asks for), intersects the lists of each alternative and
runs the expression only on the texts left.  Rules without mandatory trigrams, such as
runs of hexadecimal digits, are run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as node
from re import _parser

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.texts import LOWER, Texts, map_texts
from farebox.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` count if their group `measured` has `least` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    measured: int = 0
    flags: int = re.ASCII


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
)
BASE_KINDS = ("assign", "access", "hex")

# Alternatives, each a set of trigrams; one empty set means that any text may match.
Needs = frozenset[frozenset[bytes]]
ANY: Needs = frozenset([frozenset()])
MOST_ALTERNATIVES = 64


def _either(needs: Needs) -> Needs:
    return frozenset(x for x in needs if not any(y < x for y in needs))


def _both(a: Needs, b: Needs) -> Needs:
    if len(a) * len(b) > MOST_ALTERNATIVES:
        return min(a, b, key=len)  # asks for less, so no match is lost
    return _either(frozenset(x | y for x in a for y in b))


def _in_strings(strings: set[bytes]) -> Needs:
    return _either(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings))


def _analysed(parts: Sequence) -> tuple[set[bytes] | None, Needs]:
    """The lower-cased strings that the parts can match, if few, and the trigrams they need."""
    run, needs, whole = {b""}, ANY, True
    for kind, value in parts:
        strings, own = None, ANY
        if kind is node.LITERAL:
            strings = {chr(value).lower().encode()}
        elif kind is node.AT or kind in (node.ASSERT, node.ASSERT_NOT):
            strings = {b""}
        elif kind is node.IN and all(k is node.LITERAL for k, _ in value):
            strings = {chr(v).lower().encode() for _, v in value}
        elif kind is node.SUBPATTERN:
            strings, own = _analysed(value[3])
        elif kind is node.BRANCH:
            branches = [_analysed(branch) for branch in value[1]]
            strings = None if any(s is None for s, _ in branches) else set().union(*(s for s, _ in branches))
            own = _either(frozenset().union(*(n for _, n in branches)))
        elif kind in (node.MAX_REPEAT, node.MIN_REPEAT):
            least, most, repeated = value
            strings, own = _analysed(repeated)
            if least == 0:
                strings, own = (strings | {b""} if strings and most == 1 else None), ANY
            elif most > 1:
                strings = None
        if strings is not None and len(run) * len(strings) <= MOST_ALTERNATIVES:
            run = {a + b for a in run for b in strings}
        else:
            needs, run, whole = _both(_both(needs, _in_strings(run)), own), {b""}, False
    return (run if whole else None), _both(needs, _in_strings(run))


def mandatory_trigrams(rule: Rule) -> Needs:
    """Lower-cased trigrams of which every match holds all those of one alternative at least."""
    return _analysed(_parser.parse(rule.pattern, rule.flags))[1]


class TrigramIndex:
    """For each wanted trigram, the sorted texts that hold it; ASCII letters in either case."""

    def __init__(self, texts: Texts, wanted: Sequence[bytes]):
        codes = np.array([int.from_bytes(w) for w in wanted], np.int64)
        self.rank = {w: i for i, w in enumerate(sorted(wanted))}
        codes.sort()
        asked = np.zeros(1 << 24, bool)
        asked[codes] = True
        low = LOWER[texts.data].astype(np.uint32)
        code = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
        at = np.flatnonzero(asked[code])
        text = np.searchsorted(texts.offsets, at, side="right") - 1
        inside = at + 3 <= texts.offsets[text + 1]
        key = np.unique(np.searchsorted(codes, code[at[inside]]) * len(texts) + text[inside])
        cuts = np.searchsorted(key, np.arange(len(codes) + 1) * len(texts))
        self.texts = [key[a:b] - i * len(texts) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        self.all = np.arange(len(texts))

    def candidates(self, needs: Needs) -> list[int]:
        """Texts that hold all trigrams of one alternative or more."""
        found: set[int] = set()
        for alternative in needs:
            held = self.all
            for trigram in sorted(alternative, key=lambda t: len(self.texts[self.rank[t]])):
                held = np.intersect1d(held, self.texts[self.rank[trigram]], assume_unique=True)
            found.update(held.tolist())
        return sorted(found)


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _spans(texts: Texts, rules: Sequence[Rule], needs: Sequence[Needs]) -> list[list[dict]]:
    """Per text, its matches by start, then by the order of the rules; positions count characters."""
    index = TrigramIndex(texts, sorted({t for alternatives in needs for a in alternatives for t in a}))
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    decoded: dict[int, str] = {}
    for order, (rule, own) in enumerate(zip(rules, needs, strict=True)):
        expression = re.compile(rule.pattern, rule.flags)
        for i in index.candidates(own):
            text = decoded.get(i)
            if text is None:
                text = decoded[i] = texts.text(i)
            for match in expression.finditer(text):
                if match.end(rule.measured) - match.start(rule.measured) >= rule.least:
                    found[i].append((match.start(), order, match.end()))
    return [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(own)] for own in found]


def find_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Returns `document` (a struct of the columns `keep`) and `spans`, the secrets of its whole text.

    Matches of one rule are the leftmost ones that don't overlap; those of different rules
    may.  Null and empty texts have none.
    """
    needs = [mandatory_trigrams(rule) for rule in rules]
    return map_texts(docs, text, keep, T.StructType([T.StructField("spans", SPANS)]), lambda texts: [_spans(texts, rules, needs)])


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with each secret replaced by `[secret]`; overlapping ones by a single mark."""
    found = find_secrets(docs, keep=docs.columns, text=text)
    whole, spans = F.col("document")[text], F.col("spans")
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    cut = F.aggregate(
        spans,
        start,
        lambda made, span: F.struct(
            F.when(span["start"] < made["at"], made["done"]).otherwise(F.concat(made["done"], F.substring(whole, made["at"].cast("int") + 1, (span["start"] - made["at"]).cast("int")), F.lit("[secret]"))).alias("done"),
            F.greatest(made["at"], span["end"]).alias("at"),
        ),
        lambda made: F.concat(made["done"], F.substring(whole, made["at"].cast("int") + 1, F.length(whole))),
    )
    clean = F.when(F.size(spans) > 0, cut).otherwise(whole)
    return found.select(*[clean.alias(c) if c == text else F.col("document")[c].alias(c) for c in docs.columns])


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts of the base kinds, a digest of their places, and all spans."""
    found = find_secrets(spark.read.parquet(table_path(tables_dir, "documents")))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "document.doc_id",
        *[F.array_size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
