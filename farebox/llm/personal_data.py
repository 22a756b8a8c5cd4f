r"""Personal data in whole texts, found by expanding anchors.

One Aho-Corasick pass over a text reports its anchors: at-signs, plus signs, digits, `://`
and cues such as "iban" or "street".  Each anchor goes to the parsers of the kinds it may
belong to.  A parser looks only at the characters around its anchor, sets the boundaries of
the item and validates it (ranges, check digits), so texts without anchors cost one pass.

Matches of one kind never overlap and are the leftmost ones; those of different kinds may.
A number that fails its validation is skipped whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.texts import Texts, map_texts
from farebox.sources.tables import table_path

# Start and end of an item, and whether it is valid; invalid ones only take up their place.
Found = tuple[int, int, bool] | None

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_FOUR_NUMBERS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_NUMBER_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_LOGIN = re.compile(r"://[^\s/?#:@]+:[^\s/?#@]+@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"[\s:#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_SOCIAL_SECURITY = re.compile(r"[\s:#]{0,3}((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9-])")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?|id))?[\s:#]{1,3}([0-9](?:-?[0-9]){5,17}+)(?![A-Za-z0-9-])", re.IGNORECASE)
_HOUSE_AND_NAME = re.compile(r"(?<![A-Za-z0-9])[0-9]{1,6}(?: [A-Z0-9][A-Za-z0-9'.-]*){1,4}\Z")
MOST_STREET_NAME = 60


def _run_before(text: str, at: int, free: int, allowed: frozenset[str]) -> int:
    """Where the run of allowed characters that ends before `at` starts, but not before `free`."""
    while at > free and text[at - 1] in allowed:
        at -= 1
    return at


def _email(text: str, at: int, after: int, free: int) -> Found:
    start, domain = _run_before(text, at, free, _LOCAL_PART), _DOMAIN.match(text, after)
    return (start, domain.end(), True) if start < at and domain else None


def _ip(text: str, at: int, after: int, free: int) -> Found:
    found = _FOUR_NUMBERS.match(text, _run_before(text, at, free, _DIGITS))
    # The length is compared first, since a run of digits may be too long to convert.
    return found and (found.start(), found.end(), all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or 0) <= 255 for n in found.groups()))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _card(text: str, at: int, after: int, free: int) -> Found:
    end = _NUMBER_GROUPS.match(text, at).end()
    digits = _NOT_DIGITS.sub("", text[at:end])
    return at, end, 16 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, after: int, free: int) -> Found:
    found = _PHONE.match(text, at)
    return found and (at, found.end(), 8 <= len(_NOT_DIGITS.sub("", found[0])) <= 15)


def _login(text: str, at: int, after: int, free: int) -> Found:
    found = _LOGIN.match(text, at)
    return found and (after, found.end(), True)


def _iban(text: str, at: int, after: int, free: int) -> Found:
    """Capitals that follow an account number may look like its last groups, so groups are dropped until it is valid."""
    found = _IBAN.match(text, after)
    groups = found[1].split(" ") if found else []
    while len(code := "".join(groups)) >= 15:
        if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return found.start(1), found.start(1) + len(" ".join(groups)), True
        groups.pop()
    return None


def _after_cue(pattern: re.Pattern) -> Callable[[str, int, int, int], Found]:
    def parse(text: str, at: int, after: int, free: int) -> Found:
        found = pattern.match(text, after)
        return found and (*found.span(1), True)

    return parse


def _street(text: str, at: int, after: int, free: int) -> Found:
    if text[after : after + 1].isalnum():
        return None
    begin = max(free, at - MOST_STREET_NAME)
    found = _HOUSE_AND_NAME.search(text[begin:at])
    return found and (begin + found.start(), after, True)


@dataclass(frozen=True)
class Kind:
    """`parse` gets a text, an anchor's start and end, and the end of the kind's last item."""

    name: str
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], Found]


def _cues(*words: str) -> tuple[str, ...]:
    return tuple(form for word in words for form in (word, word.title(), word.upper()))


KINDS = (
    Kind("email", ("@",), _email),
    Kind("ip", tuple(f"{a}.{b}" for a in range(10) for b in range(10)), _ip),
    Kind("card", tuple("0123456789"), _card),
    Kind("phone", ("+",), _phone),
    Kind("login", ("://",), _login),
    Kind("iban", _cues("iban"), _iban),
    Kind("social_security", _cues("ssn", "social security number"), _after_cue(_SOCIAL_SECURITY)),
    Kind("account", _cues("account", "acct"), _after_cue(_ACCOUNT)),
    Kind("street", _cues(" street", " avenue", " road", " lane", " drive", " boulevard", " ave", " rd", " blvd"), _street),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def automaton(kinds: Sequence[Kind]) -> ahocorasick.Automaton:
    """Reports each anchor's length and the kinds that it may belong to."""
    wanted: dict[str, list[int]] = {}
    for order, kind in enumerate(kinds):
        for anchor in dict.fromkeys(kind.anchors):
            wanted.setdefault(anchor, []).append(order)
    built = ahocorasick.Automaton()
    for anchor, orders in wanted.items():
        built.add_word(anchor, (len(anchor), orders))
    built.make_automaton()
    return built


def spans_of(text: str, kinds: Sequence[Kind], anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(order of the kind, start, end) of each item, sorted; positions count characters."""
    free, found = [0] * len(kinds), []
    for last, (length, orders) in anchors.iter(text):
        at = last + 1 - length
        for order in orders:
            if at >= free[order] and (item := kinds[order].parse(text, at, last + 1, free[order])):
                start, free[order], valid = item
                if valid:
                    found.append((order, start, free[order]))
    return sorted(found)


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """Returns `document` (a struct of the columns `keep`) and `spans`, the personal data of its whole text.

    Spans come in the order of `kinds`, then by start.  Null and empty texts have none;
    every row gives one row, so repeated rows stay repeated.
    """

    def compute(texts: Texts) -> list:
        anchors = automaton(kinds)
        return [[[{"kind": kinds[k].name, "start": a, "end": b} for k, a, b in spans_of(texts.text(i), kinds, anchors)] for i in range(len(texts))]]

    return map_texts(docs, text, keep, T.StructType([T.StructField("spans", SPANS)]), compute)


def masked(docs: DataFrame, text: str = "text", kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """The documents with each item replaced by its kind, such as `[email]`; of overlapping ones the first counts.

    Null texts stay null; all other columns stay as they are.
    """

    def clean(whole: str, anchors: ahocorasick.Automaton) -> str:
        parts, at = [], 0
        for start, order, end in sorted((a, k, b) for k, a, b in spans_of(whole, kinds, anchors)):
            if start >= at:
                parts += [whole[at:start], f"[{kinds[order].name}]"]
            at = max(at, end)
        return "".join([*parts, whole[at:]])

    def compute(texts: Texts) -> list:
        anchors = automaton(kinds)
        return [[clean(texts.text(i), anchors) for i in range(len(texts))]]

    numbered = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{text}`").isNull().alias("missing"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text])
    made = map_texts(numbered, "text", numbered.columns[1:], T.StructType([T.StructField("masked", T.StringType())]), compute)
    whole = F.when(~F.col("document")["missing"], F.col("masked"))
    return made.select(*[(whole if c == text else F.col("document")[f"c{i}"]).alias(c) for i, c in enumerate(docs.columns)])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document: counts of the base kinds, a digest of their places, and all spans."""
    found = find_personal_data(spark.read.parquet(table_path(tables_dir, "documents")))
    of_kinds = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return found.select(
        "document.doc_id",
        *[F.array_size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
