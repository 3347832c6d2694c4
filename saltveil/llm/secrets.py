"""Scanning texts for credentials, with a trigram index in front of the patterns.

Each pattern is read for the strings that every match must hold, which gives a Boolean
query over trigrams. Postings (which document holds which of these trigrams) are
intersected per query, and only the documents left are searched with that pattern.
Patterns without a mandatory trigram search all documents. Everything runs as Spark
expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def search(self) -> str:
        """The pattern, with ``least`` in it where it is one run of characters: such runs are whole anyway."""
        return re.sub(r"^(\[[^]]*\])\+$", rf"\1{{{self.least},}}", self.pattern)


#: A line break in a key, also one written as \n, with the indents around it.
_BREAK = r"[ \t]*+(?:\r?\n|(?:\\+r)?\\+n)[ \t>]*+"
#: A private key up to its END line, or without one up to its last line of base64. Everything
#: is possessive, so that long texts need no deep recursion.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----|"
    # Headers of an encrypted key, and the empty line after them.
    rf"(?:{_BREAK}(?:Proc-Type|DEK-Info): [^\r\n\\]*+(?:{_BREAK}(?={_BREAK}))?+)*+"
    # Lines of nothing but base64, or long runs of it where line breaks were lost.
    rf"(?:{_BREAK}[A-Za-z0-9+/=]++(?![ \t]*+[^\s\\\"'])|[\s\"'>]*+[A-Za-z0-9+/=]{{40,}}+)*+)")

#: The kinds that every scan reports, in this order.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
#: Further credentials with a format of their own.
RULES = BASE_RULES + (
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr|github_pat)_[A-Za-z0-9_]+", 0, 30),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def mandatory_trigrams(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams: each match holds all trigrams of at least one set."""
    ways = _ways(re._parser.parse(pattern))
    sets = [{s[i:i + 3] for s in runs for i in range(len(s) - 2)} for runs in ways]
    # A set that holds all of another asks for more than that one and finds nothing new.
    return [s for s in sets if not any(other < s for other in sets)]


def _ways(parsed) -> list[list[str]]:
    """The alternative lists of literal runs in a parsed pattern; "" separates what can't join."""
    ways: list[list[str]] = [[""]]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            options = [[chr(value).lower()]]
        elif name == "SUBPATTERN":
            options = _ways(value[-1])
        elif name == "BRANCH":
            options = [way for branch in value[1] for way in _ways(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1) and len(value[2]) == 1 and str(value[2][0][0]) == "LITERAL":
            options = [[""], *_ways(value[2])]
        else:
            options = [["", ""]]
        # The last run of what came before goes on with the first run of what follows.
        ways = [[*before[:-1], before[-1] + after[0], *after[1:]] for before in ways for after in options]
    return ways


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _candidates(df: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """id and one flag per kind: whether the document holds what its query asks for."""
    trigrams = sorted({t for query in queries.values() for way in query for t in way})
    low = df.select("id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    postings = stored(low.select("id", F.explode(held).alias("trigram")), "trigram_postings")
    # One short list per document: at most all trigrams of the rules.
    found = postings.groupBy("id").agg(F.collect_set("trigram").alias("held"))
    flags = {kind: _any([F.size(F.array_except(F.array(*map(F.lit, sorted(way))), "held")) == 0 for way in query])
             for kind, query in queries.items()}
    return (found.select("id", *[flag.alias(f"may_{kind}") for kind, flag in flags.items()])
            .where(_any([F.col(f"may_{kind}") for kind in flags])))


def _spans(rule: Rule, order: int) -> Column:
    """The spans of a rule's matches, from the matches and the text between them."""
    matches = F.arrays_zip(F.split("text", rule.search, -1).alias("before"), F.col(f"all_{rule.kind}").alias("match"),
                           F.regexp_extract_all("text", F.lit(rule.search), F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,length:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["before"])
        end = begin + F.length(m["match"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"), F.length(m["value"]).alias("length"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The text after the last match has no match beside it.
    whole = F.filter(matches, lambda m: m["match"].isNotNull())
    found = F.aggregate(whole, start, add, lambda state: state["spans"])
    return F.when(F.size(f"all_{rule.kind}") > 0, F.filter(found, lambda s: s["length"] >= rule.least)).otherwise(none)


def _searched(df: DataFrame, rules: tuple[Rule, ...], id_col: str, text_col: str) -> DataFrame:
    """id, text, spans, and the other columns of ``df`` in ``rest``."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in (id_col, text_col)]
    docs = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                     F.struct(*others).alias("rest"))
    queries = {r.kind: q for r in rules if all(q := mandatory_trigrams(r.pattern))}
    if queries:
        docs = docs.join(stored(_candidates(docs, queries), "secret_candidates"), "id", "left")

    def searched(rule: Rule) -> Column:
        found = F.regexp_extract_all("text", F.lit(rule.search), F.lit(0))
        # Rows without an id can't be told apart in the postings, so every pattern searches them.
        return F.when(F.col("id").isNull() | F.col(f"may_{rule.kind}"), found) if rule.kind in queries else found

    docs = docs.select("id", "text", "rest", *[F.coalesce(searched(r), F.array().cast("array<string>")).alias(f"all_{r.kind}") for r in rules])
    spans = F.array_sort(F.concat(*[_spans(r, i) for i, r in enumerate(rules)]))
    return docs.select("id", "text", "rest", spans.alias("spans"))


def with_secrets(df: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, text, spans: every row of ``df`` with the secrets in its whole text.

    A span has start, end (exclusive, in code points), rank (the rule's place) and kind,
    ordered by start and rank. A rule's matches don't overlap, those of different rules may.
    A NULL text counts as empty. ``id_col`` must be unique, but for exact repeats of a row.
    """
    return _searched(df, rules, id_col, text_col).select("id", "text", "spans")


def without_secrets(df: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with ``[kind]`` for each secret in its texts; overlapping ones become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        out = F.when(fresh, F.concat(state["out"], before, F.lit("["), span["kind"], F.lit("]"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    def rest(state: Column) -> Column:
        return F.concat(state["out"], F.substring("text", state["at"] + 1, F.length("text")))

    clean = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate("spans", start, cut, rest))
    columns = {id_col: F.col("id"), text_col: clean}
    return _searched(df, rules, id_col, text_col).select(
        *[columns.get(c, F.col(f"rest.`{c}`")).alias(c) for c in df.columns])


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Counts and digests of the secrets in every document."""
    found = with_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("spans", lambda s: s["rank"] < len(kinds))
    return found.select(F.col("id").alias("doc_id"), *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
