"""Secrets in texts, found by regular expressions behind a trigram index."""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser as patterns
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.llm.arrow_text import row_key

GAP = "\0"
MOST_ALTERNATIVES = 64


class Rule(NamedTuple):
    """One kind of secret: a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    # A run that is too short holds no longer match, so the least length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published token formats of common services, private keys and passwords in addresses.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("url_login", r"://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
)


def _texts(items) -> list[str]:
    """Lower-case texts a match must contain, one per alternative; a gap stands for anything."""
    found = [""]
    for code, value in items:
        if code is op.LITERAL:
            step = [chr(value).lower()]
        elif code is op.IN and all(c is op.LITERAL for c, _ in value) and len(value) <= 8:
            step = [chr(v).lower() for _, v in value]
        elif code is op.SUBPATTERN:
            step = _texts(value[-1])
        elif code is op.BRANCH:
            step = [text for branch in value[1] for text in _texts(branch)]
        elif code is op.AT:
            step = [""]
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
            step = _texts(value[2]) + [""] * (value[0] == 0)
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            step = [text + GAP for text in _texts(value[2])]
        else:
            step = [GAP]
        step = list(dict.fromkeys(step))
        if len(found) * len(step) > MOST_ALTERNATIVES:
            step = [GAP]
        found = [a + b for a, b in product(found, step)]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigrams a text must hold to match: all of one set, or all of another.

    An empty list means that the pattern has no mandatory trigrams, so every
    text has to be scanned for it. Letters are lower-case.
    """
    sets = {
        frozenset(part[i : i + 3] for part in text.split(GAP) for i in range(len(part) - 2))
        for text in _texts(patterns.parse(pattern))
    }
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(key, kinds)``: the rules whose trigrams a text holds, from an inverted index.

    Only trigrams that some rule asks for get postings. The postings of each
    set are intersected by counting how many of its trigrams list the text.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    terms = [
        (trigram, kind, number, len(trigrams))
        for kind, sets in queries.items()
        for number, trigrams in enumerate(sets)
        for trigram in sorted(trigrams)
    ]
    wanted = sorted({term[0] for term in terms})
    folded = docs.select("key", F.lower("text").alias("folded"))
    postings = folded.select(
        "key",
        F.explode(F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in wanted]))).alias("trigram"),
    )
    uses = F.create_map(
        *[
            column
            for t in wanted
            for column in (
                F.lit(t),
                F.array(
                    *[
                        F.struct(F.lit(kind).alias("kind"), F.lit(number).alias("number"), F.lit(size).alias("size"))
                        for trigram, kind, number, size in terms
                        if trigram == t
                    ]
                ),
            )
        ]
    )
    return (
        postings.distinct()
        .select("key", "trigram", F.inline(uses[F.col("trigram")]))
        .groupBy("key", "kind", "number", "size")
        .count()
        .filter(F.col("count") == F.col("size"))
        .groupBy("key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(rule: Rule, order: int) -> Column:
    """Start, order, kind and end of each match, from the texts between matches and the matches themselves."""
    found = F.col(f"found_{rule.kind}")
    steps = F.arrays_zip(
        F.slice(F.col(f"between_{rule.kind}"), F.lit(1), F.size(found)).alias("before"),
        found.alias("match"),
        F.col(f"value_{rule.kind}").alias("value"),
    )
    kind = "array<struct<start:int,place:int,kind:string,end:int>>"

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["before"])
        end = start + F.length(step["match"])
        span = F.array(
            F.struct(start.alias("start"), F.lit(order).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        )
        kept = F.when(F.length(step["value"]) >= rule.least, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.cast(kind).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
    return F.aggregate(steps, start, add, lambda done: done["spans"])


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
) -> DataFrame:
    """``(id, spans)``: every row with its secrets as ``start, place, kind, end``.

    Offsets are code points, the end exclusive. Matches of one rule never
    overlap and are taken from the left; those of different rules may. Spans
    are sorted by start, then by the rules' order. A null text counts as
    empty and has no spans. Null ids and repeated rows stay as they are. Other
    columns are ignored. Every text whose trigrams a rule needs is verified in
    full; rules without mandatory trigrams scan all texts.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("key", row_key("id", "text"))
    checked = source.join(candidates(source, rules), "key", "left")
    columns = {}
    for rule in rules:
        scan = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        text = F.when(F.coalesce(scan, F.lit(False)), F.col("text")).otherwise("")
        columns[f"found_{rule.kind}"] = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        columns[f"value_{rule.kind}"] = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
        columns[f"between_{rule.kind}"] = F.split(text, rule.pattern, -1)
    matched = checked.select("id", *[column.alias(name) for name, column in columns.items()])
    spans = F.array_sort(F.concat(*[_spans(rule, order) for order, rule in enumerate(rules)]))
    return matched.select("id", spans.alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    """Number of ``spans`` of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
