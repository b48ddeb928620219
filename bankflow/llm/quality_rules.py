"""Quality rules as a short-circuit cascade.

Each rule rejects documents by text statistics. On a sample it is estimated how many steps
a rule's statistics take per document and how many documents it rejects. The rules then stand
in one CASE in order of rejections per cost, so a document that fails one is spared the
rest. The order changes the work and the reason given, never which documents are kept.

Statistics are column expressions over whole texts. Words are runs without ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SAMPLE_ROWS = 1_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it in a lambda."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """Array of the words of a text; empty for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _written_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first one included.

    Hashed windows are sorted with their positions, so equal ones meet. The positions of
    windows with an equal neighbour are sorted again, and each adds the words past the last.
    """

    def window(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.alias("at")))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]))

    def covered(at: Column) -> Column:
        step = lambda so_far, i: F.struct((so_far["n"] + i + 3 - F.greatest(i, so_far["end"])).alias("n"), (i + 3).alias("end"))
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda so_far: so_far["n"])

    found = let(F.sort_array(window(words)), lambda s: covered(F.sort_array(F.transform(repeated(s), lambda x: x["at"]))))
    return F.when(F.size(words) > 3, found).otherwise(0)


#: Statistics by name: steps for each character of text, roughly, and the value from a text and its words.
STATISTICS: dict[str, tuple[float, Callable[[Column, Column], Column]]] = {
    "n_words": (1.0, lambda text, words: F.size(words)),
    "word_chars": (1.5, lambda text, words: F.length(F.array_join(words, ""))),
    "n_symbols": (1.0, lambda text, words: F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", ""))),
    "n_lines": (0.5, lambda text, words: F.size(_written_lines(text))),
    "n_dup_lines": (1.0, lambda text, words: let(_written_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))),
    "n_repeat_words": (10.0, lambda text, words: let(words, _repeated_words)),
}


Values = dict[str, Column]


@dataclass(frozen=True)
class Rule:
    """Rejects a document where ``fails``, given the values of the statistics that it ``uses``, is true."""

    name: str
    uses: tuple[str, ...]
    fails: Callable[[Values], Column]


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda s: s["n_words"] < 50),
    Rule("repeated_phrases", ("n_words", "n_repeat_words"), lambda s: s["n_repeat_words"] * 100 > s["n_words"] * 50),
)
#: Beyond the base rules, these reject what is clearly not prose.
RULES = (
    *BASE_RULES,
    Rule("symbols", ("n_symbols", "word_chars"), lambda s: s["n_symbols"] * 100 > s["word_chars"] * 10),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), lambda s: s["n_dup_lines"] * 100 > s["n_lines"] * 50),
    Rule("long_words", ("n_words", "word_chars"), lambda s: s["word_chars"] > s["n_words"] * 40),
)


def statistics(text: str = "text", words: Column | None = None) -> Values:
    """The statistics as expressions over a text column; ``words`` may name a column that holds its words."""
    body = F.col(text)
    return {name: value(body, text_words(body) if words is None else words).cast("long") for name, (_, value) in STATISTICS.items()}


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> list[Rule]:
    """The rules by falling rejections per cost, both estimated on up to ``SAMPLE_ROWS`` documents.

    On an empty table the rules keep their order, as they do where estimates tie.
    """
    sample = docs.select(text).limit(SAMPLE_ROWS).withColumn("_words", text_words(F.col(text)))
    values = sample.select(*[value.alias(name) for name, value in statistics(text, F.col("_words")).items()])
    columns = {name: F.col(name) for name in STATISTICS}
    shares = values.agg(*[F.avg(rule.fails(columns).cast("int")).alias(rule.name) for rule in rules]).first()
    cost = {rule.name: sum(STATISTICS[name][0] for name in rule.uses) for rule in rules}
    return sorted(rules, key=lambda rule: -(shares[rule.name] or 0.0) / cost[rule.name])


def first_failure(rules: list[Rule], values: Values) -> Column:
    """Name of the first rule that rejects the document, or NULL; later rules are not evaluated then."""
    failed = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        failed = failed.when(rule.fails(values), F.lit(rule.name))
    return failed


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``failed_rule``, NULL where every rule is passed. NULL texts count as empty."""
    return docs.withColumn("failed_rule", first_failure(cascade_order(docs, rules), statistics()))


def rule_report(docs: DataFrame) -> DataFrame:
    """Per document its statistics, ``base_failed``, ``kept`` and the ``failed_rule``.

    All statistics are reported, so each is computed once and the cascade reads the values.
    """
    rows = docs.select("doc_id", "text", text_words(F.col("text")).alias("_words"))
    counted = rows.select("doc_id", *[value.alias(name) for name, value in statistics("text", F.col("_words")).items()])
    columns = {name: F.col(name) for name in STATISTICS}
    base = F.lit(False)
    for rule in BASE_RULES:
        base = base | rule.fails(columns)
    failed = first_failure(cascade_order(docs), columns)
    return counted.select("doc_id", *STATISTICS, base.alias("base_failed"), failed.isNull().alias("kept"), failed.alias("failed_rule"))
