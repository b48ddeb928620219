"""URL filtering by site rules and by mined association rules.

Site rules (host suffix and path start, the longest wins) decide the URLs they fit. The URLs
that they block are the labels from which Spark's FP-growth mines combinations of URL
features that go with blocking; URLs without a rule count as not blocked, so a
combination has to stand out among all URLs that have it. Rules below a confidence, or no better than a shorter rule that they
contain, are dropped; the rest form an inverted index from a rule's first feature to the
rule. A URL that no site rule fits looks up its own features in it and is blocked if any rule
fits whole.

A URL has at most eight features, one of each kind, so there are at most
``2**8 / MIN_SUPPORT`` frequent combinations however many URLs there are. That bounds the
index, which goes into the plan as a literal; pages are judged without a shuffle.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path start, verdict)
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
BLOCK, ALLOW = "block", "allow"


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, in small ASCII letters; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def site_rule(rules: tuple[tuple[str, str, str], ...] = SITE_RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits columns ``host`` and ``path``, or NULL."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.when(fits & F.col("path").startswith(path), F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_features() -> Column:
    """Up to eight features of columns ``url``, ``host`` and ``path``, each with its kind as prefix."""
    labels = F.split("host", r"\.")
    folder = F.regexp_extract("path", r"^/([^/]+)/", 1)
    ending = F.regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1)
    query = F.regexp_extract("url", r"\?([^=&#]+)", 1)
    values = {
        "end": F.element_at(labels, -1),
        "site": F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - 1), 2), "."),
        "first": F.when(F.size(labels) > 2, labels[0]),
        "owner": F.when(F.size(labels) > 2, F.element_at(labels, -3)),
        "folder": folder,
        "ending": ending,
        "query": query,
        "scheme": F.regexp_extract("url", r"^([A-Za-z]+)://", 1),
    }
    named = [F.when(value != "", F.concat(F.lit(f"{kind}:"), value)) for kind, value in values.items()]
    return F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*named)))


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[tuple[list[str], float]]:
    """Feature combinations that go with blocking, with their confidence, from rows of ``features, blocked``.

    Longer combinations that are no more confident than one they contain are left out. No
    rows, or none that is blocked, give no rules.
    """
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append("features", F.lit(BLOCK))).otherwise(F.col("features")).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == BLOCK).select("antecedent", "confidence").collect()
    kept: list[tuple[list[str], float]] = []
    for items, confidence in sorted(((sorted(r[0]), r[1]) for r in rules), key=lambda r: (len(r[0]), r[0])):
        if not any(set(shorter) <= set(items) and best >= confidence for shorter, best in kept):
            kept.append((items, confidence))
    return kept


def fitting_rule(rules: list[tuple[list[str], float]], features: str = "features") -> Column:
    """Some mined rule whose features are all present, looked up by its first feature, or NULL."""
    if not rules:
        return F.lit(None).cast("array<string>")
    by_first: dict[str, list[list[str]]] = {}
    for items, _ in rules:
        by_first.setdefault(items[0], []).append(items)
    entries = [part for first, found in by_first.items() for part in (F.lit(first), F.array(*[F.array(*map(F.lit, items)) for items in found]))]
    index = F.create_map(*entries)
    looked_up = F.flatten(F.array_compact(F.transform(features, lambda feature: F.try_element_at(index, feature))))
    return F.get(F.filter(looked_up, lambda items: F.size(F.array_except(items, F.col(features))) == 0), F.lit(0))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = SITE_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, mined_rule`` for each page row.

    ``rule`` is the site rule that decided, else NULL. A URL that is NULL or has no ``://`` has an empty host and
    path, and is allowed as nothing speaks against it. Repeated rows are judged alike.
    """
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), url_host("url").alias("host"), url_path("url").alias("path"))
    judged = parts.withColumn("site", site_rule(rules)).withColumn("features", url_features())
    mined = mined_rules(judged.select("features", F.coalesce(F.col("site.verdict") == BLOCK, F.lit(False)).alias("blocked")))
    fits = judged.withColumn("mined_rule", F.when(F.col("site").isNull(), fitting_rule(mined)))
    learned = F.when(F.col("mined_rule").isNotNull(), BLOCK).otherwise(ALLOW)
    return fits.select("page_id", "host", "path", F.col("site.rule").alias("rule"), F.coalesce("site.verdict", learned).alias("verdict"), "mined_rule")
