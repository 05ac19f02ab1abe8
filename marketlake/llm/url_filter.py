"""URL filtering by rules and by the reputation of a page's host.

The reputation is the share of bad pages among a host's labelled pages,
estimated with beta-binomial priors that pass down from the suffix to the
registered domain to the host: a host with few labels stays close to its
domain, a domain with few labels close to its suffix. How strongly is itself
estimated from how much the units of a level differ. A host is blocked when
even the lower end of its posterior range lies above the allowed share.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import ascii_lower, stored

#: Rule text (host and path) to verdict.
PRODUCTION_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
MAX_BAD_SHARE = 0.4
#: Common public suffixes of several labels, by their last label. A complete list can be given instead.
PUBLIC_SUFFIXES = frozenset(
    f"{label}.{country}"
    for country, labels in {
        "ar": "com edu gob gov net org",
        "au": "asn com edu gov id net org",
        "br": "com edu gov net org",
        "cn": "ac com edu gov net org",
        "hk": "com edu gov idv net org",
        "id": "ac co go or sch web",
        "il": "ac co gov muni net org",
        "in": "ac co edu firm gen gov ind net org res",
        "jp": "ac ad co ed go gr lg ne or",
        "ke": "ac co go ne or sc",
        "kr": "ac co go ne or pe re",
        "mx": "com edu gob net org",
        "my": "com edu gov net org",
        "nz": "ac co geek gen govt iwi maori net org school",
        "pl": "com edu gov net org",
        "sg": "com edu gov net org per",
        "th": "ac co go in net or",
        "tr": "av bel com edu gen gov info k12 name net org web",
        "tw": "com edu gov idv net org",
        "ua": "com edu gov in net org",
        "uk": "ac co gov ltd me net nhs org plc police",
        "za": "ac co gov net org web",
    }.items()
    for label in labels.split()
)
#: Standard deviations from the posterior mean to its lower bound: about 95% one-sided.
BOUND_WIDTH = 1.645
#: Limits of the estimated prior strengths, in pages.
WEAKEST, STRONGEST = 1.0, 10_000.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://`` and for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is the URL's host or a parent of it and whose path starts the URL's path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _prior_strength(units: DataFrame, mean: str) -> float:
    """How many pages the parent's mean is worth, from how much more the units differ than chance alone explains."""
    spread = F.col(mean) * (1 - F.col(mean))
    row = units.where("pages > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("pages") * F.col(mean), 2) - F.col("pages") * spread).alias("excess"),
        F.sum(F.col("pages") * (F.col("pages") - 1) * spread).alias("scale"),
    ).first()
    correlation = (row["excess"] or 0.0) / row["scale"] if row["scale"] else 0.0
    return min(max(1 / correlation - 1, WEAKEST), STRONGEST) if correlation > 0 else STRONGEST


def suffix_labels(host: Column, suffixes: Collection[str]) -> Column:
    """How many labels the longest of ``suffixes`` that ends the host has; 1 if none does."""
    by_length: dict[int, list[str]] = {}
    for suffix in suffixes:
        by_length.setdefault(suffix.count(".") + 1, []).append(suffix)
    found = F.lit(1)
    for labels, same_length in sorted(by_length.items()):
        found = F.when(F.substring_index(host, ".", -labels).isin(sorted(same_length)), labels).otherwise(found)
    return found


def host_reputation(outcomes: DataFrame, suffixes: Collection[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """host, bad_share and bad_share_low for every host of ``outcomes`` (host, bad: true, false or null for no label).

    The registered domain is the longest of the public ``suffixes`` that ends
    the host, or else its last label, and one label more.
    """
    hosts = stored(
        outcomes.groupBy("host")
        .agg(F.count("bad").alias("pages"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad"))
        .withColumn("labels", suffix_labels(F.col("host"), suffixes))
        .withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
        .withColumn("domain", F.expr("substring_index(host, '.', -labels - 1)"))
        .drop("labels")
    )
    overall = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    units = hosts.withColumn("parent_mean", F.lit(((overall[0] or 0) + 1) / ((overall[1] or 0) + 2)))
    for level in ("suffix", "domain", "host"):
        sums = units.groupBy(level).agg(
            F.sum("bad").alias("bad"), F.sum("pages").alias("pages"), F.first("parent_mean").alias("parent_mean")
        )
        strength = _prior_strength(sums, "parent_mean")
        posterior = sums.select(
            F.col(level),
            ((F.col("parent_mean") * strength + F.col("bad")) / (strength + F.col("pages"))).alias("parent_mean"),
            (strength + F.col("pages")).alias("evidence"),
        )
        units = stored(units.drop("parent_mean", "evidence").join(posterior, level))
    mean = F.col("parent_mean")
    return units.select(
        "host",
        mean.alias("bad_share"),
        F.greatest(F.lit(0.0), mean - BOUND_WIDTH * F.sqrt(mean * (1 - mean) / (F.col("evidence") + 1))).alias(
            "bad_share_low"
        ),
    )


def document_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """page_id, url, and bad: whether the document that the URL's number names is labelled toxic or of low quality.

    Null where the number has no label or the label is incomplete and not bad.
    """
    number = F.regexp_extract(F.coalesce("url", F.lit("")), r"/([0-9]{1,18})(?:\.html)?/?(?:[?#]|$)", 1)
    judged = labels.groupBy(F.col("doc_id").alias("_number")).agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    )
    numbered = pages.select("page_id", "url", F.when(number != "", number).cast("long").alias("_number"))
    return numbered.join(judged, "_number", "left").drop("_number")


def judge_urls(
    outcomes: DataFrame,
    rules: Mapping[str, str] = PRODUCTION_RULES,
    max_bad_share: float = MAX_BAD_SHARE,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """page_id, host, path, rule, verdict, bad_share and bad_share_low of every row of ``outcomes`` (page_id, url, bad).

    The longest matching rule decides; other pages are blocked when their
    host's bad_share_low exceeds ``max_bad_share``. URLs without a host share
    the empty host's reputation.
    """
    host, path = url_parts(F.col("url"))
    pages = outcomes.select("page_id", "bad", host.alias("host"), path.alias("path"))
    verdict_of = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_share_low") > max_bad_share, "block").otherwise("allow")
    return (
        pages.join(host_reputation(pages.select("host", "bad"), suffixes), "host")
        .withColumn("rule", rule)
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            (F.coalesce(verdict_of[F.col("rule")], by_host) if rules else by_host).alias("verdict"),
            "bad_share",
            "bad_share_low",
        )
    )
