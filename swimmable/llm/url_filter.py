"""Allow or block pages using a small rule set and an arbitrarily large URL blocklist."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.llm.bloom import BloomFilter
from swimmable.llm.urls import canonical_url, host_of, path_of
from swimmable.operators.joins import salted_join
from swimmable.workspace import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        domain = self.host.lower()
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    bits_per_url: float = 16,
) -> DataFrame:
    """Return id, host, path, rule, verdict, canonical_url and listed for each row of ``pages``.

    The longest matching rule takes precedence, with ties going to the block rule. If no rule
    matches, a page is blocked when its canonical URL equals that of a ``url`` in ``blocklist``.

    A Bloom filter on the blocklist rules out most pages map-side. Only candidate matches are
    shuffled to an exact hash join, which removes false positives and salts hot URLs to handle skew.

    A URL that is null or has no host matches no rule or blocklist entry, so it is allowed.
    Duplicate pages are preserved; duplicate blocklist entries and other columns are ignored.
    URL length is unlimited. An empty blocklist blocks nothing; empty input produces empty output.
    """
    blocked_urls = blocklist.select(canonical_url("url").alias("canonical_url"))
    blocked_urls = materialize(blocked_urls.distinct().dropna())
    parsed = pages.select(
        F.col(id_col).alias("id"),
        host_of(url_col).alias("host"),
        path_of(url_col).alias("path"),
        canonical_url(url_col).alias("canonical_url"),
    )
    bloom = BloomFilter.of(blocked_urls, "canonical_url", bits_per_url)
    probed = bloom.mark(parsed, "canonical_url", "possible")

    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    joined = salted_join(probed.filter("possible"), lookup, ["canonical_url"], "left")
    all_pages = joined.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    )

    is_listed = F.col("listed").isNotNull()
    rule = _best_matching_rule(rules, F.col("host"), F.col("path"))
    return all_pages.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )


def _best_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        F.when(rule.fits(host, path), F.struct(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in ranked
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<name: string, verdict: string>"
    )
