"""Classify pages by URL using host and path rules, then a URL blocklist."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.bloom import BlockedBloomFilter
from feedgauge.llm.corpus import pack_rows, unpack_rows
from feedgauge.llm.workspace import persist_result

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query string after the first `://`.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that only identify the traffic source.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `listed` to a DataFrame with a `url` column.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a page is blocked when it is `listed`: its canonical URL equals that of a `url` in
    `blocklist_df`, where the scheme is optional. A Bloom filter of the blocklist rules out most
    pages map-side. Only possible matches are shuffled into an exact hash join, which eliminates
    false positives.

    A URL that is null or has no `://` gets an empty host and path, and is allowed. Null and
    duplicate blocklist entries are ignored. Every input row, duplicate or not, yields one row.
    """
    url = F.col("url").cast("string")
    blocklist_url = F.when(url.contains("://"), url).otherwise(
        F.concat(F.lit("://"), F.trim(url))
    )
    canonical_df = blocklist_df.select(canonical_url(blocklist_url).alias("canonical"))
    blocked_urls_df = persist_result(canonical_df.distinct()).dropna()

    packed_df = pack_rows(
        pages_df, host=url_host(url), path=url_path(url), canonical=canonical_url(url)
    )
    probed_df = BlockedBloomFilter.of(blocked_urls_df, "canonical", bits_per_url).probe(
        packed_df, "canonical"
    )
    lookup_df = blocked_urls_df.withColumn("found", F.lit(True)).hint("shuffle_hash")
    checked_df = probed_df.filter("possible").join(lookup_df, "canonical", "left")
    flagged_df = checked_df.unionByName(
        probed_df.filter("NOT possible"), allowMissingColumns=True
    )

    host = F.col("host")
    path = F.col("path")
    is_listed = F.col("found").isNotNull()
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = (F.when(rule.fits(host, path), rule.name) for rule in sorted_rules)
    verdicts = (F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules)
    return unpack_rows(
        flagged_df,
        host=host,
        path=path,
        rule=F.coalesce(*rule_names, F.lit(None).cast("string")),
        verdict=F.coalesce(*verdicts, F.when(is_listed, BLOCK).otherwise(ALLOW)),
        listed=is_listed,
    )


def url_host(url: Column) -> Column:
    """Extract the authority (between the first `://` and the path), lowercasing ASCII letters."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Drops the scheme, userinfo, `www.`, default port, fragment, tracking parameters, `/.` segments
    and repeated or trailing slashes, and sorts the remaining query parameters.
    """
    url = F.trim(url)
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(url_path(url), r"/\.?(?=/|$)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.array_join(F.array_sort(parameters), "&")
    return F.when(
        _extract_url_part(url, 1) != "", F.concat(host, path, F.lit("?"), query)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group)
