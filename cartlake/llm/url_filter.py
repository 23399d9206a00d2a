"""Rule-based URL filtering that propagates blocks to the aliases of blocked URLs.

Two URLs are aliases of one resource if a redirect or canonical link connects them, or if they
differ only in scheme, fragment, tracking parameters and the like. Alias classes are the connected
components of the resulting graph.
"""

import re
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.markup import parse_attributes, scan
from cartlake.llm.runtime import Columns, with_arrow_columns, stage, unique_column_name
from cartlake.operators.components import connected_components
from cartlake.operators.joins import lookup_join
from cartlake.operators.rows import union_all

ALLOW = "allow"
BLOCK = "block"
RULE_COLUMNS = "verdict string, host string, path string"

# The maximum number of labels in a DNS name, so longer host suffixes cannot match a rule.
_MAX_LABELS = 127
_TRACKING_PARAMETER = r"^(utm_\w+|fbclid|gclid|msclkid)(=|$)"
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)
_VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "alias_class", "blocked_by")


def filter_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Assign each page's ``url`` a verdict from ``rules`` (verdict, host, path) and its aliases.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match wins, with ties going to allow rules. An unmatched URL is blocked if ``links``
    (url, target) or normalization connect it to a URL that a rule blocks. An allow rule always
    takes precedence: an explicitly allowed URL neither inherits nor propagates a block.

    Adds ``host``, ``path``, ``rule`` (host and path of the best match), ``verdict``,
    ``alias_class`` (an ID shared by all connected URLs) and ``blocked_by`` (the alias a block was
    inherited from). Existing columns with these names are overwritten. A URL that is null or lacks
    ``://`` has an empty host and path and no rule. Duplicate rows get the same verdict. A rule with
    a null path matches all paths; rules and links with other nulls are ignored. With no rules,
    every URL is allowed.
    """
    urls = pages.select("url")
    if links is not None:
        links = stage(links.select("url", "target").dropna().distinct())
        urls = union_all(
            [urls, links.select(F.explode(F.array("url", "target")).alias("url"))]
        )
    rule_results = stage(_apply_rules(urls.fillna("").distinct(), rules))

    # Exclude explicitly allowed URLs from the graph; link every other URL to its normalized form.
    nodes = rule_results.filter(~F.col("verdict").eqNullSafe(ALLOW))
    edges = nodes.select("url", normalize_url(F.col("url")).alias("target"))
    if links is not None:
        for join_key in ("url", "target"):
            links = lookup_join(
                links, nodes.select(F.col("url").alias(join_key)), join_key, "left_semi"
            )
        edges = edges.unionByName(links)
    roots = connected_components(edges).toDF("url", "root")

    clustered = rule_results.join(roots, "url", "left").withColumn(
        "alias_class", F.coalesce("root", "url")
    )
    blocked = clustered.filter(F.col("verdict") == BLOCK).groupBy("alias_class")
    inherited_block = F.when(F.col("rule").isNull(), F.col("blocked_by"))
    verdict = F.coalesce(
        "verdict", F.when(inherited_block.isNull(), ALLOW).otherwise(BLOCK)
    )
    struct_col = unique_column_name(pages, "judgement")
    verdicts = (
        lookup_join(
            clustered, blocked.agg(F.min("url").alias("blocked_by")), "alias_class"
        )
        .withColumns({"verdict": verdict, "blocked_by": inherited_block})
        .select(F.struct("url", *_VERDICT_COLUMNS).alias(struct_col))
    )
    return (
        lookup_join(
            pages, verdicts, F.coalesce("url", F.lit("")) == F.col(struct_col)["url"]
        )
        .withColumns({column: F.col(struct_col)[column] for column in _VERDICT_COLUMNS})
        .drop(struct_col)
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract ``url`` and ``target`` for each canonical link and meta refresh in a page's ``html``.

    Relative targets are resolved. Markup in comments and scripts, malformed targets and pages with
    a null ``url`` or ``html`` are skipped. Redirects from crawler logs can be unioned with the result.
    """

    def parse_targets(html: pa.Array, urls: pa.Array) -> Columns:
        return {"targets": list(map(_targets, html.to_pylist(), urls.to_pylist()))}

    has_alias_keyword = F.col("html").rlike("(?i)canonical|refresh")
    candidates = pages.select("url", "html").dropna().filter(has_alias_keyword)
    inputs = [F.make_valid_utf8(name) for name in ("html", "url")]
    parsed = with_arrow_columns(
        candidates, parse_targets, inputs, "targets array<string>"
    )
    return parsed.select("url", F.explode("targets").alias("target"))


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, userinfo, default port, trailing slash, fragment and tracking parameters."""
    host = F.regexp_replace(extract_host(url), r"^.*@|\.?(:80|:443)?$", "")
    params = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    filtered_params = F.filter(
        params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
    )
    base_url = F.concat(
        F.lit("//"), host, F.regexp_replace(extract_path(url), "/$", "")
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    return F.when(url.contains("://"), F.concat_ws("?", base_url, query)).otherwise(url)


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the host, path, rule and verdict of distinct URLs, joining rules on host suffixes."""
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
    rules = rules.dropna(subset=["verdict", "host"]).select(
        verdict.otherwise(F.raise_error("a rule must allow or block")).alias("verdict"),
        extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    parsed = urls.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(_MAX_LABELS))
    )
    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    rule_name = F.concat("domain", "prefix")
    sort_key = F.struct(-F.length(rule_name), "verdict", rule_name.alias("rule"))
    return (
        lookup_join(parsed.withColumn("domain", F.explode(suffixes)), rules, "domain")
        .groupBy("url", "host", "path")
        .agg(F.min(F.when(F.startswith("path", "prefix"), sort_key)).alias("winner"))
        .select("url", "host", "path", "winner.rule", "winner.verdict")
    )


def _targets(html: str, url: str) -> list[str]:
    targets, base_url = [], url
    for _, is_closing, tag, markup in scan(html):
        if is_closing or tag not in ("base", "link", "meta"):
            continue
        attributes = parse_attributes(markup)
        with suppress(KeyError, ValueError):
            if tag == "base":
                base_url = urljoin(url, attributes["href"].strip())
            elif tag == "link" and "canonical" in attributes["rel"].lower().split():
                targets.append(urljoin(base_url, attributes["href"].strip()))
            elif attributes["http-equiv"].lower() == "refresh":
                if refresh := _REFRESH_TARGET.match(attributes["content"]):
                    targets.append(urljoin(base_url, refresh[1].strip()))
    return targets
