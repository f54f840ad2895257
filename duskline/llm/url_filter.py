"""URL filtering by host and path rules and an arbitrarily large block list, in pure Spark SQL.

The list is summarized in a size-bounded blocked Bloom filter, which is probed without shuffling the pages. Only
candidate matches are shuffled for an exact hash join with the list, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from duskline.frames import salted_join
from duskline.llm.bloom import MAX_BLOCKS, with_bloom_match
from duskline.session import checkpoint

# Tracking query parameters, which do not identify the page.
TRACKING_PARAMETER = "^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, a page is blocked
    when its canonical URL equals that of a ``url`` in ``block_list``. A URL that is null or lacks ``://`` has an empty
    host and path and no canonical form: such pages are allowed and such list entries are ignored. Duplicate pages are
    preserved, the list is deduplicated, and other columns are ignored. The Bloom filter uses at most
    ``64 * max_blocks`` bytes; exceeding its capacity sends more pages to the join but does not change the result.
    """
    url = col("url")
    blocked_urls = checkpoint(
        block_list.select(canonical_url(url).alias("canonical_url")).dropna().distinct()
    )
    url_columns = {
        "host": host(url),
        "path": path(url),
        "canonical_url": canonical_url(url),
    }
    parsed = pages.withColumns(url_columns).select("page_id", *url_columns)
    probed = with_bloom_match(
        parsed, col("canonical_url"), blocked_urls, "possible", max_blocks
    )

    lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    verified = salted_join(
        checkpoint(probed.filter("possible")),
        lookup,
        ["canonical_url"],
        "page_id",
        "left",
    )
    flagged = (
        probed.filter("NOT possible")
        .unionByName(verified, allowMissingColumns=True)
        .fillna({"listed": False})
    )
    with_rule = flagged.withColumn("ruling", _match_rule(rules))
    verdict_expr = "coalesce(ruling.verdict, if(listed, 'block', 'allow')) AS verdict"
    return with_rule.selectExpr(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict_expr,
        "canonical_url",
        "listed",
    )


def host(url: Column) -> Column:
    """Extract the host, from after the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing A-Z only."""
    return translate(
        coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")), _UPPER, _LOWER
    )


def path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, index page, redundant slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    clean_host = regexp_replace(host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    clean_path = regexp_replace(
        regexp_replace(path(url), "/+", "/"), r"/(index\.(html?|php))?$", ""
    )
    raw_params = split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    params = sort_array(
        F.filter(
            raw_params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER)
        )
    )
    return when(
        clean_host != "",
        concat_ws(
            "?",
            concat(clean_host, clean_path),
            nullif(array_join(params, "&"), lit("")),
        ),
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the best matching ``rule`` and ``verdict`` for the ``host`` and ``path`` columns, or null if none."""
    cases = []
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict == "allow",
            rule.host,
        ),
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host.lower()}") & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases.append(when(is_match, rule_struct))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))
