"""URL filter: rules on host and path, and a list of blocked URLs behind a Bloom filter."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.rows import free_name, stored

# Blocks of 256 bits in the broadcast filter at most: 5 MB.  A longer list lets more URLs through to the exact join.
MAX_BLOCKS = 131_072
BITS_PER_URL = 12


def host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(host: str, path: str) -> Column:
    """One spelling of a URL: no scheme, ``www.``, query, fragment or last slash."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def longest_rule(rules: list[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits columns host and path; null if none does.

    A rule is a verdict and a string such as ``example.com/en/``.  It fits
    its host and all subdomains where the path starts with the rule's.
    """
    fits = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        fit = ((F.col("host") == name) | F.endswith(F.col("host"), F.lit(f".{name}"))) & F.startswith(
            F.col("path"), F.lit(slash + start))
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                         F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length: int, rule: string, verdict: string>")


def _place(url: str, blocks: int) -> tuple[Column, list[Column]]:
    """Block of a URL, and for each of the block's four words a mask with the URL's two bits in it."""
    bits = F.xxhash64(F.lit(1), url)

    def bit(start: int) -> Column:
        place = F.shiftrightunsigned(bits, start).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return (F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int"),
            [bit(12 * word).bitwiseOR(bit(12 * word + 6)) for word in range(4)])


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]], listed: DataFrame) -> DataFrame:
    """``pages`` (with a column url) plus host, path, rule and verdict.

    The longest fitting rule decides.  Elsewhere a URL is blocked if its
    canonical form is among ``listed`` (column url, any spelling) and allowed
    otherwise.  A Bloom filter in blocks of 256 bits, small enough to
    broadcast at any length of the list, sends possible hits to a hash join
    with the list, which removes the false ones; all other pages are not
    shuffled.  Null and malformed URLs have an empty host and path and are
    never listed.  Columns of ``pages`` with the names of new ones are
    replaced.
    """
    url, block, maybe = (free_name(pages, name) for name in ("canonical_url", "filter_block", "maybe_listed"))
    urls = stored(listed.select(canonical(host("url"), path("url")).alias(url)).where(F.col(url) != "").distinct(),
                  "listed-urls")
    blocks = max(1, min(MAX_BLOCKS, ceil(urls.count() * BITS_PER_URL / 256)))
    place, masks = _place(url, blocks)
    words = [free_name(pages, f"filter_word{i}") for i in range(4)]
    bloom = urls.select(place.alias(block), *[m.alias(w) for m, w in zip(masks, words)]).groupBy(block).agg(
        *[F.bit_or(w).alias(w) for w in words])

    judged = (pages.withColumns({"host": host("url"), "path": path("url")}).withColumn("rule", longest_rule(rules))
              .withColumn("verdict", F.col("rule.verdict")).withColumn("rule", F.col("rule.rule"))
              .withColumn(url, canonical("host", "path")).withColumn(block, place)
              .join(F.broadcast(bloom), block, "left"))
    hit = F.lit(True)
    for word, mask in zip(words, masks):
        hit = hit & F.coalesce(F.col(word).bitwiseAND(mask) == mask, F.lit(False))
    judged = judged.withColumn(maybe, F.col("verdict").isNull() & hit).drop(block, *words)
    exact = judged.where(maybe).join(urls.withColumn(block, F.lit(True)).hint("shuffle_hash"), url, "left").withColumn(
        "verdict", F.when(F.col(block), "block").otherwise("allow"))
    columns = [*(c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}),
               "host", "path", "rule", "verdict"]
    return judged.where(~F.col(maybe)).withColumn("verdict", F.coalesce("verdict", F.lit("allow"))).select(
        *columns).union(exact.select(*columns))
