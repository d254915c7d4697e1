"""Allow or block pages by host and path rules and by a list of URLs.

The list may be far too large to send to every task, so its canonical URLs are folded
into a blocked Bloom filter of fixed size: each URL sets a few bits of one 64-bit word.
That filter is broadcast, and only the pages that pass it go to the exact join with the
list, which removes the false hits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.common import fresh_name

#: Words of the filter: 2**16 rows to broadcast, whatever the length of the list.
FILTER_WORDS = 1 << 16
BITS_PER_URL = 4


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null or unfinished URL."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def canonical(url: Column) -> Column:
    """Host without a leading ``www.`` or ``m.``, and path without ``.html`` or a last slash.

    Null where the URL has no host.
    """
    plain_host = F.regexp_replace(host(url), r"^(www|m)\.", "")
    return F.when(plain_host != "", F.concat(plain_host, F.regexp_replace(path(url), r"(\.html?)?/*$", "")))


def fitting_rule(site: Column, page: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct<rule, verdict>; of equally long ones that of the longer host."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    fits = lambda r: ((site == r.host) | site.endswith("." + r.host)) & page.startswith(r.path)
    named = [
        F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in ordered
    ]
    return F.coalesce(*named, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _word(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(FILTER_WORDS))


def _bits(url: Column) -> Column:
    more = F.xxhash64(url, F.lit("bits"))
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(more, 12 * k), F.lit(64)).cast("int"))
    return reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(BITS_PER_URL)))


def with_listed(pages: DataFrame, listed: DataFrame, name: str) -> DataFrame:
    """``pages`` with a boolean ``name``: whether the canonical form of ``url`` is that of a listed one."""
    key, maybe = fresh_name(pages, "canonical"), fresh_name(pages, "possible")
    entries = listed.select(canonical(F.col("url")).alias(key)).where(F.col(key).isNotNull()).distinct()
    words = entries.groupBy(_word(F.col(key)).alias("filter_word")).agg(
        F.bit_or(_bits(F.col(key))).alias("filter_bits")
    )
    wide = pages.withColumn(key, canonical(F.col("url")))
    bits = _bits(F.col(key))
    tested = (
        wide.join(F.broadcast(words), _word(wide[key]) == words["filter_word"], "left")
        .withColumn(maybe, F.coalesce(F.col("filter_bits").bitwiseAND(bits) == bits, F.lit(False)))
        .select(*wide.columns, maybe)
    )
    marked = entries.withColumn(name, F.lit(True))
    hits = tested.where(F.col(maybe)).join(marked, key, "left").select(*pages.columns, F.coalesce(name, F.lit(False)).alias(name))
    return hits.unionByName(tested.where(~F.col(maybe)).select(*pages.columns, F.lit(False).alias(name)))


def judge(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """A verdict for each page: that of its longest rule, else block if its URL is listed, else allow.

    One row per row of ``pages``: page_id, host, path, rule (null if none fits), verdict, listed.
    Null URLs and those without ``://`` have neither host nor path; they fit no rule, aren't
    listed and pass.
    """
    rows = with_listed(pages.select("page_id", "url"), listed, "listed")
    parts = rows.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "listed")
    parts = parts.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(rule["verdict"], F.when(F.col("listed"), "block").otherwise("allow"))
    return parts.select("page_id", "host", "path", rule["rule"].alias("rule"), verdict.alias("verdict"), "listed")
