"""Captures of web pages against dated block lists: what was listed when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import join_unique

_HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:\[\]]+)"
_PATH = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/+([^?#]*)"
_PORT = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(:\d+)(?=[/?#\s]|$)"
_QUERY = r"^[^?#]*(\?[^#\s]+)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """One row per rule: ``rule`` and ``spans``, its intervals as structs of ``list``, ``since`` and ``until``.

    ``entries`` has ``list``, ``rule``, ``listed`` (true where the entry enters
    the list, false where it leaves it) and ``at``. An entry counts from its
    moment until the next entry of the same rule and list; ``until`` is NULL if
    there is none. Of several entries at one moment the one that lists wins.
    Entries with a NULL value are left out.

    A rule is a domain, which covers its subdomains, or a domain with the start
    of a path, which covers that host's pages below it. With a port it covers
    that host at that port only, with a query string that very page. An IPv6
    address may stand in brackets or not; it is compared as written. A dot after
    a domain counts for nothing.
    """
    rule = F.regexp_replace(F.regexp_replace(F.trim("rule"), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", ""), r"^([^?]*?)/+(\?|$)", "$1$2")
    given = F.regexp_extract(rule, "^[^/?]*", 0)
    host = F.regexp_replace(F.lower(given), r"\.(?=$|:\d+$)", "")
    host = F.regexp_replace(host, r"^((?:[0-9a-f]*:){2,}[0-9a-f.]*)$", r"[$1]")
    rules = entries.dropna(subset=["list", "rule", "listed", "at"]).select("list", F.concat(host, F.substr(rule, F.length(given) + 1)).alias("rule"), "listed", "at")
    dated = rules.groupBy("list", "rule", "at").agg(F.bool_or("listed").alias("listed"))
    until = F.lead("at").over(Window.partitionBy("list", "rule").orderBy("at"))
    spans = dated.withColumn("until", until).where("listed")
    return spans.groupBy("rule").agg(F.array_sort(F.collect_list(F.struct("list", F.col("at").alias("since"), "until"))).alias("spans"))


def url_rules(url: Column) -> Column:
    """Every rule that would cover ``url``: its host, all parent domains, and the host with each start of its path and with its query, all also with its port."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _HOST, 1)), r"\.$", "")
    labels = F.split(host, r"\.")
    domains = F.when(host.startswith("["), F.array(host)).otherwise(F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    steps = F.array_remove(F.split(F.regexp_extract(url, _PATH, 1), "/"), "")
    paths = F.transform(steps, lambda _, i: F.concat(F.lit("/"), F.array_join(F.slice(steps, 1, i + 1), "/")))
    port, query = F.regexp_extract(url, _PORT, 1), F.regexp_extract(url, _QUERY, 1)
    page = F.concat(F.array_join(F.transform(steps, lambda step: F.concat(F.lit("/"), step)), ""), query)
    below = F.concat(F.array(F.lit("")), paths, F.array(page))
    at_port = F.when(port != "", F.transform(below, lambda path: F.concat(host, port, path))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.transform(below, lambda path: F.concat(host, path)), at_port)))


def listed_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``lists``, the block lists that covered the URL when it was fetched, and ``blocked``.

    An as-of join: each capture meets the entries that were active at its own
    ``time_col`` (from ``since`` on, before ``until``), so later changes of a
    list don't reach back. A URL fetched many times at one moment is looked up
    once. Captures with a NULL or malformed URL or a NULL time are on no list.
    Rows come back as often as given; columns named ``lists`` or ``blocked``
    are replaced.
    """
    fetched = captures.select(F.col(url_col).alias("url"), F.col(time_col).alias("at")).dropna().distinct()
    asked = fetched.select("url", "at", F.explode(url_rules(F.col("url"))).alias("rule"))
    met = join_unique(asked, validity_intervals(entries), "rule", "url")
    active = F.filter("spans", lambda s: (s["since"] <= F.col("at")) & (s["until"].isNull() | (F.col("at") < s["until"])))
    hits = met.select("url", "at", F.explode(F.transform(active, lambda s: s["list"])).alias("list"))
    found = hits.groupBy("url", "at").agg(F.array_sort(F.collect_set("list")).alias("lists")).select(F.struct("url", "at").alias("_capture"), "lists")
    rest = [c for c in captures.columns if c not in ("lists", "blocked")]
    rows = captures.select(F.struct(*rest).alias("_row"), F.struct(F.col(url_col).alias("url"), F.col(time_col).alias("at")).alias("_capture"))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return rows.join(found, "_capture", "left").select("_row.*", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
