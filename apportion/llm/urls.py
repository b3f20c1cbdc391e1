"""URL filter with many pattern rules, of which only a few run on each URL.

Every rule has a regular expression and the literal tokens that a fitting URL
must contain. The rules are indexed by the rarest of these, as counted over
the URLs to judge. A URL's own tokens fetch its candidate rules from the
index, and only their expressions run. The longest fitting rule decides. Rules
come as a table, so there can be as many as a block list has.

All work is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.shared import broadcast_if_small, lower_ascii, read_input, staged, unused_name

ALLOW, BLOCK = "allow", "block"
#: What separates the tokens of a URL.
BETWEEN_TOKENS = "[^A-Za-z0-9]+"
#: Host and path of the rules, with their verdicts.
RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
#: Verdict for a URL that no rule fits.
DEFAULT = ALLOW


#: Parts of paths that mark pages without prose: accounts, shops, searches, feeds and site machinery.
PAGE_WORDS = ("login", "signin", "signup", "register", "cart", "checkout", "search", "feed", "rss", "wp-admin", "wp-login", "cgi-bin")
#: What has a meaning of its own in regular expressions, with all other ASCII that is no letter or digit.
SPECIAL = r"([\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"


def _quoted(text: Column) -> Column:
    """``text`` as a regular expression that fits it literally."""
    return F.regexp_replace(text, SPECIAL, r"\\$1")


def _parts(text: Column) -> Column:
    """The tokens of a text."""
    return F.filter(F.split(text, BETWEEN_TOKENS), lambda token: token != "")


def site_rules(table: DataFrame) -> DataFrame:
    """Rules for hosts with all their subdomains, from the columns ``rule`` (such as ``example.com/en/``) and ``verdict``.

    A rule fits paths that start as its own does. Rows without a rule or a verdict are left out.
    """
    host = lower_ascii(F.substring_index("rule", "/", 1))
    path = F.col("rule").substr(F.length(host) + 1, F.length("rule"))
    pattern = F.concat(F.lit(r"^(?:[^/]*\.)?"), _quoted(F.concat(host, path)), F.when(path == "", "(?:/|$)").otherwise(""))
    # The last token of a path may go on in the URL unless something ends it.
    tokens = _parts(F.concat(host, F.regexp_replace(path, "[A-Za-z0-9]+$", "")))
    return table.where("rule is not null and verdict is not null").select(F.lit(1).alias("rank"), "rule", "verdict", pattern.alias("pattern"), tokens.alias("tokens"))


def page_rules(table: DataFrame) -> DataFrame:
    """Rules that block URLs with a part of the path that is the column ``word``, such as ``/login`` or ``/cart/items``."""
    pattern = F.concat(F.lit("/"), _quoted(F.col("word")), F.lit("(?:[/.]|$)"))
    rule = F.concat(F.lit("/"), "word", F.lit("/"))
    return table.where("word is not null").select(F.lit(0).alias("rank"), rule.alias("rule"), F.lit(BLOCK).alias("verdict"), pattern.alias("pattern"), _parts(F.col("word")).alias("tokens"))


def standard_rules(spark: SparkSession) -> DataFrame:
    """The site rules of ``RULES`` and the page rules of ``PAGE_WORDS``."""
    one = spark.range(1)
    sites = one.select(F.inline(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in RULES.items()))))
    return site_rules(sites).union(page_rules(one.select(F.explode(F.array(*map(F.lit, PAGE_WORDS))).alias("word"))))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return lower_ascii(host), F.regexp_extract(rest, "^[^?#]*", 0).substr(F.length(host) + 1, F.length(rest))


def _tokens(address: Column) -> Column:
    """Distinct tokens of a host and path; the empty one stands for rules without a literal token."""
    return F.array_union(F.split(address, BETWEEN_TOKENS), F.array(F.lit("")))


def rule_index(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """One row for each rule with the rarest of its tokens, by the number of ``addresses`` that have it."""
    tokens = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))
    terms = staged(rules.select("rank", "rule", F.col("verdict").alias("rule_verdict"), "pattern", F.explode(tokens).alias("token")), "rule-terms")
    wanted = broadcast_if_small(staged(terms.select("token").distinct(), "rule-tokens"))
    counts = addresses.select(F.explode(_tokens(F.col("address"))).alias("token")).join(wanted, "token", "left_semi").groupBy("token").count()
    counted = terms.join(counts, "token", "left").fillna(0, ["count"])
    return counted.groupBy("rank", "rule", "rule_verdict", "pattern").agg(F.min(F.struct("count", "token"))["token"].alias("token"))


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, default: str = DEFAULT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``page_rule`` and ``verdict`` of each ``url``.

    ``rules`` has the columns that ``site_rules`` and ``page_rules`` return;
    ``pattern`` runs on a URL's host and path, and ``tokens`` stand in each URL
    that it fits. Without it the standard rules apply. The longest site rule
    that fits decides; without one, the longest page rule; without any,
    ``default``. A null URL, or one without ``://``, has an empty host and
    path, and equal URLs are judged once. Columns of ``pages`` with the names
    of results are replaced.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.withColumns({"host": host, "path": path}).drop("rule", "page_rule", "verdict")
    addresses = parted.select(F.concat("host", "path").alias("address")).distinct()
    rules = standard_rules(pages.sparkSession) if rules is None else rules
    index = broadcast_if_small(staged(rule_index(addresses, rules), "rule-index"))
    candidates = addresses.select("address", F.explode(_tokens(F.col("address"))).alias("token")).join(index, "token")
    fitting = candidates.where(F.rlike("address", F.col("pattern")))
    best = fitting.groupBy("address").agg(F.max(F.struct("rank", F.length("rule").alias("length"), "rule", "rule_verdict")).alias("found"))
    mark = unused_name(parted, "judged")
    judged = parted.join(best.select(F.struct("address", "found").alias(mark)), F.concat("host", "path") == F.col(f"{mark}.address"), "left")
    of_rank = lambda rank: F.when(F.col(f"{mark}.found.rank") == rank, F.col(f"{mark}.found.rule"))
    verdict = F.coalesce(f"{mark}.found.rule_verdict", F.lit(default))
    return judged.withColumns({"rule": of_rank(1), "page_rule": of_rank(0), "verdict": verdict}).drop(mark)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    judged = judge_urls(read_input(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "page_rule")
