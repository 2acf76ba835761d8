"""URL filtering by rules and, where no rule fits, by the reputation of the host.

Pages with a known outcome (good or bad) give each host a record.  Few hosts have
many such pages, so a host's share of good pages is shrunk towards that of its
registered domain, the domain's towards its public suffix, and the suffix's
towards the whole web: a chain of beta-binomial priors whose strengths are
estimated from how much the levels differ.  A host is blocked only when even the
upper posterior bound of its good share is low, so unknown hosts stay allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.sources.tables import read_table

#: Editorial rules: host and path prefix, and what to do with pages below them.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Public suffixes of two labels; all others are taken to have one.
TWO_LABEL_SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn",
                      "com.mx", "com.tr", "com.tw", "gov.uk", "ne.jp", "or.jp", "or.kr", "org.au", "org.uk"]
#: A host is blocked when its good share lies below this with the certainty of BOUND_DEVIATIONS.
MIN_GOOD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645
#: A page is good with this many words at least and this share of signs among its characters at most.
LEAST_WORDS = 80
MOST_SIGNS = 0.05
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)\A.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"(?s)\A[^/?#]*+", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*+([^?#]*+)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a parent domain and begins the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + prefix))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def domain_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host."""
    last = F.substring_index(host, ".", -1)
    two = F.substring_index(host, ".", -2)
    long = two.isin(TWO_LABEL_SUFFIXES)
    return F.when(long, F.substring_index(host, ".", -3)).otherwise(two), F.when(long, two).otherwise(last)


def shrink(groups: DataFrame, key: str, parent_share: str) -> DataFrame:
    """Add ``<key>_share``, the posterior mean of each group's good share, and
    ``<key>_strength``, the prior's weight in pages.

    The prior is centred on the parent's share.  Its strength comes from the
    overdispersion of the groups' counts beyond binomial noise (moments); groups that
    do not differ more than noise are tied closely to their parent.  Without repeated
    outcomes to learn from, the prior weighs as much as two pages.
    """
    p, n = F.col(parent_share), F.col("labelled")
    excess = F.sum((F.col("good") - n * p) ** 2 - n * p * (1 - p))
    spread = F.sum(n * (n - 1) * p * (1 - p))
    rho = F.greatest(F.lit(0.001), F.least(F.lit(0.5), F.coalesce(F.try_divide(excess, spread), F.lit(1 / 3))))
    strength = groups.agg((1 / rho - 1).alias(f"{key}_strength"))
    both = groups.crossJoin(F.broadcast(strength))  # one row
    return both.withColumn(f"{key}_share", (F.col("good") + F.col(f"{key}_strength") * p) / (n + F.col(f"{key}_strength")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Reputation of every host of ``outcomes`` (host string, good boolean, null when unlabelled).

    Returns host, labelled, good (counts), good_share (posterior mean) and upper_bound.
    Hosts without labelled pages get their domain's share with a wide bound.  With no
    labelled page at all, every share is one half.
    """
    counts = (F.count("good").alias("labelled"), F.count(F.when(F.col("good"), 1)).alias("good"))
    domain, suffix = domain_levels(F.col("host"))
    hosts = outcomes.groupBy("host").agg(*counts).withColumns({"domain": domain, "suffix": suffix})
    up = (F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    domains = hosts.groupBy("domain", "suffix").agg(*up)
    suffixes = domains.groupBy("suffix").agg(*up)
    web = suffixes.agg(((F.coalesce(F.sum("good"), F.lit(0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 2)).alias("web_share"))
    suffixes = shrink(suffixes.crossJoin(F.broadcast(web)), "suffix", "web_share").select("suffix", "suffix_share")
    domains = shrink(domains.join(suffixes, "suffix"), "domain", "suffix_share").select("domain", "domain_share")
    hosts = shrink(hosts.join(domains, "domain"), "host", "domain_share")
    weight, mean = F.col("labelled") + F.col("host_strength"), F.col("host_share")
    bound = F.least(F.lit(1.0), mean + BOUND_DEVIATIONS * F.sqrt(mean * (1 - mean) / (weight + 1)))
    return hosts.select("host", "labelled", "good", mean.alias("good_share"), bound.alias("upper_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Allow or block each row of ``pages`` (page_id, url).

    The longest fitting rule decides.  For other pages the host's reputation does,
    learned from ``outcomes`` (page_id, good boolean; a page with several is good only
    if all are).
    Returns page_id, host, path, rule, verdict, good_share and upper_bound.  A null or
    malformed url has the empty host, which is judged like any other.  Repeated rows
    stay; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for name, what in rules.items():
        verdict = F.when(F.col("rule") == name, F.lit(what)).otherwise(verdict)
    judged = judged.withColumn("verdict", verdict)
    known = outcomes.groupBy("page_id").agg(F.min("good").alias("good"))
    reputation = host_reputation(judged.join(known, "page_id", "left").select("host", "good")).select("host", "good_share", "upper_bound")
    learned = F.when(F.col("upper_bound") < MIN_GOOD_SHARE, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "good_share", "upper_bound")


def page_outcomes(pages: DataFrame) -> DataFrame:
    """(page_id, good) for each row of ``pages`` (page_id, html): whether its text is long enough
    to be worth keeping and is not littered with signs.  Without html the outcome is unknown."""
    text = F.regexp_replace("html", "<[^<>]*+>", " ")
    words = F.size(F.regexp_extract_all(text, F.lit(r"\p{L}++"), F.lit(0)))
    seen = F.length(F.regexp_replace(text, r"\s++", ""))
    signs = seen - F.length(F.regexp_replace(text, r"[\s#$%*|]++", ""))
    good = (words >= LEAST_WORDS) & (signs <= MOST_SIGNS * seen)
    return pages.select("page_id", F.when(F.col("html").isNotNull(), good).alias("good"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its url, so that the next crawl skips hosts whose pages turned out bad."""
    pages = read_table(spark, base_dir, "pages")
    return judge_urls(pages, page_outcomes(pages))
