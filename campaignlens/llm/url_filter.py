"""Allow or block web pages by their URL alone.

Hand-written rules for hosts and paths come first.  URLs that no rule covers are judged by
gradient-boosted trees over lexical features, which learn from the URLs that the rules cover.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.lineage import cut_lineage

ALLOW, BLOCK = "allow", "block"
TRAINING_URLS = 50_000  # labelled URLs that the trees learn from, about
PRIOR_URLS = 20  # a suffix with this many labelled URLs counts half by itself, half by the overall share
TREES, DEPTH = 20, 4

FEATURES = ("length", "host_length", "depth", "labels", "digit_share", "mark_share", "parameters", "entropy", "suffix_blocked")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.  A rule is a host, which stands for its subdomains too, and
    the beginning of a path: ``example.com/en/``."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fitting.append(F.when(F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + start), rule))
    return F.coalesce(F.lit(None).cast("string"), *fitting)


def _entropy(text: Column) -> Column:
    """Bits per character of a text; characters outside ASCII count as one kind."""
    plain, size = F.regexp_replace(text, r"[^\x00-\x7F]", "\x7f"), F.length(text)
    uses = F.transform(F.array_distinct(F.split(plain, "")), lambda c: size - F.length(F.replace(plain, c)))
    return F.aggregate(F.filter(uses, lambda n: n > 0), F.lit(0.0), lambda bits, n: bits + n / size * F.log2(size / n))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Every feature but the suffix's record, by name."""
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "depth": F.regexp_count(path, F.lit("/+[^/]")),
        "labels": F.regexp_count(host, F.lit(r"[^.]+")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / size,
        "mark_share": F.regexp_count(url, F.lit("[-_%=~@]")) / size,
        "parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "entropy": _entropy(url),
    }


def judged(pages: DataFrame, rules: dict[str, str], training_urls: int = TRAINING_URLS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict`` of every page.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored, and repeated rows are judged each.
    A null or empty URL has the features of an empty text.  The trees learn from about ``training_urls``
    different URLs that a rule covers, chosen by a hash; if no rule covers any, all pages are allowed.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(url)
    parts = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    actions = F.create_map(*[F.lit(text) for pair in rules.items() for text in pair]) if rules else F.create_map().cast("map<string,string>")
    ruled = ruled.withColumn("ruling", actions[F.col("rule")]).withColumn("suffix", F.substring_index("host", ".", -1))
    described = ruled.withColumns(lexical_features(*(F.col(c) for c in ("url", "host", "path"))))

    covered = ruled.where("ruling is not null")
    share = training_urls / max(1, covered.agg(F.approx_count_distinct("url")).first()[0])
    drawn = F.pmod(F.xxhash64("url"), F.lit(1 << 40)) < share * (1 << 40)
    sample = described.where(F.col("ruling").isNotNull() & drawn).dropDuplicates(["url"])
    sample = cut_lineage(sample.withColumn("blocked", (F.col("ruling") == BLOCK).cast("double")))
    overall = sample.agg(F.avg("blocked")).first()[0]
    if overall is None:
        return ruled.select("page_id", "host", "path", "rule", F.coalesce("ruling", F.lit(ALLOW)).alias("verdict"))

    # At most one row per training URL, so this table is bounded and small.
    record = cut_lineage(sample.groupBy("suffix").agg(
        ((F.sum("blocked") + overall * PRIOR_URLS) / (F.count(F.lit(1)) + PRIOR_URLS)).alias("record")
    ))

    def vectors(rows: DataFrame) -> DataFrame:
        known = rows.join(F.broadcast(record), "suffix", "left").withColumn("suffix_blocked", F.coalesce("record", F.lit(overall)))
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)

    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(vectors(sample))
    verdict = F.coalesce("ruling", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW))
    return trees.transform(vectors(described)).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
