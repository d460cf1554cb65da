"""Blocking and allowing URLs by rules on host and path.

Every URL is expanded into host suffixes combined with path prefixes. The expressions meet
the rules in an equi-join on a short hash prefix; full digests and the rule's whole path are
then compared, and the most specific rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX_BYTES = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first "://" up to a slash, question mark, hash or the end, in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def folder_of(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def digest_of(host: Column, folder: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, folder), 256))


def keyed_rules(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) with the digest of their host and folder.

    Rules without a host or verdict are ignored; a NULL path means "/".
    """
    host, path = F.translate(F.col("host"), UPPER, LOWER), F.coalesce(F.col("path"), F.lit("/"))
    digest = digest_of(host, folder_of(path))
    return (
        rules.filter(F.col("host").isNotNull() & F.col("verdict").isNotNull())
        .select(
            host.alias("rule_host"), path.alias("rule_path"), F.col("verdict").alias("rule_verdict"),
            digest.alias("rule_digest"), F.substring(digest, 1, HASH_PREFIX_BYTES).alias("prefix"),
        )
        .distinct()
    )


def expressions(sites: DataFrame, labels: int, folders: int) -> DataFrame:
    """All pairs of a host suffix and a path folder of each site, with digest and hash prefix.

    ``labels`` and ``folders`` are the most that any rule has, so longer suffixes and deeper
    folders, which no rule could fit, are not made.
    """
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    steps = F.split("path", "/")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(folders))),
        lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.when(n > 0, "/").otherwise("")),
    )
    digest = digest_of(F.col("suffix"), F.col("folder"))
    return (
        sites.withColumn("suffix", F.explode(suffixes)).withColumn("folder", F.explode(prefixes))
        .withColumn("digest", digest).withColumn("prefix", F.substring("digest", 1, HASH_PREFIX_BYTES))
        .drop("suffix", "folder")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Key, host, path, deciding rule and verdict of every row.

    A rule fits its host and all subdomains when the URL's path starts with the rule's. The
    longest host and path together win; at equal length the longer host, then "block" over
    "allow". URLs that no rule fits, and NULL or broken ones, get ``default`` and no rule.
    Equal URLs are judged once, so a host with many pages costs no more than its URLs.
    """
    keyed = keyed_rules(rules)
    most = keyed.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)
    ).first()
    placed = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    sites = placed.select("host", "path").distinct()
    specific = F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"),
    )
    decided = (
        expressions(sites, most[0] or 1, most[1] or 0).join(keyed, "prefix")
        .filter((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path").agg(F.max(specific).alias("best"))
    )
    return placed.join(decided, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
