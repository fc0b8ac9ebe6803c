"""Allow and block rules for URLs, matched through hashed expressions.

A URL is expanded into its host suffixes combined with its path prefixes. The expressions
meet the rules on a short prefix of their digests, as in public safe-browsing lists, and a
match counts only if the whole digests agree. The longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import new_work_dir

PREFIX_DIGITS = 8


def ascii_lower(text: str) -> str:
    """SQL for a text with A-Z, and nothing else, in lower case."""
    return f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def split_url(pages: DataFrame) -> DataFrame:
    """pages with host and path of each url; both are empty for a null url or one without ://."""
    start = "instr(url, '://')"
    rest = f"if(coalesce({start}, 0) = 0, '', substring(url, {start} + 3))"
    return pages.withColumn("rest", F.expr(f"regexp_extract({rest}, r'(?s)^[^?#]*', 0)")).selectExpr(
        *[f"`{name}`" for name in pages.columns],
        f"{ascii_lower("regexp_extract(rest, r'(?s)^[^/]*', 0)")} as host",
        "regexp_extract(rest, r'(?s)^[^/]*(.*)', 1) as path")


def with_digest(frame: DataFrame) -> DataFrame:
    digest = F.sha2("expression", 256)
    return frame.withColumn("digest", digest).withColumn("short", F.substring(digest, 1, PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Decide on every page's url by rules of host, path and verdict (allow or block).

    A rule fits its host and all subdomains where the url's path starts with the rule's. The
    longest rule that fits wins; of equals the one with the longer host, then the one that
    blocks. A url that no rule fits gets the default verdict. Returns page_id, host, path,
    rule (host and path of the deciding one, or null) and verdict. Rules with a null are
    ignored.
    """
    spark = pages.sparkSession
    rules = rules.dropna(subset=["host", "path", "verdict"]).selectExpr(
        "host as rule_host", "path as rule_path", "verdict", "concat(host, path) as expression")
    # Only prefixes as long as some rule's path can match one.
    lengths = [r[0] for r in rules.selectExpr("length(rule_path)").distinct().collect()]
    parted = split_url(pages.select("page_id", "url"))

    suffixes = "transform(sequence(1, size(labels)), k -> array_join(slice(labels, k, size(labels)), '.'))"
    sizes = f"filter(array({', '.join(map(str, sorted(lengths)))}), n -> n <= length(path))"
    expressions = (
        parted.where("host <> ''").select("host", "path").distinct().withColumn("labels", F.split("host", r"\."))
        .selectExpr("host", "path", f"explode({suffixes}) as suffix")
        .selectExpr("host", "path", "suffix", f"explode(transform({sizes}, n -> substring(path, 1, n))) as prefix")
        .selectExpr("host", "path", "concat(suffix, prefix) as expression", "length(suffix) as suffix_length"))
    fitting = (with_digest(expressions).alias("e").join(with_digest(rules).alias("r"), "short")
               .where("e.digest = r.digest and e.suffix_length = length(r.rule_host)"))
    order = F.expr("struct(length(r.expression) as length, length(rule_host) as host_length, "
                   "verdict = 'block' as blocks, r.expression as rule, verdict as rule_verdict)")
    decided = fitting.groupBy("e.host", "e.path").agg(F.max(order).alias("best"))
    # Written before it is joined back, so that Spark can split the pages of one busy url.
    folder = new_work_dir(spark, "url-verdicts")
    decided.selectExpr("host", "path", "best.rule", "best.rule_verdict").write.parquet(folder)
    return parted.join(spark.read.parquet(folder), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", F.lit(default)).alias("verdict"))
