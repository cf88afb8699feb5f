"""URL filtering by rules, and by character language models where no rule fits.

URLs that a rule decides teach two variable-order Markov models, one of
accepted and one of rejected URLs.  The other URLs are judged by the mean log
ratio of the two probabilities per character, against a threshold calibrated on
the decided URLs.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage, read_table

#: Verdict and rule (host, path): a rule fits its host and all subdomains where the path starts alike.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Longest character sequence whose counts are kept, and the weight of the shorter context in each probability.
LONGEST, BACKOFF_WEIGHT = 5, 5.0
#: The share of accepted URLs that the models may reject.
MOST_LOST = 0.02
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as ``struct<verdict, rule>``; null if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, start = rule.partition("/")
        ours = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(ours & path.startswith(f"/{start}"), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits)


def _ending_at(letters: str) -> Column:
    """The ``LONGEST`` characters that end at each position of a text; fewer where the text begins later."""
    size = lambda at: F.least(at, F.lit(LONGEST))
    return F.transform(F.sequence(F.lit(1), F.char_length(letters)), lambda at: F.substring(F.col(letters), at - size(at) + 1, size(at)))


def _endings(sequence: str) -> Column:
    """A sequence and all shorter ones that end with it."""
    return F.transform(F.sequence(F.lit(1), F.char_length(sequence)), lambda start: F.substring(F.col(sequence), start, F.lit(LONGEST)))


def train_ratios(decided: DataFrame) -> DataFrame:
    """Log ratio of the smoothed probabilities of each sequence's last character after the others.

    Takes ``letters, accepted boolean``; returns ``sequence, ratio`` of every sequence, however rare.
    """
    each = lambda yes: F.count_if(F.col("accepted") == yes)
    longest = (
        decided.select("accepted", F.explode(_ending_at("letters")).alias("sequence"))
        .groupBy("sequence")
        .agg(each(True).alias("yes"), each(False).alias("no"))
    )
    counts = longest.select("yes", "no", F.explode(_endings("sequence")).alias("sequence")).groupBy("sequence").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    counts = cut_lineage(counts)
    single = F.char_length("sequence") == 1
    total = counts.where(single).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"), F.count("*").alias("letters"))
    counts = counts.join(F.broadcast(total))
    smooth = lambda n, context, shorter: (n + BACKOFF_WEIGHT * shorter) / (context + BACKOFF_WEIGHT)
    even = 1 / (F.col("letters") + 1)
    level = counts.where(single).select(
        "sequence", "yes", "no", smooth(F.col("yes"), F.col("all_yes"), even).alias("p_yes"), smooth(F.col("no"), F.col("all_no"), even).alias("p_no")
    )
    levels = []
    for size in range(2, LONGEST + 1):
        level = cut_lineage(level)  # read twice by the next level
        levels.append(level)
        context = level.select(F.col("sequence").alias("context"), F.col("yes").alias("context_yes"), F.col("no").alias("context_no"))
        shorter = level.select(F.col("sequence").alias("shorter"), F.col("p_yes").alias("shorter_yes"), F.col("p_no").alias("shorter_no"))
        level = (
            counts.where(F.char_length("sequence") == size)
            .withColumns({"context": F.expr(f"left(sequence, {size - 1})"), "shorter": F.expr(f"right(sequence, {size - 1})")})
            .join(context, "context")
            .join(shorter, "shorter")
            .select(
                "sequence", "yes", "no",
                smooth(F.col("yes"), F.col("context_yes"), F.col("shorter_yes")).alias("p_yes"),
                smooth(F.col("no"), F.col("context_no"), F.col("shorter_no")).alias("p_no"),
            )
        )
    ratios = reduce(DataFrame.unionByName, [*levels, level]).select("sequence", F.log(F.col("p_yes") / F.col("p_no")).alias("ratio"))
    return cut_lineage(ratios)


def mean_ratio(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """Adds ``score``: the mean ratio over a URL's characters, each after its longest known context.

    The longest known context is looked up once for each distinct sequence of all URLs.
    """
    urls = cut_lineage(urls.withColumn("row", F.monotonically_increasing_id()))
    placed = urls.select("row", F.explode(_ending_at("letters")).alias("sequence"))
    endings = placed.select("sequence").distinct().select(F.col("sequence").alias("whole"), F.explode(_endings("sequence")).alias("sequence"))
    known = endings.join(ratios, "sequence").groupBy("whole").agg(F.max_by("ratio", F.char_length("sequence")).alias("ratio"))
    found = placed.join(known.withColumnRenamed("whole", "sequence"), "sequence", "left")
    scores = found.groupBy("row").agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("score"))
    return urls.join(scores, "row").drop("row")


def calibrate(scored: DataFrame) -> float:
    """The threshold below which ``MOST_LOST`` of the accepted URLs lie; 0 unless both kinds of decided URLs exist."""
    bins = scored.where("accepted is not null").groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    rows = sorted(bins.collect(), key=lambda r: r.score)  # one row per hundredth of the scores' range
    spare = MOST_LOST * sum(r.yes for r in rows)
    if not spare or not sum(r.no for r in rows):
        return 0.0
    for r in rows:
        spare -= r.yes
        if spare < 0:
            break
    return r.score - 0.005


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Judges every URL: ``page_id, host, path, rule, verdict, score``.

    A fitting rule decides; else the models do.  A null URL or one without
    ``://`` has an empty host and path and a score of 0.  Repeated rows are
    judged each; other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("by_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    urls = ruled.select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"), (F.col("by_rule.verdict") == "allow").alias("accepted"),
        F.concat(F.lit("\n"), F.col("host"), F.lower("path"), F.lit("\n")).alias("letters"),
    )
    ratios = train_ratios(urls.where("accepted is not null").select("letters", "accepted"))
    scored = cut_lineage(mean_ratio(urls, ratios).drop("letters"))
    accepted = F.coalesce("accepted", F.col("score") >= calibrate(scored))
    return scored.select("page_id", "host", "path", "rule", F.when(accepted, "allow").otherwise("block").alias("verdict"), "score")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page's URL."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
