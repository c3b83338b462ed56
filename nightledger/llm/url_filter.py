"""Accept or reject URLs by rules, and by character language models where no rule fits.

URLs that a rule accepts or rejects train two variable-order Markov models over characters: the chance of a
character after up to three others, each order smoothed with the one below. A URL's score is the difference of its
log-likelihoods, divided by its length, less the middle between the median scores of the two training sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.session import cut_lineage

#: Characters that a prediction may look back on.
ORDER = 3
#: How many observations the next lower order counts for.
SMOOTHING = 2.0
#: Characters the models tell apart; bounds the table of the models at its size to the power ORDER + 1.
ALPHABET = 40
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and where :// is missing."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for a URL, or null. A rule is a host, which covers its subdomains, and the start of a path."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits = F.when(inside & path.startswith(slash + start), F.lit(rule)).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of `pages`: id, host, path, rule, verdict and score.

    `rules` maps rules to allow or block. Without a rule the models decide; `score` is above 0 where they accept.
    A URL without host and path gives no evidence and is blocked. With no URL of one of the two kinds to learn
    from, URLs without a rule are allowed.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    action = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None).cast("string")
    ruled = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("action", F.when(F.col("rule").isNotNull(), action))
    ruled = ruled.withColumn("line", _characters(F.concat("host", "path")))
    lines = cut_lineage(ruled.groupBy("line").agg(F.count_if(F.col("action") == "allow").alias("allow"), F.count_if(F.col("action") == "block").alias("block")))
    scores = cut_lineage(_scores(lines))
    middles = scores.agg(*[F.percentile_approx(F.when(F.col(kind) > 0, F.col("ratio")), 0.5) for kind in ("allow", "block")]).first()
    threshold = float("-inf") if None in tuple(middles) else sum(middles) / 2
    scored = ruled.join(scores.select("line", (F.col("ratio") - threshold).alias("score")), "line", "left")
    judged = F.when((F.concat("host", "path") != "") & (F.col("score") >= 0), "allow").otherwise("block")
    verdict = F.coalesce("action", judged)
    return scored.select(id_col, "host", "path", "rule", verdict.alias("verdict"), "score")


def _characters(text: Column) -> Column:
    """The text in the models' alphabet: digits are 0, and anything unusual is one character."""
    plain = F.translate(F.translate(text, UPPER, LOWER), "123456789", "0" * 9)
    return F.concat(F.lit("^" * ORDER), F.regexp_replace(plain, r"[^a-z0./_~%+=-]", "?"), F.lit("$"))


def _grams(lines: DataFrame) -> DataFrame:
    places = F.explode(F.sequence(F.lit(1), F.length("line") - ORDER)).alias("at")
    return lines.select("*", places).withColumn("gram", F.expr(f"substring(line, at, {ORDER + 1})"))


def _scores(lines: DataFrame) -> DataFrame:
    """(line, allow, block, ratio): mean log ratio of the two models over the characters of each distinct line."""
    grams = _grams(lines)
    counts = cut_lineage(grams.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
    model = counts.select("gram", *[F.lit(1 / ALPHABET).alias(f"{kind}_chance") for kind in ("allow", "block")])
    for order in range(ORDER + 1):
        seen = F.expr(f"right(gram, {order + 1})")
        context = F.expr(f"left(seen, {order})")
        found = counts.groupBy(seen.alias("seen")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        totals = found.groupBy(context.alias("context")).agg(F.sum("allow").alias("allow_total"), F.sum("block").alias("block_total"))
        level = found.withColumn("context", context).join(totals, "context").drop("context")
        model = model.withColumn("seen", seen).join(level, "seen")
        mixed = [((F.col(k) + SMOOTHING * F.col(f"{k}_chance")) / (F.col(f"{k}_total") + SMOOTHING)).alias(f"{k}_chance") for k in ("allow", "block")]
        model = model.select("gram", *mixed)
    ratios = cut_lineage(model.select("gram", F.log(F.col("allow_chance") / F.col("block_chance")).alias("ratio")))
    return grams.join(ratios, "gram").groupBy("line", "allow", "block").agg(F.avg("ratio").alias("ratio"))
