"""Judge URLs by host and path rules and, where no rule fits, by a character language model.

Rules name hosts (with their subdomains) and path prefixes to allow or block. The URLs that
some rule fits are the training text of two smoothed variable-order Markov models over
characters, one of allowed and one of blocked URLs. A URL without a rule is allowed if the
difference of its two log-likelihoods per character reaches a threshold calibrated on
labelled URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.shared import ascii_lower, checkpointed, read_table

#: Characters that the models tell apart; digits count as "0" and all others as "_".
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    mark = F.instr(url, "://")
    return F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else NULL."""
    found = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    return F.coalesce(*found)


def _grams(text: str, order: int) -> Column:
    """Every run of 1 to ``order`` characters, once for each place where it ends."""
    return F.expr(
        f"explode(flatten(transform(sequence(1, length({text})), i -> "
        f"transform(sequence(1, least(i, {order})), k -> substring({text}, i - k + 1, k)))))"
    )


def fit_ratio_model(
    labelled: DataFrame, *, order: int = 4, smoothing: float = 2.0, min_count: int = 3
) -> DataFrame:
    """Log-likelihood ratios of character runs, from rows of ``spelling`` and boolean ``allowed``.

    A run is a character with up to ``order - 1`` characters before it. Its probability in
    each class is interpolated with that of the run one character shorter. Runs seen fewer
    than ``min_count`` times are left to their shorter runs, so contexts are as long as the
    data supports. ``gain`` is what a run adds to the log ratio of its shorter run: the sum
    of ``gain`` over all runs of a text is the text's log-likelihood ratio.

    There are at most ``len(ALPHABET) ** order`` runs of full length, however large the input.
    """
    counts = (
        labelled.where(F.length("spelling") > 0)
        .select("allowed", _grams("spelling", order).alias("gram"))
        .groupBy("gram")
        .agg(
            F.sum(F.col("allowed").cast("double")).alias("good"),
            F.sum((~F.col("allowed")).cast("double")).alias("bad"),
        )
    )
    context = W.partitionBy(F.length("gram"), F.expr("left(gram, length(gram) - 1)"))
    runs = checkpointed(
        counts.withColumns(
            {"good_all": F.sum("good").over(context), "bad_all": F.sum("bad").over(context)}
        ).where(F.col("good") + F.col("bad") >= min_count)
    )

    def probability(kind: str, shorter: Column) -> Column:
        return (F.col(kind) + smoothing * shorter) / (F.col(f"{kind}_all") + smoothing)

    even = F.lit(1.0 / len(ALPHABET))
    level = runs.where(F.length("gram") == 1).select(
        "gram", probability("good", even).alias("p_good"), probability("bad", even).alias("p_bad")
    )
    fitted = level.withColumn("gain", F.log(F.col("p_good") / F.col("p_bad"))).select("gram", "gain")
    for length in range(2, order + 1):
        shorter = level.select(
            F.col("gram").alias("tail"), F.col("p_good").alias("q_good"), F.col("p_bad").alias("q_bad")
        )
        level = (
            runs.where(F.length("gram") == length)
            .withColumn("tail", F.expr("substring(gram, 2)"))
            .join(shorter, "tail")
            .withColumns(
                {
                    "p_good": probability("good", F.col("q_good")),
                    "p_bad": probability("bad", F.col("q_bad")),
                }
            )
            .select("gram", "p_good", "p_bad", "q_good", "q_bad")
        )
        gain = F.log(F.col("p_good") / F.col("p_bad")) - F.log(F.col("q_good") / F.col("q_bad"))
        fitted = fitted.unionByName(level.select("gram", gain.alias("gain")))
    return checkpointed(fitted)


def ratio_scores(urls: DataFrame, model: DataFrame, key: str, *, order: int = 4) -> DataFrame:
    """(key, ratio): log-likelihood ratio per character of each ``spelling``.

    Texts with no known character have no row. The model is broadcast: its size is bounded
    by the alphabet and the order, not by the data.
    """
    return (
        urls.select(key, F.length("spelling").alias("size"), _grams("spelling", order).alias("gram"))
        .join(F.broadcast(model), "gram")
        .groupBy(key)
        .agg((F.sum("gain") / F.first("size")).alias("ratio"))
    )


def calibrated_threshold(scored: DataFrame, *, bins_per_unit: int = 100, reach: int = 8) -> float:
    """The ratio that best parts allowed from blocked rows of (``ratio``, ``allowed``).

    Best means the highest mean of both classes' accuracies, over a histogram of fixed size.
    Without rows of both classes the threshold is 0, where both models are equally likely.
    """
    step = F.floor(F.greatest(F.least("ratio", F.lit(reach)), F.lit(-reach)) * bins_per_unit)
    bins = scored.groupBy(step.alias("bin")).agg(
        F.sum(F.col("allowed").cast("long")).alias("good"),
        F.sum((~F.col("allowed")).cast("long")).alias("bad"),
    )
    everything, below = W.partitionBy(), W.orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
    caught = F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.sum("bad").over(everything)
    lost = F.coalesce(F.sum("good").over(below), F.lit(0)) / F.sum("good").over(everything)
    best = (
        bins.select("bin", (caught - lost).alias("gap"))
        .where("gap IS NOT NULL")
        .orderBy(F.desc("gap"), F.abs("bin"), "bin")
        .first()
    )
    return best["bin"] / bins_per_unit if best else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], *, key: str, url: str) -> DataFrame:
    """(key, host, path, rule, verdict, ratio) for every row of ``pages``.

    ``verdict`` is the longest fitting rule's, else the models'. A URL that is NULL or has no
    ``://`` has an empty host and path; with nothing to judge it is blocked. Repeated rows
    are judged alike, each once. Without any labelled URL all ratios are NULL and URLs without
    a rule are blocked. Other columns of ``pages`` are ignored.
    """
    row = F.monotonically_increasing_id()
    parts = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = parts.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    known = "".join(c for c in ALPHABET if c not in "0_")
    spelling = F.regexp_replace(
        F.regexp_replace(ascii_lower(F.concat("host", "path")), "[0-9]", "0"), f"[^{known}0]", "_"
    )
    urls = checkpointed(
        parts.withColumns({"row": row, "found": longest_rule(F.col("host"), F.col("path"), rules)})
        .withColumns(
            {
                "spelling": spelling,
                "allowed": F.col("found.verdict") == "allow",
                "held_out": F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0,
            }
        )
    )
    labelled = urls.where("allowed IS NOT NULL")
    model = fit_ratio_model(labelled.where("NOT held_out"))
    scored = checkpointed(
        urls.select("row", "allowed", "held_out").join(ratio_scores(urls, model, "row"), "row")
    )
    threshold = calibrated_threshold(scored.where("held_out AND allowed IS NOT NULL"))
    modelled = F.when(F.col("ratio") >= threshold, "allow").otherwise("block")
    return urls.join(scored.select("row", "ratio"), "row", "left").select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", modelled).alias("verdict"),
        "ratio",
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every crawled page by the site rules and the character models."""
    return judge_urls(read_table(spark, folder, "pages"), SITE_RULES, key="page_id", url="url")
