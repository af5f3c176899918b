"""URL filter: a list of host and path rules, then a character language model.

Rules decide the URLs they fit.  All others are judged by two Markov models of
URL characters, one of accepted and one of rejected URLs.  A context is as long
as the examples support it (up to `LONGEST` - 1 characters), and shorter
contexts smooth longer ones.  Because the smoothing is recursive, the
difference of the two log-likelihoods is a plain sum of one weight per
substring, so scoring is a join of a URL's substrings with a table of weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from cartlens.llm.corpus import stored
from cartlens.sources.tables import read_table

# (verdict, host and path): fits the host and its subdomains if the path starts alike.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
# Words of sites that corpora leave out.  URLs with one of them between the dots and hyphens of the host
# are the rejected examples.
REJECTED_TOPICS = ("adult", "ads", "bets", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")

LONGEST = 5  # characters of the longest substring, the predicted one included
LEAST_SEEN = 3  # rarer substrings say too little to keep
SMOOTHING = 4.0  # weight of the shorter context, in examples
CHARACTERS = 256  # size of the alphabet that unseen characters are spread over
FALSE_BLOCKS = 0.001  # share of accepted URLs that may be blocked
MISSED_BLOCKS = 0.01  # share of rejected URLs left out when the threshold is set
CALIBRATION_FOLDS = 4  # one fold of the examples sets the threshold, the others fit the model
START, END = "\x02", "\x03"

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null and for a URL without it."""
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """The part up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0), ASCII_UPPER, ASCII_LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = pattern.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def with_tails(urls: DataFrame) -> DataFrame:
    """One row per character of each URL: ``tail`` ends in it and has up to `LONGEST` characters.

    Case is ignored, all digits count as one character, and the ends of a URL are marked.
    """
    plain = F.translate(after_scheme(F.col("url")), ASCII_UPPER + "123456789", ASCII_LOWER + "0" * 9)
    tails = F.transform(
        F.sequence(F.lit(1), F.length("_text")),
        lambda end: F.substring("_text", F.greatest(end - LONGEST + 1, F.lit(1)), F.least(end, F.lit(LONGEST))),
    )
    return urls.withColumn("_text", F.concat(F.lit(START), plain, F.lit(END))).withColumn("tail", F.explode(tails)).drop("_text")


def with_endings(texts: DataFrame, column: str) -> DataFrame:
    """One row, with ``part``, for each ending of the short texts in ``column``."""
    return texts.withColumn("part", F.explode(F.transform(F.sequence(F.lit(1), F.length(column)), lambda n: F.right(column, n))))


def fit_weights(examples: DataFrame) -> DataFrame:
    """(part, weight): what each substring adds to log P(rejected) - log P(accepted).

    ``examples`` has url and rejected; all of them are counted.  With n
    occurrences of character c after context h, h' one character shorter and
    s the smoothing, P(c|h) = (n + s P(c|h')) / (total + s).  The logarithm
    splits into a term of h, one of hc and log P(c|h').  The term of the empty
    context, equal for every character, is left out.
    """
    tails = with_tails(examples).groupBy("tail").agg(
        F.count_if(~F.col("rejected")).alias("accepted"), F.count_if("rejected").alias("rejected")
    )
    counts = with_endings(tails, "tail").groupBy("part").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    counts = stored(counts.where(F.col("accepted") + F.col("rejected") >= LEAST_SEEN), "url-substrings")
    context = F.expr("left(part, length(part) - 1)")
    totals = counts.groupBy(context.alias("context")).agg(
        F.sum("accepted").alias("accepted_total"), F.sum("rejected").alias("rejected_total")
    )
    placed = counts.withColumn("context", context).join(totals, "context").drop("context")

    # Every substring meets its own shorter endings, from which its probability is built up.
    endings = with_endings(counts.select(F.col("part").alias("whole")), "whole")
    steps = endings.join(placed, "part").groupBy("whole").agg(
        F.sort_array(
            F.collect_list(F.struct(F.length("part").alias("size"), "accepted", "accepted_total", "rejected", "rejected_total"))
        ).alias("steps")
    )

    def longer(shorter: Column, step: Column) -> Column:
        def chance(kind: str) -> Column:
            return (step[kind] + SMOOTHING * shorter[kind]) / (step[kind + "_total"] + SMOOTHING)

        def surprise(kind: str) -> Column:
            return F.log1p(step[kind] / (SMOOTHING * shorter[kind]))

        return F.struct(
            chance("accepted").alias("accepted"),
            chance("rejected").alias("rejected"),
            (surprise("rejected") - surprise("accepted")).alias("seen"),
        )

    even = F.lit(1.0 / CHARACTERS)
    start = F.struct(even.alias("accepted"), even.alias("rejected"), F.lit(0.0).alias("seen"))
    seen = steps.select(F.col("whole").alias("part"), F.aggregate("steps", start, longer)["seen"].alias("seen"))
    as_context = totals.select(
        F.col("context").alias("part"),
        (F.log(F.col("accepted_total") + SMOOTHING) - F.log(F.col("rejected_total") + SMOOTHING)).alias("followed"),
    )
    weight = F.col("seen") + F.coalesce("followed", F.lit(0.0))
    return stored(seen.join(as_context, "part", "left").select("part", weight.alias("weight")), "url-weights")


def score_urls(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """``urls`` with ``score``: the mean weight per character; equal rows come back once.

    Weights are added up once for each different tail, so that a URL has one
    row per character to look up.  While the planner finds the table of tails
    small enough to broadcast, a URL's rows are added up where they are made.
    """
    tails = with_tails(urls).select("tail").distinct()
    summed = with_endings(tails, "tail").join(weights, "part").groupBy("tail").agg(F.sum("weight").alias("weight"))
    found = with_tails(urls.select("*", F.struct("*").alias("_row"))).select("_row", "tail").join(stored(summed, "url-tails"), "tail", "left")
    return found.groupBy("_row").agg(F.avg(F.coalesce("weight", F.lit(0.0))).alias("score")).select("_row.*", "score")


def url_verdicts(pages: DataFrame, rules=RULES, topics=REJECTED_TOPICS) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every page; verdict is allow or block.

    The longest fitting rule decides.  Where none fits, a page is blocked if
    its score is above the threshold.  That lies halfway between the bulk of
    the accepted and of the rejected examples kept for calibration, and never
    so low that more than `FALSE_BLOCKS` of the accepted ones are blocked.
    Examples are all distinct URLs: rejected with a word of ``topics`` in the
    host, else accepted.  Without examples of both kinds nothing is blocked.
    A null URL and one without ``://`` have an empty host and path and are
    allowed.  Rows equal in page_id and url come back once; other columns are
    ignored.
    """
    rejected = url_host(F.col("url")).rlike(f"(^|[.-])({'|'.join(topics)})([.-]|$)")
    fold = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS))

    def examples(urls: DataFrame) -> DataFrame:
        return urls.where(url_host(F.col("url")) != "").distinct().withColumn("rejected", rejected)

    urls = pages.select("page_id", "url")
    weights = fit_weights(examples(urls.where(fold != 0).select("url")))
    scored = stored(score_urls(urls, weights), "url-scores")
    low, high = examples(scored.where(fold == 0).select("url", "score")).agg(
        F.expr(f"percentile_approx(score, {1 - FALSE_BLOCKS}, 100000) FILTER (WHERE NOT rejected)"),
        F.expr(f"percentile_approx(score, {MISSED_BLOCKS}, 100000) FILTER (WHERE rejected)"),
    ).first()
    threshold = float("inf") if low is None or high is None else max(low, (low + high) / 2)

    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.when((F.col("host") != "") & (F.col("score") > threshold), "block").otherwise("allow")
    return scored.select("page_id", host.alias("host"), path.alias("path"), "score").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(decision, judged).alias("verdict"), "score"
    )


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page."""
    return url_verdicts(read_table(spark, root, "pages"))
