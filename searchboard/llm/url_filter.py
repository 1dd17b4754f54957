"""Blocking web addresses by rules and, where no rule fits, by a trained model.

A rule is a host with the start of a path, such as ``example.com/de/``. It
fits its host and all subdomains when the path begins with the rule's, and the
longest fitting rule wins. All other addresses are judged by a logistic
regression on hashed character n-grams of host and path, trained from a small
table of labelled addresses (``labelled_addresses`` unless another is given).

Parsing, rules, features and scoring are built-in functions and Spark's own
ML stages. The rules and the model are small and fixed in size; nothing is
shuffled. A null address, or one without ``://``, has an empty host and path:
no rule fits and it is allowed, since nothing speaks against it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, product

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16
#: Above one half, so that hosts of words the model has never seen are allowed.
BLOCK_FROM = 0.7

#: Words of hosts to block, by the kind of site. Parts come back in several words, so that new compounds of them are known.
UNWANTED_WORDS = {
    "advertising": (
        "ads", "adserver", "ad-server", "ads-network", "banner-ads", "popup-ads", "adclick", "click-ads", "best-ads", "my-ads",
        "advertising", "adverts", "sponsored-links", "banners", "popunder", "promo-clicks",
    ),
    "tracking": (
        "tracker", "tracking", "track", "click-tracker", "user-tracking", "pixel-track", "track-clicks", "web-beacon", "tracking-pixel",
        "clickstats", "visitor-tracker", "spyware", "adware", "malware",
    ),
    "link farms": (
        "linkfarm", "link-farm", "links-farm", "content-farm", "click-farm", "spam", "spam-links", "spam-blog", "seo-spam", "webspam",
        "buy-links", "backlinks", "cheap-backlinks", "link-exchange", "traffic-exchange", "doorway-pages",
    ),
    "scams": (
        "scam", "crypto-scam", "phishing", "free-money", "earn-cash", "quick-cash", "win-prizes", "click-prizes", "free-prizes", "you-win",
        "crypto-doubler", "payday-loans", "fast-loans", "get-rich", "miracle-diet", "weight-loss", "replica-watches", "cheap-watches",
    ),
    "gambling": (
        "casino", "online-casino", "casino-bonus", "poker", "poker-win", "slots", "free-slots", "jackpot", "betting", "bets", "sports-bets",
        "lottery", "roulette", "gambling",
    ),
    "medicine": ("pills", "diet-pills", "buy-pills", "viagra", "cheap-viagra", "cialis", "cheap-meds", "pharmacy-deals", "steroids"),
    "adult": ("xxx", "porn", "free-porn", "adult-cams", "sex", "sex-chat", "escorts"),
    "piracy": ("free-download", "cracked-software", "keygen", "warez", "free-cracks", "serial-keys"),
}
BLOCKED_WORDS = tuple(chain.from_iterable(UNWANTED_WORDS.values()))
#: Words of ordinary hosts. Some share letters with the words above.
ALLOWED_WORDS = (
    "news", "library", "university", "school", "museum", "weather", "recipes", "garden", "travel", "history", "science", "physics",
    "chess", "music", "theatre", "cinema", "books", "review", "council", "parliament", "hospital", "research", "wiki", "archive", "forum",
    "photos", "football", "cycling", "railway", "bakery", "street", "harbour", "thornton", "anderson", "northern", "eastfield", "interior",
    "thistle", "nation", "stationery", "education", "weather-station", "heritage", "reading", "writing", "table",
    "sustainable", "the-herald", "the-times", "athletics", "mathematics", "southern", "northampton", "youth", "health",
    "monthly", "friendly", "organic-farm", "farmers-market", "farmhouse", "dairy-farm", "racetrack", "railway-tracks", "soundtrack",
    "leads", "roads", "threads", "beads", "linking-words", "alphabet", "better-homes", "pharmacy", "free-library", "free-school",
    "windows", "winter", "twin-towns", "cheap-travel", "sussex", "software", "downloads", "watchmaker", "clickers", "banner-museum",
)
HOST_STARTS = ("", "www.", "m.", "blog.")
PATHS = ("/en/1234", "/de/77.html", "/fr/5678/", "/", "/es/articles/2024")


def parsed(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fits = F.when(here, F.lit(rule)).otherwise(fits)
    return fits


def grams(host: Column, path: Column) -> Column:
    """Character n-grams, marked as the host's or the path's; ``^`` and ``$`` stand for the ends."""
    def of(text: Column, mark: str) -> Column:
        ended = F.concat(F.lit("^"), text, F.lit("$"))
        found = [F.regexp_extract_all(ended, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAM_SIZES]
        return F.transform(F.concat(*found), lambda g: F.concat(F.lit(mark), g))

    return F.concat(of(host, "h"), of(path, "p"))


def labelled_addresses(spark: SparkSession, blocked: Sequence[str] = BLOCKED_WORDS, allowed: Sequence[str] = ALLOWED_WORDS) -> DataFrame:
    """(url, label): hosts of blocked (1) and allowed (0) words, each with the same starts and paths."""
    words = [(w, 1.0) for w in blocked] + [(w, 0.0) for w in allowed]
    hosts = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(y).alias("label")) for w, y in words])
    frames = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("path")) for a, b in product(HOST_STARTS, PATHS)])
    rows = spark.range(1).select(F.explode(hosts).alias("w")).select("w", F.explode(frames).alias("f"))
    return rows.select(F.concat(F.lit("https://"), "f.start", "w.word", F.lit(".example.com"), "f.path").alias("url"), "w.label")


def _features(addresses: DataFrame) -> DataFrame:
    host, path = parsed(F.col("url"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(
        addresses.withColumn("host", host).withColumn("path", path).withColumn("grams", grams(F.col("host"), F.col("path")))
    )


def trained_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on (url, label 0 or 1) rows; both labels should occur."""
    rows = _features(labelled.select("url", F.col("label").cast("double").alias("label")))
    return LogisticRegression(regParam=0.003, maxIter=60, standardization=False).fit(rows)


def judged(pages: DataFrame, rules: Sequence[str], model: LogisticRegressionModel) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for each row of ``pages`` (page_id, url).

    ``rules`` read ``block host/path`` or ``allow host/path``; ``score`` is
    the model's probability that an address should be blocked.
    """
    actions = dict(reversed(r.split(" ", 1)) for r in rules)
    rows = _features(pages.select("page_id", "url")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(actions)))
    scored = model.transform(rows).withColumn("score", F.when(F.col("host") == "", F.lit(0.0)).otherwise(vector_to_array("probability")[1]))
    verdict = F.when(F.col("score") >= BLOCK_FROM, F.lit("block")).otherwise(F.lit("allow"))
    for rule, action in actions.items():
        verdict = F.when(F.col("rule") == rule, F.lit(action)).otherwise(verdict)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
