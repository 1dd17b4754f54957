"""How people search: sessions, what they search next, and the sites they click.

Input is a DataFrame of log lines with ``rec_id``, ``line`` and ``msg_ts``;
redelivered copies of a record count once. Users and topics are compared
verbatim, and lines without a user or a topic are left out.

One user (a crawler, say) may have a large share of all searches, so no step
gathers a user's searches in one task. Time is cut into bins as long as the
greatest pause: searches of one bin always belong together, and the next search
within that pause stands in the same bin or the one after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchboard.functions import lines as L
from searchboard.operators._keyed import derive_once
from searchboard.sources.feeds import utc_day

PAUSE_MINUTES = 30
SKETCH_BITS = 12


def _micros(minutes: int) -> int:
    return minutes * 60_000_000


def _searches(lines: DataFrame, pause: int) -> DataFrame:
    """(rec_id, user_id, topic, at, bin), once per record; ``at`` and ``bin`` are microseconds.

    Unusable lines go by a count after grouping, so each line is parsed once.
    """
    at = F.unix_micros("msg_ts")
    user = F.when(L.topic_key("line").isNotNull() & (L.field("line", 2) != ""), L.field("line", 2))
    rows = lines.select("rec_id", user.alias("user_id"), L.topic_key("line").alias("topic"), at.alias("at"))
    once = rows.groupBy(*rows.columns).agg(F.count("user_id").alias("used")).where("used > 0").drop("used")
    return once.withColumn("bin", F.col("at") - F.pmod("at", F.lit(pause)))


def user_sessions(lines: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """(user_id, session_start, session_end, searches, topics); a longer pause than given ends a session."""
    pause = _micros(pause_minutes)
    by_topic = _searches(lines, pause).groupBy("user_id", "bin", "topic").agg(
        F.count("*").alias("times"), F.min("at").alias("first"), F.max("at").alias("last"))
    bins = by_topic.groupBy("user_id", "bin").agg(F.min("first").alias("opens"), F.max("last").alias("closes"))
    in_order = Window.partitionBy("user_id").orderBy("bin")
    continues = F.col("opens") - F.lag("closes").over(in_order) <= pause
    starts = bins.withColumn("start", F.when(F.coalesce(continues, F.lit(False)), None).otherwise(F.col("opens")))
    starts = starts.select("user_id", "bin", F.last("start", ignorenulls=True).over(in_order).alias("start"))
    return by_topic.join(starts, ["user_id", "bin"]).groupBy("user_id", "start").agg(
        F.max("last").alias("end"), F.sum("times").alias("searches"), F.count_distinct("topic").alias("topics"),
    ).select("user_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "searches", "topics")


def related_topics(lines: DataFrame, n: int = 5, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """(topic, rank, next_topic, users): the ``n`` topics that most users search right after each topic."""
    pause = _micros(pause_minutes)
    searches = _searches(lines, pause).select("user_id", "bin", F.struct("at", "rec_id", "topic").alias("search"), F.lit(False).alias("ahead"))
    # The first search of a bin also stands at the end of the bin before.
    firsts = searches.groupBy("user_id", "bin").agg(F.min("search").alias("search")).select(
        "user_id", (F.col("bin") - pause).alias("bin"), "search", F.lit(True).alias("ahead"))
    follows = F.lead("search").over(Window.partitionBy("user_id", "bin").orderBy("search.at", "search.rec_id"))
    moves = searches.unionByName(firsts).withColumn("next", follows).where(
        ~F.col("ahead") & (F.col("next.at") - F.col("search.at") <= pause) & (F.col("next.topic") != F.col("search.topic")))
    users = moves.groupBy(F.col("search.topic").alias("topic"), F.col("next.topic").alias("next_topic")).agg(F.count_distinct("user_id").alias("users"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("users"), "next_topic"))
    return users.withColumn("rank", rank).where(F.col("rank") <= n).select("topic", "rank", "next_topic", "users")


def clicked_site(line: Column | str = "line") -> Column:
    """Host of the clicked address (field 6, without scheme), A-Z lower-cased; NULL if there is none."""
    host = F.trim(F.regexp_extract(L.field(line, 6), r"^[^/?#:]*", 0), F.lit(L.TIME_STRIP_CHARS))
    return F.nullif(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def site_clicks(lines: DataFrame) -> DataFrame:
    """(site, clicks, topics, mean_rank) per clicked site; only result ranks 1 to 10 enter the mean."""
    rank = F.trim(L.field("line", 4))
    rank = F.when(rank.rlike(r"^0*([1-9]|10)\z"), rank.try_cast("int"))
    clicks = derive_once(lines, "rec_id", clicked_site().alias("site"), L.field("line", 3).alias("topic"), rank.alias("rank"))
    return clicks.groupBy("site").agg(
        F.count("site").alias("clicks"), F.count_distinct("topic").alias("topics"), F.avg("rank").alias("mean_rank"),
    ).where("clicks > 0")


def daily_user_sketches(lines: DataFrame) -> DataFrame:
    """(day, topic, users): a mergeable sketch of each topic's distinct users per UTC day, of a few kilobytes at most.

    Copies don't change a sketch, so records need no de-duplication. Users are
    hashed first, since a sketch leaves out empty strings.
    """
    topic, user = L.topic_key("line").alias("topic"), F.xxhash64(L.field("line", 2)).alias("user")
    day = F.date_from_unix_date(utc_day("msg_ts").cast("int")).alias("day")
    sketches = lines.select(day, topic, user).groupBy("day", "topic").agg(F.hll_sketch_agg("user", SKETCH_BITS).alias("users"), F.count("topic").alias("times"))
    return sketches.where("times > 0").drop("times")


def estimated_reach(sketches: DataFrame) -> DataFrame:
    """(topic, users): estimated distinct users per topic over all days of ``sketches``; the standard error is 1.6%."""
    return sketches.groupBy("topic").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


def search_suggestions(lines: DataFrame, longest: int = 20, most: int = 10) -> DataFrame:
    """(typed, rank, topic, times): for each start of a topic of up to ``longest`` characters, the ``most`` searched topics that begin with it.

    Topics are compared without control characters and spaces at their ends,
    without enclosing brackets and in lower case. Tasks rank their own rows
    first, so a first letter that millions of topics share stays small.
    """
    def bare(text: Column) -> Column:
        return F.trim(text, F.lit(L.TIME_STRIP_CHARS))

    raw = bare(L.topic_key("line"))
    inner = F.when(raw.startswith("[") & raw.endswith("]") & (F.length(raw) > 1), bare(raw.substr(F.lit(2), F.length(raw) - 2))).otherwise(raw)
    counts = derive_once(lines, "rec_id", F.lower(inner).alias("topic")).where("topic <> ''").groupBy("topic").agg(F.count("*").alias("times"))
    typed = F.explode(F.transform(F.sequence(F.lit(1), F.least(F.length("topic"), F.lit(longest))), lambda n: F.left("topic", n)))
    order = Window.partitionBy("typed").orderBy(F.desc("times"), "topic")
    ranked = counts.withColumn("typed", typed).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("typed", "rank", "topic", "times")
