"""What explains a warning: sudden piles of negative reviews, and the words that mark them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_DAYS = 28
MIN_NEGATIVE, TIMES_BASELINE = 3, 3
#: A patch counts as just before an episode up to this many days ahead of its first day.
PATCH_DAYS = 3
#: A longest run of letters and combining marks.
TERM = r"[\p{L}\p{M}]+"


def negative_review_surges(daily_votes: DataFrame, patch_dates: DataFrame) -> DataFrame:
    """Unbroken runs of days with at least three negative votes and over three times the usual number.

    The usual number is the mean of the 28 days before; days without votes count as 0. So a window over
    the days that have votes is enough, and no calendar is built.
    """
    voted = daily_votes.withColumn("day", F.unix_date("date"))
    by_company = Window.partitionBy("company").orderBy("day")
    before = F.sum("negative_votes").over(by_company.rangeBetween(-BASELINE_DAYS, -1))
    usual = voted.withColumn("before", F.coalesce(before, F.lit(0)))
    surging = usual.where((F.col("negative_votes") >= MIN_NEGATIVE)
                          & (F.col("negative_votes") * BASELINE_DAYS > F.col("before") * TIMES_BASELINE))
    runs = surging.withColumn("run", F.col("day") - F.row_number().over(by_company))
    episodes = runs.groupBy("company", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days"),
        F.sum("total_votes").cast("long").alias("total_votes"),
        F.sum("negative_votes").cast("long").alias("negative_votes"),
        F.max_by("date", F.struct("negative_votes", -F.col("day"))).alias("peak_date"),
        (F.min_by("before", "day") / BASELINE_DAYS).alias("baseline"))
    ahead = F.sequence(F.date_sub("start_date", PATCH_DAYS), F.col("start_date"))
    patched = episodes.select("company", "start_date", F.explode(ahead).alias("local_date")).join(
        patch_dates.select("company", "local_date"), ["company", "local_date"], "left_semi").select(
        "company", "start_date", F.lit(True).alias("after_patch")).distinct()
    return episodes.join(patched, ["company", "start_date"], "left").select(
        "company", "start_date", "end_date", "n_days", "total_votes", "negative_votes", "peak_date", "baseline",
        F.coalesce("after_patch", F.lit(False)).alias("after_patch"))


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Per company and word, how much likelier it is in negative reviews than in positive ones.

    ``reviews`` holds each review once: ``company, review, voted_up``. A review counts once per word.
    Counts are combined before the shuffle on (company, word), so a company with many reviews spreads.
    """
    judged = reviews.where(F.col("voted_up").isNotNull())
    votes = [F.count_if(~F.col("voted_up")).alias("n_negative"), F.count_if("voted_up").alias("n_positive")]
    found = F.array_distinct(F.regexp_extract_all(F.lower("review"), F.lit(TERM), F.lit(0)))
    counts = judged.select("company", "voted_up", F.explode(found).alias("term")).groupBy("company", "term").agg(*votes)
    totals = judged.groupBy("company").agg(*votes).toDF("company", "all_negative", "all_positive")
    a, b, half = F.col("n_negative"), F.col("n_positive"), F.lit(0.5)
    odds = ((a + half) * (F.col("all_positive") - b + half)) / ((F.col("all_negative") - a + half) * (b + half))
    return counts.join(totals, "company").select("company", "term", "n_negative", "n_positive", odds.alias("odds_ratio"))
