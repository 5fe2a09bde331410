"""Next week's page views per article path.

The forecast for a coming day is a weighted mean of the path's views on the
same weekday over its whole history, days without hits counting as zero.
Weights halve every few weeks, so it follows the weekly rhythm of a blog's
traffic and recent interest, and an article nobody reads any more still has
its small forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 7
HALF_LIFE_WEEKS = 3.0


def pageview_forecast(daily: DataFrame, half_life_weeks: float = HALF_LIFE_WEEKS, article_prefix: str = "/entry/",
                      history_end: dt.date | None = None) -> DataFrame:
    """``path_key, day, views_forecast`` of every article path for the 7 days
    after the last day of history (or after ``history_end``, reading nothing
    later).

    A weekday seen ``k`` weeks before the coming day weighs ``0.5 ** (k /
    half_life_weeks)``.  The weights run from the first day of the whole
    history, so they add up alike for all paths and one grouped pass does."""
    articles = daily.filter(F.col("path_key").startswith(article_prefix))
    if history_end is not None:
        articles = articles.filter(F.col("day") <= F.lit(history_end))
    start, end = articles.agg(F.min("day"), F.max("day")).first()
    end = history_end or end
    if start is None:
        return articles.select("path_key", "day", F.lit(0.0).alias("views_forecast")).limit(0)
    weeks_ago = F.floor(F.datediff(F.lit(end), F.col("day")) / 7)
    weight = F.pow(F.lit(0.5), weeks_ago / F.lit(half_life_weeks))
    # days of the coming week by their distance from the end: 1 for the next day
    ahead = F.lit(HORIZON_DAYS) - F.pmod(F.datediff(F.lit(end), F.col("day")), F.lit(HORIZON_DAYS))
    weeks = (end - start).days // 7 + 1
    total = sum(0.5 ** (k / half_life_weeks) for k in range(weeks))
    sums = [F.sum(F.when(ahead == d, F.col("views") * weight).otherwise(0.0)) / F.lit(total) for d in range(1, HORIZON_DAYS + 1)]
    days = [F.lit(end + dt.timedelta(days=d)) for d in range(1, HORIZON_DAYS + 1)]
    per_path = articles.groupBy("path_key").agg(F.array(*[
        F.struct(day.alias("day"), views.alias("views_forecast")) for day, views in zip(days, sums)]).alias("week"))
    return per_path.select("path_key", F.inline("week"))
