"""Lasting shifts in a daily series."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.reports import daily_avg_sentiment

#: Costs that differ by less count as equal.
TOLERANCE = 1e-9


def best_cuts(values: np.ndarray, strictness: float) -> list[int]:
    """Where each run begins when ``values`` are cut into runs at the lowest cost.

    The cost of a run is the squared distance of its values from their mean plus
    a fixed price: ``strictness`` times the logarithm of the number of values
    times the mean squared difference of neighbours. Of equal costs the fewest
    runs win, then the earliest first differing cut.
    """
    n = len(values)
    price = strictness * np.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0.0
    centred = values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred ** 2))
    cost, runs, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):  # best way to cut everything from here on
        end = np.arange(start + 1, n + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = np.maximum(spread, 0) + price + cost[end]
        good = end[total <= total.min() + TOLERANCE]
        best = good[np.argmin(runs[good])]
        cost[start], runs[start], ends[start] = total[best - start - 1], runs[best] + 1, best
    starts = [0]
    while ends[starts[-1]] < n:
        starts.append(int(ends[starts[-1]]))
    return starts


def _cut(strictness: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        begins = np.zeros(len(days), int)
        begins[best_cuts(days["average"].to_numpy(), strictness)] = 1
        return days.assign(run=begins.cumsum())[["party", "date", "average", "run"]]

    return cut


def sentiment_change_points(store: DataFrame, strictness: float = 1.0) -> DataFrame:
    """``party, start_date, end_date, days, average, change``: for each party the
    runs of days between lasting shifts of its mean sentiment.

    Posts are averaged by day first, so a task gets one number for each day of
    one party. Days without a scored post are passed over.
    """
    scored = store.filter("date is not null and sentiment is not null")
    days = daily_avg_sentiment(scored).groupBy("party").applyInPandas(
        _cut(strictness), "party string, date date, average double, run int")
    runs = days.groupBy("party", "run").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                                            F.count("*").alias("days"), F.avg("average").alias("average"))
    before = F.lag("average").over(Window.partitionBy("party").orderBy("run"))
    return runs.select("party", "start_date", "end_date", "days", "average", (F.col("average") - before).alias("change"))
