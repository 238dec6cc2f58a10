"""Point-in-time history features over dated, categorised rows.

Every operator follows one plan shape:

1. reduce the rows to one row per (category, day) with ``n`` (rows that day)
   and ``s`` (sum of the label that day) -- a partial/final hash aggregate,
   so a category holding a third of all rows is combined map-side;
2. run a window partitioned by category and ordered by day over that daily
   table, whose size per category is bounded by the number of distinct days
   rather than by the number of rows;
3. join the daily statistics back to the rows on (category, day).

A NULL category is a category of its own: grouping and window partitioning
treat NULL as one key and the join back uses null-safe equality.

"Earlier days" always means strictly earlier calendar days, so no feature of
a row depends on a label of its own day or later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "_hk"
DAY = "_hd"


def _keyed(rows: DataFrame, category: str | Column, date: str) -> DataFrame:
    cat = F.col(category) if isinstance(category, str) else category
    return rows.withColumn(KEY, cat).withColumn(DAY, F.col(date))


def daily_stats(rows: DataFrame, category: str | Column, date: str,
                label: str | None = None) -> DataFrame:
    """One row per (category, day): ``n`` rows and ``s`` summed label."""
    keyed = _keyed(rows, category, date)
    aggs = [F.count(F.lit(1)).alias("n")]
    if label is not None:
        aggs.append(F.sum(F.coalesce(F.col(label), F.lit(0))).cast("long").alias("s"))
    return keyed.groupBy(KEY, DAY).agg(*aggs)


def _by_day() -> Window:
    return Window.partitionBy(KEY).orderBy(DAY)


def _past() -> Window:
    return _by_day().rowsBetween(Window.unboundedPreceding, -1)


def _upto() -> Window:
    return _by_day().rowsBetween(Window.unboundedPreceding, 0)


def join_back(rows: DataFrame, category: str | Column, date: str,
              daily: DataFrame, columns: list[str]) -> DataFrame:
    """Attach daily statistics to every row of its (category, day)."""
    keyed = _keyed(rows, category, date)
    d = daily.select(F.col(KEY).alias("_jk"), F.col(DAY).alias("_jd"), *columns)
    cond = keyed[KEY].eqNullSafe(d["_jk"]) & (keyed[DAY] == d["_jd"])
    return keyed.join(d, cond, "left").drop(KEY, DAY, "_jk", "_jd")


def expanding_target_rate(rows: DataFrame, category: str | Column, date: str,
                          label: str, rate: str = "rate",
                          cnt: str = "cnt") -> DataFrame:
    """Smoothed rate ``S / (N + 1)`` over strictly earlier days.

    ``S`` and ``N`` are the category's label sum and row count on earlier
    days.  The count column is ``1 + N`` including the current day, and both
    are 0 on the category's first day.
    """
    daily = daily_stats(rows, category, date, label)
    s_past = F.coalesce(F.sum("s").over(_past()), F.lit(0))
    n_past = F.coalesce(F.sum("n").over(_past()), F.lit(0))
    first = F.row_number().over(_by_day()) == 1
    daily = daily.select(
        KEY, DAY,
        (s_past / (n_past + 1)).cast("double").alias(rate),
        F.when(first, F.lit(0)).otherwise(1 + F.sum("n").over(_upto()))
        .cast("long").alias(cnt))
    return join_back(rows, category, date, daily, [rate, cnt])


def target_rate_since(rows: DataFrame, category: str | Column, date: str,
                      label: str, start: str, rate: str = "rate",
                      cnt: str = "cnt") -> DataFrame:
    """:func:`expanding_target_rate` counting history from ``start`` only.

    Rows dated before ``start`` get 0 for both columns.
    """
    since = F.col(date) >= F.to_date(F.lit(start))
    recent = expanding_target_rate(rows.filter(since), category, date, label,
                                   rate, cnt)
    early = (rows.filter(~since)
             .withColumn(rate, F.lit(0.0))
             .withColumn(cnt, F.lit(0).cast("long")))
    return recent.unionByName(early)


def target_rates_by_category(rows: DataFrame, id_col: str, categories: list[str], date: str, labels: list[str],
                             starts: list[str | None], keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`target_rate_since` for every category, start date and label in one pass; one row per ``id_col`` and ``date``.

    ``rates`` is ordered by category, start and label, the last varying fastest;
    ``counts`` by category and start.  A start of None counts all history.
    The columns ``keep`` are handed on.  Each row and each category's sums of a day are sent
    to that day's partition once; the much longer rates are made there and stay there.
    Partitions are ranges of ``date``, so sorting by it moves nothing.
    """
    values = F.array(*(F.struct(F.lit(k).alias("_hc"), F.col(c).cast("string").alias(KEY))
                       for k, c in enumerate(categories)))
    daily = rows.select(F.col(date).alias(DAY), *labels, F.inline(values)).groupBy("_hc", KEY, DAY).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"s{k}") for k, c in enumerate(labels)))
    past = Window.partitionBy("_hc", KEY).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)

    def earlier(column: str, start: str | None) -> Column:
        counted = F.col(column) if start is None else F.when(F.col(DAY) >= F.to_date(F.lit(start)), F.col(column))
        return F.coalesce(F.sum(counted).over(past), F.lit(0))

    names = ["n", *(f"s{k}" for k in range(len(labels)))]
    sums = daily.select(F.col(DAY).alias(date), F.array(F.struct("_hc", KEY)).alias("_places"),
                        F.array("n", *(earlier(c, start) for start in starts for c in names)).alias("_sums"))
    whole = rows.select(date, values.alias("_places"), F.struct(id_col, *keep).alias("_row"))
    # Rows get much longer after this shuffle, so its partitions must not be merged by their size before it.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (sums.unionByName(whole, allowMissingColumns=True).repartitionByRange(parts, date)
           .select(date, "_sums", "_row", F.inline("_places")))

    at = {(j, c): F.col("_sums")[1 + j * len(names) + k] for j in range(len(starts)) for k, c in enumerate(names)}
    rates = [at[j, c] / (at[j, "n"] + 1) for j in range(len(starts)) for c in names[1:]]
    counts = [F.when(at[j, "n"] == 0, 0).otherwise(1 + at[j, "n"] + F.col("_sums")[0]).cast("long") for j in range(len(starts))]
    known = F.when(F.col("_sums").isNotNull(), F.struct(F.array(*rates).alias("rates"), F.array(*counts).alias("counts")))
    same = Window.partitionBy(date, "_hc", KEY)
    found = (met.select(date, "_hc", KEY, F.col(f"_row.{id_col}").alias(id_col), F.col("_row").isNotNull().alias("_is_row"),
                        F.when(F.col("_hc") == 0, F.col("_row")).alias("_row"), known.alias("_known"))
             .withColumn("_known", F.first("_known", ignorenulls=True).over(same)).filter("_is_row")
             .groupBy(date, id_col).agg(F.first("_row", ignorenulls=True).alias("_row"),
                                        F.sort_array(F.collect_list(F.struct("_hc", "_known.rates", "_known.counts"))).alias("found")))
    return found.select(id_col, date, *(F.col(f"_row.{c}").alias(c) for c in keep),
                        F.flatten("found.rates").alias("rates"), F.flatten("found.counts").alias("counts"))


def rolling_row_rate(rows: DataFrame, category: str | Column, date: str,
                     label: str, order: str, window: int = 20, shift: int = 0,
                     rate: str = "rate") -> DataFrame:
    """Mean label of the latest ``window`` rows, as known ``1 + shift`` active days earlier.

    Rows of a category are ordered by (date, ``order``).  ``r`` is the mean
    label of a row and up to ``window - 1`` rows before it; each day takes the
    mean ``r`` of its rows, and a row receives the day value of the category's
    active day ``1 + shift`` days back (0 when there is none).

    The row window is computed without a window over the raw rows: positions
    come from per-day offsets plus a rank within the day, prefix sums likewise,
    and the prefix sum ``window`` positions back is found with an equi-join
    on (category, position).  A hot category is therefore spread over many
    tasks instead of one.
    """
    y = F.coalesce(F.col(label), F.lit(0)).cast("long")
    keyed = _keyed(rows, category, date).withColumn("_y", y)
    daily = keyed.groupBy(KEY, DAY).agg(F.count(F.lit(1)).alias("n"),
                                        F.sum("_y").alias("s"))
    daily = daily.select(
        KEY, DAY,
        F.coalesce(F.sum("n").over(_past()), F.lit(0)).alias("_nb"),
        F.coalesce(F.sum("s").over(_past()), F.lit(0)).alias("_sb"))
    d = daily.select(F.col(KEY).alias("_jk"), F.col(DAY).alias("_jd"), "_nb", "_sb")
    within = Window.partitionBy(KEY, DAY).orderBy(order)
    pos = (keyed.join(d, keyed[KEY].eqNullSafe(d["_jk"]) & (keyed[DAY] == d["_jd"]))
           .select(KEY, DAY,
                   (F.col("_nb") + F.row_number().over(within) - 1).alias("_pos"),
                   (F.col("_sb") + F.sum("_y").over(
                       within.rowsBetween(Window.unboundedPreceding, 0))).alias("_p")))
    back = pos.select(F.col(KEY).alias("_bk"), (F.col("_pos") + window).alias("_bpos"),
                      F.col("_p").alias("_pb"))
    r = (pos.join(back, pos[KEY].eqNullSafe(back["_bk"]) & (pos["_pos"] == back["_bpos"]),
                  "left")
         .select(KEY, DAY,
                 ((F.col("_p") - F.coalesce(F.col("_pb"), F.lit(0)))
                  / F.least(F.lit(window), F.col("_pos") + 1)).alias("_r")))
    day_mean = r.groupBy(KEY, DAY).agg(F.avg("_r").alias("_m"))
    lagged = day_mean.select(
        KEY, DAY,
        F.coalesce(F.lag("_m", 1 + shift).over(_by_day()), F.lit(0.0)).alias(rate))
    return join_back(rows, category, date, lagged, [rate])


def expanding_daily_mean(rows: DataFrame, category: str | Column, date: str,
                         label: str, mean: str = "mean_daily",
                         days: str = "n_days") -> DataFrame:
    """Mean of daily label sums over earlier active days, and their number.

    This is a mean of daily counts, not a rate, so it can exceed 1.
    """
    daily = daily_stats(rows, category, date, label)
    daily = daily.select(
        KEY, DAY,
        F.coalesce(F.avg("s").over(_past()), F.lit(0.0)).alias(mean),
        (F.row_number().over(_by_day()) - 1).cast("long").alias(days))
    return join_back(rows, category, date, daily, [mean, days])


def rolling_daily_mean(rows: DataFrame, category: str | Column, date: str,
                       label: str, latest: int = 2,
                       mean: str = "mean_daily") -> DataFrame:
    """Mean of daily label sums over the latest ``latest`` earlier active days."""
    daily = daily_stats(rows, category, date, label)
    frame = _by_day().rowsBetween(-latest, -1)
    daily = daily.select(KEY, DAY,
                         F.coalesce(F.avg("s").over(frame), F.lit(0.0)).alias(mean))
    return join_back(rows, category, date, daily, [mean])


def activity_cumulative(rows: DataFrame, category: str | Column, date: str,
                        out: str = "n_so_far") -> DataFrame:
    """Rows of the category up to and including the row's day."""
    daily = daily_stats(rows, category, date)
    daily = daily.select(KEY, DAY, F.sum("n").over(_upto()).cast("long").alias(out))
    return join_back(rows, category, date, daily, [out])


def activity_rolling_mean(rows: DataFrame, category: str | Column, date: str,
                          k: int = 2, out: str = "mean_count") -> DataFrame:
    """Mean daily row count over the latest ``k`` active days including today."""
    daily = daily_stats(rows, category, date)
    frame = _by_day().rowsBetween(1 - k, 0)
    daily = daily.select(KEY, DAY, F.avg("n").over(frame).cast("double").alias(out))
    return join_back(rows, category, date, daily, [out])


def activity_trailing_days(rows: DataFrame, category: str | Column, date: str,
                           days: tuple[int, ...] = (90, 180, 360),
                           prefix: str = "n_") -> DataFrame:
    """Rows of the category in calendar days ``[d - k, d - 1]`` for each k."""
    daily = daily_stats(rows, category, date)
    by_date = Window.partitionBy(KEY).orderBy(F.unix_date(F.col(DAY)))
    cols = [F.coalesce(F.sum("n").over(by_date.rangeBetween(-k, -1)), F.lit(0))
            .cast("long").alias(f"{prefix}{k}") for k in days]
    daily = daily.select(KEY, DAY, *cols)
    return join_back(rows, category, date, daily, [f"{prefix}{k}" for k in days])


def trailing_days_rate(rows: DataFrame, category: str | Column, date: str,
                       label: str, window: int = 30, shift: int = 0,
                       rate: str = "rate", cnt: str = "cnt") -> DataFrame:
    """Rate over the previous ``window`` calendar days, lagged and forward-filled.

    For each active day ``v = Ss / Sn`` over days ``[d - window, d - 1]`` (NULL
    when ``Sn`` is 0).  A day takes ``v`` and ``Sn`` of the active day
    ``shift`` days earlier; a NULL ``v`` takes the latest earlier defined
    value together with its count; anything still undefined is 0.
    """
    daily = daily_stats(rows, category, date, label)
    frame = (Window.partitionBy(KEY).orderBy(F.unix_date(F.col(DAY)))
             .rangeBetween(-window, -1))
    sn = F.coalesce(F.sum("n").over(frame), F.lit(0))
    ss = F.coalesce(F.sum("s").over(frame), F.lit(0))
    daily = daily.select(KEY, DAY, sn.alias("_sn"),
                         F.try_divide(ss.cast("double"), sn.cast("double")).alias("_v"))
    if shift:
        daily = daily.select(KEY, DAY, F.lag("_sn", shift).over(_by_day()).alias("_sn"),
                             F.lag("_v", shift).over(_by_day()).alias("_v"))
    filled = F.last(F.when(F.col("_v").isNotNull(), F.struct("_v", "_sn")),
                    ignorenulls=True).over(_upto())
    daily = daily.select(KEY, DAY, filled.alias("_f"))
    daily = daily.select(
        KEY, DAY,
        F.coalesce(F.col("_f._v"), F.lit(0.0)).alias(rate),
        F.coalesce(F.col("_f._sn"), F.lit(0)).cast("long").alias(cnt))
    return join_back(rows, category, date, daily, [rate, cnt])
