"""Dashboard and research reports over gold.

Every report is a grouped aggregation with partial (map-side) aggregation, so only one
small row per group and task crosses the shuffle; top-k picks use a bounded sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.functions import rate_pct, round_half_up, safe_divide, week_start
from candlekit.operators.silver import tracked_symbols

BUY = "BUY"
SELL = "SELL"


def z_bucket(width: float = 1.0) -> Column:
    """floor(z_score / width) of gold's rounded z-score as BIGINT; NULL stays NULL."""
    return F.floor(F.col("z_score") / F.lit(float(width))).cast("bigint")


def buy_outcomes(gold: DataFrame, keys: list, horizon: int = 24) -> DataFrame:
    """BUY counts, evaluated outcomes, wins and win rate per group of ``keys``.

    Only groups with at least one BUY row appear. Signals too recent to have an outcome
    (NULL ``is_profit``) are neither wins nor losses and stay out of the denominator.
    """
    flag = F.col(f"is_profit_{horizon}h")
    agg = gold.where(F.col("signal") == BUY).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_signals"),
        F.count(flag).alias("n_evaluated"),
        F.count_if(flag).alias("n_wins"),
    )
    return agg.select(
        *keys, "n_signals", "n_evaluated", "n_wins",
        rate_pct(F.col("n_wins"), F.col("n_evaluated")).alias(f"win_rate_{horizon}h"),
    )


def kpi_summary(gold: DataFrame) -> DataFrame:
    """Headline numbers: average close, BUY and SELL counts, 24-hour BUY win rate."""
    is_buy = F.col("signal") == BUY
    agg = gold.agg(
        F.avg("close").alias("avg_close"),
        F.count_if(is_buy).alias("n_buy"),
        F.count_if(F.col("signal") == SELL).alias("n_sell"),
        F.count_if(is_buy & F.col("is_profit_24h")).alias("_wins"),
        F.count_if(is_buy & F.col("is_profit_24h").isNotNull()).alias("_evaluated"),
    )
    return agg.select(
        "avg_close", "n_buy", "n_sell",
        rate_pct(F.col("_wins"), F.col("_evaluated")).alias("win_rate_24h"),
    )


def win_rate_by_symbol(gold: DataFrame, horizon: int = 24) -> DataFrame:
    """For which coin the golden cross works best: BUY outcomes per symbol."""
    return buy_outcomes(gold, ["symbol"], horizon)


def win_rate_by_zscore(gold: DataFrame, width: float = 1.0, horizon: int = 24) -> DataFrame:
    """At which z-score the golden cross is most accurate: BUY outcomes per bucket."""
    return buy_outcomes(gold.withColumn("z_bucket", z_bucket(width)), ["z_bucket"], horizon)


def win_rate_by_symbol_and_zscore(gold: DataFrame, width: float = 1.0) -> DataFrame:
    """Cross-table of the two research questions: per symbol and z-score bucket."""
    return buy_outcomes(gold.withColumn("z_bucket", z_bucket(width)), ["symbol", "z_bucket"])


def win_rate_by_period(gold: DataFrame, by: str = "symbol") -> DataFrame:
    """Week-by-week BUY outcomes per ``by`` group (a symbol by default)."""
    return buy_outcomes(gold.withColumn("week_start", week_start("open_time")), [by, "week_start"])


def win_rate_by_zscore_period(gold: DataFrame, width: float = 1.0) -> DataFrame:
    """Week-by-week BUY outcomes per z-score bucket."""
    staged = gold.withColumn("week_start", week_start("open_time")).withColumn(
        "z_bucket", z_bucket(width)
    )
    return buy_outcomes(staged, ["week_start", "z_bucket"])


def win_rate_by_regime(gold: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Golden crosses when oversold (z below threshold) against overbought (above)."""
    z = F.col("z_score")
    regime = (
        F.when(z < threshold, F.lit("oversold"))
        .when(z > threshold, F.lit("overbought"))
        .otherwise(F.lit("neutral"))
    )
    return buy_outcomes(gold.withColumn("regime", regime), ["regime"])


def signal_performance(gold: DataFrame) -> DataFrame:
    """Per symbol and BUY / SELL: count, mean forward return and share of rises per horizon.

    ``rise_rate`` is the share of rows after which the price rose, also after a SELL; it is
    not a SELL win rate.
    """
    aggs = [F.count(F.lit(1)).alias("n_signals")]
    for n in schemas.HORIZONS:
        aggs.append(F.avg(f"return_pct_{n}h").alias(f"avg_return_{n}h"))
    for n in schemas.HORIZONS:
        aggs += [
            F.count_if(F.col(f"is_profit_{n}h")).alias(f"_rise_{n}"),
            F.count(f"is_profit_{n}h").alias(f"_known_{n}"),
        ]
    agg = gold.where(F.col("signal").isin(BUY, SELL)).groupBy("symbol", "signal").agg(*aggs)
    return agg.select(
        "symbol", "signal", "n_signals",
        *[f"avg_return_{n}h" for n in schemas.HORIZONS],
        *[
            rate_pct(F.col(f"_rise_{n}"), F.col(f"_known_{n}")).alias(f"rise_rate_{n}h")
            for n in schemas.HORIZONS
        ],
    )


def win_rate_by_horizon(gold: DataFrame) -> DataFrame:
    """BUY outcomes per symbol at each horizon with mean return: one aggregation pass over
    BUY rows computes every horizon, then a stack turns horizons into rows."""
    aggs = [F.count(F.lit(1)).alias("n_signals")]
    for n in schemas.HORIZONS:
        aggs += [
            F.count(f"is_profit_{n}h").alias(f"_eval_{n}"),
            F.count_if(F.col(f"is_profit_{n}h")).alias(f"_wins_{n}"),
            F.avg(f"return_pct_{n}h").alias(f"_ret_{n}"),
        ]
    agg = gold.where(F.col("signal") == BUY).groupBy("symbol").agg(*aggs)
    per_horizon = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).cast("int").alias("horizon_hours"),
                    F.col(f"_eval_{n}").alias("n_evaluated"),
                    F.col(f"_wins_{n}").alias("n_wins"),
                    F.col(f"_ret_{n}").alias("avg_return_pct"),
                )
                for n in schemas.HORIZONS
            ]
        )
    )
    stacked = agg.select("symbol", "n_signals", per_horizon.alias("_h"))
    return stacked.select(
        "symbol",
        F.col("_h.horizon_hours").alias("horizon_hours"),
        "n_signals",
        F.col("_h.n_evaluated").alias("n_evaluated"),
        F.col("_h.n_wins").alias("n_wins"),
        rate_pct(F.col("_h.n_wins"), F.col("_h.n_evaluated")).alias("win_rate"),
        F.col("_h.avg_return_pct").alias("avg_return_pct"),
    )


def kpi_by_symbol(gold: DataFrame) -> DataFrame:
    """Headline numbers per symbol: candle count and span, average close, BUY and SELL
    counts and 24-hour BUY win rate."""
    is_buy = F.col("signal") == BUY
    agg = gold.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("open_time").alias("first_open"),
        F.max("open_time").alias("last_open"),
        F.avg("close").alias("avg_close"),
        F.count_if(is_buy).alias("n_buy"),
        F.count_if(F.col("signal") == SELL).alias("n_sell"),
        F.count_if(is_buy & F.col("is_profit_24h")).alias("_wins"),
        F.count_if(is_buy & F.col("is_profit_24h").isNotNull()).alias("_evaluated"),
    )
    return agg.select(
        "symbol", "n_rows", "first_open", "last_open", "avg_close", "n_buy", "n_sell",
        rate_pct(F.col("_wins"), F.col("_evaluated")).alias("win_rate_24h"),
    )


def latest_state_by_symbol(gold: DataFrame) -> DataFrame:
    """Each symbol's latest candle (close, averages, z-score, signal) and the times it last
    signalled BUY and SELL, from one aggregation (open time is unique within a symbol)."""
    latest = F.max(F.struct("open_time", "close", "ma7", "ma20", "z_score", "signal"))
    agg = gold.groupBy("symbol").agg(
        latest.alias("_l"),
        F.max(F.when(F.col("signal") == BUY, F.col("open_time"))).alias("last_buy_time"),
        F.max(F.when(F.col("signal") == SELL, F.col("open_time"))).alias("last_sell_time"),
    )
    return agg.select(
        "symbol",
        *[F.col(f"_l.{c}").alias(c) for c in ("open_time", "close", "ma7", "ma20", "z_score", "signal")],
        "last_buy_time", "last_sell_time",
    )


def daily_signal_counts(gold: DataFrame) -> DataFrame:
    """Candles, BUY and SELL signals per symbol and UTC day."""
    return gold.groupBy("symbol", F.to_date("open_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("signal") == BUY).alias("n_buy"),
        F.count_if(F.col("signal") == SELL).alias("n_sell"),
    )


def return_quantiles_by_symbol(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th / 50th / 90th percentiles of 24-hour returns after golden crosses
    per symbol, with the exact count. Each group keeps a mergeable quantile sketch."""
    rows = gold.where((F.col("signal") == BUY) & F.col("return_pct_24h").isNotNull())
    agg = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("return_pct_24h", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "symbol", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def _best_order(key: str):
    return [F.col("win_rate_24h").desc(), F.col("n_evaluated").desc(), F.col(key).asc()]


def best_performers(by_symbol: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` symbols with the highest 24-hour win rate; ties go to more evaluated
    signals, then to the smaller symbol. A bounded top-k sort, never a global window."""
    ranked = by_symbol.where(F.col("symbol").isNotNull() & F.col("win_rate_24h").isNotNull())
    top = ranked.orderBy(*_best_order("symbol")).limit(k)
    w = Window.orderBy(*_best_order("symbol"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "symbol", "win_rate_24h", "n_evaluated"
    )


def best_symbol_per_week(by_period: DataFrame) -> DataFrame:
    """For every week, the symbol with the highest 24-hour win rate (same tie rules)."""
    rows = by_period.where(F.col("symbol").isNotNull() & F.col("win_rate_24h").isNotNull())
    w = Window.partitionBy("week_start").orderBy(*_best_order("symbol"))
    return rows.select("*", F.row_number().over(w).alias("_r")).where(F.col("_r") == 1).select(
        "week_start", "symbol", "win_rate_24h", "n_evaluated"
    )


def best_zscore_bucket(by_zscore: DataFrame) -> DataFrame:
    """The z-score bucket with the highest 24-hour win rate (same tie rules)."""
    rows = by_zscore.where(F.col("z_bucket").isNotNull() & F.col("win_rate_24h").isNotNull())
    return rows.orderBy(*_best_order("z_bucket")).limit(1).select(
        "z_bucket", "win_rate_24h", "n_evaluated"
    )


def report_filter(
    gold: DataFrame, markets: DataFrame, start_date=None, end_date=None,
    symbols: Sequence[str] | None = None, times: DataFrame | None = None,
) -> DataFrame:
    """Gold rows with open time from ``start_date`` 00:00 up to the end of ``end_date`` (both
    dates inclusive, UTC), of the tracked symbols or of those chosen in ``symbols``. Gold is
    complete before the filter, so windows and forward prices still saw the rows outside the
    range.

    Defaults: the day after the earliest date and the day before the latest date of
    ``times``, as scalar subqueries evaluated inside the plan. ``times`` is any table with
    gold's ``open_time`` values, such as the rows gold was made from, which are cheaper to
    read; without it, gold itself.
    """
    day = F.to_date("open_time")
    times = gold if times is None else times
    if start_date is None:
        start = times.select(F.date_add(F.min(day), 1)).scalar()
    else:
        start = F.lit(start_date).cast("date")
    if end_date is None:
        end = times.select(F.date_sub(F.max(day), 1)).scalar()
    else:
        end = F.lit(end_date).cast("date")
    # A chosen symbol is filtered ahead of gold's windows, which are keyed by symbol.
    chosen = gold if symbols is None else gold.where(F.col("symbol").isin(list(symbols)))
    kept = chosen.where(
        (F.col("open_time") >= start.cast("timestamp"))
        & (F.col("open_time") < F.date_add(end, 1).cast("timestamp"))
    )
    if symbols is None:
        kept = kept.join(tracked_symbols(markets), on="symbol", how="left_semi")
    return kept.select(*schemas.GOLD_COLUMNS)


def price_ma_series(filtered_gold: DataFrame) -> DataFrame:
    """Close with its 7- and 20-row averages, for charting."""
    return filtered_gold.select("symbol", "open_time", "close", "ma7", "ma20")


def fair_price_trend(gold: DataFrame) -> DataFrame:
    """The fair-price series: gold's 20-row average."""
    return gold.select("symbol", "open_time", F.col("ma20").alias("fair_price"))


def death_cross_outcomes(gold: DataFrame, horizons=schemas.HORIZONS) -> DataFrame:
    """SELL outcomes per coin, the mirror of the BUY win rates: a SELL is a hit when the
    close N candles later is below the close at the signal. Signals without both prices
    are not evaluated and stay out of the denominator; an unchanged price is no hit."""
    sells = gold.where(F.col("signal") == SELL)
    aggs = [F.count(F.lit(1)).alias("n_signals")]
    for n in horizons:
        future = F.col(f"price_after_{n}h")
        aggs += [
            F.count_if(future.isNotNull() & F.col("close").isNotNull()).alias(f"n_evaluated_{n}h"),
            F.count_if(future < F.col("close")).alias(f"n_hits_{n}h"),
        ]
    agg = sells.groupBy("symbol").agg(*aggs)
    cols = ["symbol", "n_signals"]
    for n in horizons:
        cols += [
            F.col(f"n_evaluated_{n}h"), F.col(f"n_hits_{n}h"),
            rate_pct(F.col(f"n_hits_{n}h"), F.col(f"n_evaluated_{n}h")).alias(f"hit_rate_{n}h"),
        ]
    return agg.select(*cols)


def signal_equity_curve(gold: DataFrame) -> DataFrame:
    """Trades of the cross strategy per coin and the growth of one unit held through them.

    A position opens on a BUY while flat and closes on the next SELL; further BUYs while
    holding are ignored, and a position still open at the end of the series is not a
    trade. ``equity`` is the running product of exit over entry close in entry order.

    Only BUY and SELL rows take part, a small share of gold. The segment number (SELLs
    before a row) comes from one window per symbol; the grouping by symbol and segment and
    the second window reuse that symbol partitioning, so there is no further shuffle.
    """
    by_time = Window.partitionBy("symbol").orderBy("open_time")
    is_buy = F.col("signal") == BUY
    is_sell = F.col("signal") == SELL
    signals = gold.where(F.col("signal").isin(BUY, SELL)).select(
        "symbol", "open_time", "close", "signal",
        F.coalesce(
            F.sum(is_sell.cast("int")).over(by_time.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("segment"),
    )
    # Structs order by their first field, so these pick the earliest BUY and the SELL.
    legs = signals.groupBy("symbol", "segment").agg(
        F.min(F.when(is_buy, F.struct("open_time", "close"))).alias("entry"),
        F.max(F.when(is_sell, F.struct("open_time", "close"))).alias("exit"),
    ).where(F.col("entry").isNotNull() & F.col("exit").isNotNull())
    trades = legs.select(
        "symbol",
        F.col("entry.open_time").alias("entry_time"),
        F.col("entry.close").alias("entry_close"),
        F.col("exit.open_time").alias("exit_time"),
        F.col("exit.close").alias("exit_close"),
    )
    by_entry = Window.partitionBy("symbol").orderBy("entry_time")
    growth = safe_divide(F.col("exit_close"), F.col("entry_close"))
    held_hours = (
        F.unix_micros("exit_time") - F.unix_micros("entry_time")
    ).cast("double") / F.lit(3_600_000_000.0)
    return trades.select(
        "symbol",
        F.row_number().over(by_entry).alias("trade_no"),
        "entry_time", "entry_close", "exit_time", "exit_close",
        held_hours.alias("hours_held"),
        round_half_up(
            safe_divide(F.col("exit_close") - F.col("entry_close"), F.col("entry_close")) * F.lit(100), 4
        ).alias("trade_return_pct"),
        F.product(growth).over(
            by_entry.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("equity"),
    )


def cross_frequency_by_volatility(gold: DataFrame) -> DataFrame:
    """Golden crosses per 1,000 candles per coin beside the coin's volatility, to see
    whether the signal only fires in volatile markets.

    Volatility is the sample deviation of the candle-to-candle percent change in close,
    over consecutive candles of the series (a gap is not filled, as in gold's windows).
    The previous close comes from a window on gold's own symbol partitioning, so the
    grouping adds only a partial aggregate and one small shuffle.
    """
    prev_close = F.lag("close").over(Window.partitionBy("symbol").orderBy("open_time"))
    change = safe_divide(F.col("close") - prev_close, prev_close) * F.lit(100.0)
    rows = gold.select("symbol", "golden_cross", change.alias("_change_pct"))
    agg = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_candles"),
        F.count_if(F.col("golden_cross")).alias("n_golden_crosses"),
        F.stddev_samp("_change_pct").alias("volatility_pct"),
    )
    return agg.select(
        "symbol", "n_candles", "n_golden_crosses",
        F.try_divide(F.col("n_golden_crosses").cast("double") * F.lit(1000.0), F.col("n_candles").cast("double"))
        .alias("crosses_per_1000"),
        "volatility_pct",
    )


def golden_cross_edge(gold: DataFrame) -> DataFrame:
    """Whether a BUY beats buying the coin at any hour: per symbol its 24-hour win rate, the
    rate over all its candles, the difference, and how many standard errors of a coin with
    the base rate that is (``z_stat``)."""
    buy, flag = F.col("signal") == BUY, F.col("is_profit_24h")
    rows = gold.groupBy("symbol").agg(
        F.count_if(buy & flag.isNotNull()).alias("n_evaluated"),
        F.count_if(buy & flag).alias("n_wins"),
        F.count(flag).alias("base_evaluated"),
        F.count_if(flag).alias("_base_wins"),
    ).where(F.col("n_evaluated") > 0)
    n, p = F.col("n_evaluated"), F.col("_base_wins") / F.col("base_evaluated")
    return rows.select(
        "symbol", "n_evaluated", "n_wins",
        rate_pct(F.col("n_wins"), n).alias("win_rate_24h"),
        "base_evaluated",
        rate_pct(F.col("_base_wins"), F.col("base_evaluated")).alias("base_rate_24h"),
        F.round(
            rate_pct(F.col("n_wins"), n) - rate_pct(F.col("_base_wins"), F.col("base_evaluated")), 6
        ).alias("edge"),
        F.round(F.try_divide(F.col("n_wins") - n * p, F.sqrt(n * p * (1 - p))), 6).alias("z_stat"),
    )


def walk_forward_ranking(gold: DataFrame, horizon: int = 24) -> DataFrame:
    """Whether past winners keep winning: for every week, coins and z-score buckets ranked by
    the BUY outcomes known when the week began, beside how each did in that week.

    An outcome is known from the week after the one that holds its last candle. After one
    aggregation per value and week, each value has a short list of weekly counts, so the
    totals up to a week come from that list and gold is read once.
    """
    flag = F.col(f"is_profit_{horizon}h")
    end = F.lead("open_time", horizon).over(Window.partitionBy("symbol").orderBy("open_time"))
    buys = gold.select("symbol", "open_time", "signal", "z_score", flag.alias("_win"), end.alias("_end")).where(
        (F.col("signal") == BUY) & F.col("_win").isNotNull()
    )

    def one(values: dict[str, Column]) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(k).alias("k"), v.alias("v")) for k, v in values.items()]))

    asked = buys.select("open_time", "_end", "_win", one({"symbol": F.col("symbol"), "z_bucket": z_bucket().cast("string")}).alias("_q"))
    weeks = {"now": week_start("open_time"), "past": F.date_add(week_start("_end"), 7)}
    counted = asked.select("_q", "_win", one(weeks).alias("_w")).groupBy(
        F.col("_q.k").alias("question"), F.col("_q.v").alias("value"), F.col("_w.v").alias("week")
    ).agg(*[
        of.alias(f"{when}_{what}") for when in weeks for what, of in (
            ("n", F.count_if(F.col("_w.k") == when)), ("wins", F.count_if((F.col("_w.k") == when) & F.col("_win"))),
        )
    ])
    weeks_asked = counted.where("now_n > 0").groupBy("question").agg(F.collect_set("week").alias("_weeks"))
    lists = counted.where("value is not null").groupBy("question", "value").agg(
        F.min(F.when(F.col("past_n") > 0, F.col("week"))).alias("_from"),
        F.collect_list(F.struct("week", "now_n", "now_wins", "past_n", "past_wins")).alias("_counts"),
    ).join(F.broadcast(weeks_asked), "question")  # one row per question
    rows = lists.select(
        "question", "value", "_counts", F.explode(F.filter("_weeks", lambda w: w >= F.col("_from"))).alias("week_start")
    )

    def total(name: str, within) -> Column:
        return F.aggregate(
            F.filter("_counts", lambda c: within(c["week"])), F.lit(0).cast("bigint"), lambda n, c: n + c[name]
        )

    def past(week: Column) -> Column:
        return week <= F.col("week_start")

    def now(week: Column) -> Column:
        return week == F.col("week_start")

    totals = rows.select(
        "week_start", "question", "value",
        total("past_n", past).alias("past_evaluated"), total("past_wins", past).alias("_past_wins"),
        total("now_n", now).alias("n_evaluated"), total("now_wins", now).alias("_wins"),
    ).withColumn("past_win_rate", rate_pct(F.col("_past_wins"), F.col("past_evaluated")))
    best = Window.partitionBy("week_start", "question").orderBy(F.desc("past_win_rate"), F.desc("past_evaluated"))
    return totals.select(
        "week_start", "question", "value", F.rank().over(best).alias("past_rank"), "past_evaluated", "past_win_rate",
        "n_evaluated", rate_pct(F.col("_wins"), F.col("n_evaluated")).alias(f"win_rate_{horizon}h"),
    )


def chosen(rows: DataFrame, day: Column, symbols: Sequence[str] | None = None, start_date=None, end_date=None) -> DataFrame:
    """Rows of these symbols whose ``day`` lies between two dates, both inclusive. What is not
    given is not restricted."""
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(list(symbols)))
    if start_date is not None:
        rows = rows.where(day >= F.lit(start_date).cast("date"))
    if end_date is not None:
        rows = rows.where(day <= F.lit(end_date).cast("date"))
    return rows


def dashboard_extract(gold: DataFrame, symbols: Sequence[str] | None = None, start_date=None, end_date=None) -> DataFrame:
    """Counts and sums per symbol, day, signal and z-score bucket, which answer the dashboard's
    numbers without gold: see :func:`extract_totals`, :func:`extract_zscore_table` and
    :func:`extract_coin_table`. Symbols and dates (UTC) default to everything."""
    day = F.to_date("open_time")
    rows = chosen(gold, day, symbols, start_date, end_date)
    zero = F.lit(0.0)
    sums = [F.count("close").alias("n_close"), F.coalesce(F.sum("close"), zero).alias("sum_close")]
    for n in schemas.HORIZONS:
        change, flag = f"return_pct_{n}h", f"is_profit_{n}h"
        sums += [
            F.count(change).alias(f"n_return_{n}h"),
            F.round(F.coalesce(F.sum(change), zero), 4).alias(f"sum_return_{n}h"),
            F.count(flag).alias(f"n_evaluated_{n}h"),
            F.count_if(flag).alias(f"n_wins_{n}h"),
        ]
    return rows.groupBy("symbol", day.alias("day"), "signal", z_bucket().alias("z_bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"), *sums
    )


def extract_totals(extract: DataFrame, *by: str) -> DataFrame:
    """Average close, signal counts and 24-hour BUY win rate from a dashboard extract, in all
    or per ``symbol`` or ``z_bucket``. To choose coins and dates, pass the extract through
    :func:`chosen` first."""
    buy = F.col("signal") == BUY

    def total(column: str, of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col(column))), F.lit(0))

    return extract.groupBy(*by).agg(
        F.try_divide(F.sum("sum_close"), F.sum("n_close")).alias("avg_close"),
        total("n_rows", buy).alias("n_buy"),
        total("n_rows", F.col("signal") == SELL).alias("n_sell"),
        rate_pct(total("n_wins_24h", buy), total("n_evaluated_24h", buy)).alias("win_rate_24h"),
    )


def extract_zscore_table(extract: DataFrame, *by: str, horizon: int = 24) -> DataFrame:
    """:func:`win_rate_by_zscore` from a dashboard extract, or BUY outcomes per other columns."""
    by = by or ("z_bucket",)
    agg = extract.where(F.col("signal") == BUY).groupBy(*by).agg(
        F.sum("n_rows").alias("n_signals"),
        F.sum(f"n_evaluated_{horizon}h").alias("n_evaluated"),
        F.sum(f"n_wins_{horizon}h").alias("n_wins"),
    )
    return agg.select("*", rate_pct(F.col("n_wins"), F.col("n_evaluated")).alias(f"win_rate_{horizon}h"))


def extract_coin_table(extract: DataFrame) -> DataFrame:
    """:func:`signal_performance` from a dashboard extract. Its sums have four places, so a mean
    can differ from one over gold by as much as rounding them does."""

    def ratio(part: str, whole: str) -> Column:
        return F.try_divide(F.sum(part), F.sum(whole))

    return extract.where(F.col("signal").isin(BUY, SELL)).groupBy("symbol", "signal").agg(
        F.sum("n_rows").alias("n_signals"),
        *[ratio(f"sum_return_{n}h", f"n_return_{n}h").alias(f"avg_return_{n}h") for n in schemas.HORIZONS],
        *[(ratio(f"n_wins_{n}h", f"n_evaluated_{n}h") * 100).alias(f"rise_rate_{n}h") for n in schemas.HORIZONS],
    )
