"""Analytics over one measure's yearly county values.

Most analyses start from *yearly values*: per ``(county_fips, year)``, the
mean of a measure's non-NULL values (partially aggregated before the
shuffle).  A county's series has at most one row per year, so windows
partitioned by county hold a bounded number of rows whatever the data size;
windows partitioned by state and year hold at most the counties of a state.
Global orders only ever run over aggregated, bounded sets (years, counties).
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from measure_lake.plans.reports import select_rows
from measure_lake.schema import (
    MODELED_ORIGIN,
    MONITOR_ONLY_ORIGIN,
    OZONE_DAYS,
    OZONE_PERSON_DAYS,
    PM25_DAYS,
    PM25_PERSON_DAYS,
)


def _corr(a: str, b):
    """Pearson correlation that is NULL, not an error, when a side has no variance."""
    b = F.col(b) if isinstance(b, str) else b
    return F.try_divide(
        F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b))
    )


def yearly_values(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Per (county_fips, year), year not NULL: mean of the measure's non-NULL values."""
    return (
        select_rows(m, measure)
        .where(F.col("year").isNotNull())
        .groupBy("county_fips", "year")
        .agg(F.avg("value").alias("value"))
    )


def year_over_year_change(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Each county's yearly value against its previous reported year."""
    y = yearly_values(m, measure)
    w = Window.partitionBy("county_fips").orderBy("year")
    return y.select(
        "county_fips",
        "year",
        "value",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("value").over(w).alias("prev_value"),
    ).withColumn("change", F.col("value") - F.col("prev_value"))


def rolling_three_year_mean(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Trailing mean over calendar years ``year-2 .. year`` (gaps are simply absent)."""
    y = yearly_values(m, measure)
    w = Window.partitionBy("county_fips").orderBy("year").rangeBetween(-2, 0)
    return y.select(
        "county_fips",
        "year",
        F.avg("value").over(w).alias("mean_3y"),
        F.count("value").over(w).cast("int").alias("years_used"),
    )


def missing_year_fill(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Each county's series from first to last reported year, gaps interpolated linearly."""
    y = yearly_values(m, measure).where(F.col("value").isNotNull())
    span = y.groupBy("county_fips").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    grid = span.select("county_fips", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    cond = F.col("g.county_fips").eqNullSafe(F.col("y.county_fips")) & (
        F.col("g.year") == F.col("y.year")
    )
    full = grid.alias("g").join(y.alias("y"), cond, "left").select(
        "g.county_fips", "g.year", "y.value"
    )
    before = Window.partitionBy("county_fips").orderBy("year").rowsBetween(
        Window.unboundedPreceding, 0
    )
    after = Window.partitionBy("county_fips").orderBy("year").rowsBetween(
        0, Window.unboundedFollowing
    )
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("year").alias("y"), F.col("value").alias("v")))
    full = full.withColumn("_prev", F.last(known, ignorenulls=True).over(before)).withColumn(
        "_next", F.first(known, ignorenulls=True).over(after)
    )
    interp = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * (
        (F.col("year") - F.col("_prev.y")) / (F.col("_next.y") - F.col("_prev.y"))
    )
    return full.select(
        "county_fips",
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.col("value"), interp).alias("value"),
        F.col("value").isNull().alias("filled"),
    )


def trend_slope(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Least-squares line ``value = intercept + slope * year`` per county (3+ years)."""
    y = yearly_values(m, measure).where(F.col("value").isNotNull())
    x = F.col("year").cast("double")
    agg = y.groupBy("county_fips").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.regr_slope("value", x).alias("slope"),
        F.regr_intercept("value", x).alias("intercept"),
        F.var_pop("value").alias("_vy"),
        _corr("value", x).alias("_r"),
    )
    return agg.where(F.col("n_years") >= 3).select(
        "county_fips",
        "n_years",
        "slope",
        "intercept",
        F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r")).alias("r2"),
    )


def cross_measure_correlation(
    m: DataFrame, a: str = OZONE_DAYS, b: str = PM25_DAYS
) -> DataFrame:
    """Pearson correlation of two measures' yearly county values, per state code."""
    ya = yearly_values(m, a).withColumnRenamed("value", "_a")
    yb = yearly_values(m, b).withColumnRenamed("value", "_b")
    pairs = ya.join(yb, ["county_fips", "year"]).where(
        F.col("_a").isNotNull() & F.col("_b").isNotNull()
    )
    agg = pairs.groupBy(F.substring("county_fips", 1, 2).alias("state_fips")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        _corr("_a", "_b").alias("_c"),
        F.var_pop("_a").alias("_va"),
        F.var_pop("_b").alias("_vb"),
    )
    return agg.where(F.col("n_pairs") >= 3).select(
        "state_fips",
        "n_pairs",
        F.when((F.col("_va") > 0) & (F.col("_vb") > 0), F.col("_c")).alias("correlation"),
    )


def value_outliers(m: DataFrame) -> DataFrame:
    """Rows outside ``[q1 - 3 IQR, q3 + 3 IQR]`` of their measure and year (exact quartiles)."""
    bounds = (
        m.where(F.col("value").isNotNull())
        .groupBy("measure_name", "year")
        .agg(F.percentile("value", [0.25, 0.75]).alias("_q"))
        .select("measure_name", "year", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    )
    cond = F.col("l.measure_name").eqNullSafe(F.col("r.measure_name")) & F.col("l.year").eqNullSafe(
        F.col("r.year")
    )
    # One row per measure and year. Left alone, Spark may send the measurements around instead: their files are small for what they hold.
    joined = m.alias("l").join(F.broadcast(bounds.alias("r")), cond)
    iqr = F.col("q3") - F.col("q1")
    return joined.where(
        (F.col("l.value") < F.col("q1") - 3 * iqr) | (F.col("l.value") > F.col("q3") + 3 * iqr)
    ).select(
        "l.source_file", "l.row_index", "l.measure_name", "l.year", "l.county_fips", "l.value",
        "q1", "q3",
    )


def approx_state_median(m: DataFrame, measure: str = OZONE_DAYS, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per state and year (rank error at most ``n / accuracy``)."""
    return (
        select_rows(m, measure)
        .where(F.col("value").isNotNull())
        .groupBy("state_name", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_p"),
        )
        .select(
            "state_name", "year", "n",
            F.col("_p")[0].alias("p25"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p75"),
        )
    )


def approx_distinct_counties(m: DataFrame) -> DataFrame:
    """Distinct reporting counties per measure and year, with the row count.

    Counties are few (five-digit codes), so the distinct triples are a small
    aggregate and the count is exact, which also meets any sketch's error bound.
    """
    rows = m.groupBy("measure_name", "year").agg(F.count(F.lit(1)).alias("rows"))
    counties = (
        m.where(F.col("county_fips").isNotNull())
        .groupBy("measure_name", "year", "county_fips")
        .agg(F.lit(1).alias("_one"))
        .groupBy("measure_name", "year")
        .agg(F.count(F.lit(1)).alias("counties"))
    )
    cond = F.col("r.measure_name").eqNullSafe(F.col("c.measure_name")) & F.col("r.year").eqNullSafe(
        F.col("c.year")
    )
    return rows.alias("r").join(counties.alias("c"), cond, "left").select(
        "r.measure_name", "r.year", F.coalesce("c.counties", F.lit(0)).cast("long").alias("counties"),
        "r.rows",
    )


def state_median_exact(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Exact median of a measure's values per state and year (mean of the middle two if even)."""
    return (
        select_rows(m, measure)
        .where(F.col("value").isNotNull())
        .groupBy("state_name", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.median("value").alias("median_value"))
    )


def county_coverage(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """(year, county) pairs where a county that reports the measure in some year is missing.

    Each county's reported years are a set of at most 10,001 years; the years
    of the measure are one scalar array.  Missing years are their difference,
    so no cross join is formed.
    """
    rows = select_rows(m, measure).where(F.col("year").isNotNull() & F.col("county_fips").isNotNull())
    all_years = rows.select(F.array_sort(F.collect_set("year"))).scalar()
    per_county = rows.groupBy("county_fips").agg(F.collect_set("year").alias("_years"))
    return per_county.select(
        F.explode(F.array_except(all_years, F.col("_years"))).alias("year"), "county_fips"
    )


def state_rollup(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Totals by state and year, state subtotals and a grand total, told apart by ``level``."""
    r = select_rows(m, measure).rollup("state_name", "year").agg(
        F.sum("value").alias("total_value"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    return r.select(level.cast("int").alias("level"), "state_name", "year", "total_value", "rows")


def county_rank_within_state(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Dense rank of counties by value (highest first) within each state and year."""
    per_county = (
        select_rows(m, measure)
        .where(F.col("year").isNotNull())
        .groupBy("state_name", "year", "county_fips")
        .agg(F.max("value").alias("value"))
        .where(F.col("value").isNotNull())
    )
    w = Window.partitionBy("state_name", "year").orderBy(F.desc("value"))
    return per_county.withColumn("rank", F.dense_rank().over(w).cast("int"))


def top_counties_by_total(m: DataFrame, measure: str = OZONE_DAYS, k: int = 20) -> DataFrame:
    """The ``k`` counties with the largest totals, ties at the boundary kept.

    The ranking window runs over one row per county (codes are five digits,
    so at most 100,000 rows), after a filter keeps only candidates.
    """
    totals = (
        select_rows(m, measure)
        .where(F.col("county_fips").isNotNull())
        .groupBy("county_fips")
        .agg(F.sum("value").alias("total_value"))
        .where(F.col("total_value").isNotNull())
    )
    ranked = totals.withColumn("rank", F.rank().over(Window.orderBy(F.desc("total_value"))).cast("int"))
    return ranked.where(F.col("rank") <= k)


def exceedance_streaks(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Longest run of consecutive years in which a county had a value above zero."""
    exceed = (
        select_rows(m, measure)
        .where(F.col("year").isNotNull() & (F.col("value") > 0))
        .select("county_fips", "year")
        .distinct()
    )
    w = Window.partitionBy("county_fips").orderBy("year")
    runs = exceed.withColumn("_run", F.col("year") - F.row_number().over(w)).groupBy(
        "county_fips", "_run"
    ).agg(
        F.count(F.lit(1)).cast("int").alias("longest_streak"),
        F.min("year").alias("streak_start"),
        F.max("year").alias("streak_end"),
    )
    best = runs.groupBy("county_fips").agg(
        F.max(F.struct(F.col("longest_streak"), (-F.col("streak_start")).alias("_neg"), "streak_end")).alias("_b")
    )
    return best.select(
        "county_fips",
        F.col("_b.longest_streak").alias("longest_streak"),
        (-F.col("_b._neg")).cast("int").alias("streak_start"),
        F.col("_b.streak_end").cast("int").alias("streak_end"),
    )


def state_share_of_year(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Each state's share of the year's total of one measure."""
    per_state = select_rows(m, measure).groupBy("year", "state_name").agg(
        F.sum("value").alias("state_total")
    )
    w = Window.partitionBy("year")
    out = per_state.withColumn("year_total", F.sum("state_total").over(w))
    return out.withColumn(
        "share",
        F.when(F.col("year_total") != 0, F.col("state_total") / F.col("year_total")),
    )


def cumulative_state_totals(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Running total of one measure per state over the years."""
    per_year = (
        select_rows(m, measure)
        .where(F.col("year").isNotNull())
        .groupBy("state_name", "year")
        .agg(F.sum("value").alias("year_total"))
    )
    w = Window.partitionBy("state_name").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("cumulative_total", F.sum("year_total").over(w))


def monitor_vs_modeled(m: DataFrame, measure: str = PM25_PERSON_DAYS) -> DataFrame:
    """Monitor-only against modeled means for the same county and year."""
    rows = select_rows(m, measure).where(F.col("year").isNotNull())
    agg = rows.groupBy("county_fips", "year").agg(
        F.avg(F.when(F.col("data_origin") == MONITOR_ONLY_ORIGIN, F.col("value"))).alias(
            "monitor_value"
        ),
        F.avg(F.when(F.col("data_origin") == MODELED_ORIGIN, F.col("value"))).alias(
            "modeled_value"
        ),
    )
    return agg.where(
        F.col("monitor_value").isNotNull() & F.col("modeled_value").isNotNull()
    ).withColumn("difference", F.col("modeled_value") - F.col("monitor_value"))


def state_year_pivot(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """State totals of one measure, one column per report year, for spreadsheet delivery.

    The pivot values are the measure's distinct years (at most 10,001),
    gathered first so the pivot needs no extra pass to discover them.
    """
    rows = select_rows(m, measure).where(F.col("year").isNotNull())
    years = [r[0] for r in rows.select("year").distinct().orderBy("year").collect()]
    return (
        rows.groupBy("state_name")
        .pivot("year", years)
        .agg(F.sum("value"))
        .orderBy(F.asc_nulls_last("state_name"))
    )


def value_forecast(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Next-year forecast per county from a least-squares trend of its yearly values.

    Also reports how the method does on held-out data: the trend fitted on all
    years but the last predicts the last year, and ``holdout_error`` is that
    prediction minus the reported value.  Counties with one reported year
    forecast their only value.
    """
    y = yearly_values(m, measure).where(F.col("value").isNotNull())
    last = y.groupBy("county_fips").agg(F.max("year").alias("_last"))
    x = F.col("year").cast("double")

    def fit(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("county_fips").agg(
            F.count(F.lit(1)).alias(f"{prefix}n"),
            F.regr_slope("value", x).alias(f"{prefix}slope"),
            F.regr_intercept("value", x).alias(f"{prefix}icpt"),
            F.avg("value").alias(f"{prefix}mean"),
        )

    full = fit(y, "f_")
    yl = y.join(last, "county_fips")
    past = fit(yl.where(F.col("year") < F.col("_last")), "h_")
    actual = yl.where(F.col("year") == F.col("_last")).select(
        "county_fips", F.col("value").alias("_actual")
    )

    def predict(prefix: str, year_col):
        trend = F.col(f"{prefix}icpt") + F.col(f"{prefix}slope") * year_col
        return F.when(F.col(f"{prefix}slope").isNotNull(), trend).otherwise(F.col(f"{prefix}mean"))

    out = full.join(last, "county_fips").join(past, "county_fips", "left").join(actual, "county_fips")
    return out.select(
        "county_fips",
        F.col("f_n").cast("int").alias("n_years"),
        F.col("_last").cast("int").alias("last_year"),
        (F.col("_last") + 1).cast("int").alias("forecast_year"),
        predict("f_", F.col("_last") + 1).alias("forecast"),
        F.when(F.col("f_slope").isNotNull(), F.lit("linear_trend")).otherwise(F.lit("mean")).alias(
            "method"
        ),
        (predict("h_", F.col("_last").cast("double")) - F.col("_actual")).alias("holdout_error"),
    )


CLUSTER_MEASURES = [OZONE_DAYS, OZONE_PERSON_DAYS, PM25_PERSON_DAYS, PM25_DAYS]


def county_clusters(
    m: DataFrame,
    measures: list[str] = CLUSTER_MEASURES,
    k: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Cluster counties by their standardised mean value of each measure (k-means).

    Each county's profile is its mean of every measure over all years; a
    measure it never reported takes the all-county mean (zero after
    standardising).  MLlib's k-means runs distributed until the centres move
    less than its tolerance: a fit that used all its iterations is done again
    with twice as many.
    """
    rows = m.where(F.col("measure_name").isin(measures) & F.col("county_fips").isNotNull())
    profile = rows.groupBy("county_fips").pivot("measure_name", measures).agg(F.avg("value"))
    cols = [f"_m{i}" for i in range(len(measures))]
    profile = profile.select("county_fips", *[F.col(f"`{n}`").alias(c) for n, c in zip(measures, cols)])
    means = profile.agg(*[F.avg(c).alias(c) for c in cols]).first()
    filled = profile.fillna({c: (means[c] if means[c] is not None else 0.0) for c in cols})
    spread = filled.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    # A measure on which all counties agree, or with one county only, says nothing.
    standard = [((F.col(c) - (means[c] or 0.0)) / spread[c] if spread[c] else F.lit(0.0)).alias(f"{c}_z") for c in cols]
    scaled = VectorAssembler(inputCols=[f"{c}_z" for c in cols], outputCol="features").transform(filled.select("*", *standard))
    scaled = scaled.persist()
    iterations = 50
    while (model := KMeans(k=k, seed=seed, maxIter=iterations, solver="row", featuresCol="features").fit(scaled)).summary.numIter >= iterations:
        iterations *= 2
    out = model.transform(scaled)
    return out.select(
        "county_fips",
        F.col("prediction").cast("int").alias("cluster"),
        *[F.col(c).alias(f"mean_{i + 1}") for i, c in enumerate(cols)],
    )
