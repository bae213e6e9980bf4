"""Longitudinal place-indicator tables built on one cleaned tall series.

The series is one row per (geoid, year, variable). Per-series steps (lag, first/last, phases)
partition by (geoid, variable), i.e. by series, never by a year or a place alone, so growth
never mixes variables and each window partition holds at most one row per year.

Two-place comparisons take a tiny ``roles`` table (geoid, role 'a' / 'b') and use conditional
aggregation on the role, so no place id has to be pulled to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.semantics import strip

SERIES_COLUMNS = ["geoid", "year", "period", "variable", "estimate", "moe", "variable_label", "category"]


def variable_labels(dictionary: DataFrame) -> DataFrame:
    """Per variable name: last '!!' part of the label and the concept, from the latest year
    that lists the name (both trimmed)."""
    last = dictionary.groupBy("name").agg(F.max_by(F.struct("label", "concept"), "year").alias("d"))
    return last.select(F.col("name").alias("variable"),
                       strip(F.element_at(F.split(F.col("d.label"), "!!"), -1)).alias("variable_label"),
                       strip("d.concept").alias("category"))


def period_label(year: F.Column, survey: F.Column) -> F.Column:
    return F.when(survey == "acs5", F.concat_ws("-", (year - 4).cast("string"), year.cast("string"))) \
        .otherwise(year.cast("string"))


def longitudinal_series(current: DataFrame, dictionary: DataFrame, years: Sequence[int] | None = None,
                        survey: str = "acs5") -> DataFrame:
    rows = current.where((F.col("survey") == survey) & F.col("estimate").isNotNull())
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    rows = rows.withColumn("period", period_label(F.col("year"), F.col("survey")))
    return rows.join(variable_labels(dictionary), "variable", "left").select(*SERIES_COLUMNS)


def require_non_empty(df: DataFrame, message: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(message)
    return df


def place_roles(spark: SparkSession, a: str, b: str) -> DataFrame:
    return spark.createDataFrame([(a, "a"), (b, "b")], "geoid string, role string")


def busiest_places(series: DataFrame, k: int = 2) -> DataFrame:
    """Roles 'a', 'b', ... for the k places with the most series rows (ties by geoid)."""
    counts = series.groupBy("geoid").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), "geoid").limit(k)
    w = Window.orderBy(F.desc("_n"), "geoid")
    letters = F.array(*[F.lit(chr(97 + i)) for i in range(k)])
    return top.withColumn("_r", F.row_number().over(w)) \
        .select("geoid", F.element_at(letters, F.col("_r")).alias("role"))


def _two_place_rows(series: DataFrame, roles: DataFrame) -> DataFrame:
    # roles has two rows: broadcast is bounded
    return series.join(F.broadcast(roles), "geoid")


def _val(role: str, c: str = "estimate") -> F.Column:
    return F.max(F.when(F.col("role") == role, F.col(c)))


def _gap_pct(a: F.Column, b: F.Column) -> F.Column:
    lo = F.least(a, b)
    return F.when(lo > 0, F.abs(b - a) * 100.0 / lo)


def yearly_comparison(series: DataFrame, roles: DataFrame) -> DataFrame:
    w = _two_place_rows(series, roles).groupBy("year", "variable").agg(
        F.first("variable_label", ignorenulls=True).alias("variable_label"),
        _val("a").alias("value_a"), _val("b").alias("value_b"))
    w = w.where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
    return w.select("year", "variable", "variable_label", "value_a", "value_b",
                    (F.col("value_b") - F.col("value_a")).alias("difference"),
                    F.when(F.col("value_a") != 0, F.col("value_b") / F.col("value_a")).alias("ratio"))


def trend_analysis(series: DataFrame) -> DataFrame:
    t = series.groupBy("geoid", "variable").agg(
        F.first("variable_label", ignorenulls=True).alias("variable_label"),
        F.count(F.lit(1)).alias("years_available"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.min_by("estimate", "year").alias("first_value"),
        F.max_by("estimate", "year").alias("last_value"))
    q = F.col("last_value") / F.col("first_value")
    span = F.col("last_year") - F.col("first_year")
    fv = F.col("first_value")
    return t.select(
        "geoid", "variable", "variable_label", "years_available", "first_year", "last_year", "first_value",
        "last_value", (F.col("last_value") - fv).alias("total_change"),
        F.when(fv != 0, (q - 1) * 100.0).alias("total_growth_pct"),
        F.when((span > 0) & (fv != 0) & (q >= 0), (F.pow(q, 1.0 / span) - 1) * 100.0).alias("cagr"))


def with_yoy_growth(rows: DataFrame) -> DataFrame:
    """Growth against the same series' value in the previous calendar year (NULL across gaps)."""
    w = Window.partitionBy("geoid", "variable").orderBy("year")
    prev_y, prev_v = F.lag("year").over(w), F.lag("estimate").over(w)
    rows = rows.withColumns({"_py": prev_y, "_pv": prev_v})
    return rows.withColumn("growth", F.when((F.col("_py") == F.col("year") - 1) & (F.col("_pv") != 0),
                                            (F.col("estimate") / F.col("_pv") - 1) * 100.0)).drop("_py", "_pv")


def yoy_growth_wide(series: DataFrame, roles: DataFrame) -> DataFrame:
    rows = with_yoy_growth(_two_place_rows(series, roles))
    w = rows.groupBy("variable", "year").agg(
        _val("a").alias("value_a"), _val("b").alias("value_b"),
        _val("a", "growth").alias("growth_a"), _val("b", "growth").alias("growth_b"))
    return w.select("variable", "year", "value_a", "value_b", (F.col("value_b") - F.col("value_a")).alias("difference"),
                    "growth_a", "growth_b")


def leader_gap(series: DataFrame, roles: DataFrame) -> DataFrame:
    rows = _two_place_rows(series, roles)
    w = rows.groupBy("variable", "year").agg(
        _val("a").alias("value_a"), _val("b").alias("value_b"),
        _val("a", "geoid").alias("_ga"), _val("b", "geoid").alias("_gb"))
    w = w.where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
    return w.select("variable", "year", "value_a", "value_b",
                    F.when(F.col("value_b") > F.col("value_a"), F.col("_gb")).otherwise(F.col("_ga")).alias("leader"),
                    _gap_pct(F.col("value_a"), F.col("value_b")).alias("gap_pct"))


def latest_comparison(series: DataFrame, roles: DataFrame) -> DataFrame:
    yc = yearly_comparison(series, roles)
    last = yc.groupBy("variable").agg(F.max_by(F.struct("year", "variable_label", "value_a", "value_b"),
                                               "year").alias("r"))
    out = last.select("variable", F.col("r.variable_label").alias("variable_label"), F.col("r.year").alias("year"),
                      F.col("r.value_a").alias("value_a"), F.col("r.value_b").alias("value_b"))
    return out.withColumn("difference", F.col("value_b") - F.col("value_a")) \
        .withColumn("gap_pct", _gap_pct(F.col("value_a"), F.col("value_b")))


def top_growth(trend: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("geoid").orderBy(F.desc("total_growth_pct"), "variable")
    r = trend.where(F.col("total_growth_pct").isNotNull()).withColumn("rank", F.row_number().over(w))
    return r.where(F.col("rank") <= k).select("geoid", F.col("rank").cast("int").alias("rank"), "variable",
                                              "total_growth_pct")


def largest_gaps(latest: DataFrame, k: int = 10) -> DataFrame:
    top = latest.where(F.col("gap_pct").isNotNull()).orderBy(F.desc("gap_pct"), "variable").limit(k)
    w = Window.orderBy(F.desc("gap_pct"), "variable")
    return top.withColumn("rank", F.row_number().over(w).cast("int")) \
        .select("rank", "variable", "year", "value_a", "value_b", "gap_pct")


def wide_time_series(series: DataFrame, geoids: Sequence[str], years: Sequence[int]) -> DataFrame:
    names = [f"{g}_{y}" for g in geoids for y in sorted(years)]
    rows = series.where(F.col("geoid").isin(list(geoids)) & F.col("year").isin(list(years))) \
        .withColumn("_gy", F.concat_ws("_", "geoid", F.col("year").cast("string")))
    labels = rows.groupBy("variable").agg(F.first("variable_label", ignorenulls=True).alias("variable_label"))
    wide = rows.groupBy("variable").pivot("_gy", names).agg(F.first("estimate"))
    return labels.join(wide, "variable").select("variable", "variable_label", *[F.col(f"`{n}`") for n in names])


def standard_long(series: DataFrame) -> DataFrame:
    return series.select(F.make_date("year", F.lit(1), F.lit(1)).alias("date"), F.col("estimate").alias("value"),
                         "geoid", "variable", "variable_label", "category") \
        .orderBy("geoid", "variable", "date")


def available_variables(series: DataFrame) -> DataFrame:
    return series.groupBy("category").agg(
        F.countDistinct("variable").alias("n_variables"),
        F.array_sort(F.collect_set("variable_label")).alias("labels"))


DEFAULT_PERIODS = [(2009, 2014), (2014, 2019), (2019, 2023)]


def period_growth(series: DataFrame, periods: Sequence[tuple[int, int]] = DEFAULT_PERIODS) -> DataFrame:
    years = sorted({y for p in periods for y in p})
    wide = series.groupBy("geoid", "variable").agg(
        *[F.max(F.when(F.col("year") == y, F.col("estimate"))).alias(f"_y{y}") for y in years])
    items = F.array(*[F.struct(F.lit(f"{a}-{b}").alias("period"), F.col(f"_y{a}").alias("start_value"),
                               F.col(f"_y{b}").alias("end_value")) for a, b in periods])
    out = wide.select("geoid", "variable", F.inline(items))
    sv, ev = F.col("start_value"), F.col("end_value")
    return out.withColumn("growth_pct", F.when(sv.isNotNull() & ev.isNotNull() & (sv != 0), (ev / sv - 1) * 100.0))


def peer_ranking(series: DataFrame) -> DataFrame:
    """Rank among places per (year, variable); a window partition holds one row per place."""
    w = Window.partitionBy("year", "variable")
    r = series.select("year", "variable", "geoid", "estimate") \
        .withColumn("rank", F.rank().over(w.orderBy(F.desc("estimate"))).cast("int")) \
        .withColumn("n_places", F.count(F.lit(1)).over(w).cast("int"))
    return r.withColumn("pct_rank", F.when(F.col("n_places") > 1, (F.col("rank") - 1) / (F.col("n_places") - 1))
                        .otherwise(F.lit(0.0)))


def growth_phases(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("geoid", "variable").orderBy("year")
    rows = series.select("geoid", "variable", "year", "estimate") \
        .withColumns({"_py": F.lag("year").over(w), "_pv": F.lag("estimate").over(w)})
    defined = F.col("_py") == F.col("year") - 1
    d = F.when(F.col("estimate") > F.col("_pv"), "up").when(F.col("estimate") < F.col("_pv"), "down") \
        .otherwise("flat")
    rows = rows.withColumn("direction", F.when(defined, d))
    rows = rows.withColumn("_prev_dir", F.lag("direction").over(w))
    start = F.col("direction").isNotNull() & (F.col("_prev_dir").isNull() | (F.col("_prev_dir") != F.col("direction")))
    rows = rows.withColumn("_start", F.when(start, 1).otherwise(0))
    rows = rows.withColumn("phase", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.where(F.col("direction").isNotNull()).groupBy("geoid", "variable", "phase").agg(
        (F.min("year") - 1).alias("start_year"), F.max("year").alias("end_year"),
        F.first("direction").alias("direction"),
        (F.max_by("estimate", "year") - F.min_by("_pv", "year")).alias("change"))
    return runs.select("geoid", "variable", F.col("phase").cast("int").alias("phase"),
                       F.col("start_year").cast("int").alias("start_year"), F.col("end_year").cast("int").alias("end_year"),
                       "direction", "change")


def key_indicators(series: DataFrame, per_category: int = 2) -> DataFrame:
    """(category, variable) of the ``per_category`` best-covered indicators of each category:
    most (place, year) rows first, ties by variable name. The ranking runs on the per-variable
    count table, whose size is the number of indicators."""
    counts = series.groupBy("category", "variable").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("category").orderBy(F.desc("_rows"), "variable")
    return counts.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= per_category) \
        .select("category", "variable")


def growth_summary(trend: DataFrame, indicators: DataFrame) -> DataFrame:
    """Start and end value, total percent growth and compound annual growth of the selected
    indicators per place, from the per-series trend table."""
    sel = trend.join(indicators.select("variable").distinct(), "variable", "left_semi")
    return sel.select("geoid", "variable", "variable_label", F.col("first_value").alias("start_value"),
                      F.col("last_value").alias("end_value"), "total_growth_pct",
                      F.col("cagr").alias("annual_growth_rate")) \
        .orderBy("variable_label", "variable", "geoid")


def highlight_subset(table: DataFrame, indicators: DataFrame) -> DataFrame:
    """Rows of a comparison table for the named indicators only (a summary sheet)."""
    return table.join(indicators.select("variable").distinct(), "variable", "left_semi").select(table.columns)


def change_significance(series: DataFrame, gap: int = 5, z_level: float = 1.645) -> DataFrame:
    """Change of every series over ``gap`` years against its sampling error, from margins of error that
    are published at the same (90 %) level as ``z_level``."""
    start = Window.partitionBy("geoid", "variable").orderBy("year").rangeBetween(-gap, -gap)
    error = [F.col(c) / z_level for c in ("_start_moe", "moe")]
    rows = series.withColumns({"start_value": F.max("estimate").over(start), "_start_moe": F.max("moe").over(start)}) \
        .where(F.col("start_value").isNotNull()) \
        .withColumns({"change": F.col("estimate") - F.col("start_value"),
                      "se": F.sqrt(error[0] * error[0] + error[1] * error[1])}) \
        .withColumn("z", F.when(F.col("se") != 0, F.col("change") / F.col("se")))
    return rows.select("geoid", "variable", F.col("year").alias("end_year"), "start_value",
                       F.col("estimate").alias("end_value"), "change", "se", "z",
                       (F.abs("z") > z_level).alias("significant"))
