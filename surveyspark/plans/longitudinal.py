"""Place-indicator reports over the landed estimates and the variable dictionary.

Two-place reports compare the two places with the most series rows (ties by geoid), chosen by
a Spark aggregation; callers with specific places use the operators with ``place_roles``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from ..operators import longitudinal as L
from ..operators import peers
from ..session import Workspace, scratch_path
from ..sinks.writers import export_standard_long, write_bundle, write_datasets
from ..sources.tables import current_estimates, read_table

ALL_YEARS = list(range(2009, 2024))


def series(spark, base_dir, years=None, survey="acs5", check=False):
    s = L.longitudinal_series(current_estimates(spark, base_dir), read_table(spark, base_dir, "variable_dictionary"),
                              years, survey)
    if check:
        L.require_non_empty(s, f"no usable estimates for survey {survey!r} in years {years or 'all'}")
    return s


def _pair(spark, base_dir):
    s = series(spark, base_dir)
    return s, L.busiest_places(s)


def longitudinal_series(spark, base_dir):
    return series(spark, base_dir, ALL_YEARS, check=True)


def yearly_comparison(spark, base_dir):
    s, roles = _pair(spark, base_dir)
    return L.yearly_comparison(s, roles)


def trend_analysis(spark, base_dir):
    return L.trend_analysis(series(spark, base_dir))


def yoy_growth_wide(spark, base_dir):
    s, roles = _pair(spark, base_dir)
    return L.yoy_growth_wide(s, roles)


def leader_gap(spark, base_dir):
    s, roles = _pair(spark, base_dir)
    return L.leader_gap(s, roles)


def latest_comparison(spark, base_dir):
    s, roles = _pair(spark, base_dir)
    return L.latest_comparison(s, roles)


def top_growth(spark, base_dir):
    return L.top_growth(L.trend_analysis(series(spark, base_dir)))


def largest_gaps(spark, base_dir):
    s, roles = _pair(spark, base_dir)
    return L.largest_gaps(L.latest_comparison(s, roles))


def wide_time_series(spark, base_dir):
    s, roles = _pair(spark, base_dir)
    # column names depend on the place list: the two role rows are the only driver-side values
    geoids = [r["geoid"] for r in roles.orderBy("role").collect()]
    return L.wide_time_series(s, geoids, ALL_YEARS)


def standard_long_export(spark, base_dir):
    df = L.standard_long(series(spark, base_dir))
    out = export_standard_long(spark, df, scratch_path(spark, "exports"))
    return spark.read.parquet(out["parquet"]).orderBy("geoid", "variable", "date")


def available_variables(spark, base_dir):
    return L.available_variables(series(spark, base_dir))


def period_growth(spark, base_dir):
    return L.period_growth(series(spark, base_dir))


def peer_ranking(spark, base_dir):
    return L.peer_ranking(series(spark, base_dir))


def growth_phases(spark, base_dir):
    return L.growth_phases(series(spark, base_dir))


def report_bundle(spark, base_dir, years, root, survey="acs5", roles=None):
    """Write series, trend, yearly, latest and year-over-year tables as one bundle named with
    the year range; returns the manifest (output, year_range, n_rows)."""
    s = series(spark, base_dir, years, survey, check=True)
    roles = roles if roles is not None else L.busiest_places(s)
    first, last = (lambda r: (r["a"], r["b"]))(s.agg(F.min("year").alias("a"), F.max("year").alias("b")).first())
    yr = f"{first}-{last}"
    import uuid
    name = f"longitudinal_{yr}_{uuid.uuid4().hex[:8]}"
    tables = {"longitudinal_series": s, "trend_analysis": L.trend_analysis(s),
              "yearly_comparison": L.yearly_comparison(s, roles),
              "latest_comparison": L.latest_comparison(s, roles), "yoy_growth_wide": L.yoy_growth_wide(s, roles)}
    _, manifest = write_bundle(spark, root, name, tables, {"yearly_comparison": ["year"]})
    return manifest.select("output", F.lit(yr).alias("year_range"), "n_rows")


def longitudinal_report_bundle(spark, base_dir):
    return report_bundle(spark, base_dir, ALL_YEARS, scratch_path(spark, "bundles"))


def growth_summary(spark, base_dir):
    s = series(spark, base_dir)
    return L.growth_summary(L.trend_analysis(s), L.key_indicators(s))


def highlight_summary(spark, base_dir):
    s, roles = _pair(spark, base_dir)
    return L.highlight_subset(L.yearly_comparison(s, roles), L.key_indicators(s))


def estimate_change_significance(spark, base_dir, survey="acs5", gap=5):
    """Which changes of places' indicators exceed their sampling noise."""
    return L.change_significance(series(spark, base_dir, survey=survey), gap)


def place_series_export(spark, base_dir, survey="acs5", years=None, path=None):
    """Write one dataset per place and category below ``path``; returns what was written."""
    s = series(spark, base_dir, years, survey)
    path = write_datasets(s, path or scratch_path(spark, "exports", "places"), ["geoid", "category"], ["variable", "year"])
    return spark.read.schema(s.schema).parquet(path).groupBy("geoid", "category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("variable").alias("n_variables"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def similar_place_ranking(spark, base_dir, survey="acs5", k=10, root=None):
    """Rank of each place on every indicator among the ``k`` places most like it; who they are is written to
    ``root``/peers (default: a new folder)."""
    path = f"{root or scratch_path(spark, 'similar_places')}/peers"
    with Workspace(spark) as ws:
        rows = ws.result(series(spark, base_dir, ALL_YEARS, survey).select("year", "geoid", "variable", "estimate"))
        found = peers.nearest_places(ws.table(peers.scaled_profiles(rows)), k)
        found.write.parquet(path)
    return peers.rank_among_peers(rows, spark.read.schema(found.schema).parquet(path))
