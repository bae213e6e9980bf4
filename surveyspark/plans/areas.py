"""Reports that compare survey areas, from the landed tables below ``base_dir``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import areas, jobs
from ..session import scratch_path
from ..sources.tables import current_households, current_jobs, current_persons, read_table


def area_income_inequality(spark, base_dir):
    """How unequally household income is distributed in each area and state."""
    return areas.area_income_inequality(current_households(spark, base_dir, [*areas.AREA, "np", "wgtp", "hincp"]))


def industry_specialization(spark, base_dir):
    """What each area specialises in, and where its job growth comes from."""
    return areas.industry_specialization(current_jobs(spark, base_dir))


def area_master_dataset(spark, base_dir, path: str | None = None):
    """Key indicators of every area and year from person, household and job records, written to ``path`` (default: a
    new folder). An existing table there is never replaced."""
    flows = jobs.origin_destination(current_jobs(spark, base_dir))
    quarters = read_table(spark, base_dir, "job_records").groupBy("year").agg(F.count_distinct("quarter").alias("quarters"))
    parts = [
        areas.person_indicators(current_persons(spark, base_dir, [*areas.AREA, "pwgtp", "agep", "schl"])),
        areas.household_indicators(current_households(spark, base_dir, [*areas.AREA, "np", "wgtp", "hincp", "ten", "valp"])),
        areas.job_indicators(flows, quarters)]
    master = areas.compare_areas(reduce(DataFrame.unionByName, parts), read_table(spark, base_dir, "area_catalog"))
    path = path or scratch_path(spark, "area_master")
    master.write.parquet(path)
    return spark.read.schema(master.schema).parquet(path)
