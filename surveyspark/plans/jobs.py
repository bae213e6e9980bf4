"""Reports over the quarterly job records below ``base_dir``."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..operators import careers, jobs
from ..session import Workspace, scratch_path
from ..sources.tables import current_jobs, read_table


def commuting_flows(spark, base_dir):
    """Where residents of each area work and where its workers live, from a written table of all flows."""
    with Workspace(spark) as ws:
        return jobs.commuting_flows(ws.result(jobs.origin_destination(current_jobs(spark, base_dir))))


def job_to_job_flows(spark, base_dir):
    """Moves between employers from one quarter to the next."""
    return jobs.job_to_job_flows(current_jobs(spark, base_dir, together=["worker_id"]))


def establishment_dynamics(spark, base_dir):
    """Establishments by industry and size, and the trend of each industry."""
    return jobs.establishment_dynamics(current_jobs(spark, base_dir))


def workforce_indicators(spark, base_dir):
    """Quarterly workforce indicators by state."""
    return jobs.workforce_indicators(current_jobs(spark, base_dir, together=["worker_id", "employer_id"]))


def jobless_spells(spark, base_dir):
    """How long workers stay without a job, by the industry they left."""
    last = read_table(spark, base_dir, "job_records").agg(F.max(F.col("year") * 4 + F.col("quarter") - 1)).first()[0]
    return careers.jobless_spells(current_jobs(spark, base_dir, together=["worker_id"]), last or 0)


def new_hire_earnings(spark, base_dir):
    """Starting pay of new hires by where they come from."""
    return careers.new_hire_earnings(current_jobs(spark, base_dir, together=["worker_id"]))


def commuting_regions(spark, base_dir, root=None):
    """Economic region of every area and year; the jobs that regions share are written to ``root``/shared_jobs
    (default: a new folder)."""
    with Workspace(spark) as ws:
        flows = ws.table(careers.yearly_flows(current_jobs(spark, base_dir)))
        regions = ws.result(careers.commuting_regions(flows))
        careers.region_flows(flows, regions).write.parquet(f"{root or scratch_path(spark, 'regions')}/shared_jobs")
        return regions
