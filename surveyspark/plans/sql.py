"""All SQL restatements by report name."""

from __future__ import annotations

from .areas_sql import AREA_ORACLES
from .jobs_sql import JOB_ORACLES
from .longitudinal_sql import LONGITUDINAL_ORACLES
from .person_sql import PERSON_ORACLES
from .population_sql import POPULATION_ORACLES
from .records_sql import RECORDS_ORACLES


def oracle_queries() -> dict[str, str]:
    return {**PERSON_ORACLES, **RECORDS_ORACLES, **LONGITUDINAL_ORACLES, **JOB_ORACLES,
            **POPULATION_ORACLES, **AREA_ORACLES}
