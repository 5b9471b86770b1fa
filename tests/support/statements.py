"""Registry of jobs whose full output is defined by a reference SQL query."""

from importlib import import_module
from importlib.util import find_spec

from commentlens.jobs import JOBS


def _find_reference_sql(job_name: str, module: str) -> str | None:
    """Look up a job's SQL by its uppercased name in the sibling ``<module>_sql`` module, or return None."""
    return (
        getattr(import_module(f"{module}_sql"), job_name.upper(), None)
        if find_spec(f"{module}_sql")
        else None
    )


JOBS_WITH_SQL = {
    name: (job, sql)
    for name, job in JOBS.items()
    if (sql := _find_reference_sql(name, job.__module__))
}
