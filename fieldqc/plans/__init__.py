"""Jobs over a folder of survey tables; each takes ``(spark, folder)``.

Reference SQL for a job, where its result can be stated in SQL, lives in
``plans/sql/<job>.sql`` and is used by the tests to check the job.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


JOB_MODULES = ("timing", "ingest", "checks", "cleaning", "repairs", "spatial", "extracts", "runs", "stream",)


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    import importlib

    for mod in JOB_MODULES:
        m = importlib.import_module(f"fieldqc.plans.{mod}")
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)
