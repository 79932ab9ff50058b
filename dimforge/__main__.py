"""Run one job and write its result.

    python -m dimforge JOB DATA_FOLDER OUTPUT_FOLDER [name=value ...]

JOB is a job function of ``dimforge.plans`` (for example
``user_activity_bits`` or ``players_cumulate_backfill``); DATA_FOLDER holds
the ``<table>.parquet`` inputs; extra ``name=value`` pairs are passed to the
job as parameters (numbers are converted).  Under spark-submit the master
comes from the submit command.
"""

from __future__ import annotations

import importlib
import pkgutil
import sys

import dimforge.plans
from dimforge.session import build_session


def find_job(name: str):
    for mod in pkgutil.iter_modules(dimforge.plans.__path__):
        module = importlib.import_module(f"dimforge.plans.{mod.name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str]) -> None:
    if len(argv) < 3:
        raise SystemExit(__doc__)
    job, data_dir, output, *params = argv
    kwargs = dict(p.split("=", 1) for p in params)
    spark = build_session(f"dimforge-{job}")
    df = find_job(job)(spark, data_dir, **{k: _value(v) for k, v in kwargs.items()})
    df.write.mode("overwrite").parquet(output)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
