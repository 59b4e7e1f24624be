"""Helpers shared by the packaged jobs: run ids, output folders, materialized tables."""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from pyspark.sql import SparkSession

from wayfarer.session import materialize, output_root

__all__ = ["default_run_id", "materialize", "resolve_out_dir", "sql_text"]


def default_run_id() -> str:
    """The UTC start time of the run to the microsecond, e.g. ``20240501T150000123456Z``."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def resolve_out_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir`` when given, else a per-job folder under the shared output root."""
    return out_dir.rstrip("/") if out_dir else f"{output_root(spark).rstrip('/')}/{job}"


def sql_text(name: str) -> str:
    """Reference SQL kept beside the job code, by file stem."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text()
