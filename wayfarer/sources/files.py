"""Headed text tables and layer exports.

Published tables are comma-separated text with a header line. Fields holding a
comma or quote are quoted with doubled inner quotes, and surrounding blanks are
kept, so any CSV reader gets the values back. As in every headed text table,
an empty text and a missing value both read back as null. Spark writes a
folder of part files at the given path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from wayfarer.sources.tables import conform


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` with a header, overwriting anything at ``path``."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed text table; with ``schema``, columns are typed by name."""
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("inferSchema", False).csv(path))
    return conform(df, schema) if schema is not None else df


def without_vectors(df: DataFrame) -> DataFrame:
    """Drop columns a text table cannot hold (vectors, arrays, maps, structs)."""
    keep = [f.name for f in df.schema.fields
            if f.dataType.typeName() not in ("vector", "array", "map", "struct", "udt")
            and not f.dataType.typeName().endswith("udt")]
    return df.select(*[F.col(f"`{c}`") for c in keep])


@dataclass(frozen=True)
class ExportStatus:
    table_name: str
    path: str
    rows: int | None
    ok: bool
    error: str | None


def export_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> list[ExportStatus]:
    """Write each table to ``<folder>/<name>``; a failed table does not stop the rest.

    Row counts are observed while writing, so each table is computed once.
    """
    from pyspark.sql import Observation

    statuses = []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        observation = Observation(f"export_{name}")
        try:
            observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
            if fmt == "csv":
                write_csv(observed, path)
            else:
                observed.write.mode("overwrite").format(fmt).save(path)
            statuses.append(ExportStatus(name, path, int(observation.get["rows"]), True, None))
        except Exception as exc:
            statuses.append(ExportStatus(name, path, None, False, f"{type(exc).__name__}: {exc}"[:500]))
    return statuses
