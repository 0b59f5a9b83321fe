"""Tables whose column metadata travels with the data.

Spark keeps ``StructField.metadata`` in the Parquet footer, so a table written
with annotated columns comes back with the same annotations.  The catalog rows
are also written beside the data as JSON, for tools that read metadata only.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog fields attached to each column of an annotated table.
ANNOTATION_FIELDS = ["description", "semantic_type", "purpose", "unit", "categories", "business_meaning"]


def annotate(df: DataFrame, annotations: dict[str, dict]) -> DataFrame:
    """Attach ``annotations[column]`` as metadata to each column that has one."""
    cols = []
    for name in df.columns:
        meta = annotations.get(name)
        c = F.col(f"`{name}`")
        cols.append(c.alias(name, metadata=meta) if meta is not None else c)
    return df.select(*cols)


def catalog_annotations(catalog_rows: list) -> dict[str, dict]:
    """Metadata dictionaries keyed by column name from catalog rows."""
    out = {}
    for r in catalog_rows:
        d = r.asDict()
        out[d["column_name"]] = {k: d.get(k) for k in ANNOTATION_FIELDS}
    return out


def write_annotated(df: DataFrame, catalog: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` at ``path/data`` with catalog metadata, and the catalog at ``path/catalog``."""
    rows = catalog.collect()
    annotated = annotate(df, catalog_annotations(rows))
    writer = annotated.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/data")
    catalog.write.mode("overwrite").json(f"{path}/catalog")


def read_annotated(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read back the data (with its column metadata) and the catalog written beside it."""
    return spark.read.parquet(f"{path}/data"), spark.read.json(f"{path}/catalog")


def column_metadata(df: DataFrame) -> list[tuple[str, dict]]:
    """(column, metadata) for every column of ``df`` that carries metadata."""
    return [(f.name, json.loads(json.dumps(f.metadata))) for f in df.schema.fields if f.metadata]
