"""SQL views over Parquet files.

A view created from a DataFrame keeps its original file listing. A view defined in SQL is resolved on every query,
so it reflects changes to the underlying files and views.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.columns import quoted
from tidemark.session import create_local_df
from tidemark.sources.files import HadoopFileSystem
from tidemark.sources.scratch import materialize

logger = logging.getLogger(__name__)


def build_parquet_query(
    schema: StructType, base_path: str, subfolders: Sequence[str]
) -> str:
    """Build a query over Parquet ``subfolders`` of ``base_path``. With no subfolders, the query returns no rows."""
    if not subfolders:
        return f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema.toDDL()}>>))"
    pattern = (
        subfolders[0] if len(subfolders) == 1 else "{" + ",".join(subfolders) + "}"
    )
    return f"SELECT {', '.join(map(quoted, schema.names))} FROM parquet.{quoted(f'{base_path}/{pattern}')}"


def build_optional_path_query(
    spark: SparkSession, schema: StructType, path: str
) -> str:
    """Build a query over a Parquet path that may not exist yet.

    Spark SQL infers the schema from the files it finds, so a missing path is read together with an empty placeholder
    file that has the declared schema. The placeholder is written to the scratch directory, which must be on the same
    file system as ``path``.
    """
    fs = HadoopFileSystem(spark, path)
    if fs.exists(path):
        parent, _, name = path.rpartition("/")
        return build_parquet_query(schema, parent, [name])
    placeholder_path = materialize(create_local_df(spark, [], schema), "columns").path
    target_uri = urlsplit(fs.qualified(path))
    placeholder_uri = urlsplit(
        HadoopFileSystem(spark, placeholder_path).qualified(placeholder_path)
    )
    if target_uri[:2] != placeholder_uri[:2]:
        logger.warning(
            "%s is on another file system than the shared folder; make its view anew once it exists",
            path,
        )
        return build_parquet_query(schema, path, [])
    return build_parquet_query(
        schema,
        f"{target_uri.scheme}://{target_uri.netloc}",
        [target_uri.path[1:], placeholder_uri.path[1:]],
    )


def create_view(
    spark: SparkSession, name: str, query: str, *, temporary: bool = False
) -> None:
    """Create or replace a catalog view visible to other sessions, or a session-scoped view if ``temporary`` is set."""
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY VIEW' if temporary else 'VIEW'} {name} AS {query}"
    )
