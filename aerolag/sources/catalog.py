"""Read, write and register tables in the Spark catalog."""

from pyspark.sql import DataFrame

from aerolag.sources import files
from aerolag.workspace import Workspace

_FILE_FORMATS = ("parquet", "orc")


def replace_table(workspace: Workspace, table: str, df: DataFrame) -> str:
    """Create or replace a table in the workspace's namespace, and return its qualified name.

    For plain file formats, the data is written to a new version directory and the table location is updated
    only after the commit, so a failed write leaves the existing table intact.
    """
    qualified_name = _ensure_qualified_name(workspace, table)
    if workspace.table_format in _FILE_FORMATS:
        versions = _versions(workspace, table)
        version = versions.commit(
            df.write.format(workspace.table_format).mode("overwrite").save
        )
        _set_table_location(workspace, qualified_name, versions.path(version))
    else:
        df.writeTo(qualified_name).using(workspace.table_format).createOrReplace()
    return qualified_name


def read_table(workspace: Workspace, qualified_name: str) -> DataFrame:
    """Read a table by its qualified name.

    Without a metastore, the catalog only reflects changes made by this process, so tables in the workspace's
    namespace are first pointed at their latest committed version.
    """
    namespace, _, table = qualified_name.rpartition(".")
    if namespace == workspace.namespace and (
        latest_path := _versions(workspace, table).latest()
    ):
        _set_table_location(
            workspace, _ensure_qualified_name(workspace, table), latest_path
        )
    return workspace.spark.table(qualified_name)


def register_table(workspace: Workspace, table: str, path: str) -> str:
    """Register existing Parquet files as an external table, and return its qualified name."""
    qualified_name = _ensure_qualified_name(workspace, table)
    workspace.spark.catalog.createTable(
        qualified_name, files.qualify_path(workspace.spark, path), source="parquet"
    )
    return qualified_name


def _versions(workspace: Workspace, table: str) -> files.FolderSeries:
    return files.FolderSeries(workspace.spark, workspace.path("catalog", table))


def _set_table_location(workspace: Workspace, qualified_name: str, path: str) -> None:
    spark = workspace.spark
    sql_args = {"name": qualified_name, "location": files.qualify_path(spark, path)}
    if spark.catalog.tableExists(qualified_name):
        if (
            spark.table(qualified_name).dtypes
            == spark.read.load(path, workspace.table_format).dtypes
        ):
            spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", sql_args)
            return
        spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)
    spark.catalog.createTable(
        qualified_name, sql_args["location"], source=workspace.table_format
    )


def _ensure_qualified_name(workspace: Workspace, table: str) -> str:
    """Create the namespace if it does not exist, and return the table's qualified name."""
    statement = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace)"
    sql_args = {"namespace": workspace.namespace}
    if workspace.table_format in _FILE_FORMATS:
        statement += " LOCATION :location"
        sql_args["location"] = files.qualify_path(
            workspace.spark, workspace.path("catalog")
        )
    workspace.spark.sql(statement, sql_args)
    return f"{workspace.namespace}.{table}"
