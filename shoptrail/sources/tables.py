"""Table readers and writers, including the date-partitioned layout used for actions.

A table is `<data_dir>/<name>.parquet`: a single file or an optionally partitioned folder. For batch
jobs, a `data_dir` of `catalog:<database>` refers to tables in the Spark catalog instead.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.frames import ObservedCount
from shoptrail.sources import files
from shoptrail.sources.schemas import INPUT_TABLES, to_ddl

_CATALOG_PREFIX = "catalog:"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def is_catalog(data_dir: str) -> bool:
    return str(data_dir).startswith(_CATALOG_PREFIX)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference from the file footers."""
    columns = INPUT_TABLES[name]
    if is_catalog(data_dir):
        table = spark.table(f"{data_dir.removeprefix(_CATALOG_PREFIX)}.{name}")
        return table.selectExpr(
            *[
                f"cast({column} as {dtype}) as {column}"
                for column, dtype in columns.items()
            ]
        )
    return (
        spark.read.schema(to_ddl(columns))
        .parquet(table_path(data_dir, name))
        .selectExpr(*columns)
    )


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw action log, including duplicates."""
    return read_table(spark, data_dir, "user_visit_action")


def read_users(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Read `user_id` and the given attributes for each user, dropping the export's duplicate rows."""
    return (
        read_table(spark, data_dir, "user_info")
        .select("user_id", *attributes)
        .distinct()
    )


def register_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register the named input tables as temporary views. Defaults to all input tables."""
    for name in names or INPUT_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def read_parquet_or_empty(path: str, template_df: DataFrame) -> DataFrame:
    """Read Parquet with the schema of `template_df`, returning an empty DataFrame if `path` does not exist."""
    spark = template_df.sparkSession
    paths = [path] if files.exists(spark, path) else []
    return (
        spark.read.schema(template_df.schema)
        .parquet(*paths)
        .select(*template_df.columns)
    )


def overwrite_table(
    rows: DataFrame, path: str, *partition_by: str, total: ObservedCount | None = None
) -> DataFrame:
    """Overwrite the entire table at `path` with `rows` and return the stored table.

    If given, `total` is observed during the write, which avoids a second scan.
    """
    rebalanced_df = _repartition_for_write(rows, partition_by)
    writer = (total.watch(rebalanced_df) if total else rebalanced_df).write.mode(
        "overwrite"
    )
    writer.options(
        partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS
    ).partitionBy(*partition_by).parquet(path)
    return read_parquet_or_empty(path, rows)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def rewrite_partitions(
    rows: DataFrame, path: str, column: str, days: Collection[str | None]
) -> None:
    """Overwrite only the partitions for `days` with the matching `rows`, emptying any that have no match."""
    spark = rows.sparkSession
    folders = [f"{path}/{column}={day or _NULL_PARTITION}" for day in days]
    files_before_write = {
        folder: files.list_folder(spark, folder) for folder in folders
    }
    replace_partitions(
        _repartition_for_write(rows.filter(isin_null_safe(column, days)), [column]),
        path,
        column,
    )
    # Dynamic overwrite skips partitions with no incoming rows, so clear their stale data explicitly.
    for folder, file_names in files_before_write.items():
        if file_names and files.list_folder(spark, folder) == file_names:
            rows.drop(column).limit(0).write.mode("overwrite").parquet(folder)


def isin_null_safe(column: str, values: Collection) -> Column:
    """Build an `isin` predicate that also matches nulls when `values` contains None."""
    return F.col(column).isin(list(values)) | (F.isnull(column) & F.lit(None in values))


def append_new_rows(
    rows: DataFrame, path: str, key_columns: list[str], *partition_by: str
) -> DataFrame:
    """Append rows whose unique key is not already in the table at `path`, and return the stored table."""
    new_rows = (
        rows.join(read_parquet_or_empty(path, rows), key_columns, "left_anti")
        if files.exists(rows.sparkSession, path)
        else rows
    )
    _repartition_for_write(new_rows, partition_by).write.mode("append").partitionBy(
        *partition_by
    ).parquet(path)
    return read_parquet_or_empty(path, rows)


def encode_date_partition(actions: DataFrame) -> DataFrame:
    """Prepare actions for a table partitioned by `date`.

    Not every string is a safe partition value: empty strings read back as null and long ones are rejected.
    Values not formatted as YYYY-MM-DD go to the null partition and are preserved in `odd_date`.
    """
    is_well_formed = F.col("date").rlike(_DATE_PATTERN)
    return actions.withColumns(
        {
            "odd_date": F.when(~is_well_formed, F.col("date")),
            "date": F.when(is_well_formed, F.col("date")),
        }
    )


def decode_date_partition(df: DataFrame) -> DataFrame:
    """Restore the original `date` column, reversing `encode_date_partition`."""
    return df.withColumn("date", F.coalesce("date", "odd_date")).drop("odd_date")


def _repartition_for_write(rows: DataFrame, partition_by: Collection[str]) -> DataFrame:
    """Rebalance by the partition columns so that tasks do not each write a small file to every partition."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows
