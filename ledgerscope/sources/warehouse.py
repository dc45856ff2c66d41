"""Reading the warehouse tables, batch or as a stream, with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerscope.sources.schemas import WAREHOUSE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a warehouse folder (one Parquet file or folder each)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    fields = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif fields[field.name] != field.dataType:
            problems.append(f"column {field.name} is {fields[field.name].simpleString()},"
                            f" expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               **options) -> DataFrame:
    """Read ``path`` and keep the declared columns in declared order.

    Only file footers are read here; the projection lets Catalyst prune every
    column a job does not use down to the scan.
    """
    df = spark.read.format(fmt).options(**options).load(path)
    check_schema(df.schema, schema, path)
    return df.select(*[f.name for f in schema.fields])


def scan_source(spark: SparkSession, source: str, schema: StructType | None = None,
                fmt: str = "parquet", **options) -> DataFrame:
    """Load a warehouse table from files or a database.

    ``fmt="jdbc"`` reads a table or query through Spark's JDBC source; pass
    ``url``, ``dbtable`` (or ``query``) and, for a parallel read,
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``.
    Connection details always come from the caller.
    """
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").options(**options)
        if "dbtable" not in options and "query" not in options:
            reader = reader.option("dbtable", source)
        df = reader.load()
        if schema is not None:
            check_schema(df.schema, schema, source)
            df = df.select(*[f.name for f in schema.fields])
        return df
    if schema is None:
        return spark.read.format(fmt).options(**options).load(source)
    return read_table(spark, source, schema, fmt, **options)


@dataclass(frozen=True)
class Warehouse:
    """The star schema as lazy DataFrames."""

    fact: DataFrame
    customers: DataFrame
    projects: DataFrame
    dates: DataFrame
    lineage: DataFrame | None = None


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(source_dir, name), WAREHOUSE_SCHEMAS[name])


def load_warehouse(spark: SparkSession, source_dir: str, with_lineage: bool = False) -> Warehouse:
    """The four star-schema tables (and the load log if asked) of ``source_dir``."""
    return Warehouse(
        fact=load_table(spark, source_dir, "fact_payment"),
        customers=load_table(spark, source_dir, "dim_customer"),
        projects=load_table(spark, source_dir, "dim_project"),
        dates=load_table(spark, source_dir, "dim_date"),
        lineage=load_table(spark, source_dir, "etl_lineage") if with_lineage else None,
    )


def _plain(name: str) -> str:
    """A column name without the marks in which source and warehouse differ."""
    return name.replace(" ", "").replace("_", "").lower().replace("quater", "quarter")


def with_warehouse_names(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns named as in a source database (``payment key``, ``_SourceCustomerKey``,
    ``First Date Of Quater``) under their declared names; others keep theirs."""
    declared = {_plain(name): name for name in schema.names}
    return df.toDF(*(declared.get(_plain(name), name) for name in df.columns))


def scan_warehouse(spark: SparkSession, sources: dict[str, str], fmt: str = "parquet", **options) -> Warehouse:
    """The star schema from tables that carry the source database's column names.

    ``sources`` gives the path, or with ``fmt="jdbc"`` the database table, of
    ``fact_payment``, ``dim_customer``, ``dim_project`` and ``dim_date``. Fails
    if a declared column is missing or has another type.
    """
    def table(name: str) -> DataFrame:
        schema = WAREHOUSE_SCHEMAS[name]
        df = with_warehouse_names(scan_source(spark, sources[name], fmt=fmt, **options), schema)
        check_schema(df.schema, schema, sources[name])
        return df.select(*schema.names)

    return Warehouse(table("fact_payment"), table("dim_customer"), table("dim_project"), table("dim_date"))


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    return _status(spark, path) is not None


def _is_file(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isFile()


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files with the declared schema.

    A table stored as one file is read through its folder with a file-name
    filter, since a streaming file source needs a folder.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
