"""Parquet reader for the input tables."""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from bannercast.sources.schemas import INT, LONG, SCHEMAS, TEXT, TIME, check_schema
from bannercast.storage.files import get_java_class, get_fs_and_path

# Typical Parquet footer representation of each declared type.
_PARQUET_TYPES = {
    TEXT: "binary {} (STRING)",
    INT: "int32 {}",
    LONG: "int64 {}",
    TIME: "int64 {} (TIMESTAMP(MICROS,false))",
}
# Sentinel value for each type, outside the range of normal data.
_SENTINELS = {
    TEXT: "'\U0010ffff'",
    INT: f"{1 - 2**31}",
    LONG: f"{1 - 2**63}L",
    TIME: "TIMESTAMP_NTZ '9999-12-31 23:59:59.999998'",
}


def read_parquet_table(
    spark: SparkSession, data_dir: str, table: str, strict: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or directory, with its declared schema.

    The stored schema is validated because Spark would fill a missing column with nulls. Schema
    inference triggers a job, so it runs only in strict mode or if cheaper checks are inconclusive.
    """
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    files = df._jdf.inputFiles()
    if (
        strict
        or len(files) == 0
        or not _footer_matches(spark, unquote(files[0]), table)
    ):
        check_schema(table, spark.read.parquet(path, mergeSchema=strict), strict)
    if len(files) > 1:
        for (file,) in _find_suspect_files(spark, path, table).toLocalIterator():
            check_schema(table, spark.read.parquet(unquote(file), basePath=path))
    return df.selectExpr(*SCHEMAS[table].names)


def _find_suspect_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Find files that may be missing a column, using a distributed scan.

    Missing columns default to sentinel values. For files with all columns, the column statistics
    exclude the sentinels, so only the footer is read.
    """
    sentinels = {field.name: _SENTINELS[field.dataType] for field in SCHEMAS[table]}
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
        for field in SCHEMAS[table]
    ]
    has_sentinel = " OR ".join(
        f"{name} = {sentinel}" for name, sentinel in sentinels.items()
    )
    suspect_rows = (
        spark.read.schema(StructType(fields)).parquet(path).filter(has_sentinel)
    )
    return suspect_rows.select("_metadata.file_path").distinct()


def _footer_matches(spark: SparkSession, file: str, table: str) -> bool:
    """Return whether the footer lists every declared column with its typical Parquet type."""
    fs, path = get_fs_and_path(spark, file)
    input_file = get_java_class(spark, "org.apache.parquet.hadoop.util.HadoopInputFile")
    file_reader = get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(file_reader.open(input_file.fromPath(path, fs.getConf()))) as reader:
        schema_lines = reader.getFileMetaData().getSchema().toString().splitlines()
    expected = (
        _PARQUET_TYPES[field.dataType].format(field.name) for field in SCHEMAS[table]
    )
    return all(f"  optional {field};" in schema_lines for field in expected)
