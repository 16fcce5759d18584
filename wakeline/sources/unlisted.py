"""Read CSV files by explicit path when Spark's file listing would hide them or fail on them.

Only the listing rejects these names, so this module plans the input splits and passes them to Spark's CSV reader,
which opens them in its tasks on any file system. PySpark has no public API for this, so JVM classes are used directly.
"""

from collections.abc import Mapping

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.sources.files import FileSystem


def read_unlisted_csv(
    spark: SparkSession,
    root: str,
    paths: list[str],
    schema: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Read the CSV files at ``paths`` under ``root``, appending a ``file_path`` column with each path as given."""
    jsession = spark._jsparkSession
    utils = spark._jvm.PythonUtils
    data_schema, path_schema, full_schema = (
        jsession.parseDataType(StructType.fromDDL(ddl).json())
        for ddl in (schema, "file_path string", f"{schema}, file_path string")
    )
    conf = jsession.sessionState().newHadoopConf()
    if any(":" in path.rpartition("/")[2] for path in paths):
        # Hadoop cannot build the checksum path for a local file whose name contains a colon.
        conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        conf.set("fs.file.impl.disable.cache", "true")

    joptions = utils.toScalaMap(dict(options))
    empty = utils.toSeq([])
    csv = _get_spark_class(spark, "sql.execution.datasources.csv.CSVFileFormat")()
    reader = csv.buildReaderWithPartitionValues(
        jsession, data_schema, path_schema, data_schema, empty, joptions, conf
    )
    scan_opts = _get_spark_class(spark, "sql.catalyst.FileSourceOptions")(joptions)
    scan_rdd = _get_spark_class(spark, "sql.execution.datasources.FileScanRDD")(
        jsession,
        reader,
        _plan_file_partitions(spark, root, paths),
        full_schema,
        empty,
        utils.toScalaMap({}),
        scan_opts,
    )
    return DataFrame(
        jsession.internalCreateDataFrame(scan_rdd, full_schema, False), spark
    )


def _plan_file_partitions(
    spark: SparkSession, root: str, paths: list[str]
) -> JavaObject:
    """Plan the input splits for each task. As in any file scan, large files are split and small ones share a task."""
    jsession = spark._jsparkSession
    utils = spark._jvm.PythonUtils
    fs = FileSystem(spark, root)
    statuses = {path: fs.status(f"{root}/{path}") for path in paths}
    conf = jsession.sessionState().conf()
    open_cost = conf.filesOpenCostInBytes()
    bytes_per_core = (
        sum(s.getLen() + open_cost for s in statuses.values())
        // spark.sparkContext.defaultParallelism
    )
    split_bytes = min(conf.filesMaxPartitionBytes(), max(1, open_cost, bytes_per_core))

    to_internal_row = _get_spark_class(spark, "sql.catalyst.InternalRow").fromSeq
    to_utf8_string = _get_spark_class(spark, "unsafe.types.UTF8String").fromString
    to_spark_path = _get_spark_class(spark, "paths.SparkPath").fromFileStatus
    make_split = _get_spark_class(spark, "sql.execution.datasources.PartitionedFile")
    no_hosts = spark.sparkContext._gateway.new_array(spark._jvm.java.lang.String, 0)
    no_metadata = utils.toScalaMap({})
    splits = []
    for path, status in statuses.items():
        path_row, spark_path = to_internal_row(
            utils.toSeq([to_utf8_string(path)])
        ), to_spark_path(status)
        size, mtime = status.getLen(), status.getModificationTime()
        splits += [
            make_split(
                path_row,
                spark_path,
                start,
                min(split_bytes, size - start),
                no_hosts,
                mtime,
                size,
                no_metadata,
            )
            for start in range(0, size, split_bytes)
        ]
    file_partition_class = _get_spark_class(
        spark, "sql.execution.datasources.FilePartition"
    )
    return file_partition_class.getFilePartitions(
        jsession, utils.toSeq(splits), split_bytes
    )


def _get_spark_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.spark.{name}")
