"""A materialised master per input snapshot, shared by the report jobs of a session or cluster.

Reports read the cleaned master; recomputing it inside every report (and inside every
branch of one report) would repeat the whole cleaning.  The master is instead written once
as Parquet partitioned by Year under the shared folder, in a directory named by a digest
of every input file's path, size and modification time, and later reports scan that
table (column-pruned, Year-partition-pruned).  New or changed input files give a new
digest, and so does a change of the library's code, so a stale master is never read.
"""

from __future__ import annotations

import hashlib
import pathlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.session import shared_path


def code_digest() -> str:
    """Digest of the library's own source, so a master built by other code is never reused."""
    root = pathlib.Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for f in sorted(root.rglob("*.py")):
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


def snapshot_digest(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the path, size and modification time of every file under ``paths``; no file's content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha1(repr(tuple(files.agg(F.count("*"), F.sum(each)).first())).encode()).hexdigest()[:20]


def inputs_key(spark: SparkSession, paths: list[str]) -> str:
    """A name for what the library in its present state makes of the files under ``paths``."""
    return f"{code_digest()}-{snapshot_digest(spark, paths)}"


def materialized(spark: SparkSession, name: str, inputs: list[str], build, schema: StructType) -> DataFrame:
    """Read table ``name`` (of ``schema``, partitioned by Year) for this input snapshot.

    It is built and written first if absent; an empty table reads back empty, not unreadable.
    """
    folder = shared_path(spark, "materialized", name, inputs_key(spark, inputs))
    # Each build has a folder of its own, so sessions that build at the same time don't disturb one another.
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    finished = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    if finished:
        target = finished[0].getPath().getParent().toString()
    else:
        target = f"{folder}/{uuid.uuid4().hex}"
        build().write.partitionBy("Year").parquet(target)
    return spark.read.schema(schema).parquet(target).select(*schema.names)
