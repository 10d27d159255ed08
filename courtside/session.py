"""Session helpers: table paths and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_local_master(master: str) -> bool:
    """Whether driver and executors are one process, so that they share every folder."""
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. Where that is unset, a local session
    gets a fresh local folder; a cluster raises ``ValueError``, since its
    executors could not see files that another machine wrote locally.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        if not is_local_master(spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="courtside-")
        spark.conf.set(CHECKPOINT_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared folder for one job's output."""
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


class WorkTables:
    """Intermediate tables of one job, written to the shared folder.

    A saved table cuts the lineage, so a lost executor costs no recomputation
    of what came before it. ``drop`` removes tables that this object wrote and
    that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose = spark, purpose
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = work_dir(self.spark, self.purpose)
        df.write.mode("overwrite").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = (saved, path)
        return saved

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark._jvm
        for table_ in tables:
            _, path = self._paths.pop(id(table_))
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def keep(self, *tables: DataFrame) -> None:
        """Drop all tables that this object wrote but these."""
        kept = {id(table_) for table_ in tables}
        self.drop(*(saved for key, (saved, _) in list(self._paths.items()) if key not in kept))


def local_session(app: str = "courtside", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session configured as the tests and examples expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run its Arrow functions.

    On a cluster where the package is installed on every executor this adds
    nothing new; otherwise the package is zipped once per application and
    added with ``addPyFile``.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    build = tempfile.mkdtemp(prefix="courtside-pkg-")
    archive = shutil.make_archive(
        os.path.join(build, "courtside"), "zip", root_dir=os.path.dirname(package_dir), base_dir="courtside"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
