"""Session helpers: a tuned local session and a shared work folder.

Jobs that write (the upsert, the archive, the registry, streaming state) need
a folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never invented.  Only
a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "ticklens") -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC time."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        # One BLAS thread per Python worker: grouped numeric tasks already run
        # one per core, and nested BLAS threads would oversubscribe it.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def recommended_conf(total_cores: int, partition_bytes: str = "256m") -> dict[str, str]:
    """Settings for large clusters: adaptive execution sizes shuffles at run time.

    The initial shuffle partition count is high (four per core) and adaptive
    execution coalesces small ones towards ``partition_bytes`` and splits
    skewed ones, so a partition fits in executor memory at any input size.
    Scans split files into ``partition_bytes`` pieces.  Broadcasts are left to
    adaptive execution, which chooses them from measured sizes only.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(200, 4 * int(total_cores))),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        "spark.executorEnv.OMP_NUM_THREADS": "1",
        "spark.executorEnv.MKL_NUM_THREADS": "1",
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without ``spark.checkpoint.dir`` gets a fresh folder under
    the system temporary directory; a cluster session must name one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="ticklens-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under the shared checkpoint folder for one run; writing to it creates it."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/ticklens-{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Operators that run Python on executors (grouped pandas functions) call this
    first.  The package is zipped in memory once per application, written
    under the shared checkpoint folder and added with ``addPyFile``, which
    copies it to every executor; where the package is already installed on
    the executors this is harmless.
    """
    import hashlib
    import io
    import zipfile
    from pathlib import Path

    from ticklens.sources import fs

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(root.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                archive.write(path, Path("ticklens") / path.relative_to(root))
    data = buffer.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    target = f"{checkpoint_root(spark).rstrip('/')}/ticklens-package-{app}-{digest}.zip"
    fs.write_bytes(spark, target, data)
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
