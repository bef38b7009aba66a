"""SparkSession configuration and factories for command-line jobs."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The JVM won't JIT-compile larger methods, which wide feature sets would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Training runs many similar jobs, so reuse generated code and reduce Python startup time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_cluster_session() -> SparkSession:
    """Create a session whose master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("spokecast").config(map=SPARK_CONF).getOrCreate()
    )


def create_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    return (
        SparkSession.builder.appName("spokecast")
        .master(f"local[{cores}]")
        .config(map=SPARK_CONF)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(cores))
        .getOrCreate()
    )
