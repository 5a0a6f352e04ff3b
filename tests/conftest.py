import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("corpus_lines", "corpus_deliveries", "customer_lines", "order_lines", "number_lines")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="linetally-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linetally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def line_table(spark, lines, source_file="input/test.txt", landed=None):
    """A line table built from Python strings, one row per line, in order."""
    import datetime

    base = landed or datetime.datetime(2024, 3, 1, 12, 0, 0)
    rows = [
        (i + 1, source_file, i + 1, text, base + datetime.timedelta(seconds=i))
        for i, text in enumerate(lines)
    ]
    schema = "line_id bigint, source_file string, line_no bigint, line string, landed_at timestamp"
    return spark.createDataFrame(rows, schema)
