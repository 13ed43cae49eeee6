from __future__ import annotations

import os
import tempfile

import pytest

from linework.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linework-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workdir(tmp_path) -> str:
    return str(tmp_path)


def write_bytes(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def lines_df(spark, lines: list[str]):
    """A (seq, line) frame numbering ``lines`` from 1."""
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "seq bigint, line string")


def scan_metric(spark, df, metric: str = "numFiles") -> list[int]:
    """Values of a metric on the executed plan's file scans (after an action)."""
    jvm = spark.sparkContext._jvm
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    leaves = jvm.scala.jdk.javaapi.CollectionConverters.asJava(plan.collectLeaves())
    out = []
    for node in leaves:
        m = node.metrics()
        if m.contains(metric):
            out.append(int(m.apply(metric).value()))
    return out
