import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from walletscope.session import ENGINE_CONF

    builder = SparkSession.builder.master("local[*]").appName("walletscope-tests")
    for k, v in ENGINE_CONF.items():
        builder = builder.config(k, v)
    s = builder.config("spark.sql.shuffle.partitions", "8").getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    s.conf.set("spark.walletscope.warehouse", tempfile.mkdtemp(prefix="walletscope-test-wh-"))
    yield s
