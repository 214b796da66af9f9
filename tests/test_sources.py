"""Write-then-read round trips of the file sources and sinks, on the sample tables."""

import json
import os
from walletscope.sources import read_table
from walletscope.sources.tables import MissingColumnsError, conform
from walletscope.sources.schemas import SCHEMAS


def test_missing_column_fails_on_entry(spark):
    df = spark.createDataFrame([("a",)], "transaction_id string")
    try:
        conform(df, SCHEMAS["payment_legs"], "payment_legs")
    except MissingColumnsError as e:
        assert "entity_id" in str(e)
    else:
        raise AssertionError("missing columns were accepted")
    assert os.environ["TEST_DATA_DIR"]
