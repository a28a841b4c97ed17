import math
import random

import pyarrow.parquet as pq
import pytest
from sparkmine.plans import text, text_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(text.similar_files(spark, data_dir), data_dir, text_sql.SIMILAR_FILES_SQL)
