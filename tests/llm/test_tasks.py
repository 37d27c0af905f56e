"""Tests that batches are split into chunks without dropping or reordering rows."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from coursemart.llm.tasks import CHUNK_BYTES, split_batch, make_struct_udf


@pytest.mark.parametrize(
    ("sizes", "rows_by_part"),
    [
        ([], []),
        ([0, 1, 2], [3]),
        ([CHUNK_BYTES // 3 - 100] * 7, [3, 3, 1]),
        ([2 * CHUNK_BYTES] * 2, [1, 1]),
    ],
)
def test_chunks_contain_each_row_exactly_once(sizes, rows_by_part):
    texts = pa.array([b"x" * size for size in sizes], pa.binary())
    chunks = list(split_batch([pa.array(range(len(sizes)), pa.int64()), texts]))
    assert [len(chunk_texts) for _, chunk_texts in chunks] == rows_by_part
    assert [n for row_ids, _ in chunks for n in row_ids.to_pylist()] == list(
        range(len(sizes))
    )


def test_chunked_udf_results_align_with_input_rows(spark):
    length_udf = make_struct_udf(
        spark, lambda texts: [pc.binary_length(texts)], "size long"
    )
    df = spark.range(0, 4_000, 1, 1).withColumn("text", F.expr("repeat('x', id)"))
    assert df.filter(length_udf("text")["size"] == F.col("id")).count() == 4_000
