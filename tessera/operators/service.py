"""Score documents with a remote sentiment service.

``score_with_service`` sends every document of a table to a scoring client
that the caller supplies, one request per document, from the executors: each
task builds its client once (connection reuse) and scores its partition's
rows batch by batch over Arrow. A document the service cannot score gets
NULLs and an ``error`` text instead of failing the job, so one bad request
does not stop a large run. NULL text is not sent and gives NULLs.

A client is any object with ``analyze(text) -> (score, magnitude)``; the
factory must be picklable (it is shipped to the executors).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SCORE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def score_with_service(docs: DataFrame, client_factory: Callable[[], object],
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, magnitude, error)`` for every document."""
    arrow_schema = to_arrow_schema(SCORE_SCHEMA)

    def run(batches: Iterable) -> Iterator:
        client = client_factory()
        for batch in batches:
            ids = batch.column(id_col).to_pylist()
            texts = batch.column(text_col).to_pylist()
            scores, mags, errors = [], [], []
            for text in texts:
                if text is None:
                    scores.append(None), mags.append(None), errors.append(None)
                    continue
                try:
                    score, magnitude = client.analyze(text)
                    scores.append(float(score)), mags.append(float(magnitude)), errors.append(None)
                except Exception as exc:
                    scores.append(None), mags.append(None), errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(scores, pa.float64()),
                 pa.array(mags, pa.float64()), pa.array(errors, pa.string())], schema=arrow_schema)

    return docs.select(id_col, text_col).mapInArrow(run, SCORE_SCHEMA)
