import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, make_edge_case_rows
from tillhouse.operators.frames import literal_frame


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    corpus_path = tmp_path_factory.mktemp("odd-corpus")
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, None, 1),
        (3, 0, None),
        (None, 1, 1),
        (8, 0, 0),
        (8, 1, 1),
        (404, 1, 1),
    ]
    labels = literal_frame(spark, labels, "doc_id bigint, quality int, toxic int")
    pq.write_table(
        documents(spark, make_edge_case_rows()).toArrow(),
        corpus_path / "documents.parquet",
    )
    pq.write_table(labels.toArrow(), corpus_path / "labels.parquet")
    return str(corpus_path)


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
