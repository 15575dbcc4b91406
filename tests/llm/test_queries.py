"""Run every query on edge-case and empty tables, comparing against its reference SQL where available."""

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakesmelt.llm import queries
from tests.comparison import assert_matches_sql, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.sessions import watching_writes

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
QUERIES_WITHOUT_PYTHON_UDFS = ("secret_findings", "document_shards")


def write_tables(folder, like, **tables):
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module", params=["odd", "empty"])
def corpus_dir(request, tmp_path_factory, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60),
        f"{generate_text(2, 9)} {generate_text(1, 30).upper()}",
        f"{generate_text(1, 25)} end",
        "la " * 50,
    ]
    vectors = [
        [0.5, -0.25],
        None,
        [0.5, None],
        [float("nan"), 1.0],
        [0.5, -0.25],
        [0.0, 0.0],
        [-1.0, 0.01],
    ]
    tables = {
        "documents": [
            (doc_id - 3, text, ("en", "de", None)[doc_id % 3])
            for doc_id, text in enumerate(texts)
        ],
        "benchmark": [
            (10, generate_text(1, 12)),
            (9, generate_text(1, 10)),
            (3, "Two, words!"),
            (4, None),
            (5, "?"),
        ],
        "embeddings": [(10 * i, vector) for i, vector in enumerate(vectors)],
    }
    tables = tables if request.param == "odd" else dict.fromkeys(tables, ())
    return write_tables(tmp_path_factory.mktemp(request.param), small_dir, **tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_preserves_documents_and_matches_reference_sql(spark, corpus_dir, name):
    written_dfs = []
    with watching_writes(written_dfs.append):
        result = QUERIES[name](spark, corpus_dir)
    if reference_sql := getattr(queries, f"{name.upper()}_SQL", None):
        assert_matches_sql(result, reference_sql, corpus_dir)
    else:
        ids = pq.read_table(f"{corpus_dir}/documents.parquet")["doc_id"].to_pylist()
        assert sorted(row.doc_id for row in result.collect()) == ids
    if name in QUERIES_WITHOUT_PYTHON_UDFS:
        plans = " ".join(map(physical_plan, [*written_dfs, result]))
        assert not [
            operator
            for operator in ("EvalPython", "InArrow", "InPandas")
            if operator in plans
        ]
