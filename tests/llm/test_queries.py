"""Test the built-in queries and the corpus pipeline on sample tables, edge-case rows and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from daybook.definitions import definition
from daybook.llm import queries
from daybook.llm.corpus import read_corpus_table
from daybook.llm.steps import store
from tests.llm.made_up import random_text
from tests.support import to_multiset

TABLES = ("documents", "benchmark", "labels")
RULE_BASED_QUERIES = (
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.near_duplicates,
)
MODEL_BASED_QUERIES = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.document_languages,
)
OTHER_QUERIES = (
    queries.sequence_packing,
    queries.token_matrices,
    queries.balanced_shards,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def no_rows(small_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-documents")
    for table in TABLES:
        pq.write_table(
            pq.read_table(f"{small_folder}/{table}.parquet")[:0],
            folder / f"{table}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, medium_folder, no_rows):
    """Yield a result lookup by query and folder. Queries run concurrently, since each leaves most cores idle."""
    cases = [
        (query, medium_folder) for query in RULE_BASED_QUERIES + MODEL_BASED_QUERIES
    ]
    cases += [
        (query, no_rows)
        for query in reversed(RULE_BASED_QUERIES + MODEL_BASED_QUERIES + OTHER_QUERIES)
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            case: pool.submit(
                lambda query, folder: query(spark, folder).toArrow(), *case
            )
            for case in cases
        }
        yield lambda query, folder=medium_folder: futures[query, folder].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def duck(medium_folder):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{medium_folder}/{table}.parquet").create_view(
                table
            )
        yield connection


@pytest.mark.parametrize("query", RULE_BASED_QUERIES)
def test_query_matches_reference_sql(results, duck, query):
    actual = duck.from_arrow(results(query))
    expected = duck.sql(definition(query.__name__))
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert to_multiset(actual.fetchall()) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    ("query", "among", "right", "at_least"),
    [
        (queries.quality_verdicts, "quality = 1 AND NOT base_failed", "kept", 0.99),
        (queries.quality_verdicts, "quality = 0 AND NOT base_failed", "NOT kept", 0.9),
        (queries.quality_scores, "held_out AND quality = 1", "predicted = 1", 0.97),
        (queries.quality_scores, "held_out AND quality = 0", "predicted = 0", 0.9),
        (queries.language_model_scores, "held_out", "score > base_score", 0.9),
        (queries.document_languages, "held_out", "lang_pred = lang", 0.98),
    ],
)
def test_models_generalize_with_minimum_accuracy(
    results, duck, query, among, right, at_least
):
    duck.register("result", results(query))
    predictions = duck.sql(
        "SELECT * FROM result JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)"
    )
    assert len(predictions) == len(duck.table("documents"))
    assert (
        predictions.filter(among).aggregate(f"avg(({right})::INT)").fetchall()[0][0]
        >= at_least
    )


@pytest.mark.parametrize(
    "query", RULE_BASED_QUERIES + MODEL_BASED_QUERIES + OTHER_QUERIES
)
def test_empty_input_returns_no_rows(results, no_rows, query):
    assert results(query, no_rows).num_rows == 0


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(14)
    texts, question = dict(
        enumerate(random_text(rng, 100) for _ in range(60))
    ), random_text(rng, 20)
    unique_text = random_text(rng, 80)
    # Inject defects for each stage to handle, in pipeline order.
    texts |= {
        60: None,
        61: random_text(rng, 100).upper(),
        62: f"{texts[0]} again",
        63: f"{unique_text} {texts[1]}",
    }
    texts |= {64: f"{question} {random_text(rng, 80)}", None: random_text(rng, 100)}
    rows = [
        {"doc_id": key, "text": text, "lang": "en", "source": None, "n_chars": 0}
        for key, text in texts.items()
    ]
    schema = pa.Table.from_pylist(
        [rows[0] | {"source": "web", "row": "a clashing name"}]
    ).schema
    pq.write_table(
        pa.Table.from_pylist(rows + rows[2:3], schema), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )

    docs, dropped_ids = read_corpus_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs, str(tmp_path))).frame
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in to_multiset(docs.select("doc_id"))
                - to_multiset(output_df.select("doc_id"))
            }
        )
        docs = output_df
    assert dropped_ids == [{60, 61}, {2, 62}, set(), {64}]
    assert docs.filter("doc_id = 63").select("text", "n_chars").first() == (
        unique_text,
        len(unique_text),
    )
    pieces = corpus_pipeline.packing(spark, docs, str(tmp_path))
    assert to_multiset(pieces.select("doc_id")) == to_multiset(docs.select("doc_id"))
