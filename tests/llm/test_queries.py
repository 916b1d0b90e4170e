"""Tests for the LLM queries on sample and empty tables, and for each pipeline stage."""

import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EMBEDDING_SCHEMA,
    LABEL_SCHEMA,
    split_on_ascii_whitespace,
    documents,
    generate_random_words,
)
from tests.llm.test_passages import brute_force_exact_duplicate_words
from tests.llm.test_personal_data import standard_forms
from tests.llm.test_secret_scan import known_forms
from tests.llm.test_simhash import plain_fingerprint
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.operators.parallel import map_parallel
from tillhouse.sources.scratch import materialize

# Expected leading columns of each query's output schema.
EXPECTED_SCHEMAS = {
    queries.search_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.scan_secrets: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.mix_sources: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.group_near_copies: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.score_toxicity: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.count_word_pieces: "doc_id:bigint,n_tokens:bigint,n_words:bigint,n_unknown:bigint",
    queries.group_near_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.cut_repeated_passages: "doc_id:bigint,has_repeats:boolean,removed_words:bigint",
    queries.scan_personal_data: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
        "base_sha256:string,spans:string"
    ),
    queries.round_trip_byte_pairs: (
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string"
    ),
    corpus_pipeline.run: "doc_id:bigint,source:string,ids:array<int>,n_tokens:bigint",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_data) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_data}/documents.parquet"), "doc_id", "text"
        )
    )


def test_empty_tables_return_no_rows_with_expected_schema(spark, tmp_path: Path):
    for name, schema in (
        ("documents", DOCUMENT_SCHEMA),
        ("labels", LABEL_SCHEMA),
        ("embeddings", EMBEDDING_SCHEMA),
    ):
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    def check_query(query) -> None:
        result_df = query(spark, str(tmp_path))
        assert result_df.schema.simpleString().startswith(
            f"struct<{EXPECTED_SCHEMAS[query]}"
        )
        assert result_df.collect() == []

    map_parallel(spark, check_query, EXPECTED_SCHEMAS)


@pytest.mark.parametrize(
    ("query", "search"),
    [(queries.scan_secrets, known_forms), (queries.scan_personal_data, standard_forms)],
)
def test_span_counts_and_digests_match_reference_search(
    spark, sample_data, texts, query, search
):
    rows = query(spark, sample_data).toArrow().to_pylist()
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        spans = search(texts[row["doc_id"]])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialized))
        assert set(serialized) <= set(row["spans"].split(",")) and bool(
            serialized
        ) == bool(row["spans"])
        counts = Counter(
            {name[2:]: value for name, value in row.items() if name.startswith("n_")}
        )
        assert counts == Counter(kind for kind, _, _ in spans)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, sample_data, texts):
    actual = dict(
        collect_sorted_rows(
            queries.group_near_copies(spark, sample_data), "doc_id", "fingerprint"
        )
    )
    assert actual == {
        doc_id: f"{plain_fingerprint(text):016x}" for doc_id, text in texts.items()
    }


def test_token_digests_match_reference_tokenizer(spark, sample_data, texts):
    reference = Tokenizer.from_file(queries.vocabulary_path(queries.BYTE_PAIR_FILE))
    encodings = reference.encode_batch(list(texts.values()), add_special_tokens=False)
    assert collect_sorted_rows(queries.round_trip_byte_pairs(spark, sample_data)) == [
        (doc_id, len(encoding), sha256(",".join(map(str, encoding.ids))), sha256(text))
        for (doc_id, text), encoding in zip(texts.items(), encodings)
    ]


def test_removes_all_exact_duplicate_passages_in_sample(spark, sample_data, texts):
    rows = queries.cut_repeated_passages(spark, sample_data).collect()
    removed = {
        (r.doc_id, pos)
        for r in rows
        for p in r.passages
        for pos in range(p.start, p.end)
    }
    exact_duplicates = brute_force_exact_duplicate_words(texts)
    assert exact_duplicates <= removed and len(removed) < 1.5 * len(exact_duplicates)


def test_detects_toxicity_in_held_out_documents(spark, large_data):
    labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{large_data}/labels.parquet"), "doc_id", "toxic"
        )
    )
    rows = collect_sorted_rows(queries.score_toxicity(spark, large_data))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert predicted == (score >= 0.5)
    outcomes = [
        (labels[doc_id], pred)
        for doc_id, held_out, _, pred in rows
        if held_out and doc_id in labels
    ]
    y_true, y_pred = np.array(outcomes).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.02


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The insult, email address and prose are synthetic.
    rng = random.Random(0)
    vocabulary = generate_random_words(rng, 300)
    prose = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(120)]
    rows = [
        (n, f"{text} {'' if n % 4 else 'grolxy'}", "ab"[n % 2])
        for n, text in enumerate(prose)
    ]
    rows += [rows[1], (200, rows[2][1].upper(), "a"), (201, None, "a"), (202, "", None)]
    rows += [(None, "mail jo@example.org", None)]
    ids, doc_texts, sources = zip(*rows)
    labels = [list(range(100)), [int(n % 4 == 0) for n in range(100)]]
    pq.write_table(pa.table(labels, schema=LABEL_SCHEMA), tmp_path / "labels.parquet")

    stage_dfs = [
        documents(spark, doc_texts, ids=ids, sources=sources).withColumnRenamed(
            "id", "epoch"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    filtered, deduplicated, redacted, mixed = (
        collect_sorted_rows(df, *DOCUMENT_SCHEMA.names) for df in stage_dfs[1:5]
    )

    non_toxic_ids = [n for n in range(120) if n % 4]
    assert [row[0] for row in filtered] == [1, *non_toxic_ids, 200, 201, 202, None]
    assert [row[0] for row in deduplicated] == [*non_toxic_ids, 201, None]
    assert redacted == [*deduplicated[:-1], (None, "mail [EMAIL]", None, 12)]

    word_counts = Counter()
    for _, text, source, n_chars in mixed:
        word_counts[source] += len(split_on_ascii_whitespace(text))
        assert n_chars == len(text or "")
    assert word_counts == {"a": 1799, "b": 3597, None: 6}
    assert collect_sorted_rows(stage_dfs[5], "doc_id", "round_trips") == [
        (row[0], True) for row in mixed
    ]
