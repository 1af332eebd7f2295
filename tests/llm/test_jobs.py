"""Tests for the corpus jobs and pipeline on the sample tables."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from furlong import cli
from furlong.llm import jobs, mixing, statements
from tests.compare import assert_tables_equal
from tests.llm import corpus


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))
    )


def read(folder: str, table: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet").set_index("doc_id")


@pytest.mark.parametrize(
    "name",
    [
        "exact_copies",
        "near_copies",
        "string_repeats",
        "benchmark_hits",
        "shared_prefixes",
    ],
)
def test_job_output_matches_reference_sql(spark, tiny_dir, run_ahead, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{tiny_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(statements, name.upper())).to_arrow_table()
    assert_tables_equal(
        run_ahead(lambda job: getattr(jobs, job)(spark, tiny_dir)), expected
    )


def test_cli_token_digests_match_reference_tokenizer(tiny_dir, store, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *[
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        ]

    cli.main(["token_digests", tiny_dir, store.path], cli.discover_jobs(jobs))
    actual = corpus.collect_by_id(
        store.read("token_digests"), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == read(tiny_dir)["text"].map(compute_digests).to_dict()


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read(sample_dir)
    result_df = jobs.document_languages(spark, sample_dir)
    rows = result_df.toPandas().set_index("doc_id").join(docs)
    held_out = rows[rows["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.98

    docs.loc[held_out.index, "lang"], docs["source"] = "xx", None
    docs.reset_index().to_parquet(tmp_path / "documents.parquet")
    assert_tables_equal(jobs.document_languages(spark, str(tmp_path)), result_df)


def test_rejects_held_out_low_quality_and_toxic_texts(spark, sample_dir):
    grades = jobs.quality_grades(spark, sample_dir).toPandas().set_index("doc_id")
    rows = grades[grades["held_out"]].join(read(sample_dir, "labels"), how="inner")
    is_clean = (rows["quality"] == 1) & (rows["toxic"] == 0)
    assert (
        rows["kept"][is_clean].mean() > 0.97 and rows["kept"][~is_clean].mean() < 0.15
    )


def test_pipeline_deduplicates_mixes_and_encodes_documents(spark, tiny_dir, library):
    docs = read(tiny_dir)
    rows = corpus_pipeline.run(spark, tiny_dir).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert max(doc_counts.values()) == 3 and len(doc_counts) < len(docs)
    assert not corpus.similar(
        {doc_id: corpus.shingles(docs["text"][doc_id], 5) for doc_id in doc_counts}, 80
    )
    assert all(row.ids == library.encode(docs["text"][row.doc_id]).ids for row in rows)

    schedule = pd.DataFrame(
        [(row.slot, row.source, row.doc_id) for row in rows]
    ).sort_values(0)
    word_counts = (
        docs["text"][schedule[2]].map(lambda text: len(corpus.words(text))).to_numpy()
    )
    for source in set(schedule[1]):
        source_cumsum = (word_counts * (schedule[1] == source)).cumsum()
        deviation = (
            source_cumsum
            - word_counts.cumsum() * source_cumsum.max() / word_counts.sum()
        )
        assert deviation.abs().max() <= 3 * mixing.BLOCK_WORDS + word_counts.max()
