"""Integration tests for the corpus pipeline and built-in reports, using small Parquet tables."""

import hashlib
import zlib

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import assert_same, make_df, collect_dicts, rows
from tests.llm.documents import TextGenerator, make_documents_df, make_edge_case_rows
from wattsite.llm import queries

CLEAN, JUNK = range(60), range(100, 130)
COPY = 200
NEAR_COPY = 201
LEAK = 202
PRIVATE = 203
# Synthetic email address.
ADDRESS = "jo.doe@mail.example.com"


def write_tables(spark, data_dir, data, labels=(), benchmark_items=(), pages=()):
    tables = {
        "documents": make_documents_df(spark, data).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": make_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": make_df(spark, benchmark_items, "item_id long, text string"),
        "pages": make_df(spark, pages, "page_id long, url string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    generator = TextGenerator(21)
    texts, benchmark_text = {
        doc_id: generator.text(15) for doc_id in [*CLEAN, *JUNK]
    }, generator.text(3)
    texts |= {doc_id: texts[doc_id].replace(" ", "### ") for doc_id in JUNK}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: texts[2] + " The end.",
        LEAK: f"{generator.text(9)} {benchmark_text}",
    }
    texts |= {PRIVATE: f"{generator.text(15)} {ADDRESS}"}
    labels = [(doc_id, int(doc_id in CLEAN), 0) for doc_id in [*CLEAN[:40], *JUNK[:20]]]
    urls = [
        "https://example.org/en/12",
        "https://example.org/en/2",
        "http://example.com/fr/",
        "http://example.net/",
    ]
    data = [*texts.items(), *make_edge_case_rows()]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        data,
        labels,
        [(1, benchmark_text)],
        enumerate(urls),
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_stage_transforms_previous_stage_output(
    spark, tables, tokenizer_dir, tmp_path
):
    tokens_df = corpus_pipeline.run(spark, tables, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{tables}/documents.parquet").dtypes
        for df in stage_dfs
    )

    filtered_ids, deduplicated_ids, decontaminated_ids, pseudonymized_ids = (
        [row[0] for row in rows(df)] for df in stage_dfs
    )
    assert set(filtered_ids) - {-8} == {
        *CLEAN,
        COPY,
        NEAR_COPY,
        LEAK,
        PRIVATE,
        -6,
        -7,
        None,
    }
    assert (
        set(filtered_ids) - set(deduplicated_ids) == {COPY, NEAR_COPY}
        and deduplicated_ids.count(-7) == 1
    )
    assert set(deduplicated_ids) - set(decontaminated_ids) == {LEAK} and len(
        pseudonymized_ids
    ) == len(decontaminated_ids)
    ((changed_id, text),) = rows(
        stage_dfs[3].exceptAll(stage_dfs[2]).select("doc_id", "text")
    )
    assert changed_id == PRIVATE and ADDRESS not in text

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text, *_ in rows(stage_dfs[3])
    ]
    assert_same(tokens_df.select("doc_id", "token_ids"), expected)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows(
    spark, tables, tokenizer_dir, name, apply
):
    assert len(
        rows(apply(spark, make_documents_df(spark, make_edge_case_rows()), tables))
    ) == len(make_edge_case_rows()) - 2 * (name == "near_dedup")


def test_empty_tables_produce_no_tokens(spark, tokenizer_dir, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))) == []


def test_reports_include_digests_of_tokens_and_retained_bytes(
    spark, tables, tokenizer_dir
):
    texts = dict(
        rows(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    )
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    token_ids = tokenizer.encode(texts[0], add_special_tokens=False).ids
    digests = (
        0,
        len(token_ids),
        sha256(" ".join(map(str, token_ids))),
        sha256(tokenizer.decode(token_ids, skip_special_tokens=False)),
    )
    assert {digests, (-1, 0, sha256(""), sha256(""))} <= set(
        rows(queries.token_digests(spark, tables))
    )

    unique_size = len(texts[0].encode())
    duplicate_size = len(texts[COPY].encode())
    expected = {
        (0, unique_size, 0, 0, sha256(texts[0])),
        (COPY, duplicate_size, duplicate_size, 1, sha256("")),
        (-1, 0, 0, 0, sha256("")),
    }
    assert expected <= set(rows(queries.repeated_bytes(spark, tables)))


@pytest.mark.parametrize(
    ("scores", "folds", "fold"),
    [(queries.toxicity_scores, 3, 1), (queries.language_model_scores, 7, 2)],
)
def test_holdout_split_uses_crc32_of_doc_id(spark, tables, scores, folds, fold):
    for row in collect_dicts(scores(spark, tables)):
        doc_id = row["doc_id"]
        assert row["held_out"] == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold
        )


def test_url_verdicts_apply_default_rules(spark, tables):
    expected = [
        ("example.org/en/1", "block"),
        ("org/", "allow"),
        ("com/fr/", "allow"),
        (None, "allow"),
    ]
    assert_same(queries.url_verdicts(spark, tables).select("rule", "verdict"), expected)
