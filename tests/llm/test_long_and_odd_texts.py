"""Texts built to be slow or fatal, and the corpus jobs over tables with odd rows.

All texts, addresses and credentials are made up for the test.
"""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import queries
from larder.llm.bpe_codec import ChunkEncoder, encode_text, round_trip
from larder.llm.id_files import ids_of
from larder.llm.secret_scan import find_secrets
from larder.llm.tokenizer_files import vocabulary_file

BLANKS = [" ", "\n", "\t", "\r", "\x0b", "\x85", "\xa0", " ", "　"]


@pytest.mark.parametrize(
    "text",
    [
        " " * 2_000_000 + "a",
        "x" + "\n" * 1_200_000 + "é",
        "".join(random.Random(1).choices(BLANKS, k=150_000)) + "word",
        "<|endoftext|>" + "\n" * 120_001 + "<|endoftext|>" + "　" * 10_001 + "-",
        "one " * 30_000 + " " * 10_000,
    ],
    ids=["blanks", "line-breaks", "mixed", "between-special-tokens", "at-the-end"],
)
def test_any_stretch_of_white_space_is_encoded(text):
    path = vocabulary_file("byte_bpe_50k.json")
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert ChunkEncoder(path).encode([text.encode()])[0].tolist() == expected
    assert list(ids_of(text, path)) == expected


@pytest.mark.parametrize(
    "text,findings",
    [
        ("a = a + a\n" * 1000, 0),
        ('a = a + "x"\n' * 20_000, 0),
        ("".join(f'pass{i}.pwd = "x9K{i}-12pL-zz81"\n' for i in range(50_000)), 50_000),
        ("token=" * 50_000, 1),
        ("pwd=aB3" * 10_000, 9_999),
    ],
    ids=["doubling", "growing", "many", "nested", "nested-names"],
)
def test_scan_time_grows_with_the_text(text, findings):
    start = time.process_time()
    assert abs(len(find_secrets(text)) - findings) <= 1
    assert time.process_time() - start < 20


def test_one_pass_round_trip_equals_two(spark):
    path = vocabulary_file("byte_bpe_50k.json")
    docs = spark.createDataFrame([("tea & bread",), (None,), ("",), ("é<|endoftext|>" * 9,)], "text string")
    ids = encode_text(F.col("text"), path)
    for row in docs.select(round_trip(F.col("text"), path).alias("both"), ids.alias("ids"), "text").collect():
        assert row.both.ids == row.ids and row.both.decoded == (row.text or "")


def test_constants_reach_names_through_others():
    text = 'K = "q8Zr-41xTT"\nL = K + "mmPw-07-zZ9"\nK = "other-Value-1"\ndb_password = L'
    found = [text[start:end] for kind, start, end, _ in find_secrets(text) if kind == "named"]
    assert found == ["q8Zr-41xTT", "mmPw-07-zZ9"]


def test_fixed_patterns_equal_plain_regular_expressions():
    pick = random.Random(8)
    pieces = ["password", "Api_Key", "apikey", "TOKEN", '"', "'", " ", "\t", ":", "=", "abc/DEF+123.=-_x", "AKIA", "Z9" * 7]
    pieces += ["0123456789abcdef", "é", "\n", "secret"]
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(2000):
        text = "".join(pick.choices(pieces, k=12))
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 12]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        found = [(kind, start, end) for kind, start, end, _ in find_secrets(text) if kind != "named"]
        assert sorted(found) == sorted(expected)


DOCUMENTS = [
    (1, 'plain words and password = "q8Zr-41xTT-mmPw-07" here', "en", "src0", 10),
    (2, None, None, None, None),
    (2, None, None, None, None),
    (3, "", "en", "src1", 0),
    (4, "to be or not to be that is the question whether it is nobler", "en", "src1", 5),
    (5, "word " * 3000, "en", "src1", 15000),
]
JOBS = [
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.bpe_round_trip,
    queries.word_piece_counts,
    queries.token_id_files,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.known_passages,
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def corpus(request, spark, scratch_dir):
    """A folder with the tables that the jobs read, and the number of documents in it."""
    folder, rows = f"{scratch_dir}/corpus-{request.param}", DOCUMENTS if request.param == "odd" else []
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    items = [("q1", "to be or not to be that is the question"), ("q2", None), (None, "")][: len(rows)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(1, 1, 0), (4, 0, 1), (5, None, None)][: len(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, [row[0] for row in rows]


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_jobs_return_one_row_per_document(spark, corpus, job):
    folder, ids = corpus
    found = job(spark, folder)
    assert sorted(row.doc_id for row in found.collect()) == ids


def test_filter_interactions_cover_every_part(spark, corpus):
    folder, ids = corpus
    assert queries.filter_interactions(spark, folder).count() == 600 * (3 if ids else 0)
