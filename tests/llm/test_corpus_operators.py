"""Corpus operators against brute force and exact round trips, on small rows with odd ones among them.

All texts, addresses and credentials are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import suffix_dedup
from larder.llm.bpe_codec import ChunkEncoder, decode_ids, encode_text, token_strings
from larder.llm.components import connected_components
from larder.llm.decontaminate import contamination_report, decontaminate
from larder.llm.id_files import read_id_files, write_id_files
from larder.llm.piece_counts import LongestMatch
from larder.llm.secret_scan import find_secrets, redacted
from larder.llm.simhash import drop_near_duplicates, near_duplicate_groups
from larder.llm.suffix_dedup import remove_repeats
from larder.llm.tokenizer_files import vocabulary_file
from larder.llm.toxicity import toxicity, train_toxicity
from larder.llm.url_filter import Rule, matching_rule, terms_in, url_host, url_path
from larder.llm.vector_search import top_inner_products

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "sel", "ran") for b in ("den", "lo", "pik", "ster", "a", "é")]
SCHEMA = "doc_id long, text string, row_key string, digest int"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


PASSAGE = prose(99, 60)
TEXTS = [
    (1, prose(1, 80) + " " + PASSAGE),
    (2, PASSAGE + " " + prose(2, 70)),
    (3, prose(3, 90)),
    (4, prose(3, 90)),
    (4, prose(3, 90)),
    (5, None),
    (6, ""),
    (7, "ab" * 400),
    (None, prose(8, 20)),
    (9, prose(9, 30_000)),
    (10, "one"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with repeated rows, NULLs, a very long text, and columns named like helper columns."""
    return spark.createDataFrame([(i, text, "x", 1) for i, text in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_match_brute_force(docs, empty):
    length, seen = 60, {}
    data = [(text or "").encode() for _, text in TEXTS]
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    expected = []
    for (name, _), text in zip(TEXTS, data):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        expected.append((str(name), bytes(b for b, cut in zip(text, gone) if not cut), int(gone.sum())))
    found = remove_repeats(docs, length=length).collect()
    assert sorted((str(r.id), bytes(r.kept), r.n_removed) for r in found) == sorted(expected)
    assert remove_repeats(empty).count() == 0


def test_no_task_gathers_all_texts_around_a_common_line(spark, monkeypatch):
    line = prose(98, 14)
    rows = [(i, f"{prose(1000 + i, 12)} {line} {prose(2000 + i // 2, 12)}") for i in range(60)] + [(None, line), (None, line)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(map(str, remove_repeats(df, length=40).collect()))
    sort_suffixes = suffix_dedup._repeated_starts

    def watched(batches, length):
        def counted():
            seen = Counter()
            for batch in batches:
                seen.update(batch.column("anchor").to_pylist())
                assert max(seen.values()) <= 10
                yield batch

        return sort_suffixes(counted(), length)

    monkeypatch.setattr(suffix_dedup, "BUCKET_TEXTS", 10)
    monkeypatch.setattr(suffix_dedup, "_repeated_starts", watched)
    assert sorted(map(str, remove_repeats(df, length=40).collect())) == expected


def test_near_duplicates_match_all_pairs(docs, empty):
    def fingerprint(text):
        words = (text or "").split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = near_duplicate_groups(docs).collect()
    assert sorted(r.fingerprint % 2**64 for r in rows) == sorted(fingerprint(text) for _, text in TEXTS)
    for a in rows:
        for b in rows:
            if (a.fingerprint ^ b.fingerprint) % 2**64 == 0 or bin((a.fingerprint ^ b.fingerprint) % 2**64).count("1") <= 4:
                assert a.root == b.root
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "2", "3", "5", "7", "9", "10", "None"])
    assert drop_near_duplicates(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(40)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_decontamination_counts_hit_words_and_cuts_them(spark, docs, empty):
    # Only ASCII letters are lower-cased, so only they may differ in case.
    shouted = "".join(char.upper() if char.isascii() else char for char in PASSAGE)
    benchmark = spark.createDataFrame([("q1", shouted), ("q2", "One!"), (None, None)], "item_id string, text string")
    report = {r.id: r for r in contamination_report(docs, benchmark).where("id IS NOT NULL").collect()}
    assert (report[1].n_hit, report[1].items, report[1].n_words) == (60, ["q1"], 140)
    assert (report[10].n_hit, report[10].items, report[5].n_words) == (1, ["q2"], 0)
    plain = spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string")
    cut = {r.doc_id: r.text for r in decontaminate(docs, plain, remove="spans").collect()}
    assert cut[1] == prose(1, 80) and cut[2].strip() == prose(2, 70) and cut[3] == prose(3, 90)
    kept = decontaminate(docs, plain)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 2
    assert decontaminate(empty, plain).count() == 0 and decontaminate(docs, plain.limit(0)).count() == len(TEXTS)


def test_secrets_by_pattern_and_by_target_name():
    text = 'K = "q8Zr-41xTT-mmPw-07"\nlabel = "plain words"\ndb_password = K\ntoken: abcdef123456'
    assert [(kind, text[a:b]) for kind, a, b, _ in find_secrets(text)] == [
        ("named", "q8Zr-41xTT-mmPw-07"),
        ("assign", "token: abcdef123456"),
    ]
    assert redacted(text, "#") == 'K = "#"\nlabel = "plain words"\ndb_password = K\ntoken: #'
    assert find_secrets("") == [] and redacted("clean", "#") == "clean"


@pytest.mark.parametrize("value", ["S3cure$Pa55w0rd!", "q8{Zr<41*xTT%mm", "Yourk9#Vt2-null7Qz", "$ecretPa55w0rd"])
def test_passwords_may_hold_signs_and_words_of_placeholders(value):
    # The passwords are made up for the test.
    text = f'password = "{value}"'
    assert value in [text[start:end] for _, _, end, start in find_secrets(text)]
    assert redacted(text, "#") == 'password = "#"'


@pytest.mark.parametrize(
    "value",
    ["${DB_PASSWORD}", "{{vault.db_pass1}}", "<Password-1>", "%(db_pass)s", "$DB_PASS1", "*" * 9, "your-key-here",
     "CHANGE_me_please", "${USER}:${PASS1}"],
)
def test_whole_placeholders_are_no_secrets(value):
    assert find_secrets(f'pwd = "{value}"') == []


@pytest.mark.parametrize(
    "declared",
    ["password: str", "db_password: Optional[str]", "password: str | None", "const apiKey: string", "apiKey?: string | null",
     "val apiKey: String?", "static API_KEY: &'static str", "token: Dict[str, List[str]]", "if debug: password"],
)
def test_typed_declarations_keep_their_name(declared):
    # The secret is made up for the test.
    text = f'label: str = "Plain-Label-2024"\n{declared} = "q8Zr-41xTT-mmPw-07"'
    found = [text[start:end] for _, _, end, start in find_secrets(text)]
    assert "q8Zr-41xTT-mmPw-07" in found and "Plain-Label-2024" not in found


def test_chunked_encoding_equals_the_tokenizer(docs):
    path = vocabulary_file("byte_bpe_50k.json")
    plain, pick = Tokenizer.from_file(path), random.Random(5)
    pieces = ["<|endoftext|>", "'s", " ", "  ", "\n", "é", "日本", "'", "re", "x" * 40, *WORDS]
    texts = ["".join(pick.choices(pieces, k=n)) for n in (0, 1, 50, 4000, 4000)] + [prose(9, 3000)] * 2
    encoder = ChunkEncoder(path)
    assert [ids.tolist() for ids in encoder.encode([t.encode() for t in texts])] == [
        plain.encode(text, add_special_tokens=False).ids for text in texts
    ]
    back = docs.select("text", decode_ids(encode_text(F.col("text"), path), path).alias("back"))
    assert all((r.text or "") == r.back for r in back.collect())


def test_id_files_round_trip(spark, docs, scratch_dir):
    path, folder = vocabulary_file("byte_bpe_50k.json"), f"{scratch_dir}/id-files"
    write_id_files(docs, folder, path)
    rows = sorted(read_id_files(spark, folder).collect(), key=lambda r: r.start)
    strings, ends = token_strings(path), 0
    for row in rows:
        assert row.start == ends
        ends += len(row.ids) // 4
    texts = [b"".join(strings[i] for i in np.frombuffer(r.ids, "<u4")[:-1]).decode() for r in rows]
    assert sorted(texts) == sorted(text or "" for _, text in TEXTS)


def test_piece_counts_match_greedy_search():
    pieces = [b"a", b"ab", b"abc", b"bcd", b"d", b"cdab", b"b"]
    matcher, pick = LongestMatch(pieces), random.Random(3)
    for _ in range(300):
        word = left = bytes(pick.choices(b"abcd", k=pick.randrange(1, 12)))
        count = 0
        while left:
            best = max((p for p in pieces if left.startswith(p)), key=len, default=None)
            if best is None:
                count = 1
                break
            left, count = left[len(best) :], count + 1
        assert matcher.count(word) == count, word


def test_url_parts_rules_and_terms(spark):
    urls = ["HTTP://A.Example.org/es/1?x", "http://example.com", None, "no scheme/org/", "x://notorg/fr/"]
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block")]
    df = spark.createDataFrame([(u,) for u in urls], "url string").select(url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"))
    rows = df.select("h", "p", matching_rule(F.col("h"), F.col("p"), rules)["rule"].alias("rule")).collect()
    assert [tuple(r) for r in rows] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.com", "", None), ("", "", None), ("", "", None),
        ("notorg", "/fr/", None),
    ]
    assert terms_in("win-casino.example/windows", ("win", "casino", "wind")) == {"win", "casino"}


def test_top_k_matches_all_products(spark):
    pick = np.random.default_rng(4)
    vectors = [(i, pick.normal(size=6).tolist()) for i in range(120)] + [(3, [0.5] * 6), (200, None), (250, [float("nan")] * 6)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in vectors[:121]]
    expected = []
    for q in (0, 50, 100):
        scores = sorted((-int(v @ rows[q][1]), i) for i, v in rows if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    assert sorted(map(tuple, top_inner_products(df, F.col("vec_id") % 50 == 0, k=5).collect())) == expected
    assert top_inner_products(df.limit(0), F.lit(True), k=5).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # "grubbix" stands for an insult; no real one is needed.
    texts = [(i, prose(i, 40) + (" grubbix" + "aeiou"[i % 5] if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    index = train_toxicity(df.drop("toxic"), df.where("doc_id < 300").select("doc_id", "toxic"))
    judged = df.where("doc_id >= 300").select("toxic", toxicity(F.col("text"), index)["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in judged)
    assert 0 <= index.judge("").score < 0.5
    assert train_toxicity(df.drop("toxic"), df.limit(0)).judge("grubbixa").score == 0.0


def test_weak_common_words_are_no_toxicity_terms_however_large_the_sample(spark):
    # "lantern" stands in 56 % of the toxic and 50 % of the other texts: no chance among 12,000, but of little use.
    rows = [
        (i, " ".join(["grubbix"] * (i % 4 == 0) + ["lantern"] * ((i // 4) % 25 < 14 if i % 4 == 0 else (i // 4) % 2 == 0)), int(i % 4 == 0))
        for i in range(12_000)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = train_toxicity(df.drop("toxic"), df.select("doc_id", "toxic"))
    assert "grubbix" in index.term and "lantern" not in index.term


def test_rare_insults_are_toxicity_terms_however_large_the_sample(spark):
    # 240 made-up words stand for insults; each stands in 5 of 12,000 texts, all of them toxic.
    insults = [f"{chr(97 + i // 16)}{chr(97 + i % 16)}zzix" for i in range(240)]
    rows = [(i, "lantern " + (insults[i // 10 % 240] if i % 10 == 0 else "plain"), int(i % 10 == 0)) for i in range(12_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = train_toxicity(df.drop("toxic"), df.select("doc_id", "toxic"))
    assert all(index.judge(f"lantern {insult}").score >= 0.5 for insult in insults)
