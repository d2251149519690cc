"""URL terms, benchmark windows and toxicity votes against plain loops over small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from larder.llm.common import remove_folders, scratch_folders, stored
from larder.llm.decontaminate import contamination_report
from larder.llm.toxicity import ExampleIndex, PRIOR_WEIGHT
from larder.llm.url_filter import SOFT_TERMS, STRICT_TERMS, url_terms, vocabulary_verdict
from larder.llm.vector_search import top_inner_products


def test_url_terms_match_a_search_for_each_term(spark):
    pick = random.Random(5)
    parts = [*STRICT_TERMS[:6], *SOFT_TERMS, "bread", "shop", "é", "7"]
    urls = ["".join(x + pick.choice(["", "-", "/", "?q=", "&", ".", "_", "%20"]) for x in pick.choices(parts, k=4)) for _ in range(800)]
    urls += [None, "", "https://shop.example/search?q=PORN", "porn", "https://shop.example/?page=2&ref=x#top"]

    def found(url, terms):
        return sum(bool(re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", (url or "").lower())) for t in terms)

    df = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "n int, url string")
    df = df.withColumn("terms", url_terms(F.col("url"))).withColumn("verdict", vocabulary_verdict(F.col("terms")))
    for row in df.collect():
        strict, soft = found(row.url, STRICT_TERMS), found(row.url, SOFT_TERMS)
        assert tuple(row.terms) == (strict, soft), row.url
        assert row.verdict == ("block" if strict or soft >= 2 else "allow")
    assert df.limit(0).count() == 0
    assert [r.verdict for r in df.orderBy("n").collect()[-5:]] == ["allow", "allow", "block", "block", "allow"]


def test_benchmark_windows_match_a_scan_of_every_position(spark):
    pick = random.Random(6)

    def text(most):
        return "".join(pick.choice(["a", "B", "c7", "é"]) + pick.choice([" ", "-", "\n", ". "]) for _ in range(pick.randrange(most)))

    docs = [(i, text(40)) for i in range(150)] + [(900, None), (901, ""), (902, "?!")]
    items = [(f"q{i}", text(9)) for i in range(25)] + [("none", None), ("blank", " ")]

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    expected = {}
    for i, doc in docs:
        all_words, hit, names = words(doc), set(), set()
        for name, item in items:
            asked = words(item)
            size = min(4, len(asked))
            windows = {tuple(asked[j : j + size]) for j in range(len(asked) - size + 1)} if size else set()
            for j in range(len(all_words)):
                if size and tuple(all_words[j : j + size]) in windows:
                    hit.update(range(j, j + size))
                    names.add(name)
        expected[i] = (len(all_words), len(hit), sorted(names))
    report = contamination_report(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"),
        window_words=4,
    )
    assert {r.id: (r.n_words, r.n_hit, r.items) for r in report.collect()} == expected
    assert 0 < sum(n > 0 for _, n, _ in expected.values())


def test_votes_match_all_cosines_and_ids_never_decide():
    pick = random.Random(7)
    idf = {term: pick.uniform(1, 5) for term in "abcdefgh"}
    examples = [(i, int(pick.random() < 0.4), {t: pick.randrange(1, 3) for t in pick.sample("abcdefgh", 2)}) for i in range(600)]
    index = ExampleIndex(idf, 0.4, examples, k=15)
    ids = list(range(600))
    pick.shuffle(ids)
    renumbered = ExampleIndex(idf, 0.4, [(ids[i], label, counts) for i, label, counts in examples], k=15)

    def vector(counts):
        weights = np.array([(1 + np.log(counts[t])) * idf[t] if t in counts else 0.0 for t in sorted(idf)])
        return weights / np.linalg.norm(weights)

    for text in ("a b", "c c d", "e", "f g h a", "b b b h"):
        asked = {t: text.split().count(t) for t in text.split()}
        cosines = np.array([vector(counts) @ vector(asked) for _, _, counts in examples]).round(12)
        last = np.sort(cosines)[-15]
        labels = np.array([label for _, label, _ in examples], float)
        nearer = cosines > last
        votes = float(cosines[nearer] @ labels[nearer]) + (15 - nearer.sum()) * last * labels[cosines == last].mean()
        total = float(cosines[nearer].sum()) + (15 - nearer.sum()) * last
        places, weights, found = index.nearest(asked)
        score = (PRIOR_WEIGHT * 0.4 + float(weights @ found)) / (PRIOR_WEIGHT + float(weights.sum()))
        assert len(places) == 15 and np.isclose(score, (PRIOR_WEIGHT * 0.4 + votes) / (PRIOR_WEIGHT + total))
        _, weights, found = renumbered.nearest(asked)
        assert np.isclose(score, (PRIOR_WEIGHT * 0.4 + float(weights @ found)) / (PRIOR_WEIGHT + float(weights.sum())))


def test_a_query_with_two_vectors_is_asked_for_the_smaller(spark):
    rows = [(0, [1.0, 0.0]), (0, [-1.0, 0.0]), (1, [2.0, 0.0]), (2, [-2.0, 0.0])]
    df = spark.createDataFrame(rows * 2, "vec_id long, embedding array<double>")
    found = top_inner_products(df, F.col("vec_id") == 0, k=1).collect()
    assert [(r.query_id, r.id) for r in found] == [(0, 2)]


def test_only_noted_scratch_folders_are_removed(spark):
    outside = stored(spark.range(3).toDF("n"), "kept")
    with scratch_folders() as made:
        inside = stored(outside, "served")
        assert inside.count() == 3 and len(made) == 1
    after = stored(outside, "kept")
    remove_folders(spark, made)
    assert outside.count() == after.count() == 3
    path = spark._jvm.org.apache.hadoop.fs.Path(made[0])
    assert not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
