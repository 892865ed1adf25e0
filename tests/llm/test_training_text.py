"""Operators on training text against brute force, round trips and held-out accuracy.

The documents are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (byte_bpe, fingerprints, language_id, near_duplicates, quality_classifier, quality_rules,
                         repeated_text, source_mix, token_counts, url_filter)
from tessera.llm.tables import REMOVE_SHUFFLES, written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, bucket int, kept string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randint(2, 9))) for _ in range(n)]


def rows() -> list[tuple]:
    base, passage = words(1, 200), " ".join(words(2, 30))
    near = base[:100] + ["changed"] + base[101:]
    far = base[:60] + words(3, 140)
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(far), None, "", " \n\t ", "one two", "ONE two", "é" * 60 + "漢字" * 40,
             " ".join(words(4, 50)) + " " + passage + " " + " ".join(words(5, 50)), passage + " end", "the\n" * 40,
             "x" * 3000, " ".join(words(6, 20_000)), "😀 a's  \n\n b1\x85c d"]
    return [(i, t, (None, "en", "de")[i % 3], (None, "b", "a")[i % 3], None, "clash", 1, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


def texts() -> dict[int, str]:
    return {r[0]: r[1] or "" for r in rows()}


def test_encoding_equals_the_tokenizer_library(docs):
    import tiktoken

    vocabulary = byte_bpe.read_vocabulary()
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.encoder_of(vocabulary).ranks)
    encoded = byte_bpe.encode_documents(docs).withColumn("back", byte_bpe.decode_ids(F.col("token_ids"), vocabulary))
    for row in encoded.collect():
        text = texts()[row.doc_id]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.back).decode() == text


def test_line_counts_add_up_to_the_whole_text(docs):
    counts = {r.doc_id: r.n for r in token_counts.section_token_counts(docs).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    whole = {r.doc_id: len(r.token_ids) // 4 for r in byte_bpe.encode_documents(docs).collect()}
    assert counts == {d: n for d, n in whole.items() if n}


def test_near_duplicates_link_by_full_sets(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    shingles = {}
    for d, text in texts().items():
        w = text.lower().split(" ") if d < 4 else []
        shingles[d] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
    assert all(found[d].n_shingles == len(shingles[d]) for d in range(4))
    assert [found[d].component_id for d in range(9)] == [0, 0, 0, 3, 4, 5, 6, 7, 7]
    assert [found[d].n_shingles for d in (4, 5, 6, 7)] == [0, 0, 0, 1]
    assert all(r.kept == (r.component_id == d) for d, r in found.items())


def test_dense_groups_stay_whole(spark):
    base = words(9, 120)
    copies = [(i, " ".join(base[:i % 120] + [f"edit{i}"] + base[i % 120 + 1:])) for i in range(700)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"))
    assert [r.component_id for r in found.select("component_id").distinct().collect()] == [0]


def test_pairs_over_one_template_are_found(spark):
    # Made-up texts: 80% of each is one template, and each pair shares 6% more, so only pairs reach the threshold.
    template = [f"t{i}" for i in range(324)]
    texts = [(2 * pair + one, " ".join([*template, *(f"p{pair}x{i}" for i in range(28)), *(f"d{pair}y{one}x{i}" for i in range(52))]))
             for pair in range(1000) for one in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(8)).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_repeated_text_equals_brute_force(docs):
    seen, want = set(), {}
    for d, text in sorted(texts().items()):
        data = text.encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        covered = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if window in seen:
                covered[i:i + 50] = True
        seen.update(windows)
        want[d] = np.frombuffer(data, np.uint8)[~covered].tobytes()
    found = {r.doc_id: bytes(r.cut.kept) for r in repeated_text.remove_repeated_text(docs).collect()}
    assert found == want and want[11] == b" end"[-len(want[11]):]


def test_surroundings_are_told_apart_by_all_bits_of_their_hash(monkeypatch):
    def alike_in_low_bits(data, borders):
        return np.array([40]), np.array([99 << 33], np.uint64), np.array([len(data) << 32], np.uint64)

    monkeypatch.setattr(repeated_text, "find_anchors", alike_in_low_bits)
    sent = [row for doc in (1, 2) for row in repeated_text._send_anchors(1)(
        iter([pa.RecordBatch.from_pydict({"doc_id": [doc], "text": ["x" * (100 + doc)]})]))]
    settled = pa.Table.from_batches(repeated_text._settle(iter(sent)))
    assert settled.column("place").to_pylist() == [-41, -41]  # both left open, none covered


def test_long_texts_are_compared_across_pieces(spark):
    long = " ".join(words(11, 400_000))
    other = "y" * 70 + long[1_000_000:1_100_000] + "z" * 70
    table = spark.createDataFrame([(1, long), (2, other)], "doc_id long, text string")
    found = {r.doc_id: r.cut for r in repeated_text.remove_repeated_text(table).collect()}
    assert (found[2].starts, found[2].stops) == ([70], [100_070]) and found[1].starts == []


def test_prefix_intervals_form_the_tree():
    assert sorted(repeated_text.prefix_intervals([3, 5, 5, 0, 4], 3)) == [(3, 0, 3), (4, 4, 5), (5, 1, 3)]


def test_mix_reaches_its_targets(spark):
    table = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"),
                                     F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), (F.col("id") % 3).cast("string"))).alias("source"))
    planned = source_mix.plan_mix(table)
    got = {r.source: (r.target, r.taken) for r in planned.groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert {s: t for s, (t, _) in got.items()} == {"s1": 16000.0, "s2": pytest.approx(20000 / 3), None: pytest.approx(40000 / 3)}
    assert all(abs(taken / target - 1) < 0.05 for target, taken in got.values())
    assert source_mix.mix_sources(table).count() == planned.agg(F.sum("copies")).first()[0]


def test_url_rules_and_list(spark):
    urls = [None, "no address", "http://a.NET/x?q#f", "https://www.bad.org/p.html?x=1", "https://bad.org/p/q", "http://x.example.net/en/1", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.org/p/",)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(
        pages, listed, [("block", "net/"), ("allow", "example.net/en/")]).collect()}
    assert found == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.net", "/x", "net/", "block"),
                     3: ("www.bad.org", "/p.html", None, "block"), 4: ("bad.org", "/p/q", None, "allow"),
                     5: ("x.example.net", "/en/1", "example.net/en/", "allow"), 6: ("net", "", None, "allow")}


def test_quality_counts(spark):
    text = "a b c d e f g h\nx\na b c d e f g h\nx # $"
    row = quality_rules.judge(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (20, 20, 2, 1, 18)
    assert row.base_failed and not row.kept


def test_languages_of_held_out_documents(spark, mid):
    found = language_id.predicted_languages(spark, mid).where("held_out and lang_pred != 'und'")
    both = found.join(spark.read.parquet(f"{mid}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert both.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_long_varied_texts_keep_their_language(spark):
    # Made-up languages: 300 words each, among random letter strings that stand for names.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
    lexicons = {lang: [word() for _ in range(300)] for lang in ("xa", "xb", "xc", "xd")}
    text = lambda lang, n: " ".join(word() if rng.random() < 0.2 else rng.choice(lexicons[lang]) for _ in range(n))
    labelled = [(i, lang, text(lang, 150)) for i, lang in enumerate(40 * list(lexicons))]
    long = [(i, lang, text(lang, 150_000)) for i, lang in enumerate(lexicons)]
    labelled, long = (spark.createDataFrame(rows, "doc_id long, lang string, text string") for rows in (labelled, long))
    found = language_id.identify_languages(long, labelled).select("lang", "lang_pred").collect()
    assert [r.lang_pred for r in found] == [r.lang for r in found]


def test_hundreds_of_languages_are_all_learned(spark):
    # Made-up languages, each with sixty words of its own.
    def text(lang: int, doc: int) -> str:
        return " ".join(random.Random(doc).choices(words(1000 + lang, 60), k=40))

    rows = [(lang * 10 + i, text(lang, lang * 10 + i), f"x{lang:03}") for lang in range(300) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    found = language_id.identify_languages(docs.where("doc_id % 10 = 4"), docs.where("doc_id % 10 < 4")).collect()
    assert len(found) == 300 and sum(r.lang == r.lang_pred for r in found) >= 285


def test_quality_scores_rank_labelled_documents(spark, mid):
    found = quality_classifier.scored_documents(spark, mid).join(spark.read.parquet(f"{mid}/labels.parquet"), "doc_id").collect()
    good, bad = (np.array([r.score for r in found if r.quality == q]) for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.9


def test_fingerprints_estimate_similarity(spark, mid):
    from tessera.llm.shingles import shingle_sets

    table = {r.doc_id: r.text for r in spark.read.parquet(f"{mid}/documents.parquet").collect()}
    order = sorted(table, reverse=True)
    found = {r.doc_id: r for r in fingerprints.edited_likeness(spark, mid).collect()}
    errors = []
    for d, after in zip(order, order[1:] + order[:1]):
        text, half = table[d], len(table[d]) // 2
        edited = text[:len(text) - half] + table[after][:half]
        assert found[d].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = (set(s.tolist()) for s in shingle_sets([text, edited]))
        errors.append(abs(found[d].near_edited - len(a & b) / len(a | b)))
    assert np.mean(errors) < 0.03


OPERATORS = {
    "encode": byte_bpe.encode_documents,
    "lines": token_counts.section_token_counts,
    "classify": lambda d: quality_classifier.score_quality(d, d.select("doc_id", (F.col("doc_id") % 2).alias("quality"))),
    "mix": source_mix.mix_sources,
    "near duplicates": near_duplicates.near_duplicates,
    "repeated text": repeated_text.remove_repeated_text,
    "languages": lambda d: language_id.identify_languages(d, d),
    "rules": quality_rules.judge,
    "fingerprints": lambda d: fingerprints.with_next(d.withColumn("fingerprint", fingerprints.fingerprint(F.col("text"))), ["text"]),
    "urls": lambda d: url_filter.filter_urls(d.withColumn("url", F.col("text")), d.select(F.col("text").alias("url")), []),
}
PER_DOCUMENT = set(OPERATORS) - {"lines", "mix"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_odd_rows(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    found = OPERATORS[name](docs).collect()
    assert found and (name not in PER_DOCUMENT or len(found) == docs.count())


def test_pipeline_keeps_columns_and_text(spark, odd):
    import corpus_pipeline

    table = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, odd).columns == table.columns
    encoded = corpus_pipeline.run(spark, odd)
    assert encoded.where("not lossless").isEmpty() and encoded.count() > 0
    assert os.environ["TOKENIZER_DIR"]


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = spark.createDataFrame([(i, " ".join(words(100 + i, 3))) for i in range(300)], "doc_id long, text string")
    prints = [r[0] for r in texts.select(fingerprints.fingerprint(F.col("text")).alias("f")).collect()]
    assert len(set(prints)) == 300
    pairs = spark.createDataFrame(list(zip(prints, prints[1:])), "a string, b string")
    assert max(r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()) < 0.1


def test_different_texts_of_one_id_are_left_whole(spark):
    passage = " ".join(words(7, 40))
    rows = [(1, passage), (2, passage + " and an end"), (2, "zz " + passage * 3), (2, passage + " and an end")]
    found = repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.cut.kept).decode()) for r in found) == [(1, passage), (2, " and an end"), (2, " and an end"), (2, "zz " + passage * 3)]


def test_broken_characters_go_and_genuine_ones_stay(spark):
    passage = " ".join(words(7, 40))
    rows = [(1, passage + "é"), (2, "\ufffd" + passage + "è end")]  # the repeat ends with the first byte of é
    found = repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string"), as_text=True)
    assert {r.doc_id: r.cut.kept for r in found.collect()} == {1: passage + "é", 2: "\ufffd end"}


def test_very_long_words_are_encoded_in_linear_time():
    encoder = byte_bpe.encoder_of(byte_bpe.read_vocabulary())
    word = "".join(words(9, 60_000))
    assert len(word) > 300_000 and encoder.decode(encoder.encode(word)).decode() == word


def test_digests_take_one_pass_through_python(spark, small, capsys):
    byte_bpe.token_digests(spark, small).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [") == 1


def test_written_tables_leave_nothing_shuffled_on_disk(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    before, setting = shuffled(), spark.conf.get(REMOVE_SHUFFLES, "false")
    table = written(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.time() + 10
    while shuffled() - before and time.time() < until:  # Spark removes them in the background
        time.sleep(0.2)
    assert not shuffled() - before
    assert table.count() == 1000
    assert spark.conf.get(REMOVE_SHUFFLES, "false") == setting
