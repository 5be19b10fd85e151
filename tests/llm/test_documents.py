"""Document operators against brute force and exact round trips, on odd rows and on empty tables."""

import hashlib
import json
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import no_documents, odd_documents
from tradewatch.llm import bpe, language, mixing, near_duplicates, personal_data, quality, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def components(sets, linked):
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if linked(sets[a], sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_match_brute_force(spark):
    docs = odd_documents(spark)
    sets = {}
    for row in docs.collect():
        words = WORD.findall((row["text"] or "").lower())
        sets[row["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    expected = components(sets, lambda a, b: 100 * len(a & b) >= 75 * len(a | b) > 0)
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: row["component_id"] for i, row in found.items()} == expected
    assert {i: row["n_shingles"] for i, row in found.items()} == {i: len(s) for i, s in sets.items()}
    assert len(set(expected.values())) < len(expected)


def test_near_copies_that_miss_the_smallest_id_are_linked(spark):
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[i : i + 200]) for i in range(0, 160, 20)]
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    assert {row["component_id"] for row in near_duplicates.near_duplicate_groups(docs).collect()} == {0}


def test_repeated_passages_match_brute_force(spark):
    docs, seen, expected = odd_documents(spark), Counter(), {}
    texts = {row["doc_id"]: (row["text"] or "").encode()[:20_000] for row in docs.collect()}
    for data in texts.values():
        seen.update(data[i : i + 400] for i in range(len(data) - 399))
    for doc, data in texts.items():
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        rest = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest())
    cut = spark.createDataFrame([(i, bytearray(t)) for i, t in texts.items()], "doc_id long, text binary")
    found = by_id(repeated_passages.remove_repeated_passages(cut))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for i, r in found.items()} == expected
    assert any(0 < e[1] < e[0] for e in expected.values())
    runs = spark.createDataFrame([(i, bytearray(texts[i]), r["removed"]) for i, r in found.items()], "doc_id long, text binary, removed string")
    rest = runs.select("doc_id", F.sha2(repeated_passages.cut_out(F.col("text"), F.col("removed")), 256)).collect()
    assert all(found[i]["kept_sha256"] == digest for i, digest in rest)


def test_suffixes_are_narrow_and_tell_texts_of_one_id_apart(spark):
    # Made-up texts; the passage of 450 letters is in two texts of the same id, at different places.
    letters = "".join(map(chr, np.random.default_rng(5).integers(97, 123, 1600)))
    shared = letters[:450]
    rows = [(1, letters[450:900] + shared), (1, shared + letters[900:1200]), (1, letters[1200:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(docs).select("n_bytes", "removed").collect()
    assert sorted(map(tuple, found)) == [(400, ""), (750, "0:450"), (900, "450:900")]
    suffixes = repeated_passages._suffixes(docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("binary").alias("text")))
    assert len(suffixes.columns) == 4 and 0 <= suffixes.agg(F.min("whole")).first()[0] <= suffixes.agg(F.max("whole")).first()[0] < 1 << 40


def test_any_two_places_meet_in_the_difference_cover():
    period, residues = repeated_passages.difference_cover(5)
    assert period == 31 and len(residues) == 6
    assert all(any((a + step) % period in residues and (b + step) % period in residues for step in range(period)) for a in range(period) for b in range(period))


def test_neighbours_are_compared_across_batches():
    rows = [(1, 7), (2, 1), (2, 1), (2, 5), (3, 9), (4, 4), (4, 4), (5, 2), (6, 6)]
    frame = pd.DataFrame([(*row, i, 0, i) for i, row in enumerate(rows)], columns=["prefix", "whole", "doc", "tag", "place"])
    for size in (1, 2, 9):
        parts = [frame[i : i + size] for i in range(0, len(frame), size)]
        found = pd.concat(repeated_passages._compare_neighbours(iter(parts)))
        assert found.loc[found["repeated"], "doc"].tolist() == [1, 2, 5, 6]
        assert found.loc[found["compared"], "doc"].tolist() == [0, 2, 3, 8]


def test_encoding_matches_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, codec = Tokenizer.from_file(path), bpe.BytePairCodec(json.load(open(path)))
    texts = [row["text"] for row in odd_documents(spark).collect()] + ["x" * 900, "it's  12³\x1c\x85 \r\n a　b", "ab" * 400]
    for text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_remembered_words_stay_within_their_memory(monkeypatch):
    definition = json.load(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    text = " ".join(f"word{i}" for i in range(3_000))
    free = bpe.BytePairCodec(definition)
    expected = free.encode(text)
    monkeypatch.setattr(bpe, "CACHED_BYTES", 20_000)
    tight = bpe.BytePairCodec(definition)
    assert tight.encode(text) == expected and len(tight) < 150 < len(free)


def test_mix_meets_each_target(spark):
    docs = odd_documents(spark)
    rows = mixing.mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    assert total == sum(len(WORD.findall(r["text"] or "")) for r in docs.collect())
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - target) <= 1
        assert target <= 3 * own[0]["source_size"] and all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_personal_data_is_found_and_masked():
    # All addresses and numbers are made up for the test.
    model = personal_data.fit_segment_model(["+1 (136) 555-7479", "4539578763621486", "a.b@example.com", "10.20.30.40"])
    text = "Mail x.y@mail.example.com, call (212) 555-0100 or +44 20 7946 0958; host 192.0.2.7, not 300.1.2.3 or 2024-01-15."
    base, spans = personal_data.all_spans(text, model)
    assert [text[a:b] for a, _, b in base] == ["x.y@mail.example.com", "+44 20 7946 0958", "192.0.2.7"]
    assert personal_data.mask(text, spans) == "Mail <email>, call <phone> or <phone>; host <ip>, not 300.1.2.3 or 2024-01-15."
    assert personal_data.all_spans(None, model) == ([], [])
    assert model.spans("2024-01-15 2024-01-16") == model.spans("4539578763621487") == []
    assert model.spans("212-555-0100") == [(0, 3, 12)]


def test_frequent_personal_data_does_not_crowd_out_other_kinds(spark, monkeypatch):
    # All addresses and numbers are made up for the test.
    rare, seen = ["+1 (136) 555-7479", "4539578763621486", "10.20.30.40"], []
    texts = [f"{'a' * (i % 7 + 1)}.{'9' * (i % 60 + 1)}@example.com" for i in range(600)] + rare
    monkeypatch.setattr(personal_data, "fit_segment_model", seen.extend)
    personal_data.train_segment_model(spark.createDataFrame([(t,) for t in texts], "text string").repartition(8), max_examples=20)
    assert set(rare) < set(seen) and len(seen) == len(set(seen)) == 23
    monkeypatch.undo()
    model = personal_data.fit_segment_model(texts, steps=60, max_shapes=12)
    assert model.spans("(212) 555-0100") == [(0, 3, 14)]


def test_language_is_learned_from_labels(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.train_language_model(docs.filter("doc_id % 2 = 0"))
    rows = language.identify_language(docs.filter("doc_id % 2 = 1"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.95 * len(rows)
    odd = by_id(language.identify_language(odd_documents(spark), model))
    assert {i for i, r in odd.items() if r["lang_pred"] == "und"} == {0, 1, 2, 13} and odd[0]["score"] == 0


def test_quality_follows_labels_and_constraints(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality_model(docs, labels)
    rated = quality.apply_quality_rules(docs, model).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").collect()
    assert sum(r["kept"] == (r["label"] == 1) for r in rated) > 0.85 * len(rated)
    rows = np.tile(np.random.default_rng(0).random((1, 9)), (50, 1))
    for feature in quality.MONOTONIC:
        varied = rows.copy()
        varied[:, feature] = np.linspace(0, 3, 50)
        assert (np.diff(model.predict(varied)) <= 1e-12).all()
    odd = by_id(quality.apply_quality_rules(odd_documents(spark), None))
    assert {0, 1, 2, 3, 4, 5, 14} <= {i for i, r in odd.items() if r["base_failed"]} and not odd[6]["base_failed"]




def test_empty_tables_give_empty_results(spark):
    docs = no_documents(spark)
    found = [
        near_duplicates.near_duplicate_groups(docs), repeated_passages.remove_repeated_passages(docs), mixing.mix_sources(docs),
        language.identify_language(docs, language.train_language_model(docs)), quality.apply_quality_rules(docs, None),
        personal_data.with_personal_data(docs, personal_data.train_segment_model(docs)),
    ]
    assert [f.count() for f in found] == [0] * len(found)
