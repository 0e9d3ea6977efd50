"""Packing, personal data, licences, line counts and the learned models."""

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import documents as D
import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from cohortrank.llm import labelled, language, licenses, lines, packing, pii, quality, toxicity


def _plain_best_fit(counts, capacity):
    free = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [i for i, room in enumerate(free) if room >= length]
            if fits:
                free[min(fits, key=free.__getitem__)] -= length
            else:
                free.append(capacity - length)
    return len(free)


def test_plan_equals_best_fit_by_piece():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([7, 16, 50])
        counts = {k: rng.randint(1, 9) for k in rng.sample(range(1, capacity + 1), rng.randint(1, 7))}
        places, placed = defaultdict(list), Counter()
        for length, low, high, first, each, at in packing.best_fit_plan(counts, capacity):
            for r in range(high - low):
                places[first + r // each].append((at + r % each * length, length))
                placed[length] += 1
        assert placed == counts and len(places) == _plain_best_fit(counts, capacity)
        for row in places.values():
            row.sort()
            assert [a for a, _ in row] == [0, *np.cumsum([n for _, n in row])[:-1]] and sum(row[-1]) <= capacity


@pytest.mark.parametrize("nth", [None, "nth"])
def test_packed_ids_round_trip(spark, nth):
    docs, rows = D.table(spark)
    out = packing.pack(packing.token_pieces(docs, packing.default_tokenizer(), capacity=64), 64, nth).collect()
    exact = tokenizers.Tokenizer.from_file(packing.default_tokenizer())
    want = Counter((i, tuple(exact.encode(t or "", add_special_tokens=False).ids + [2])) for i, t in rows)
    got = defaultdict(list)
    for r in out:
        assert r.length == 64 or r.piece == 0
        got[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for i, ids in want:
        if i is not None and want[i, ids] == 1:
            assert [x for _, piece in sorted(got[i]) for x in piece] == list(ids)
    assert sum(r.length for r in out) == sum(len(ids) * n for (_, ids), n in want.items())
    assert packing.pack(packing.token_pieces(D.table(spark, [])[0], packing.default_tokenizer())).count() == 0


@pytest.mark.parametrize(("text", "kind", "found"), [  # identifiers made up for the test
    ("write to jane.doe at example dot com now", "email", "jane.doe at example dot com"),
    ("jane [at] site (dot) example [dot] org.", "email", "jane [at] site (dot) example [dot] org"),
    ("call plus one five five five oh one two three four", "phone", "plus one five five five oh one two three four"),
    ("host one nine two dot one six eight dot zero dot one is up", "ip", "one nine two dot one six eight dot zero dot one"),
    ("host 192 dot one six eight.zero [dot] 1 is up", "ip", "192 dot one six eight.zero [dot] 1"),
    ("ask jane at example dot ca today", "email", "jane at example dot ca"),
    ("ask jane at mail dot example dot dev", "email", "jane at mail dot example dot dev"),
    ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
    ("at １０.0.0.1 now", "ip", "１０.0.0.1")])
def test_disguised_identifiers_map_back(text, kind, found):
    spans = pii.find_spans(text)
    assert [(s.kind, text[s.start:s.end], s.plain) for s in spans] == [(kind, found, False)]
    assert pii.redacted(text, spans) == text.replace(found, f"[{kind.upper()}]")


def test_prose_with_dots_is_no_address():
    assert not pii.find_spans("look at the dot on the map, at one or two polka dot dresses, and at version one dot two")


def test_plain_identifiers_match_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}"}
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices("a@.b-1 25", k=30))
        want = [(m.start(), kind, m.end()) for kind, p in patterns.items() for m in re.finditer(p, text)
                if kind == "email" or all(int(x) <= 255 for x in m[0].split("."))]
        assert [x for x in pii.identifiers(text) if x[1] in patterns] == want


def test_redaction_keeps_rows_and_columns(spark):
    docs, rows = D.table(spark, [(1, "a@b.com x"), (2, None), (3, "")])
    assert Counter(r.text for r in pii.redact_pii(docs).collect())["[EMAIL] x"] == 2
    assert pii.redact_pii(docs).columns == docs.columns and pii.find_pii(docs).count() == len(rows)


def test_license_mentions(spark):
    docs, _ = D.table(spark, [
        (1, "MIT License"), (2, "x mit  license. Licensed under the Apache License, Version 2.0. mit license"),
        (3, None), (4, "GNU General Public License v3"), (5, "SPDX-License-Identifier: MIT"), (6, "no licence")])
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [(got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels, got[i].labels)
            for i in range(1, 7)] == [
        (1, 0, 0, "mit", "mit"), (3, 1, 11, "apache,mit", "apache,apache-2.0,mit"), (0, None, None, "", ""),
        (1, 1, 1, "gpl", "gpl,gpl-3.0"), (0, None, None, "", "mit"), (0, None, None, "", "")]
    assert licenses.scan_licenses(D.table(spark, [])[0]).count() == 0


@pytest.fixture(scope="module")
def license_labels(spark):
    def labels(texts):
        docs = D.table(spark, list(enumerate(texts)))[0].where("doc_id is not null").dropDuplicates(["doc_id"])
        return [r.labels for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    return labels


def test_licenses_named_without_the_word(license_labels):
    assert license_labels(["Released under CC BY-SA 4.0", "CC0 1.0", "Fahrt mit dem Rad under way"]) == [
        "cc-by-sa-4.0", "cc0-1.0", ""]


def test_short_names_and_license_texts(license_labels):
    want = {
        "Licensed under GPL-3.0": "gpl-3.0", "GPLv2": "gpl-2.0", "License: MPL-2.0": "mpl-2.0",
        "licensed under the LGPL v2.1 or later": "lgpl-2.1", "Apache 2.0 licence": "apache-2.0",
        "released under the BSD license": "bsd", "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software":
            "bsl-1.0",
        "Redistributions of source code must retain the above copyright notice": "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice. "
        "2. Redistributions in binary form must reproduce it. 3. Neither the name of the copyright holder nor the names "
        "of its contributors may be used to endorse or promote products derived from this software": "bsd-3-clause",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License": "gpl,gpl-3.0"}
    assert license_labels(want) == list(want.values())


def test_line_counts_match_brute_force(spark):
    docs, rows = D.table(spark)
    want = Counter()
    for i, t in rows:
        w = D.words(t)
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        twice = {p for k in range(len(w) - 7) if runs[tuple(w[k:k + 8])] > 1 for p in range(k, k + 8)}
        full = [x for x in (t or "").split("\n") if D.words(x)]
        want[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(full) - len(set(full)), len(twice)] += 1
    model = lines.fit_field([], [], 8)
    got = lines.judge_lines(docs, model, ["doc_id"]).drop("content_share")
    assert Counter(tuple(r) for r in got.collect()) == want


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(4)
    for _ in range(50):
        field = lines.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
        x = rng.normal(size=(6, 3))
        choices = [np.array([n >> k & 1 for k in range(6)]) for n in range(64)]
        scores = [y @ (x @ field.weights) + field.pairs[y[:-1], y[1:]].sum() for y in choices]
        assert (field.decode(x) == choices[int(np.argmax(scores))]).all()


def test_lines_of_one_text_get_both_labels():
    # made-up articles and menus; each text of the fit has one label only
    article = [f"Member {i} of the council spoke about plan {i * 7} for the river." for i in range(15)]
    menu = [f"{w} | {w[::-1]} ***" for w in "home about contact login register search cart help news".split()]

    def features(rows):
        data = "\n".join(rows).encode()
        return lines.read_lines(np.frombuffer(data, np.uint8), np.array([0, len(data)])).features

    texts = [(article[k:k + 6], 1) for k in range(9)] + [(menu[k:k + 4] + article[k:k + 1], 0) for k in range(5)]
    field = lines.fit_field([features(rows) for rows, _ in texts], [y for _, y in texts], features(menu).shape[1])
    assert field.decode(features(article + menu)).tolist() == [True] * len(article) + [False] * len(menu)
    assert field.decode(features(menu + article)).tolist() == [False] * len(menu) + [True] * len(article)


def test_terms_that_only_matter_in_pairs():
    # made-up terms: label 1 has both of 1 and 2 or neither, so each alone says nothing
    rng = np.random.default_rng(6)
    one, label = rng.integers(0, 2, (2, 1200))
    two = np.where(label == 1, one, 1 - one)
    terms = [np.array(sorted({*([1] if a else []), *([2] if b else []), *rng.integers(3, 60, 12).tolist()}), np.uint64)
             for a, b in zip(one, two)]
    assert toxicity.choose_terms(terms[:800], label[:800].astype(float), 512, 4).tolist() == []
    model = toxicity.fit_machine(terms[:800], label[:800])
    assert model.terms.tolist() == [1, 2]
    x = toxicity.presence(np.concatenate(terms[800:]), np.cumsum([0, *map(len, terms[800:])]), model.terms)
    assert ((model.score(x) >= 0.5) == label[800:]).all()


@pytest.mark.parametrize(("job", "column", "least"), [
    (toxicity.toxic_documents, "toxic", 0.9), (quality.quality_documents, "quality", 0.97)])
def test_held_out_labels(spark, data_root, job, column, least):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", column)
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r[column] for r in rows]) >= least


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.99


def test_models_without_labels(spark):
    docs, rows = D.table(spark)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.toxicity(docs, toxicity.train(docs, none)).count() == len(rows)
    assert quality.quality(docs, quality.train(docs, none)).count() == len(rows)
    assert lines.judge_lines(docs, lines.train(docs, none)).where("content_share = 1").count() > 0
    unknown = language.identify(docs, language.train(docs.where("false")))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}
    assert docs.where(labelled.held_out(0, 5) & docs["doc_id"].isNull()).count() == 0


def test_a_language_does_not_depend_on_the_texts_around():
    parts = {"en": ["the cat and the dog ate a fish", "this is what they had"], "fr": ["le chat et le chien ont une maison", "c'est la vie"]}
    batch = pa.RecordBatch.from_pylist([{"lang": k, "text": t} for k, found in parts.items() for t in found])
    models = language.fit_models(pa.Table.from_batches(language.count_grams(iter([batch]))).to_pandas()
                                 .groupby(["lang", "gram"], as_index=False)["n"].sum())
    texts = ["a", "the", "le", "", None, "42 !", "la maison", "a", "they had a fish"]
    together = list(zip(*(x.tolist() for x in language._identified(models, texts, 6.0))))
    backwards = list(zip(*(x.tolist() for x in language._identified(models, texts[::-1], 6.0))))[::-1]
    alone = [tuple(x.tolist()[0] for x in language._identified(models, [t], 6.0)) for t in texts]
    assert [b for b, *_ in together] == [b for b, *_ in backwards] == [b for b, *_ in alone]
    assert np.allclose([s for _, s, _ in together], [s for _, s, _ in alone])
    assert [b == len(models.languages) for b, *_ in alone] == [False, False, False, True, True, True, False, False, False]


def test_personal_data_in_very_long_runs():
    # made-up runs that would take hours if every place in them were tried
    started = time.monotonic()
    for text in ("7" * 10**6, "a dot b" + " " * 10**6 + "c", "one " * 250_000, "1." * 500_000, "( " * 500_000 + "dot"):
        pii.find_spans(text)
    assert time.monotonic() - started < 60
