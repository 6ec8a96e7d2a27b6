"""Classifiers, rules, pseudonyms and licences. All texts, insults and personal data are made up for the tests."""

import itertools
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockflow.llm import license_scan, line_quality, pii, quality, toxicity
from stockflow.llm.deobfuscate import _CODE, Restorer, fit_characters, readings, restore

WORDS = "the of and river house walks green stone light under morning garden paper little north".split()


def sentence(n):
    return " ".join(random.choice(WORDS) for _ in range(n))


def test_quality_is_learnt(documents):
    random.seed(1)
    texts = [sentence(80) if k % 2 else sentence(80).upper().replace(" ", "!! ") for k in range(200)] + [None, ""]
    docs = documents(texts)
    labelled = docs.where("doc_id <= 100").select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("label"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labelled)).collect()}
    assert all((scores[k] >= 0.5) == (k % 2 == 0) for k in range(101, 201)) and 0 <= scores[201] == scores[202] <= 1


def test_pair_terms_equal_their_definition():
    random_ = np.random.default_rng(1)
    x = random_.normal(size=(3, quality.BUCKETS + quality.STATISTICS))
    v = random_.normal(size=(x.shape[1], 2))
    fm = quality.FactorisationMachine(np.zeros(quality.STATISTICS), np.ones(quality.STATISTICS), 0.0, np.zeros(x.shape[1]), v)
    pairs = np.triu(v @ v.T, 1)
    assert np.allclose(fm.margin(x), np.einsum("ni,ij,nj->n", x, pairs, x))


def test_disguised_insults_are_found(documents):
    random.seed(2)
    texts = [sentence(40) + (" you moron " if k % 4 == 0 else " ") + sentence(10) for k in range(200)]
    texts += [f"{sentence(10)} {word} {sentence(5)}" for word in ("m0r0n", "m o r o n", "moooron", "m.o.r.o.n", "garden")] + [None, ""]
    docs = documents(texts)
    labelled = docs.where("doc_id <= 200").select("doc_id", (F.col("doc_id") % 4 == 1).cast("int").alias("label"))
    model = toxicity.fit_toxicity(docs, labelled)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert [scores[k] >= 0.5 for k in range(201, 208)] == [True] * 4 + [False] * 3
    assert restore("m0r0n", fit_characters(docs)) == "moron"
    assert toxicity.drop_toxic(docs, model).where("doc_id > 200").count() == 3


def test_disguises_at_the_edges_are_found(documents):
    random.seed(6)
    texts = [sentence(40) + (" you ass idiot cunt stupid shit " if k % 4 == 0 else " ") + sentence(10) for k in range(200)]
    restorer = Restorer(fit_characters(documents(texts)))
    disguised = ["a$$", "@$$", "455", "!diot", "(unt", "stuupid", "shi+"]
    owner, codes, vocabulary = toxicity.plain_words(pa.array(disguised), restorer)
    read = [{vocabulary[int(c)].as_py() for c in codes[owner == k]} for k in range(len(disguised))]
    assert all(word in found for word, found in zip("ass ass ass idiot cunt stupid shit".split(), read, strict=True)), read


def test_lines_frequent_on_a_host_are_removed(documents):
    random.seed(3)
    menu = sentence(60)
    texts = [f"{menu}\n{sentence(20)}" for _ in range(8)] + [f"{menu}\n{sentence(200)}", sentence(70), None, "", "a b c " * 30]
    rows = {r.doc_id: r for r in line_quality.judge_documents(documents(texts)).collect()}
    assert [rows[k].kept for k in range(1, 14)] == [True] + [False] * 7 + [True, True, False, False, False]
    last = rows[13]
    assert (last.n_words, last.word_chars, last.n_repeat_words, last.base_failed) == (90, 90, 90, True)
    assert rows[1].text == texts[0] and [rows[k].text for k in range(2, 10)] == [x.split("\n")[1] for x in texts[1:9]]
    assert [rows[k].text for k in range(10, 14)] == texts[9:]
    # Counts are those of the whole text.
    assert rows[9].n_words == 260 and rows[2].n_words == 80


def plain_counts(text):
    """The counts of a text, by looking at every word, window and line."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    covered = {k + i for k, x in enumerate(windows) if windows.count(x) > 1 for i in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for x in words for c in x), len(lines) - len(set(lines)), len(covered))


def test_counts_and_verdicts_equal_looking_at_every_line(documents):
    random.seed(9)
    menu = [f"{sentence(9)} #{k} é|" for k in range(12)]
    texts = ["\n".join([*random.choices(menu, k=random.randint(0, 8)), sentence(random.randint(1, 90)), "a b  a b a b"]) for _ in range(60)]
    texts += [None, "", " \n\t\n", "x" * 5000, "one\none\r\n one"]
    docs = documents(texts).withColumn("source", (F.col("doc_id") % 2).cast("string")).withColumn("lost", F.lit("clash"))
    rows = {r.doc_id: r for r in line_quality.judge_documents(docs, min_words=20).collect()}
    keys = {k: [x.strip("\x20\x09\x0a\x0b\x0c\x0d").lower() for x in (text or "").split("\n")] for k, text in enumerate(texts, 1)}
    for k, text in enumerate(texts, 1):
        own, row = plain_counts(text), rows[k]
        hosts = [x for x in keys if x % 2 == k % 2]

        def frequent(line, hosts=hosts, k=k):
            holders = [x for x in hosts if line in keys[x]]
            return line and len(holders) >= 5 and len(holders) > 0.05 * len(hosts) and k != holders[0]

        lines = (text or "").split("\n")
        gone = [frequent(x) for x in keys[k]]
        chars = [len(x) for x in keys[k]]
        lost = sum(n for n, x in zip(chars, gone, strict=True) if x) / max(1, sum(chars))
        failed = own[0] < 20 or 100 * own[4] > 50 * own[0]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (*own, failed)
        assert (row.text or "") == "\n".join(x for x, out in zip(lines, gone, strict=True) if not out) and row.lost == pytest.approx(lost)
        assert row.kept == (not failed and lost <= 0.5)


def test_frequent_lines_are_judged_by_their_share_of_a_host(documents):
    random.seed(4)
    menu, rare = sentence(60), sentence(60)
    small = [f"{menu}\n{sentence(50)}" for _ in range(6)] + [sentence(70) for _ in range(14)]
    large = [f"{menu}\n{sentence(50)}" for _ in range(60)] + [f"{rare}\n{sentence(50)}" for _ in range(20)] + [sentence(70) for _ in range(520)]
    docs = documents(small + large).withColumn("source", F.when(F.col("doc_id") <= len(small), "small").otherwise("large"))
    rejected = {r.doc_id for r in line_quality.judge_documents(docs).where("not kept").collect()}
    # The first document of each host keeps the line.
    assert rejected == {*range(2, 7), *range(22, 81)}


def test_copies_of_a_page_count_as_documents(documents):
    random.seed(5)
    texts = [sentence(80)] * 10 + [sentence(70) for _ in range(20)]
    kept = {r.doc_id for r in line_quality.judge_documents(documents(texts)).where("kept").collect()}
    assert kept == {1, *range(11, 31)}


def test_pseudonyms_keep_formats_and_links(documents):
    texts = ["card 4111 1111 1111 1111", "paid by 4111111111111111.", "mail a.b@c.example.com", "ip 10.1.2.3.", "born 1985-02-28", "+1 (017) 555-7713", None, "", "version 4.0 of 1999"]
    found = [r.text for r in pii.pseudonymise(documents(texts), "key").orderBy("doc_id").collect()]
    assert found[0].removeprefix("card ").replace(" ", "") == found[1][8:24] != "4111111111111111"
    digits = [int(x) for x in found[1][8:24]]
    assert sum(sum(divmod(2 * x, 10)) if k % 2 == 0 else x for k, x in enumerate(digits)) % 10 == 0
    assert "a.b@" not in found[2] and "10.1.2.3" not in found[3] and found[5].startswith("+1 (")
    assert found[4].startswith("born 19") and found[4] != texts[4]
    assert found[6:] == texts[6:]


def test_only_valid_numbers_are_replaced(documents):
    same = ["no 4111 1111 1111 1112", "isbn 9783161484101", "2001-2002 2003-2004", "1 2 3 4 5 6 7 8 9 10 11 12 13", "on 2001-13-40", "at 999.1.2.3", "31.02.2001", "1 2 " * 5000]
    card = "4111 1111 1111 1111"
    among = [f"{card} 12/27", f"7 {card} 555-123-4567", f"555-123-4567 555-123-4568 {card}", f"{card} 123", "12/31/1999"]
    found = [r.text for r in pii.pseudonymise(documents(same + among), "key").orderBy("doc_id").collect()]
    assert found[: len(same)] == same
    found = found[len(same) :]
    assert not any(x in text for text in found for x in (card, "555-123", "12/31/1999")) and found[0].endswith(" 12/27")
    assert found[0][:19] == found[1][2:21] == found[2][-19:]


def test_account_numbers_stay_valid(documents):
    ibans = ["DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "FR14 2004 1010 0505 0001 3M02 606", "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00", "DE88370400440532013000"]
    found = [r.text.removesuffix(" PLN") for r in pii.pseudonymise(documents([f"{x} PLN" for x in ibans]), "key").orderBy("doc_id").collect()]
    for old, new in zip(ibans[:5], found, strict=False):
        plain = new.replace(" ", "")
        assert new != old and [x.isdigit() for x in new] == [x.isdigit() for x in old] and new[:2] == old[:2]
        assert int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1
    assert found[4].replace(" ", "") == found[0] and found[5] == ibans[5]


def test_what_only_looks_personal_stays(documents):
    digest = "d41d8cd98f00b204e9800998ecf8427e"
    same = ["ratio 100 200 3000", "000-00-0000 666-12-3456 123-00-4567", f"md5 sum {digest}", f"commit {digest}{digest[:8]}"]
    masked = [f'token = "{digest}"', f"API_KEY: {digest}", "078-05-1120", "+1 (017) 555-7713", "212-555-0187"]
    found = [r.text for r in pii.pseudonymise(documents(same + masked).withColumn("pseudonym_key", F.lit(1)), "key").orderBy("doc_id").collect()]
    assert found[: len(same)] == same
    assert all(a != b and len(a) == len(b) for a, b in zip(found[len(same) :], masked, strict=True))


def test_social_security_numbers_stay_valid_and_apart(spark):
    numbers = [f"{a:03}-{g:02}-{s:04}" for a in (1, 665, 667, 899) for g in (1, 50, 99) for s in range(1, 9999, 400)]
    rows = spark.createDataFrame([(x,) for x in numbers], "x string").select(pii.permute_social(F.col("x"), F.lit("key")).alias("y"))
    found = [r.y for r in rows.collect()]
    assert len(set(found)) == len(numbers) and all(re.fullmatch(pii.SOCIAL, x) for x in found)


def test_the_key_is_in_no_plan(documents):
    plan = pii.pseudonymise(documents(["a@b.example.com"]), "very secret")._jdf.queryExecution().toString()
    assert "very secret" not in plan


def test_restored_words_are_the_likeliest_of_all_readings(documents):
    random.seed(7)
    model = fit_characters(documents([sentence(200) + " idiot moron" * 20]))

    def score(letters):
        codes = [0, 0, *(_CODE[ord(x)] for x in letters), 0]
        return sum(model[codes[k], codes[k + 1], codes[k + 2]] for k in range(len(codes) - 2))

    for word in ["1d10t", "m0r0n", "r1v3r", "w.a.l", "h0u$e", "llight", "g@rd", "a5s"]:
        found = [("".join(x for x, _ in path), sum(cost for _, cost in path)) for path in itertools.product(*readings(word))]
        best = max(score(text) + cost for text, cost in found)
        assert max(score(text) + cost for text, cost in found if text == restore(word, model)) == pytest.approx(best)


def test_short_spaced_words_are_read(documents):
    restorer = Restorer(fit_characters(documents([sentence(60) + " you ass ass ass"])))
    owner, codes, vocabulary = toxicity.plain_words(pa.array(["you a s s here"]), restorer)
    assert "ass" in {vocabulary[int(c)].as_py() for c in codes}


def test_permutation_is_one_to_one(spark):
    size = [F.lit(x).cast("bigint") for x in (12, 25)]
    values = [r[0] for r in spark.range(300).select(pii.permute(F.col("id"), *size, F.lit("key"))).collect()]
    assert sorted(values) == list(range(300)) != values


def test_licences_are_inherited(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated documentation files"
    files = [("a/LICENSE", "Licensed under the Apache License, Version 2.0"), ("a/b/COPYING", grant), ("a/b/d/e.py", None), ("a/z.py", ""),
             ("q/r.py", "nothing"), ("q/s.py", "x\nReleased under the MIT License.\ny"), (None, "x")]
    rows = {r.path: (r.license, r.licensed_by) for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows["a/b/d/e.py"] == ("MIT", "a/b/COPYING") and rows["a/z.py"] == ("Apache-2.0", "a/LICENSE")
    assert rows["q/s.py"] == ("MIT", "q/s.py") and rows["q/r.py"] == rows[None] == (None, None)


@pytest.mark.parametrize("width", [36, 50, 72])
def test_each_notice_gets_its_own_licence(spark, width):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce the above copyright notice. "
    notices = {
        "GPL-2.0-or-later": gnu.format("program", "", "2"), "GPL-3.0-or-later": gnu.format("program", "", "3"),
        "LGPL-2.1-or-later": gnu.format("library", "Lesser ", "2.1"), "LGPL-3.0-or-later": gnu.format("program", "Lesser ", "3"),
        "AGPL-3.0-or-later": gnu.format("program", "Affero ", "3"), "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "3. Neither the name of the holder may be used to endorse or promote products.",
    }
    notices |= {name: text for name, texts in license_scan.TEMPLATES.items() if name not in notices for text in texts[-1:]}
    wrapped = {name: "\n".join(f" * {x}" for x in textwrap.wrap(text, width)) for name, text in notices.items()}
    files = [(name, f"x = 1\n{text}\ny = 2") for name, text in wrapped.items()] + [(f"{k}.py", "the work and terms of this") for k in range(100)]
    found = {r.path: r.license for r in license_scan.find_notices(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {name: name for name in notices}
