"""Operators with trained or estimated models, and linking operators, on small made-up tables."""

from __future__ import annotations

import itertools
import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import crossentropy, decontamination, language, licences, mixing, quality, quotations
from eventide.llm.components import connected_components
from eventide.llm.tables import DOCUMENTS_SCHEMA, read_documents


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return read_documents(spark, os.path.join(data_root, "sf0.01"))


def test_held_out_language_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    found = language.word_label_languages(spark, data_dir).join(read_documents(spark, data_dir).select("doc_id", "lang"), "doc_id")
    right, = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert right > 0.97


def test_language_of_odd_texts(spark, stored):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (None, "the")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.label_languages(odd, stored).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[None].lang_pred == "en"
    assert {r.lang_pred for r in language.label_languages(odd, stored.limit(0)).collect()} == {"und"}


def test_field_equals_enumeration():
    rng = np.random.default_rng(4)
    first, k = np.array([0, 6, 7, 11]), 3
    scores, transition = rng.normal(size=(11, k)), rng.normal(size=(k, k))
    word, steps = np.zeros((11, k)), np.zeros((k, k))
    for begin, end in zip(first, first[1:]):
        paths = list(itertools.product(range(k), repeat=int(end - begin)))
        weight = np.exp([sum(scores[begin + i, l] for i, l in enumerate(p)) + sum(transition[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for path, share in zip(paths, weight / weight.sum()):
            for i, l in enumerate(path):
                word[begin + i, l] += share
            for a, b in zip(path, path[1:]):
                steps[a, b] += share
    forward, probability = language.forward_backward(scores, transition, first)
    after = np.setdiff1d(np.arange(11), first)
    assert np.allclose(probability, word) and np.allclose(language.expected_changes(forward, probability, transition, after), steps)


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCS", 20)
    texts = ["the same text again"] * 500 + [f"text number {chr(97 + i)}" for i in range(19)]
    found = language.training_segments(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"))
    assert set(found["text"]) == set(texts)


def test_quality_rejects_symbol_noise_and_keeps_prose(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    noisy = {i for i in range(0, 400, 20)}
    made = [(i, " ".join(word() + ("#$%" if i in noisy else "") for _ in range(rng.randrange(60, 300))), "en", "s", 0)
            for i in range(400)] + [(900, None, None, None, None), (901, "short", "en", "s", 5)]
    kept = {r.doc_id for r in quality.keep_regular(spark.createDataFrame(made, DOCUMENTS_SCHEMA)).collect()}
    assert kept == set(range(400)) - noisy


def test_quality_rejects_a_third_of_similar_bad_documents(spark):
    # Made-up texts: from 400 on, about every third word carries a symbol.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    made = [(i, " ".join(word() + ("#" if i >= 400 and rng.random() < 0.35 else "") for _ in range(rng.randrange(60, 300))), "en", "s", 0)
            for i in range(600)]
    kept = {r.doc_id for r in quality.keep_regular(spark.createDataFrame(made, DOCUMENTS_SCHEMA)).collect()}
    assert kept == set(range(400))


def test_changed_questions_are_found_if_consistent(spark):
    question = "If Anna buys 12 apples for 3 dollars, how many apples does she keep when Anna gives 5 away?"
    items = spark.createDataFrame([(1, question), (2, None), (3, "Short one?")], "item_id long, text string")
    other = question.replace("Anna", "Bertha").replace("12", "40").replace("5", "9")
    texts = [f"Intro. {question} More.", f"Intro. {other} More.", f"Intro. {other.replace('when Bertha', 'when Carla')} More.",
             None, "", "Nothing of the kind here, only words and words again and some more."]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1, False), (1, 1, True)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {2, 3, 4, 5}


def test_new_values_may_be_longer_and_independent(spark):
    # Made-up questions, and the same with other values.
    trip = ("a train to Paris leaves at noon with some people on board and half of them get off before the border "
            "so how many of them are still on the train when it arrives")
    fruit = "Tom has 2 apples in a basket and 2 pears in a bowl, so how many pieces of fruit are there?"
    items = spark.createDataFrame([(1, trip), (2, fruit)], "item_id long, text string")
    middle = trip.replace("half of them", "about one in four of them")
    texts = [trip.replace("Paris", "New York"), middle, fruit.replace("2 apples", "3 apples").replace("2 pears", "5 pears"),
             "so how many of them are still on the train when it arrives nobody here could ever say for certain"]
    docs = spark.createDataFrame([(i, f"Intro words. And {t} More.") for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1, True), (1, 1, False), (2, 2, True)}


def test_short_questions_are_found_at_every_position(spark):
    questions = ["Which of these rivers is the longest one in the world?", "What colour is the sky?"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = ["so " * lead + q for q in questions for lead in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(99, "What colour is the sea?")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(i, i // 6) for i in range(12)}


def test_shortages_go_to_siblings_first(spark):
    # Source a of English is short; its share goes to b, not to German.
    leaves = spark.createDataFrame([("d", "en", "a", 10), ("d", "en", "b", 500), ("d", "de", "c", 500)],
                                   "domain string, lang string, source string, tokens long")
    shares = {r.source: r.budget for r in mixing.leaf_budgets(leaves, {}, 400, 1.0).collect()}
    assert shares == {"a": 10.0, "b": 190.0, "c": 200.0}
    shares = {r.source: r.budget for r in mixing.leaf_budgets(leaves, {}, 5000, 1.0).collect()}
    assert shares == {"a": 10.0, "b": 500.0, "c": 500.0}


def test_mix_meets_budgets(stored):
    domain = mixing.domain_of(F.col("text"))
    plan = mixing.plan_mix(stored, domain)
    taken = mixing.with_copies(stored, domain, plan).groupBy(*mixing.LEVELS).agg(
        F.sum(F.col("tokens") * F.col("copies")).alias("taken"), F.max("tokens").alias("longest"))
    assert taken.join(plan, list(mixing.LEVELS)).where("abs(taken - budget) > longest / 2 + 1").count() == 0


def test_licence_notices(spark, stored):
    notices = ["The library is released under the MIT license.", "Licensed under the Apache License, Version 2.0.",
               "This text may be used under CC BY-SA 4.0."]
    extra = spark.createDataFrame([(9001, "Some words.\n" + notices[0]), (9002, notices[1]), (9003, None),
                                   (9004, "He lost his driving licence in the snow last winter.")], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph, r.family) for r in
             licences.find_notices(stored.select("doc_id", "text").union(extra)).where("doc_id > 9000").collect()}
    assert found == {(9001, 1, "mit"), (9002, 0, "apache")}


def test_wrapped_licence_notices(spark, stored):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met:")
    texts = ["Some words.\n" + textwrap.fill(mit, 78), "# Some words.\n#\n" + textwrap.fill(mit, 50, initial_indent="# ", subsequent_indent="# "),
             "Words\n\n" + textwrap.fill(bsd, 60) + "\n\nMore words\nand others.", mit, None, ""]
    extra = spark.createDataFrame([(9001 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [(r.doc_id, r.paragraph, r.family) for r in
             licences.find_notices(stored.select("doc_id", "text").union(extra)).where("doc_id > 9000").collect()]
    assert sorted(found) == [(9001, 1, "mit"), (9002, 2, "mit"), (9003, 2, "bsd"), (9004, 0, "mit")]


def test_quotations(spark):
    # Made-up messages: 2 answers 1, 3 answers 2 with both levels quoted, 4 stands alone.
    messages = [(1, 10, "Shall we meet?"), (2, 20, "On Monday A wrote:\n> Shall we  MEET?\nYes."),
                (3, 30, "> On Monday A wrote:\n> > Shall we meet?\n> Yes.\nFine."), (4, 40, "> never sent\nHello"), (5, 50, None)]
    found = quotations.build_conversations(spark.createDataFrame(messages, "message_id long, sent long, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 1, None, "Shall we meet?"), (1, 2, 2, 1, "Yes."), (1, 3, 3, 2, "Fine."), (4, 1, 4, None, "Hello"), (5, 1, 5, None, None)]


def test_partial_and_ambiguous_quotations(spark):
    # Made-up messages. 3 quotes one paragraph of 1, 4 one line of 2 and a line of its own; 7 and 8
    # quote a greeting that two messages hold, 8 together with what that greeting answered.
    first = "The hall is free on the ninth of May for our spring concert.\n\nWho can bring the chairs\nand the long tables on that day?"
    second = "My brother drives the van with all of the instruments.\nHe wants to leave at noon."
    messages = [
        (1, 10, first), (2, 20, second),
        (3, 30, "> Who can bring the chairs and\n> the long tables on that day?\nI can."),
        (4, 40, "> My brother drives the van with all of the instruments.\nGood.\n> unknown\nGood."),
        (5, 50, "> " + first.replace("\n", "\n> ") + "\nHello"), (6, 60, "> " + second.replace("\n", "\n> ") + "\nHello"),
        (7, 70, "> Hello\nHi"), (8, 80, "> > " + first.replace("\n", "\n> > ") + "\n> Hello\nHi"),
        (None, 90, "> Hello\nno id"), (9, 100, "> Same words\nSame words"), (10, None, "")]
    found = quotations.build_conversations(spark.createDataFrame(messages, "message_id long, sent long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {
        1: None, 2: None, 3: 1, 4: 2, 5: 1, 6: 2, 7: None, 8: 5, None: None, 9: None, 10: None}
    assert len(found) == len(messages)
    assert [(r.conversation_id, r.position, r.text) for r in found if r.message_id is None] == [(None, 1, "no id")]


def test_target_text_scores_lower(spark):
    good = [(i, "the cat sat on the mat and looked at the moon " * 3, True) for i in range(20)]
    bad = [(i + 100, "zq xv kj qz vx jk " * 8, False) for i in range(20)]
    docs = spark.createDataFrame(good + bad + [(200, None, None), (201, "", True)], "doc_id long, text string, good boolean")
    found = {r.doc_id: r for r in crossentropy.score_documents(docs, F.col("good"), ["doc_id"]).collect()}
    assert found[0].difference < 0 < found[100].difference
    assert found[200].n_tokens == 0 and found[200].difference is None and found[201].difference is None


def test_rare_wording_keeps_its_losses(spark, monkeypatch):
    texts = ["the cat sat on the mat " * 3, "zq xv kj", "", None, "the cat sat", "zq xv kj"]
    docs = spark.createDataFrame([(i, t, i % 2 == 0) for i, t in enumerate(texts)], "doc_id long, text string, good boolean")
    score = lambda: {r.doc_id: r.difference for r in crossentropy.score_documents(docs, F.col("good"), ["doc_id"]).collect()
                     if r.n_tokens}
    whole = score()
    monkeypatch.setattr(crossentropy, "SHARED_NGRAMS", 5)
    assert score() == pytest.approx(whole, rel=1e-6) and whole[1] > 0.1


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain + star + [(500, 500)], "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 500: 500}


@pytest.mark.parametrize("empty", [
    lambda d: language.label_languages(d, d), lambda d: quality.keep_regular(d), lambda d: mixing.mix_documents(d),
    lambda d: crossentropy.score_documents(d, F.lit(True), ["doc_id"]), lambda d: licences.find_notices(d),
    lambda d: quotations.build_conversations(d.selectExpr("doc_id AS message_id", "n_chars AS sent", "text"))])
def test_empty_tables(spark, empty):
    assert empty(spark.createDataFrame([], DOCUMENTS_SCHEMA)).count() == 0
