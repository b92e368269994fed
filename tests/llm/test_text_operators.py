"""Text operators against brute force, exact round trips and held-out texts.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import ngram_join, source_mix
from starmart.llm.disclosure import find_entities, find_personal_data, redact
from starmart.llm.language_id import identify_languages, learn_profiles
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.ngram_join import similar_text_groups
from starmart.llm.pieces import decode_texts, encode_texts
from starmart.llm.source_mix import mix_sources
from starmart.llm.suffix_tree import learn_suffix_tree, score_texts
from starmart.llm.toxicity import score_toxicity, train_toxicity
from starmart.session import BATCH_BYTES

DOCS = "doc_id bigint, text string, lang string, source string, n bigint, i int, token string, line string"
ODD = [None, "", "   ", "\n\t", "x", "é 漢字 🙂", "a" * 3000, "word " * 4000]


def _docs(spark, texts, source="s"):
    """Documents with extra columns named like the operators' own."""
    rows = [(i, text, "en", source, 1, 2, "t", "l") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _sentence(rnd, words, n):
    return " ".join(rnd.choice(words) for _ in range(n))


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _largest_batch(spark) -> int:
    """Bytes of the largest batch in which 300 texts of 100,000 letters each reach Python."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("a"), F.lit(100_000)).alias("text"))
    return max(row.size for row in texts.mapInArrow(sizes, "size bigint").collect())


@pytest.mark.parametrize("operator", [
    learn_profiles, similar_text_groups, lambda docs: identify_languages(docs, docs.selectExpr("lang", "n gram", "i rank")),
    lambda docs: encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))])
def test_long_texts_reach_python_in_small_batches(spark, operator):
    spark.conf.unset(BATCH_BYTES)
    operator(_docs(spark, ["some words"]))
    assert _largest_batch(spark) < 5_000_000


def test_own_batch_size_is_kept(spark):
    spark.conf.set(BATCH_BYTES, "1m")
    learn_profiles(_docs(spark, ["some words"]))
    assert spark.conf.get(BATCH_BYTES) == "1m"
    spark.conf.unset(BATCH_BYTES)


@pytest.mark.parametrize("joined_texts", [50, 2])
def test_similar_texts_match_brute_force(spark, monkeypatch, joined_texts):
    monkeypatch.setattr(ngram_join, "JOINED_TEXTS", joined_texts)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 4)
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = _sentence(rnd, words, 60).split()
        for edits in (0, 0, 1, 1, 1, 2, 2, 2, 2, 3, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(60)] = rnd.choice(words)
            texts.append(" ".join(copy))
    texts += [*ODD, "one two", "ONE two", "one two three"]
    rows = similar_text_groups(_docs(spark, texts)).collect()
    sets = [_shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_no_documents_give_no_groups(spark):
    assert similar_text_groups(_docs(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_pieces_decode_to_the_text(spark, piece_model, dropout):
    texts = [*ODD, "Hello  there, general▁text\x00", "thereabouts " * 30]
    out = decode_texts(encode_texts(_docs(spark, texts), piece_model, dropout), piece_model).collect()
    assert {r.doc_id: r.decoded for r in out} == dict(enumerate(texts))
    if not dropout:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        assert all(r.pieces == model.encode(r.text) for r in out if r.text and "▁" not in r.text)


def test_merge_dropout_follows_its_seed(spark, piece_model):
    docs = _docs(spark, ["international understanding of reproducible segmentation " * 5])
    first, again, other = (encode_texts(docs, piece_model, 0.3, seed).first().pieces for seed in (1, 1, 2))
    assert first == again != other


def test_every_occurrence_draws_its_own_merges(spark, piece_model):
    docs = _docs(spark, ["internationalisation " * 200] * 2).withColumn("doc_id", F.lit(1)).withColumn(
        "copy", F.monotonically_increasing_id())
    first, second = (r.pieces for r in encode_texts(docs, piece_model, 0.3, copy_col="copy").collect())
    assert first != second
    cuts = {tuple(encode_texts(docs.withColumn("doc_id", F.lit(i)), piece_model, 0.3).first().pieces[:6])
            for i in range(12)}
    assert len(cuts) > 4


def test_toxicity_ranks_held_out_texts(spark):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [_sentence(rnd, [*words, *["vilest"] * 12] if i % 4 == 0 else words, 60) for i in range(800)]
    docs = _docs(spark, [*texts, *ODD])
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = train_toxicity(docs.where("doc_id < 600"), labels)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    held = [(i, "vilest" in texts[i]) for i in range(600, 800)]
    assert sum((scores[i] >= 0.5) == toxic for i, toxic in held) >= 190


def test_toxicity_without_examples_gives_every_text_the_prior(spark):
    docs = _docs(spark, ["a b", None])
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert len({r.score for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}) == 1


def test_personal_data_and_the_terms_that_reveal_it(spark):
    rnd = random.Random(3)
    words = ["alpha", "beta", "gamma", "delta", "omega"] * 3
    texts = [f"{_sentence(rnd, words, 9)} Zoltanka writes zk@mail.example {_sentence(rnd, words, 9)}" for _ in range(6)]
    texts += [_sentence(rnd, words, 30) for _ in range(60)]
    texts += ["1.2.3.4 and 1.2.3.4.5.6.7.8 and 999.1.1.1", "a@b.c_d@e.f", "4 1 1 1-1111-1111-1111 x",
              "+1 (222) 555-0100. +12", *ODD]
    docs = _docs(spark, texts)
    found = find_personal_data(docs)
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in found.collect()}
    for i in range(6):
        assert spans[i] == [("email", "zk@mail.example"), ("term", "Zoltanka"), ("term", "writes")]
    assert spans[66] == [("ip", "1.2.3.4"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert spans[67] == [("email", "a@b.c"), ("email", "_d@e.f")]
    assert spans[68] == [("card", "4 1 1 1-1111-1111-1111")]
    assert spans[69] == [("phone", "+1 (222) 555-0100")]
    assert not any(spans[i] for i in [*range(6, 66), *range(70, len(texts))])
    clean = {r.doc_id: r.text for r in redact(docs, found).collect()}
    assert clean[67] == "[EMAIL][EMAIL]" and clean[66] == "[IP] and [IP].[IP] and 999.1.1.1"
    assert "Zoltanka" not in clean[0] and clean[10] == texts[10]


def test_a_name_beside_an_address_seen_twice_reveals_it(spark):
    rnd = random.Random(7)
    words = ["alpha", "beta", "gamma", "delta", "omega"]
    texts = [f"{_sentence(rnd, words, 9)} Zoltanka 12 34 zk@mail.example {_sentence(rnd, words, 9)}" for _ in range(2)]
    texts += [f"copied Miraflor mf@mail.example {_sentence(rnd, words, 9)}"] * 5
    texts += [_sentence(rnd, words, 30) for _ in range(300)]
    found = find_personal_data(_docs(spark, texts)).where("size(spans) > 0").collect()
    spans = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in found}
    assert spans == {i: ["zk@mail.example", "Zoltanka"] if i < 2 else ["mf@mail.example"] for i in range(7)}


def test_contexts_are_cut_by_length_only(spark):
    text = "Zoltanka pays 12 with 4111-1111-1111-1111 or 34 as Miraflor says"
    card = find_entities(_docs(spark, [text]), 30).where("kind = 'card'").first()
    assert (card.before, card.after) == ("Zoltanka pays 12 with ", " or 34 as Miraflor says")


def test_names_seen_once_beside_addresses_seen_once_are_marked(spark):
    rnd = random.Random(9)

    def rare():
        return "".join(rnd.choice("bdfgklmnprst") + rnd.choice("aeiou") for _ in range(5))

    def text(middle):
        words = [rare() if rnd.random() < 0.05 else rnd.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(40)]
        return f"{' '.join(words[:20])} {middle} {' '.join(words[20:])}"

    names = [rare().capitalize() for _ in range(30)]
    texts = [text(f"{name} a{i}@mail.example") for i, name in enumerate(names)]
    texts += [text(f"b{i}@mail.example") for i in range(30)] + [text("") for _ in range(300)]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"]
             for r in find_personal_data(_docs(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [[name] for name in names] + [[]] * 330


def test_sources_reach_their_target_weights(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else None) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("copy", F.lit("x"))
    mixed = mix_sources(docs, targets={"big": 1.0, None: 1.0})
    count = Counter(r.source for r in mixed.collect())
    assert count["big"] == pytest.approx(3000, rel=0.1) and count[None] == pytest.approx(3000, rel=0.1)
    copies = Counter(r.doc_id for r in mixed.where("source is null").collect())
    assert sum(copies[i] == 0 for i in range(0, 6000, 10)) == pytest.approx(600 * math.exp(-5), abs=10)
    assert mixed.exceptAll(mix_sources(docs, targets={"big": 1.0, None: 1.0})).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_any_number_of_sources_is_mixed_alike(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('x', cast(1 + id % 7 as int)) as text",
                                        "if(id % 3 = 0, 'hot', nullif(string(id % 500), '7')) as source", "0 as rate")
    sent = sorted((r.doc_id, r.copy) for r in mix_sources(docs).collect())
    monkeypatch.setattr(source_mix, "SENT_SOURCES", 10)
    assert sorted((r.doc_id, r.copy) for r in mix_sources(docs).collect()) == sent


def test_repetition_follows_the_poisson_distribution(spark):
    rows = [(rate, u) for rate in (0.0, 0.3, 4.0, 900.0) for u in (0.0, 0.2, 0.5, 0.9, 0.9999)]
    found = spark.createDataFrame(rows, "rate double, u double").select(
        "rate", "u", source_mix.poisson_count(F.col("rate"), F.col("u")).alias("n")).collect()
    for rate, u, n in found:
        up_to = [sum(math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(last)) if rate else last
                 for last in (n, n + 1)]
        assert (n == 0 or up_to[0] <= u) and u < up_to[1]


def test_likelihoods_sum_to_one_and_match_counts(spark):
    rnd = random.Random(4)
    texts = [_sentence(rnd, ["the", "then", "there", "other"], 40) for _ in range(80)] + ODD
    docs = _docs(spark, texts)
    train = docs.where("doc_id % 2 = 0").select("text")
    tree = learn_suffix_tree(train, depth=4)
    unseen = 256 - len(set(tree.column.tolist())) + 1
    weights = [1] * (tree.logs.shape[1] - 1) + [unseen]
    assert ((10.0 ** tree.logs[1:].astype(float)) @ weights).tolist() == pytest.approx([1] * (len(tree.logs) - 1))
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") + [None] for i, text in enumerate(texts)}
    seen = Counter(t for i, own in tokens.items() if i % 2 == 0 for t in own)
    total = sum(seen.values())
    for r in score_texts(docs, train, tree, common_share=0.1).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in seen for t in own), total)
        assert r.base_score == pytest.approx(
            sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1))) for t in own))
        assert r.score < 0


def test_contexts_stay_as_the_corpus_grows_and_score_alike_when_joined(spark):
    rnd = random.Random(6)
    common = spark.range(50_000).select(F.lit("the then there other " * 40).alias("text"))
    rare = [_sentence(rnd, ["zquvax", "zquvib", "wquvol"], 12) for _ in range(10)]
    docs = _docs(spark, [*rare, "the zquvax then", "zquvix \x00 zqu", *ODD])
    texts = common.unionByName(docs.select("text"))
    whole, split = (learn_suffix_tree(texts, shared=shared) for shared in (100_000, 10))
    assert whole.rare is None and split.rare.count() > 0
    alone, one, two = ({r.doc_id: r.score for r in score_texts(docs, docs.select("text"), tree).collect()}
                       for tree in (learn_suffix_tree(docs.select("text")), whole, split))
    assert all(one[i] > 2 * alone[i] for i in range(10))
    assert two == pytest.approx(one, rel=1e-5)


def test_tables_of_many_contexts_hold_only_the_signs_seen_after_them(spark):
    rnd = random.Random(7)
    words = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=7)) for _ in range(300)]
    docs = _docs(spark, [_sentence(rnd, words, 400) for _ in range(100)])
    tree = learn_suffix_tree(docs.select("text"))
    states, columns = tree.logs.shape
    assert tree.rare is None and states > 1000
    sent = sum(part.nbytes for part in vars(tree).values() if isinstance(part, np.ndarray))
    assert sent < 4 * states * columns  # a full table of log probabilities


def test_languages_of_unseen_texts(spark):
    rnd = random.Random(5)
    words = {"aa": ["tara", "rata", "atar", "tarra"], "bb": ["lomo", "molo", "omlo", "lommo"]}
    rows = [(i, _sentence(rnd, words[lang], 12), lang) for i in range(100) for lang in words]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = learn_profiles(texts.where("doc_id < 50"))
    out = identify_languages(texts.where("doc_id >= 50"), profiles).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in out)
    odd = identify_languages(_docs(spark, [None, "", "12 !?", "\n"]), profiles).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    nothing = identify_languages(texts.limit(2), profiles.limit(0)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_repeated_lines_keep_their_first_place(spark):
    notice = "All rights reserved by the made-up press"
    texts = [f"own line number {i} of this text\n{notice}\nshort\n{notice if i == 0 else 'end ' + str(i)}"
             for i in range(30)] + ODD
    docs = _docs(spark, texts).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 5))
    sites = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            sites[line.strip(" ")].add(i % 5)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            key = line.strip(" ")
            if len(key) >= 20 and len(sites[key]) >= 3:
                if key in seen:
                    continue
                seen.add(key)
            kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == want


def test_short_lines_on_many_sites_are_repeated_lines_too(spark):
    texts = [f"text {i}\n\nShare this\n{'Thank you.' if i < 9 else ''}" for i in range(12)]
    docs = _docs(spark, texts).withColumn("source", F.col("doc_id").cast("string"))
    left = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert left == {i: text if i == 0 else text.replace("Share this\n", "") for i, text in enumerate(texts)}
