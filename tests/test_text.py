"""Tokenizer, stripping, stemming and stop words on hand-checked inputs and on the corpus."""

from __future__ import annotations

import itertools

import regex
from pyspark.sql import functions as F

from corpusframe.functions.porter import stem
from corpusframe.functions.text_rules import TOKENIZER_RULES, WHITESPACE_CHARS
from corpusframe.operators import text as T
from corpusframe.plans import corpus
from corpusframe.plans import text as P

# Short English proverbs used as a sample corpus.
HARBOR = [
    "Rain fell on the harbor before dawn",
    "Sailors mended torn nets, singing quietly.",
    "Two gulls circled the tower.",
    "The baker sold warm bread to sailors.",
    "No boat left before the rain ended.",
]
HARBOR_TERMS = [
    ["rain", "fell", "harbor", "befor", "dawn"],
    ["sailor", "mend", "torn", "net", "", "sing", "quietli", ""],
    ["two", "gull", "circl", "tower", ""],
    ["baker", "sold", "warm", "bread", "sailor", ""],
    ["No", "boat", "left", "befor", "rain", "end", ""],
]


def _terms(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = T.prepare_terms(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pos", "term"))).alias("t"))
    got = {r["doc_id"]: [x["term"] for x in r["t"]] for r in rows.collect()}
    return [got.get(i, []) for i in range(len(texts))]


def test_terms_of_plain_sentences(spark):
    assert _terms(spark, HARBOR) == HARBOR_TERMS


def test_edge_case_terms(spark):
    texts = ["Don't run.", "We cannot swim", "this was his", "a A 7 42", "skies dying ties goes", "(cats) cats", "", None]
    assert _terms(spark, texts) == [
        ["Do", "n't", "run", ""], ["We", "swim"], ["thi", "wa", "hi"], ["A", "42"],
        ["sky", "die", "tie", "goe"], ["", "cat", "", "cat"], [], [],
    ]


def test_tokens_keep_positions_and_punctuation(spark):
    docs = spark.createDataFrame([(0, 'He said, "hi there." 1,000 x: y... gonna (ok)')], "doc_id long, text string")
    toks = [r["token"] for r in T.tokenize(docs).orderBy("pos").collect()]
    assert toks == ["He", "said", ",", "``", "hi", "there", ".", "''", "1,000", "x", ":", "y", "...", "gon", "na", "(", "ok", ")"]


def _python_pattern(java: str) -> str:
    braces = regex.sub(r"\\x\{([0-9A-Fa-f]+)\}", lambda m: "\\U%08x" % int(m.group(1), 16), java)
    return braces.replace(r"\z", r"\Z")


def _python_tokens(text):
    padded = text or ""
    for pattern, repl in TOKENIZER_RULES:
        py = regex.sub(r"\$(\d+)", r"\\g<\1>", repl)
        padded = regex.sub(_python_pattern(pattern), py, padded)
    return [t for t in regex.split("[" + regex.escape(WHITESPACE_CHARS) + "]+", padded) if t]


def test_jvm_rules_equal_python_rules_on_corpus(spark, sf001):
    docs = P.sentence_docs(spark, sf001, ["text"])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    tok = T.tokenize(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("t"))
    got = {r["doc_id"]: [x["token"] for x in r["t"]] for r in tok.collect()}
    bad = [d for d, t in texts.items() if got.get(d, []) != _python_tokens(t)]
    assert not bad, bad[:5]


def test_texts_prepared_by_word_have_the_stems_of_their_tokens(spark, sf001):
    pieces = ["Cannot", "n't", "'s", "gonna", "...", "--", '"', "'", "(", ")", ".", ",", ":", "7", "é", "ſ", "²", "𝒳", "„", " ", "\u2003", "\x1c", "The"]
    texts = ["".join(p) for p in itertools.product(pieces, repeat=3)] + [None]
    odd = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for docs in (odd, P.sentence_docs(spark, sf001, ["text"])):
        stems = T.stem(T.strip_punctuation(T.tokenize(docs)))
        whole = T.with_stem_array(docs, "stems").select("doc_id", F.posexplode("stems").alias("pos", "token"))
        assert stems.exceptAll(whole).isEmpty() and whole.exceptAll(stems).isEmpty()


def test_more_sentences_are_prepared_in_more_tasks(spark, tmp_path, monkeypatch):
    spark.range(400).select(F.col("id").alias("sentence_id"), F.lit("A gull.").alias("text")).write.parquet(str(tmp_path / "sentences.parquet"))
    monkeypatch.setattr(P, "TASK_SENTENCES", 20)
    assert P.strip_punctuation(spark, str(tmp_path)).rdd.getNumPartitions() == 20


def test_strip_keeps_inner_and_non_ascii(spark):
    docs = spark.createDataFrame([(0, "«x» --- 'tis n't ...")], "doc_id long, text string")
    got = [r["token"] for r in T.strip_punctuation(T.tokenize(docs)).orderBy("pos").collect()]
    assert got == ["«x»", "", "", "tis", "n't", ""]


def test_porter_variant():
    cases = {
        "goes": "goe", "was": "wa", "this": "thi", "skies": "sky", "Skies": "ski", "sky": "sky", "dying": "die",
        "lying": "lie", "ties": "tie", "flies": "fli", "spied": "spi", "died": "die", "innings": "inning",
        "news": "news", "proceed": "proceed", "dry": "dri", "may": "may", "are": "are", "generalization": "gener",
        "hopefully": "hope", "geology": "geolog", "agreed": "agre", "hopping": "hop", "filing": "file",
        "We": "We", "Do": "Do", "élan": "élan", "running": "run", "electrical": "electr", "adoption": "adopt",
    }
    assert {w: stem(w) for w in cases} == cases


def test_stem_dictionary_counts_every_token(spark, sf001):
    dic = P.stem_dictionary(spark, sf001)
    total = dic.agg(F.sum("occurrences")).first()[0]
    assert total == P.strip_punctuation(spark, sf001).count()
    sample = dic.orderBy(F.col("occurrences").desc()).limit(200).collect()
    assert all(stem(r["token"]) == r["stem"] for r in sample)


def test_stop_words_from_table_are_exact(spark, sf001):
    words = {r["word"] for r in spark.read.parquet(f"{sf001}/stop_lists.parquet")
             .where(F.col("list_name").isin("english_basic", "letters_digits", "punctuation")).collect()}
    kept = P.remove_stop_words_from_table(spark, sf001)
    assert kept.where(F.col("term").isin(list(words))).count() == 0
    stemmed = P.stem_corpus(spark, sf001)
    assert kept.count() == stemmed.where(~F.col("token").isin(list(words))).count()


def test_score_and_token_plans_stay_in_the_jvm(spark, sf001):
    from corpusframe.plans import scores

    for df in (scores.score_summary(spark, sf001), P.tokenize_corpus(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_fused_words_and_final_periods(spark):
    from corpusframe.functions.text_rules import treebank_tokens

    expected = {"gonna-be": ["gon", "na", "-be"], "I cannot.": ["I", "can", "not", "."], "wanna-be": ["wanna-be"],
                "wanna": ["wan", "na"], "U.S..": ["U.S.."], "the end.": ["the", "end", "."]}
    rows = spark.createDataFrame([(t,) for t in expected], "text string").select("text", treebank_tokens(F.col("text")).alias("tokens"))
    assert {r["text"]: r["tokens"] for r in rows.collect()} == expected


def test_source_stats_prepare_each_text_once(spark, tmp_path):
    rows = [(1, "a", "The gull saw the gull."), (2, "a", None), (3, "a", "the"), (4, "b", ""), (4, "b", "")]
    spark.createDataFrame(rows, "sentence_id long, source string, text string").write.parquet(str(tmp_path / "sentences.parquet"))
    stats = P.source_text_stats(spark, str(tmp_path))
    assert stats._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    got = {r["source"]: tuple(r)[1:] for r in stats.collect()}
    # Documents, null, empty, tokens, terms, distinct terms; the stripped period is an empty term.
    assert got == {"a": (3, 1, 2, 7, 4, 3), "b": (1, 0, 1, 0, 0, 0)}


def test_corpus_counts_need_no_shuffle_of_terms(spark):
    docs = spark.createDataFrame([(1, "gull gull the crane"), (2, None), (1, "gull")], "doc_id long, text string")
    counts = corpus.scope_bag_of_words(docs, [])
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    merged = corpus.scope_bag_of_words(docs, [], unique=False)
    assert {tuple(r) for r in merged.collect()} == {(1, "gull", 3), (1, "crane", 1)}
