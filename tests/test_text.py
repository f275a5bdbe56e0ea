from pyspark.sql import functions as F

from sentiloom.functions import regex_tokens, space_words, terms, terms_sql
from sentiloom.functions.text import TermRule

# (text, classifier tokens, classifier terms, word-count words)
CASES = [
    ("Good, good", ["good", "good"], ["good", "good"], ["good,", "good"]),
    ("I can't &quot;WAIT&quot;", ["i", "can", "t", "quot", "wait", "quot"], ["i", "can", "wait"],
     ["i", "can't", "&quot;wait&quot;"]),
    ("for @bob_1 #Fun!", ["for", "bob_1", "fun"], ["bob_1", "fun"], ["for", "@bob_1", "#fun!"]),
    ("Über café", ["ber", "caf"], ["ber", "caf"], ["über", "café"]),
    ("x\ty\nz", ["x", "y", "z"], ["x", "y", "z"], ["x\ty\nz"]),
    ("the a of", ["the", "a", "of"], [], ["the", "a", "of"]),
    (" a  B ", ["a", "b"], ["b"], ["", "a", "", "b"]),
    ("", [], [], [""]),
    ("  ", [], [], []),
    (None, [], [], []),
    ("İstanbul", ["i", "stanbul"], ["i", "stanbul"], ["i̇stanbul"]),
    ("привет мир", [], [], ["привет", "мир"]),
]


def test_tokenizers_match_the_rules(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    rows = df.select("i", regex_tokens("t").alias("tok"), terms("t").alias("terms"), space_words("t").alias("w"))
    got = {r.i: (r.tok, r.terms, r.w) for r in rows.collect()}
    for i, (_, tok, trm, w) in enumerate(CASES):
        assert got[i] == (tok, trm, w), CASES[i][0]


def test_lower_twice_is_lower_once(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    assert df.where(F.lower(F.lower("t")) != F.lower("t")).count() == 0


def test_stop_words_are_found_by_hash_in_both_forms_of_the_rule(spark):
    rule = TermRule(stop_words=tuple(f"Word{i}" for i in range(12)))
    rows = spark.createDataFrame([("WORD3 stays word11 Here",)], "features_raw string")
    for found in (terms("features_raw", rule), F.expr(terms_sql("features_raw", rule))):
        assert rows.select(found).first()[0] == ["stays", "here"]
        plan = rows.select(found)._jdf.queryExecution().optimizedPlan().toString()
        assert "INSET" in plan and "array_contains" not in plan
    every = TermRule(stop_words=())
    for found in (terms("features_raw", every), F.expr(terms_sql("features_raw", every))):
        assert rows.select(found).first()[0] == ["word3", "stays", "word11", "here"]
