"""Text column functions against known cases and Spark ML transformers."""

from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer

from tessera.functions import binary, text


def test_clean_tokens_known_case(spark):
    # made-up review text for the test
    df = spark.createDataFrame([("Don't  stop the Café!",), ("",)], "t string")
    got = [r[0] for r in df.select(text.clean_tokens("t")).collect()]
    assert got == [["dont", "stop", "café"], []]


def test_stop_words_equal_spark_default():
    assert text.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")


def test_split_words_matches_tokenizer(spark):
    samples = ["Hello  World", " lead", "trail \t\n", "", "   ", "@Air late!\x0bNow", "a b c"]
    df = spark.createDataFrame([(s,) for s in samples], "text string")
    ours = [r[0] for r in df.select(text.split_words("text")).collect()]
    ml = [r[0] for r in Tokenizer(inputCol="text", outputCol="w").transform(df).select("w").collect()]
    assert ours == ml


def test_ngrams_match_mllib(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "tokens array<string>")
    ours = [r[0] for r in df.select(text.ngrams("tokens", 2)).collect()]
    ml = [r[0] for r in NGram(n=2, inputCol="tokens", outputCol="g").transform(df).select("g").collect()]
    assert ours == ml == [["a b", "b c"], [], []]


def test_topic_terms_drop_not_clean(spark):
    df = spark.createDataFrame([("Night, NIGHTS don't gardens garden3 été the these",)], "t string")
    assert df.select(text.topic_terms("t")).first()[0] == ["nights", "gardens"]


def test_keyword_match_is_whole_token(spark):
    df = spark.createDataFrame([("#Quellball!",), ("quellballs",), (None,)], "text string")
    assert [r[0] for r in df.select(text.contains_keyword("text", "quellball")).collect()] == [True, False, False]


def test_int32_round_trip(spark):
    df = spark.createDataFrame([(3,), (0,), (-2,), (70000,)], "x int")
    rows = df.select(binary.int32_to_bytes("x").alias("b")).select(
        "b", binary.bytes_to_int32("b").alias("y")).collect()
    assert bytes(rows[0]["b"]) == b"\x00\x00\x00\x03"
    assert [r["y"] for r in rows] == [3, 0, -2, 70000]
    odd = spark.createDataFrame([(bytearray(b"\x00\x03"),), (None,)], "b binary")
    assert [r[0] for r in odd.select(binary.bytes_to_int32("b")).collect()] == [None, None]


def test_drop_blank_trims_and_drops(spark):
    df = spark.createDataFrame([([" a", "", "b\t", "\n", "c"],)], "t array<string>")
    assert df.select(text.drop_blank("t")).first()[0] == ["a", "b", "c"]


def test_final_line_separators_count_as_characters(spark):
    row = spark.createDataFrame([("word\u2028", "a \u2028", "word\u0085")], "a string, b string, c string").select(
        text.topic_terms("a").alias("a"), text.split_words("b").alias("b"), text.topic_terms("c").alias("c")).first()
    assert row.a == row.c == []
    assert row.b == ["a", "\u2028"]
