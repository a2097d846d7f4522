from cinesift.functions.columns import parse_vector_text, text_tokens


def test_tokens_are_split_before_they_are_lower_cased(spark):
    rows = spark.createDataFrame([("İstanbul 2",), ("ΟΔΟΣ.Α",), (None,)], "t string").select(text_tokens("t").alias("w"))
    assert [r.w for r in rows.collect()] == [["i̇stanbul", "2"], ["οδος", "α"], []]


def test_vector_text_allows_all_white_space(spark):
    rows = spark.createDataFrame([("[1,\t2\n,3]",), (" [1,2,3]\n",), ("[1,2]",), ("[1,x,3]",)], "t string")
    assert [r.v for r in rows.select(parse_vector_text("t", 3).alias("v")).collect()] == [[1, 2, 3], [1, 2, 3], None, None]
