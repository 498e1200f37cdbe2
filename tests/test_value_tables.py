"""Codes and frequencies are joined from tables, so vocabularies may have any size."""

from clueflow.operators import encode


def test_codes_and_shares_of_a_large_vocabulary(spark):
    df = spark.range(60_000).selectExpr("id", "if(id = 7, null, format_string('v%05d', id)) as kind", "cast(null as string) as none")
    codes = encode.value_table(encode.vocabulary_table(df, ["kind"]))
    rows = encode.attach_values(df, codes, ["kind"], "code", "{}_code").where("id in (0, 6, 7, 8, 59999)").orderBy("id").collect()
    assert [r["kind_code"] for r in rows] == [0, 6, 59_999, 7, 59_998]
    shares = encode.frequency_columns(df, ["kind", "none"])
    assert dict(shares.dtypes)["none_freq"] == "double"
    assert shares.where("id = 7 and kind_freq is null or none_freq is not null").count() == 1
    assert shares.where("kind_freq = 1 / 59999D").count() == 59_999


def test_an_empty_table_has_no_shares(spark):
    assert encode.frequency_columns(spark.createDataFrame([], "kind string"), ["kind"]).count() == 0
