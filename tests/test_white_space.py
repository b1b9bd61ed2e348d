from petrichor.functions.text import word_tokens
from petrichor.plans.ingest import weather_observation_upsert
from petrichor.plans.sentences import normalized_text


def test_every_unicode_space_separates(spark):
    df = spark.createDataFrame([("　a b  c d!",)], "text string")
    assert df.select(word_tokens(df.text)).first()[0] == ["a", "b", "c", "d", "!"]
    assert df.select(normalized_text(df.text)).first()[0] == "a b c d!"


def test_two_folders_do_not_share_a_current_table(spark, sf0001, sf001):
    counts = [weather_observation_upsert(spark, folder).count() for folder in (sf0001, sf001, sf0001)]
    assert counts[0] == counts[2] < counts[1]
