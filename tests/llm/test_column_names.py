"""Operators keep all columns, whatever they are called."""

from questlake.llm import byte_pairs, decontamination, jobs, language_models, repeated_passages, toxicity


def test_names_that_need_quoting(spark):
    names = ["source-url", "a b", "from", "row", "x.y"]
    docs = spark.createDataFrame([(1, "one two", *"abcde"), (2, None, *"abcde")], ["doc_id", "text", *names])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([("i", "three")], "item_id string, text string")
    models = language_models.learn(docs.selectExpr("text", "'en' AS lang"), docs.selectExpr("text", "'en' AS lang"))
    encoded = byte_pairs.encode_documents(docs, jobs.tokenizer_file())
    assert encoded.columns == [*docs.columns, "token_ids"] and encoded.count() == 2
    for kept in (decontamination.drop_contaminated(docs, benchmark), repeated_passages.remove_repeated_passages(docs),
                 language_models.identify(docs, models).select("row.*"),
                 toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels, ["toxic"])).select("row.*")):
        assert kept.columns == docs.columns and kept.count() == 2
