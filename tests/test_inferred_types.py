"""Column types found in documents, on made-up lines."""

from pyspark.sql import functions as F

from nightledger.sources.inferred import inferred_types


def test_each_line_is_parsed_once(spark):
    lines = ['{"day": "2030-01-31", "at": "2030-01-31", "n": 20300131, "none": null}', '{"day": "2030-02-01", "at": "2030-02-01T10:00:00Z"}', "{}"]
    text = spark.createDataFrame([(line,) for line in lines], "line string").repartition(2)
    documents = text.select(F.try_variant_get(F.try_parse_json("line"), "$", "map<string,string>").alias("fields"))
    types = inferred_types(documents)
    assert types._jdf.queryExecution().optimizedPlan().toString().lower().count("parse") == 1
    assert {tuple(r) for r in types.collect()} == {("day", "date"), ("at", "timestamp"), ("n", "string")}
