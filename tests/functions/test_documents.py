from pyspark.sql.functions import isnotnull, size

from ingot.functions.documents import parse_document, extract_records, extract_text
from tests.support import collect_rows


def read(spark, cases, column):
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    return dict(collect_rows(df.select("text", column)))


def test_parse_document_requires_single_complete_json_value(spark):
    # The malformed inputs are synthetic test data.
    malformed = [
        "",
        " ",
        "{} {}",
        "{},{}",
        '{"a":1}]',
        '{"a":',
        "{'a':1}",
        '{"a":01.5}',
        "NaN",
        None,
    ]
    cases = dict.fromkeys(malformed, False) | dict.fromkeys(
        [" {} ", "null", '{"a":1,"a":2}'], True
    )
    assert read(spark, cases, isnotnull(parse_document("text", ["a"]))) == cases


def test_extract_text_returns_scalars_as_strings(spark):
    values = {
        "7": "7",
        "7.10": "7.10",
        "1e3": "1e3",
        "true": "true",
        '"[1]"': "[1]",
        '""': "",
    }
    values |= {r'"\"b\": 1.0"': '"b": 1.0', "null": None, "[1]": None, "{}": None}
    cases = {f'{{"a": {{"b" : {value}}}}}': text for value, text in values.items()}
    cases |= {'{"a": [{"b": 1}]}': None, '{"a": {"B": 1}}': None}
    assert (
        read(spark, cases, extract_text(parse_document("text", ["a.b"]), "$.a.b"))
        == cases
    )


def test_extract_records_returns_objects_from_array_or_single_object(spark):
    cases = {
        '{"d": [{}, 1, null, [{}], "{}", {}]}': 2,
        '{"d": {}}': 1,
        '{"d": 1}': 0,
        "[": 0,
    }
    assert (
        read(spark, cases, size(extract_records(parse_document("text"), "$.d[*]")))
        == cases
    )
