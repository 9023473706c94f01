"""Caller-written request bodies, on made-up prompts that try to break them."""

import json

from pyspark.sql import functions as F
from lakepipe.inference.templates import filled_template

PROMPTS = ['say "hi" \\ {"a": 1}', "two\nlines\tand \u0001 é 😀", "a <prompt> inside", '"}', " "]
TEMPLATES = {
    "deep": '{ "a": [1.50, {"<prompt>": "x <prompt> y <prompt>"}], "big": 123456789012345678901234567890 }',
    "escaped": '{"a":"\\u003cprompt\\u003e","b":"\\\\<prompt>\\n"}',
    "fixed": '"no place for text"',
}


def replaced(value, prompt):
    if isinstance(value, str):
        return prompt.join(value.split("<prompt>"))
    if isinstance(value, list):
        return [replaced(v, prompt) for v in value]
    if isinstance(value, dict):
        return {replaced(k, prompt): replaced(v, prompt) for k, v in value.items()}
    return value


def test_filled_templates_equal_replaced_values(spark):
    prompts = spark.createDataFrame([(p,) for p in PROMPTS], "p string")
    for template in TEMPLATES.values():
        for row in prompts.select("p", filled_template(template, F.col("p")).alias("body")).collect():
            assert json.loads(row["body"]) == replaced(json.loads(template), row["p"])


def test_invalid_templates_are_told():
    for template in ('{"a":"<prompt>"', "<prompt>", '{"a":NaN}', "", '{"a":"\\<prompt>"}', '{"a":1} x'):
        assert filled_template(template, F.lit("x")) is None
