"""Texts count as JSON only if they hold one value and nothing else. The broken texts are made up for the tests."""

import pytest

from editlake.functions.variant import with_json

GOOD = ['{"a": 1}', " [1, 2] ", "7", '"x"', "null", '{"a": {"b": []}}']
BAD = ["{} xyz", "{}{}", '{"a": 1}] x', '{"a": 1}} x', "1, 2", "", "{", '{"a": 1}],"end":0} x', '{"a": 1, "a": 2}', None]


@pytest.mark.parametrize(("texts", "valid"), [(GOOD, True), (BAD, False)])
def test_one_json_value(spark, texts, valid):
    rows = with_json(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "v").selectExpr("t", "v is not null ok").collect()
    assert [(r["t"], r["ok"]) for r in rows] == [(t, valid) for t in texts]
