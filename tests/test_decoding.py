"""Strict decoding into schemas of the caller's own.  All texts are invented."""

import datetime as dt

from syncwell.functions.decoding import decode

SCHEMA = ("id bigint, name string, price double, paid boolean, day date, "
          "owner struct<mail: string, tags: array<string>>, seats array<struct<row: int, no: int>>, extra map<string, int>")
FITS = '''{"name": "É", "id": 7, "price": 1.5, "paid": true, "day": "2026-03-02", "owner": {"tags": ["a", null], "mail": null},
 "seats": [{"row": 1, "no": 2}, {"no": 3}], "extra": {"x": 1}}'''


CASES = [
    (FITS, None), ("{}", None), ('{"id": null, "owner": null, "seats": null}', None), (None, "null"), ("", "invalid_json"), ('{"id": 7', "invalid_json"),
    ("[1]", "not_object"), ('"x"', "not_object"), ("null", "not_object"), ('{"ID": 7}', "unknown_field"),
    ('{"owner": {"phone": "1"}}', "unknown_field"), ('{"seats": [{"row": 1}, {"column": 2}]}', "unknown_field"),
    ('{"seats": [{"column": 2}], "id": "x"}', "unknown_field"), ('{"id": "7"}', "wrong_type"), ('{"id": 7.5}', "wrong_type"),
    ('{"name": 7}', "wrong_type"), ('{"paid": 1}', "wrong_type"), ('{"day": "soon"}', "wrong_type"), ('{"owner": []}', "wrong_type"),
    ('{"owner": {"tags": "a"}}', "wrong_type"), ('{"owner": {"tags": [["a"]]}}', "wrong_type"), ('{"seats": [{"row": 3000000000}]}', "wrong_type"),
    ('{"extra": {"x": "1"}}', "wrong_type")]


def test_texts_fit_or_say_why(spark):
    rows = decode(spark.createDataFrame(CASES, "body string, expected string"), "body", SCHEMA).collect()
    assert [(r.body, r.reason) for r in rows] == CASES
    assert all((r.decoded is None) == (r.reason is not None) for r in rows)
    assert rows[0].decoded.asDict(recursive=True) == {
        "id": 7, "name": "É", "price": 1.5, "paid": True, "day": dt.date(2026, 3, 2), "owner": {"mail": None, "tags": ["a", None]},
        "seats": [{"row": 1, "no": 2}, {"row": None, "no": 3}], "extra": {"x": 1}}


def test_scalars_can_count_as_text(spark):
    texts = spark.createDataFrame([('{"a": 1.50}',), ('{"a": true}',), ('{"a": {}}',)], "body string")
    rows = decode(texts, "body", "a string", scalars_as_text=True).collect()
    assert [r.reason for r in rows] == [None, None, "wrong_type"] and rows[1].decoded.a == "true"
