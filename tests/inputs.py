"""Builders for small hand-made inputs.  Every name, id and value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

MSG = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def messages(spark: SparkSession, rows) -> DataFrame:
    """rows: (offset, key, value) on topic crm.changes partition 0, one minute apart, or full
    6-tuples."""
    full = [r if len(r) == 6 else ("crm.changes", 0, r[0], ts(r[0]), r[1], r[2]) for r in rows]
    return spark.createDataFrame(full, MSG)


def key(op, module):
    return json.dumps({"operation": op, "module": module}, separators=(",", ":"))


def catalog(spark):
    return spark.createDataFrame([("11", "Accounts", "Account"), ("12", "Contacts", "Contact"),
                                  ("43", "Ticket", "Ticket")], "id_prefix string, module string, label string")


def mappings(spark):
    return spark.createDataFrame(
        [("Contacts", ["firstname", "lastname", "email"], ["cf_1", "email"])],
        "module string, copy_fields array<string>, match_fields array<string>")


def rules(spark):
    return spark.createDataFrame(
        [("orderTickets", "createTitoli", "Ticket", "cbElencoTitoli", True),
         ("cbAbbonamenti", "createAbbonamento", "cbAbbonamenti", "cbAbbonamenti", False)],
        "request_module string, create_method string, write_module string, read_module string, ticket_feed boolean")


def replica(spark, rows):
    """rows: (id, record_no, fields dict)."""
    return spark.createDataFrame(
        [("Contacts", i, n, T0, json.dumps(f)) for i, n, f in rows],
        "module string, id string, record_no long, modifiedtime timestamp, fields string")


CRM = ("id string, module string, record_no long, createdtime timestamp, modifiedtime timestamp, "
       "deleted boolean, assigned_user_id string, fields string")


def crm(spark, rows):
    """rows: (id, module, record_no, deleted, fields dict[, createdtime])."""
    out = []
    for r in rows:
        rid, module, no, deleted, fields = r[:5]
        created = r[5] if len(r) > 5 else T0
        out.append((rid, module, no, created, T0, deleted, fields.get("assigned_user_id"), json.dumps(fields)))
    return spark.createDataFrame(out, CRM)


def request_key(module, user="19x5", search=None, field=None, date=None, session="s3cr3t-made-up"):
    return json.dumps({"username": "tester", "module": module, "userID": user, "sessionID": session,
                       "nameOrId": search, "nameOrIdFieldName": field, "date": date})
