"""Storage notifications: flatten delivered messages into storage records.

A payload is either a notification envelope whose ``Records[].Sns.Message`` is
a storage event as JSON text, or a storage event itself.  One schema covers
both shapes, so each payload is parsed once and the envelope's messages once
more.  Records stay in their order until they become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RECORD_FIELDS = ("eventName:string, eventTime:string, "
                  "s3:struct<bucket:struct<name:string>, object:struct<key:string, size:bigint>>")
STORAGE_EVENT_SCHEMA = f"struct<Records:array<struct<{_RECORD_FIELDS}>>>"
# An envelope item (with Sns.Message) or a storage record, in one schema.
PAYLOAD_SCHEMA = f"struct<Records:array<struct<Sns:struct<Message:string>, {_RECORD_FIELDS}>>>"


def delivery_records(notifications: DataFrame) -> DataFrame:
    """Each delivery with ``records``, its storage records in the order of the payload.

    Deliveries without records have an empty list; redeliveries repeat.
    """
    def described(r: Column) -> Column:
        return F.struct(r["eventName"].alias("event_name"), r["eventTime"].alias("event_time"),
                        r["s3"]["bucket"]["name"].alias("bucket"),
                        r["s3"]["object"]["key"].alias("url_key"),
                        r["s3"]["object"]["size"].alias("object_size"))

    # An envelope item carries a message; a bare storage event's item is the record.
    items = F.from_json("payload", PAYLOAD_SCHEMA)["Records"]
    per_item = F.transform(items, lambda item: F.when(
        item["Sns"].isNotNull(), F.coalesce(F.transform(
            F.from_json(item["Sns"]["Message"], STORAGE_EVENT_SCHEMA)["Records"], described),
            F.array())).otherwise(F.array(described(item))))
    return notifications.withColumn("records", F.coalesce(F.flatten(per_item), F.array()))


def storage_event_records(notifications: DataFrame) -> DataFrame:
    """One row per storage record per delivered message, redeliveries repeating."""
    listed = delivery_records(notifications.select("message_id", "payload"))
    return listed.select("message_id", F.inline("records"))
