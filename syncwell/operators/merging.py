"""Merging many JSON objects per key, in order, with native aggregation.

A later object is laid over an earlier one: members that are objects on both sides merge by the same
rule, any other value replaces what was there, and absent members stay.  Applied to a sequence of
objects, this is decided per path:

* the last value sent for a path wins;
* a value that is not an object cuts off everything sent below the path before it;
* objects sent after the last such cut merge, member by member.

So each level of nesting is one aggregation by path.  It combines partially, which spreads a key with very
many objects over many tasks.  Only members that hold several objects to merge go on to the next level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonval as J
from ..functions.lineage import materialize


def merge_objects(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with ``doc``, the merged object.  ``rows`` holds the keys, ``seq`` (the order,
    unique per key) and ``doc``, the text of a JSON object."""
    is_object = F.coalesce(F.schema_of_variant("value").startswith("OBJECT"), F.lit(False))
    at = [*keys, "path"]
    level = materialize(rows.select(*keys, F.array().cast("array<string>").alias("path"), "seq", J.parse(F.col("doc")).alias("value")))
    open_nodes, values = [level.select(*at).distinct()], []
    while True:
        fields = (
            level.select(*at, "seq", F.explode(F.map_entries(J.as_object(F.col("value")))).alias("e"))
            .select(*keys, F.concat("path", F.array("e.key")).alias("path"), "seq", F.col("e.value").alias("value"))
            .withColumn("is_object", is_object))
        merged = materialize(fields.groupBy(*at).agg(
            F.max_by(F.struct("value", "is_object"), "seq").alias("last"),
            F.max(F.when(~F.col("is_object"), F.col("seq"))).alias("cut"), F.count_if("is_object").alias("objects")))
        several = F.col("last.is_object") & (F.col("objects") > 1)
        values.append(merged.where(~several).select(*at, "last.value"))
        deeper = merged.where(several).select(*at, "cut")
        if deeper.isEmpty():
            break
        open_nodes.append(deeper.select(*at))
        level = materialize(fields.where("is_object").join(deeper, at).where("cut is null or seq > cut").select(*at, "seq", "value"))

    # Members join their objects from the deepest level upwards; an object may have none.
    built = values.pop()
    while True:
        member = F.struct(F.element_at("path", -1).alias("name"), "value")
        parents = built.select(*keys, F.slice("path", F.lit(1), F.size("path") - 1).alias("path"), member.alias("member"))
        empty = open_nodes.pop().withColumn("member", F.lit(None).cast(parents.schema["member"].dataType))
        objects = parents.unionByName(empty).groupBy(*at).agg(
            J.to_json_keep_nulls(F.map_from_entries(F.collect_list("member"))).alias("doc"))
        if not values:
            return objects.drop("path")
        built = values.pop().unionByName(objects.select(*at, F.try_parse_json("doc").alias("value")))
