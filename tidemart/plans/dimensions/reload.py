"""Reconcile the stored user dimension against a full reload of its source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.keyed import get_latest_by_key
from tidemart.sources.changes import parse_shop_changes
from tidemart.sources.dimensions import pivot_dimension, read_store_cells
from tidemart.sources.topics import CHANGE_TOPIC, read_messages

COMPARED_FIELDS = ("birthday", "create_time", "gender", "login_name", "nick_name")


def dim_reload_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the users that are added, missing or changed in the reload, with the names of any changed fields."""
    changes = parse_shop_changes(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        ["user_info"],
        ["id", *COMPARED_FIELDS],
    )
    reloaded_users = changes.filter(
        "type = 'bootstrap-insert' AND id IS NOT NULL"
    ).select("id", "seq", *COMPARED_FIELDS)
    column_mapping = {f"stored_{field}": field for field in COMPARED_FIELDS}
    stored_users = pivot_dimension(
        read_store_cells(spark, input_dir),
        "dim_user_info",
        "stored_id",
        **column_mapping,
    )
    users = get_latest_by_key(reloaded_users, ["id"], "seq").join(
        stored_users, F.col("id") == F.col("stored_id"), "full"
    )

    changed_fields = [
        F.when(~F.col(field).eqNullSafe(F.col(stored_field)), field)
        for stored_field, field in column_mapping.items()
    ]
    status = F.expr(
        "CASE WHEN stored_id IS NULL THEN 'added' WHEN id IS NULL THEN 'missing' ELSE 'changed' END"
    )
    return users.select(
        F.coalesce("id", "stored_id").alias("user_id"),
        status.alias("status"),
        F.when(status == "changed", F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    ).filter("changed_fields IS DISTINCT FROM ''")
