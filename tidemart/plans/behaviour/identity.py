"""Identity resolution: cluster devices and user accounts that were used together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.graphs import connected_components
from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import union_by_name
from tidemart.session import materialize
from tidemart.sources.logs import parse_valid_logs
from tidemart.sources.topics import LOG_TOPIC, read_messages

MAX_USERS_PER_DEVICE = 20


def identity_clusters(
    spark: SparkSession, input_dir: str, max_users: int = MAX_USERS_PER_DEVICE
) -> DataFrame:
    """Return every device and user with its cluster ID (the minimum member ID) and cluster size.

    A device ID used by more than `max_users` accounts is assumed to cover multiple devices and creates no links.
    """
    device_users = materialize(
        parse_valid_logs(read_messages(spark, input_dir, LOG_TOPIC), "uid")
        .select("mid", "uid")
        .distinct()
    )
    # Map each device to its minimum user ID, so only multi-user devices contribute edges to the graph.
    representative_uid = F.when(F.count("uid") <= max_users, F.min("uid"))
    devices = device_users.groupBy("mid").agg(representative_uid.alias("node"))
    components = connected_components(
        join_dimension(device_users, devices, "mid", "inner").selectExpr(
            "uid AS src", "node AS dst"
        )
    )

    users = device_users.filter("uid IS NOT NULL").select("uid").distinct()
    nodes = union_by_name(
        devices.selectExpr("'device' AS node_kind", "mid AS node_id", "node"),
        users.selectExpr("'user' AS node_kind", "uid AS node_id", "uid AS node"),
    )
    member_id_expr = "concat(node_kind, ':', node_id)"
    members = join_dimension(nodes, components, "node").selectExpr(
        "node_kind",
        "node_id",
        f"coalesce(concat('user:', coalesce(root, node)), {member_id_expr}) AS cluster",
    )
    members = materialize(members)
    clusters = members.groupBy("cluster").agg(
        F.expr(f"min({member_id_expr}) AS cluster_id"),
        F.expr("count_if(node_kind = 'device') AS device_ct"),
        F.expr("count_if(node_kind = 'user') AS user_ct"),
    )
    return join_dimension(members, clusters, "cluster", "inner").drop("cluster")
