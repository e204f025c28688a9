"""Access rights of the ERP's users: what roles grant, what users hold, and what they use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from .warehouse import Warehouse, warehouse

# what each permission covers in the audit log: (entity type, action)
AUDITED = {f"{entity}s.{action}": (entity, action) for entity in ("order", "product", "customer", "supplier") for action in ("create", "update", "delete")}
AUDITED |= {"orders.transition": ("order", "status_change"), "users.manage": ("user", None)}


def records(wh: Warehouse, kind: str, *columns: str) -> DataFrame:
    """The users, roles or permissions: for each id the record with the greatest record_id."""
    own = wh.source("access_records").where(F.col("record_type") == kind)
    return latest_per_key(own, [f"{kind}_id"], [("record_id", "last")]).select(f"{kind}_id", *columns)


def links(wh: Warehouse, kind: str, *ids: str) -> DataFrame:
    return wh.source("access_records").where(F.col("record_type") == kind).select(*ids).distinct()


def granted(wh: Warehouse) -> DataFrame:
    """(role_id, role_code, permission_code) of every permission that a role grants."""
    linked = links(wh, "role_permission", "role_id", "permission_id")
    return linked.join(records(wh, "role", "role_code"), "role_id").join(records(wh, "permission", "permission_code"), "permission_id").drop("permission_id")


def role_permissions(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Each role with the sorted codes of the permissions it grants; an empty list if there are none."""
    wh = warehouse(spark, source, as_of)
    codes = granted(wh).groupBy("role_id").agg(F.array_sort(F.collect_set("permission_code")).alias("permissions"))
    return records(wh, "role", "role_code", "role_name").join(codes, "role_id", "left").withColumn(
        "permissions", F.coalesce("permissions", F.array().cast("array<string>")))


def permissions_used(audit: DataFrame) -> DataFrame:
    """(user_id, permission_code, uses, last_used) from the audit log; entries that need no permission are left out."""
    code = F.coalesce(*(F.when((F.col("entity_type") == entity) & ((F.col("action") == action) if action else F.lit(True)), name)
                        for name, (entity, action) in AUDITED.items()))
    used = audit.select(F.col("actor_user_id").alias("user_id"), code.alias("permission_code"), "created_at").where("user_id is not null and permission_code is not null")
    return used.groupBy("user_id", "permission_code").agg(F.count("*").alias("uses"), F.max("created_at").alias("last_used"))


def access_review(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per user and audited permission: the roles that grant it, how often it was used, and whether the two agree."""
    wh = warehouse(spark, source, as_of)
    users = records(wh, "user", "username", "is_active")
    held = links(wh, "user_role", "user_id", "role_id").join(users.select("user_id"), "user_id", "left_semi").join(granted(wh), "role_id")
    held = held.where(F.col("permission_code").isin(list(AUDITED))).groupBy("user_id", "permission_code").agg(F.array_sort(F.collect_set("role_code")).alias("roles"))
    both = held.join(permissions_used(wh.source("audit_trail")), ["user_id", "permission_code"], "full").join(users, "user_id", "left")
    finding = F.when(F.col("roles").isNull(), "not granted").when(F.col("uses").isNull(), "unused").otherwise("in use")
    return both.select(
        "user_id", "permission_code", "username", "is_active", F.coalesce("roles", F.array().cast("array<string>")).alias("roles"),
        F.coalesce("uses", F.lit(0)).alias("uses"), "last_used", finding.alias("finding"))
