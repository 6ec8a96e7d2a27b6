"""Staff roster and the audit of who may do what.

This is an audit job over the shop's own action tables; it does not secure
Spark itself. Accounts hold no passwords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import clean_text
from stockflow.operators.masterdata import _first_reason

# The four shop roles and the permissions each holds: general manager (all),
# warehouse manager, sales manager, product manager.
ROLE_PERMISSIONS = {
    "总经理": ["ALL"],
    "仓库总监": ["MANAGE_INVENTORY", "MANAGE_SUPPLIERS"],
    "销售总监": ["MANAGE_CUSTOMERS", "VIEW_REPORTS"],
    "商品开发总监": ["MANAGE_PRODUCTS"],
}
ROLES = list(ROLE_PERMISSIONS)

# Every permission an action can ask for; MANAGE_USERS is reachable only through ALL.
PERMISSIONS = ["MANAGE_USERS", "MANAGE_PRODUCTS", "MANAGE_INVENTORY", "MANAGE_SUPPLIERS", "MANAGE_CUSTOMERS",
               "VIEW_REPORTS"]


def load_user_roster(rows: DataFrame) -> DataFrame:
    """Verdict per roster row (``source_id``, ``username``, ``role``) in ``source_id`` order.

    The username is trimmed of Unicode white space. Reasons: ``missing_username``
    (NULL or empty), ``bad_role`` (not one of the four roles) and
    ``duplicate_username`` (equal, case-sensitively, to an earlier accepted one).
    """
    r = rows.withColumn("username", clean_text(F.col("username")))
    static = _first_reason(
        (F.col("username").isNull() | (F.col("username") == ""), "missing_username"),
        (~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), "bad_role"),
    )
    r = r.withColumn("_static", static)
    firsts = r.where(F.col("_static").isNull()).groupBy("username").agg(F.min("source_id").alias("_first"))
    r = r.join(firsts, "username", "left")
    reason = F.coalesce(F.col("_static"), F.when(F.col("_first") < F.col("source_id"), F.lit("duplicate_username")))
    return r.select("source_id", "username", "role", reason.isNull().alias("accepted"), reason.alias("reason"))


def _role_map():
    return F.create_map(*[x for role, perms in ROLE_PERMISSIONS.items()
                          for x in (F.lit(role), F.array(*[F.lit(p) for p in perms]))])


def resolve_permissions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Allowed flag per ``(username, permission)`` request from the user's role.

    Allowed when the role holds the permission or ``ALL``; a user without a
    known role (or not in ``users``) is denied. The role table is a literal
    map inside the plan, so nothing is joined for it.
    """
    u = users.select("username", "role")
    j = requests.join(u, "username", "left")
    held = F.coalesce(F.try_element_at(_role_map(), F.col("role")), F.array().cast("array<string>"))
    allowed = F.array_contains(held, F.col("permission")) | F.array_contains(held, F.lit("ALL"))
    return j.select("username", "permission", "role", F.coalesce(allowed, F.lit(False)).alias("allowed"))


def every_permission(users: DataFrame) -> DataFrame:
    """One request per user and permission, by exploding the fixed permission list."""
    return users.select("username", F.explode(F.array(*[F.lit(p) for p in PERMISSIONS])).alias("permission"))
