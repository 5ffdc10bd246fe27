"""The chart of accounts as a forest: closure, natural sides, validation and tags.

Parent links are resolved within a company. The closure is a recursive CTE that
walks down from the roots, so accounts on a cycle or below a missing parent are
never reached and cannot loop. The chart is a dimension table: its size grows
with companies and accounts, never with the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.tags import is_allowed_tag, is_tag
from ledgerlens.session import recursive_sql

BALANCE_SHEET_ROOTS = ("Asset", "Liability", "Equity")
PROFIT_AND_LOSS_ROOTS = ("Income", "Expense")

_DOWN = """
WITH RECURSIVE tree (company, account, root_account, root_type, depth, path) AS (
  SELECT company, account, account, root_type, 0, array(account)
  FROM {chart} WHERE parent_account IS NULL
  UNION ALL
  SELECT c.company, c.account, t.root_account, t.root_type, t.depth + 1,
         concat(t.path, array(c.account))
  FROM {chart} c JOIN tree t ON c.company = t.company AND c.parent_account = t.account
)
SELECT company, account, root_account, root_type, depth, path FROM tree
"""


def account_nodes(chart: DataFrame) -> DataFrame:
    """Every account reachable from a root, with its root's type, depth and path.

    Columns: company, account, account_name, parent_account, is_group, schedule,
    own_root_type, root_type (the root's), root_account, depth, path (root first).
    """
    links = chart.select("company", "account", "parent_account", "root_type")
    tree = recursive_sql(chart.sparkSession, _DOWN, chart=links)
    attrs = chart.select("company", "account", "account_name", "parent_account", "is_group",
                         "schedule", F.col("root_type").alias("own_root_type"))
    return tree.join(attrs, ["company", "account"])


def account_tree(chart: DataFrame) -> DataFrame:
    """Every (ancestor, descendant) pair on a reachable account's chain, self included.

    Columns: company, ancestor, descendant, distance, depth.
    """
    tree = recursive_sql(chart.sparkSession, _DOWN, chart=chart.select(
        "company", "account", "parent_account", "root_type"))
    return tree.select(
        "company", F.col("account").alias("descendant"), "depth",
        F.posexplode("path").alias("_pos", "ancestor")).select(
        "company", "ancestor", "descendant",
        (F.col("depth") - F.col("_pos")).cast("int").alias("distance"),
        F.col("depth").cast("int"))


def closure_from_nodes(nodes: DataFrame) -> DataFrame:
    """The same pairs as ``account_tree``, from already computed nodes."""
    return nodes.select(
        "company", F.col("account").alias("descendant"), "depth",
        F.posexplode("path").alias("_pos", "ancestor")).select(
        "company", "ancestor", "descendant",
        (F.col("depth") - F.col("_pos")).cast("int").alias("distance"))


def account_scan(chart: DataFrame) -> DataFrame:
    """Reachable asset, liability and equity accounts with their natural side.

    Columns: company, account, root_type, is_group, side, sign.
    """
    nodes = account_nodes(chart).where(F.col("root_type").isin(*BALANCE_SHEET_ROOTS))
    debit = F.col("root_type") == "Asset"
    return nodes.select(
        "company", "account", "root_type", "is_group",
        F.when(debit, "Debit").otherwise("Credit").alias("side"),
        F.when(debit, 1).otherwise(-1).cast("int").alias("sign"))


_UP = """
WITH RECURSIVE walk (company, start, cur, path) AS (
  SELECT company, account, account, array(account) FROM {stuck}
  UNION ALL
  SELECT w.company, w.start, c.parent_account, concat(w.path, array(c.parent_account))
  FROM walk w JOIN {chart} c ON c.company = w.company AND c.account = w.cur
  WHERE c.parent_account IS NOT NULL AND NOT array_contains(w.path, c.parent_account)
)
SELECT company, start, cur FROM walk
"""


def chart_validation(chart: DataFrame) -> DataFrame:
    """Broken account trees, one row per account and problem.

    Problems: missing_parent, cycle, no_root, leaf_parent, missing_root_type,
    root_type_mismatch. Columns: account, company, problem.
    """
    c = chart.select("company", "account", "parent_account", "root_type", "is_group")
    parents = c.select("company", F.col("account").alias("parent_account"),
                       F.col("is_group").alias("parent_is_group"))
    with_parent = c.join(parents, ["company", "parent_account"], "left")
    has_missing_parent = F.col("parent_account").isNotNull() & F.col("parent_is_group").isNull()
    missing_parent = with_parent.where(has_missing_parent).select(
        "account", "company", F.lit("missing_parent").alias("problem"))
    leaf_parent = with_parent.where(F.col("parent_is_group") == F.lit(False)).select(
        "account", "company", F.lit("leaf_parent").alias("problem"))
    missing_root_type = c.where(F.col("root_type").isNull()).select(
        "account", "company", F.lit("missing_root_type").alias("problem"))

    nodes = account_nodes(chart)
    mismatch = nodes.where(F.col("own_root_type").isNotNull() &
                           (F.col("own_root_type") != F.coalesce(F.col("root_type"), F.lit("")))
                           ).select("account", "company",
                                    F.lit("root_type_mismatch").alias("problem"))

    stuck = (with_parent.join(nodes.select("company", "account"), ["company", "account"],
                              "left_anti")
             .select("company", "account", has_missing_parent.alias("_missing")))
    walk = recursive_sql(chart.sparkSession, _UP, stuck=stuck.select("company", "account"),
                             chart=c.select("company", "account", "parent_account"))
    # An account is on a cycle when walking up from it comes back to it.
    back = walk.join(c.select("company", F.col("account").alias("cur"),
                              F.col("parent_account").alias("_p")), ["company", "cur"])
    on_cycle = (back.where(F.col("_p") == F.col("start"))
                .select("company", F.col("start").alias("account")).distinct())
    cycle = on_cycle.select("account", "company", F.lit("cycle").alias("problem"))
    no_root = (stuck.where(~F.col("_missing"))
               .join(on_cycle, ["company", "account"], "left_anti")
               .select("account", "company", F.lit("no_root").alias("problem")))
    return (missing_parent.unionByName(cycle).unionByName(no_root).unionByName(leaf_parent)
            .unionByName(missing_root_type).unionByName(mismatch))


# ---------------------------------------------------------------- schedule tags

def schedule_map(chart: DataFrame) -> DataFrame:
    """Every stored tag, exactly as stored, across all companies: account, company, schedule."""
    return chart.where(is_tag("schedule")).select("account", "company", "schedule")


def schedule_tag_cleanup(chart: DataFrame) -> DataFrame:
    """Tags as they may apply: NULL on non-groups, the empty string read as NULL.

    Columns: account, company, is_group, schedule.
    """
    return chart.select(
        "account", "company", "is_group",
        F.when(F.col("is_group"), F.nullif(F.col("schedule"), F.lit(""))).alias("schedule"))


def schedule_tag_audit(chart: DataFrame) -> DataFrame:
    """Tags outside SCHED 1 to SCHED 23 (invalid) and tags on non-groups (on_leaf).

    Columns: account, company, schedule, problem.
    """
    tagged = chart.where(is_tag("schedule"))
    invalid = tagged.where(~is_allowed_tag("schedule")).select(
        "account", "company", "schedule", F.lit("invalid").alias("problem"))
    on_leaf = tagged.where(~F.col("is_group")).select(
        "account", "company", "schedule", F.lit("on_leaf").alias("problem"))
    return invalid.unionByName(on_leaf)


def block_heads(nodes: DataFrame) -> DataFrame:
    """Tagged groups with a parent: each opens a schedule block.

    Columns: company, block_account, schedule, root_type.
    """
    return nodes.where(F.col("is_group") & F.col("parent_account").isNotNull() &
                       is_tag("schedule")).select(
        "company", F.col("account").alias("block_account"), "schedule", "root_type")


def schedule_subtrees(chart: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Each non-group asset, liability or equity account joins the block of its nearest
    tagged non-root ancestor group. Columns: company, account, block_account, schedule.
    """
    nodes = nodes if nodes is not None else account_nodes(chart)
    closure = closure_from_nodes(nodes).where(F.col("distance") >= 1)
    heads = block_heads(nodes).select("company", F.col("block_account").alias("ancestor"),
                                      "schedule")
    leaves = nodes.where(~F.col("is_group") &
                         F.col("root_type").isin(*BALANCE_SHEET_ROOTS)).select(
        "company", F.col("account").alias("descendant"))
    pairs = closure.join(heads, ["company", "ancestor"]).join(leaves, ["company", "descendant"])
    nearest = pairs.groupBy("company", "descendant").agg(
        F.min_by(F.struct("ancestor", "schedule"), "distance").alias("_b"))
    return nearest.select("company", F.col("descendant").alias("account"),
                          F.col("_b.ancestor").alias("block_account"),
                          F.col("_b.schedule").alias("schedule"))
