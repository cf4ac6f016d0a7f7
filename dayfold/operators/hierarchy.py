"""Hierarchical rollups of any depth that handle duplicate links, multiple parents and cycles.

A full transitive closure would take quadratic space on a long chain or a large cycle, so the hierarchy is
decomposed into *trees*. A unit with exactly one parent belongs to that parent's tree, and each tree's root
is either a cycle or a unit with zero or multiple parents. Within a tree, sums propagate upward by pointer
doubling (Wyllie, 1979), using one row per unit. Only a tree whose root has multiple parents is reachable
by more than one path, so only those trees are tracked by ID to avoid double counting. This takes one row
per such tree and ancestor unit, which is quadratic if most units of a deep hierarchy have multiple
parents that are not parents of one another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, try_sum, when

from dayfold.operators.rows import sum_by_key
from dayfold.operators.skew import lookup_join
from dayfold.storage import checkpoint_reliably


def rollup_hierarchy(unit_counts: DataFrame, links: DataFrame) -> DataFrame:
    """For each ``unit`` in ``unit_counts``, sum the other columns over the unit and its distinct descendants.

    ``links`` maps a child ``unit`` to its parent ``above``. Links to unknown units are ignored.
    """
    unit_counts = checkpoint_reliably(unit_counts)
    count_cols = [name for name in unit_counts.columns if name != "unit"]
    non_self_links = links.filter(col("unit") != col("above"))
    links = lookup_join(
        non_self_links,
        unit_counts.select(col("unit").alias("above")),
        ["above"],
        "left_semi",
    )
    links = _drop_redundant_edges(
        checkpoint_reliably(links.select("unit", "above").distinct())
    )

    jump_tables = _build_jump_tables(unit_counts.select("unit"), links)
    tree_members = jump_tables[-1].select("unit", "tree")
    roots = tree_members.filter(col("unit") == col("tree"))
    # The parent units of each tree's root.
    root_parents = checkpoint_reliably(
        lookup_join(links, roots, ["unit"], "inner").select(
            col("above").alias("unit"), "tree"
        )
    )
    propagated = _propagate_to_ancestors(
        unit_counts.unionByName(roots.union(root_parents), allowMissingColumns=True),
        jump_tables,
        count_cols,
    )

    reachable_trees = _find_reachable_trees(
        propagated.select("unit", "tree").dropna(), root_parents, tree_members
    )
    tree_totals = checkpoint_reliably(
        sum_by_key(unit_counts.join(tree_members, "unit").drop("unit"), ["tree"])
    )
    reachable_totals = lookup_join(reachable_trees, tree_totals, ["tree"], "inner")
    # Add a unit's subtree total only if its entire tree is not already counted.
    subtree_totals = (
        propagated.filter(col("tree").isNull()).drop("tree").join(tree_members, "unit")
    )
    uncounted_subtrees = subtree_totals.join(
        reachable_trees, ["unit", "tree"], "left_anti"
    )
    return sum_by_key(
        reachable_totals.unionByName(uncounted_subtrees).select("unit", *count_cols),
        ["unit"],
    )


def ancestors(links: DataFrame) -> DataFrame:
    """Return the transitive closure of ``links`` as distinct (``unit``, ``above``) pairs, excluding self-pairs.

    Each iteration doubles the known depth by extending the pairs that are exactly that many steps apart.
    """
    is_not_self = col("unit") != col("above")
    closure = checkpoint_reliably(
        links.filter(is_not_self)
        .select("unit", "above", lit(1).alias("steps"))
        .distinct()
    )
    depth = 1
    while not (frontier := closure.filter(col("steps") == depth)).isEmpty():
        extensions = closure.select(
            col("unit").alias("via"), "above", (col("steps") + depth).alias("steps")
        )
        extended_paths = lookup_join(
            frontier.select("unit", col("above").alias("via")),
            extensions,
            ["via"],
            "inner",
        )
        all_paths = closure.unionByName(extended_paths.drop("via").filter(is_not_self))
        closure = checkpoint_reliably(
            all_paths.groupBy("unit", "above").agg(F.min("steps").alias("steps"))
        )
        depth *= 2
    return closure.drop("steps")


def _drop_redundant_edges(links: DataFrame) -> DataFrame:
    """Drop redundant links from a unit to its grandparent, so that fewer units have multiple parents.

    Neither link of the alternative two-hop path may be a shortcut itself, or a cycle could lose both paths.
    """
    multi_parent_units = (
        links.groupBy("unit").count().filter("count > 1").select("unit")
    )
    first_hops = lookup_join(links, multi_parent_units, ["unit"], "left_semi").toDF(
        "unit", "via"
    )
    two_hop_paths = lookup_join(
        first_hops, links.toDF("via", "above"), ["via"], "inner"
    )
    alternative_paths = checkpoint_reliably(
        two_hop_paths.join(links, ["unit", "above"], "left_semi")
    )
    shortcuts = alternative_paths.select("unit", "above").distinct()
    for hop_cols in (["unit", "via"], ["via", "above"]):
        alternative_paths = lookup_join(
            alternative_paths, shortcuts.toDF(*hop_cols), hop_cols, "left_anti"
        )
    return checkpoint_reliably(
        links.join(alternative_paths, ["unit", "above"], "left_anti")
    )


def _build_jump_tables(units: DataFrame, links: DataFrame) -> list[DataFrame]:
    """Build tables mapping each unit to ``jump``, its ancestor 1, 2, 4, ... steps up within its tree.

    The last table also holds the ``tree`` ID: the root unit, or the smallest unit of a root cycle. A unit's
    candidate ID is the smallest unit along the jump that follows its own. A candidate that repeats in
    consecutive iterations has been visited twice, so it must be at the root.
    """
    single_parent = when(F.min("above") == F.max("above"), F.min("above"))
    parents = units.join(
        links.groupBy("unit").agg(single_parent.alias("parent")), "unit", "left"
    )
    initial_table = parents.selectExpr(
        "unit", "coalesce(parent, unit) AS jump", "unit AS least", "NULL AS tree"
    )
    jump_tables = [checkpoint_reliably(initial_table)]
    while True:
        next_jumps = jump_tables[-1].selectExpr(
            "unit AS jump", "jump AS next_jump", "least AS next_least"
        )
        next_table = lookup_join(jump_tables[-1], next_jumps, ["jump"], "inner").select(
            "unit",
            col("next_jump").alias("jump"),
            least("least", "next_least").alias("least"),
            col("next_least").alias("tree"),
            col("next_least").eqNullSafe(col("tree")).alias("is_sure"),
        )
        jump_tables.append(checkpoint_reliably(next_table))
        if jump_tables[-1].filter(~col("is_sure")).isEmpty():
            return jump_tables[:-1]


def _propagate_to_ancestors(
    loads: DataFrame, jump_tables: Sequence[DataFrame], count_cols: Sequence[str]
) -> DataFrame:
    """Propagate each row's ``count_cols`` or ``tree`` ID to all of its ancestors within the same tree.

    Counts that reach a root are added repeatedly and never used, so overflow there is harmless.
    """
    for jump_table in jump_tables:
        loads = checkpoint_reliably(
            lookup_join(loads, jump_table.select("unit", "jump"), ["unit"], "inner")
            .withColumn("unit", explode(array("unit", "jump")))
            .groupBy("unit", "tree")
            .agg(*[try_sum(name).alias(name) for name in count_cols])
        )
    return loads


def _find_reachable_trees(
    direct_trees: DataFrame, root_parents: DataFrame, tree_members: DataFrame
) -> DataFrame:
    """Pair each ``unit`` with its trees in ``direct_trees`` and with all of their descendant trees."""
    tree_links = lookup_join(
        root_parents, tree_members.withColumnRenamed("tree", "above"), ["unit"], "inner"
    )
    tree_closure = ancestors(
        tree_links.select(col("tree").alias("unit"), "above")
    ).toDF("lower_tree", "tree")
    indirect_trees = lookup_join(tree_closure, direct_trees, ["tree"], "inner").select(
        "unit", "lower_tree"
    )
    return checkpoint_reliably(direct_trees.union(indirect_trees).distinct())
