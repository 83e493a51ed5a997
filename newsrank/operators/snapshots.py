"""What differs between two snapshots of a table.

Each row is reduced to one digest per column, where it is read.  The digests form a tree: ids
are dealt to a fixed number of branches, and each branch sums up its rows.  Branches that are
equal on both sides are done with; only rows of the others are matched by id.  No more than
digests ever crosses the network, and few of them when little has changed.

The digest of a column is the SHA-256 of its JSON text with nulls written out, so null, an
empty list, a null element and an element whose fields are all null differ from each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.session import materialize

#: Branches of the digest tree.  Their unequal numbers are sent to every task, 8 bytes each.
BRANCHES = 1 << 16


def _digests(snapshot: DataFrame, key: str, columns: list[str], branches: int) -> DataFrame:
    """key, branch, and the digest of each column in ``digests``, stored once."""
    values = [F.sha2(F.to_json(F.struct(c), {"ignoreNullFields": "false"}), 256) for c in columns]
    return materialize(
        snapshot.select(
            key, F.pmod(F.xxhash64(key), F.lit(branches)).alias("branch"), F.array(*map(F.unhex, values)).alias("digests")
        ),
        "snapshot_digests",
    )


def _branch_values(rows: DataFrame, key: str, negative: bool = False) -> DataFrame:
    """Two independent numbers per row, whose sums stand for the rows of a branch."""
    numbers = [F.xxhash64(F.lit(seed), key, "digests").cast("decimal(20,0)") for seed in (1, 2)]
    return rows.select("branch", *[(-x if negative else x).alias(f"s{i}") for i, x in enumerate(numbers)])


def diff_snapshots(before: DataFrame, after: DataFrame, key: str = "id", branches: int = BRANCHES) -> DataFrame:
    """One row per ``key`` that was added, removed or changed, with the names of its unequal columns.

    Both snapshots have the same columns and at most one row per key.  A null key is a key like
    any other.  Equal snapshots, empty ones included, give no rows.
    """
    columns = sorted(c for c in before.columns if c != key)
    old, new = (_digests(x, key, columns, branches) for x in (before, after))
    # Rows that both sides have cancel out.
    sums = _branch_values(old, key).unionByName(_branch_values(new, key, negative=True)).groupBy("branch").agg(
        F.sum("s0").alias("s0"), F.sum("s1").alias("s1")
    )
    unequal = F.broadcast(materialize(sums.where("s0 != 0 OR s1 != 0").select("branch"), "unequal_branches"))
    a, b = (
        x.join(unequal, "branch", "left_semi").select(F.col(key).alias(f"{side}_key"), F.col("digests").alias(side))
        for x, side in ((old, "old"), (new, "new"))
    )
    names = F.array(*[F.lit(c) for c in columns]).cast("array<string>")
    changed = F.filter(names, lambda name, i: F.get("old", i) != F.get("new", i))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    matched = a.join(b, F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    return matched.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce("old_key", "new_key").alias(key), change.alias("change"),
        F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
