"""Joins: lookups, hot-key salted lookups, orphan checks, key deletes.

None of these forces a join algorithm on growing tables: Catalyst and
adaptive execution pick broadcast-hash or sort-merge from the sizes they see
at run time. Only lookups whose size is fixed by the domain (categories,
venues, days of the calendar span) are marked for broadcast, through
:func:`broadcast_if_small`, behind an explicit row bound.

Hot keys (one show or one broker holding up to a third of all sales) are
not left to adaptive skew handling alone: it only splits a partition when
both join sides arrive through fresh shuffles, which is not the case when
the lookup side is the output of an aggregate or join on the same key.
:func:`find_hot_keys` and :func:`salted_lookup` split such keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.config import ensure_checkpoint_dir

# Lookups below this many rows may be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000

# hot values found per (plan, column, partitions, share) in this process
_HOT_CACHE: dict = {}


def broadcast_if_small(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Mark ``df`` for broadcast when its size has a stated bound under the limit.

    ``max_rows`` is the caller's proven bound on the row count (for example a
    fixed reference table); ``None`` means unbounded, and the frame is left to
    the planner, which broadcasts at run time only what it measured as small.
    """
    if max_rows is not None and max_rows <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df


def left_lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[tuple[str, str]],
    columns: dict[str, Column | str] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Left join ``fact`` to ``dim``, adding ``columns`` (name -> expression over ``dim``).

    ``on`` is either a column name shared by both sides or ``[(fact_col,
    dim_col), ...]``. Every fact row is kept; a dimension key that occurs k
    times multiplies the fact row k times, and no match gives nulls.
    """
    pairs = [(on, on)] if isinstance(on, str) else list(on)
    columns = columns or {}
    tmp = [f"__k{i}" for i in range(len(pairs))]
    right = dim.select(
        *[F.col(d).alias(t) for (_, d), t in zip(pairs, tmp)],
        *[(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in columns.items()],
    )
    right = broadcast_if_small(right, max_rows)
    cond = None
    for (f, _), t in zip(pairs, tmp):
        c = fact[f] == right[t]
        cond = c if cond is None else cond & c
    return fact.join(right, cond, "left").drop(*tmp)


def repeated_lookup(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """:func:`left_lookup` that takes no columns: each fact row as often as its key occurs in ``dim``, and at least once.

    Only keys that occur more than once matter. They are found first from the keys alone, so
    the fact rows stay where they are unless there are very many of them.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    counts = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again = counts.select(key, F.explode(F.sequence(F.lit(1), "n"))).select(key).checkpoint()
    return left_lookup(fact, again, key, max_rows=again.count())


def not_in(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose key is ``NOT IN`` the parent's keys, with SQL null rules.

    If any parent key is null nothing is returned; a null child key is
    returned only when the parent is empty. Written as an equi anti join plus
    two scalar subqueries over the parent, so it never falls back to the
    nested-loop plan Spark uses for a ``NOT IN`` it cannot broadcast.
    """
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("__pk"))
    n_parent = keys.select(F.count(F.lit(1))).scalar()
    n_null = keys.select(F.count_if(F.col("__pk").isNull())).scalar()
    distinct_keys = keys.where(F.col("__pk").isNotNull()).distinct()
    anti = child.join(distinct_keys, child[child_key] == distinct_keys["__pk"], "left_anti")
    return anti.where((n_null == 0) & (F.col(child_key).isNotNull() | (n_parent == 0)))


def not_exists(child: DataFrame, parent: DataFrame, keys: Sequence[str] | str, parent_keys=None) -> DataFrame:
    """Rows of ``child`` with no parent row of equal key (plain anti join; null never matches)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    parent_keys = keys if parent_keys is None else ([parent_keys] if isinstance(parent_keys, str) else list(parent_keys))
    tmp = [f"__p{i}" for i in range(len(keys))]
    right = parent.select(*[F.col(p).alias(t) for p, t in zip(parent_keys, tmp)]).distinct()
    cond = None
    for k, t in zip(keys, tmp):
        c = child[k] == right[t]
        cond = c if cond is None else cond & c
    return child.join(right, cond, "left_anti")


def delete_using(target: DataFrame, staged: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Target rows whose key does not occur in ``staged`` (``DELETE ... USING``).

    A null staged key deletes nothing, as in SQL.
    """
    return not_exists(target, staged, keys)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], partitions: int | None = None, min_share: float = 0.001
) -> dict[str, dict]:
    """Per column, the values holding more rows than two average shuffle partitions
    (and at least ``min_share`` of all rows).

    One narrow pass for all columns, aggregated partially on every task. A hot value gets a split count proportional to
    its rows (its rows divided by the average partition's rows). At most
    ``1 / min_share`` values per column can qualify, so what reaches the
    driver is bounded.
    """
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the same plan and settings give the same answer within a session; a stale
    # answer (files changed since) could only unbalance tasks, never change results
    plan = df.semanticHash()
    cached = {c: _HOT_CACHE.get((plan, c, p, min_share)) for c in columns}
    missing = [c for c in columns if cached[c] is None]

    def hot_values(names: list[str]) -> dict[str, dict]:
        """The hot values of columns of one type."""
        values = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("val")) for c in names))
        per_value = df.select(F.explode(values).alias("c")).groupBy("c.name", "c.val").agg(F.count(F.lit(1)).alias("n"))
        # over all names, so that Spark reuses the aggregate for it
        total = per_value.select(F.expr(f"sum(n) div {len(names)}")).scalar()
        hot = per_value.where(
            F.col("val").isNotNull() & (F.col("n") * F.lit(p) > total * 2) & (F.col("n") >= total * F.lit(min_share))
        )
        found: dict[str, dict] = {c: {} for c in names}
        for r in hot.select("name", "val", "n", total.alias("total")).collect():
            found[r["name"]][r["val"]] = int(max(2, -(-r["n"] * p // r["total"])))
        return found

    by_type: dict = {}
    for c in missing:
        by_type.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    for names in by_type.values():
        for c, hot in hot_values(names).items():
            cached[c] = _HOT_CACHE[(plan, c, p, min_share)] = hot
    return cached


def _splits(fact: DataFrame, key: str, hot: dict, of: str) -> Column:
    """Over how many tasks the value in column ``of`` is spread."""
    key_type = fact.schema[key].dataType
    splits = F.create_map(*[x for k, n in hot.items() for x in (F.lit(k).cast(key_type), F.lit(n))])
    return F.coalesce(F.element_at(splits, F.col(of)), F.lit(1))


def with_salts(fact: DataFrame, hot: dict[str, dict]) -> DataFrame:
    """Salt ``fact`` for several :func:`salted_lookup` calls to come, one for each key column in ``hot``.

    A salt comes from a hash of the whole row. Taken before the first join, it spares the
    shuffles of all joins the columns that nothing but the hash needs.
    """
    row = F.xxhash64(*fact.columns)
    return fact.select("*", *(F.pmod(row, _splits(fact, k, h, k)).cast("int").alias(f"__salt_{k}") for k, h in hot.items() if h))


def salted_lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: tuple[str, str],
    columns: dict[str, Column | str],
    hot: dict,
) -> DataFrame:
    """:func:`left_lookup` that spreads the fact rows of hot keys over several tasks.

    ``hot`` maps key values to split counts (see :func:`find_hot_keys`). A
    fact row of a hot key gets a salt in ``[0, splits)`` from a hash of the
    row; the dimension rows of that key alone are replicated once per salt.
    Other keys get salt 0 and join as usual. No key, however hot, lands
    whole in one task, and only the hot keys' lookup rows grow.
    """
    if not hot:
        return left_lookup(fact, dim, [on], columns)
    f_key, d_key = on
    salt = f"__salt_{f_key}"
    salted_fact = fact if salt in fact.columns else with_salts(fact, {f_key: hot})
    right = dim.select(
        F.col(d_key).alias("__k"),
        *[(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in columns.items()],
    )
    copies = F.sequence(F.lit(0), (_splits(fact, f_key, hot, "__k") - 1).cast("int"))
    right = right.withColumn("__salt", F.explode(copies))
    cond = (salted_fact[f_key] == right["__k"]) & (salted_fact[salt] == right["__salt"])
    return salted_fact.join(right, cond, "left").drop("__k", "__salt", salt)


def skew_safe_lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: str | tuple[str, str],
    columns: dict[str, Column | str],
) -> DataFrame:
    """:func:`left_lookup` with the fact rows of hot keys spread by :func:`salted_lookup`."""
    f_key, d_key = (on, on) if isinstance(on, str) else on
    hot = find_hot_keys(fact, [f_key]).get(f_key)
    return salted_lookup(fact, dim, (f_key, d_key), columns, hot)
