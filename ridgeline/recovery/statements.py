"""Table changes and recovery as short batch jobs over a ``TableStore``.

Every function logs one statement.  Changes that remove or rewrite rows
write a new part holding the whole new state; appends write only the new
rows; clones, swaps, restores and undrops only reference existing parts.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.recovery.store import Change, TableStore


def replace_rows(store: TableStore, table: str, df: DataFrame, query_text: str) -> str:
    """Write ``df`` as the new full state of ``table``."""
    part = store.write_part(table, df)
    return store.commit(query_text, [Change(table, store.schema_of(table), [part])])


def update_column(store: TableStore, table: str, column: str, value: Column,
                  where: Column | None = None, query_text: str | None = None) -> str:
    """``UPDATE table SET column = value [WHERE ...]`` as a rewrite of the table."""
    df = store.read(table)
    new = value if where is None else F.when(where, value).otherwise(F.col(column))
    df = df.withColumn(column, new.cast(df.schema[column].dataType))
    return replace_rows(store, table, df, query_text or f"update {table} set {column}")


def delete_where_key_in(store: TableStore, table: str, key: str, keys: DataFrame,
                        query_text: str | None = None) -> str:
    """``DELETE FROM table WHERE key IN (keys)``; rows with a NULL key never match and stay."""
    df = store.read(table)
    kept = df.join(keys.select(F.col(keys.columns[0]).alias("_k")).distinct(),
                   df[key] == F.col("_k"), "left_anti")
    return replace_rows(store, table, kept, query_text or f"delete from {table} where {key} in (...)")


def insert_rows(store: TableStore, table: str, df: DataFrame, query_text: str | None = None) -> str:
    """``INSERT INTO table (query)``: the new rows become one more part."""
    return store.append(table, df.select(*store.schema_of(table).fieldNames()),
                        query_text or f"insert into {table}")


def drop_table(store: TableStore, table: str, query_text: str | None = None) -> str:
    """Drop the table; reads fail until it is undropped."""
    store.read(table)
    return store.commit(query_text or f"drop table {table}", [Change(table)])


def undrop_table(store: TableStore, table: str, query_text: str | None = None) -> str:
    """Bring back the state a dropped table had when it was dropped."""
    last = None
    for row in store.statements():
        if row["table_name"] == table:
            last = row
    if last is None or last["snapshot_after"] is not None:
        raise LookupError(f"table {table} is not dropped")
    return store.commit(query_text or f"undrop table {table}", [store.taking(table, last["snapshot_before"])])


def snapshot_before(store: TableStore, table: str, query_id: str) -> str:
    """The state ``table`` had just before statement ``query_id`` changed it."""
    for row in store.statements():
        if row["query_id"] == query_id and row["table_name"] == table:
            if row["snapshot_before"] is None:
                raise LookupError(f"{table} did not exist before statement {query_id}")
            return row["snapshot_before"]
    raise LookupError(f"statement {query_id} did not change {table}")


def read_before(store: TableStore, table: str, query_id: str) -> DataFrame:
    """``SELECT * FROM table BEFORE (statement => query_id)``."""
    return store.read_snapshot(snapshot_before(store, table, query_id))


def clone_table(store: TableStore, source: str, target: str, before_query_id: str | None = None,
                replace: bool = False, query_text: str | None = None) -> str:
    """``CREATE [OR REPLACE] TABLE target CLONE source [BEFORE (statement => id)]``.

    The clone is a copy in a folder of its own, so later changes to either
    table never reach the other.
    """
    if store.exists(target) and not replace:
        raise ValueError(f"table {target} exists")
    snap = (snapshot_before(store, source, before_query_id) if before_query_id
            else store.current_snapshot(source))
    return store.commit(query_text or f"create table {target} clone {source}", [store.taking(target, snap)])


def swap_tables(store: TableStore, a: str, b: str, query_text: str | None = None) -> str:
    """``ALTER TABLE a SWAP WITH b`` as one statement."""
    return store.commit(query_text or f"alter table {a} swap with {b}", [
        store.taking(a, store.current_snapshot(b)), store.taking(b, store.current_snapshot(a))])


def restore_before(store: TableStore, table: str, query_id: str, query_text: str | None = None) -> str:
    """``CREATE OR REPLACE TABLE t AS SELECT * FROM t BEFORE (statement => id)``.

    The earlier state becomes the newest state; changes after it are lost.
    """
    return store.commit(query_text or f"create or replace table {table} as select * from {table} before",
                        [store.taking(table, snapshot_before(store, table, query_id))])


def set_minus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` not in ``right``, NULL equal to NULL (SQL ``MINUS``).

    Variant columns cannot be compared, so they are compared by JSON text.
    """
    def comparable(df: DataFrame) -> DataFrame:
        cols = [F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "variant" else F.col(f.name)
                for f in df.schema.fields]
        return df.select(*cols)
    if any(f.dataType.typeName() == "variant" for f in left.schema.fields):
        diff = comparable(left).subtract(comparable(right))
        return diff.select(*[F.parse_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "variant"
                             else F.col(f.name) for f in left.schema.fields])
    return left.subtract(right)


def changed_rows(store: TableStore, earlier: str, later: str) -> DataFrame:
    """Distinct rows that two states hold a different number of times.

    ``change`` is ``insert`` where the later state holds more copies and
    ``delete`` where it holds fewer; ``copies`` is the difference.  NULL equals
    NULL.  Parts that both states share cancel out and are not read.
    """
    parts = [Counter(store.parts_of_snapshot(s)) for s in (earlier, later)]
    schema = store.schema_of_snapshot(later)
    gone, new = (store.read_parts(list((a - b).elements()), schema) for a, b in (parts, parts[::-1]))
    both = gone.select("*", F.lit(-1).alias("copies")).unionByName(new.select("*", F.lit(1).alias("copies")))
    net = both.groupBy(*schema.fieldNames()).agg(F.sum("copies").alias("copies")).where(F.col("copies") != 0)
    return net.select(*schema.fieldNames(), F.when(F.col("copies") > 0, "insert").otherwise("delete").alias("change"),
                      F.abs("copies").alias("copies"))


def recover_deleted(store: TableStore, table: str, delete_query_id: str, query_text: str | None = None) -> str:
    """Re-insert rows a delete removed, keeping rows inserted since.

    ``INSERT INTO t (SELECT * FROM t BEFORE (statement => id) MINUS SELECT * FROM t)``:
    each missing distinct row comes back once.
    """
    missing = set_minus(read_before(store, table, delete_query_id), store.read(table))
    return insert_rows(store, table, missing,
                       query_text or f"insert into {table} select * from {table} before minus select * from {table}")


def clone_database(store: TableStore, source: str, target: str) -> str:
    """Clone every table of namespace ``source`` into namespace ``target`` in one statement."""
    prefix = f"{source}."
    changes = [store.taking(f"{target}.{t[len(prefix):]}", store.current_snapshot(t))
               for t in store.tables() if t.startswith(prefix)]
    return store.commit(f"create database {target} clone {source}", changes)


def drop_database(store: TableStore, name: str) -> str:
    """Drop every table of namespace ``name`` in one statement."""
    changes = [Change(t) for t in store.tables() if t.startswith(f"{name}.")]
    return store.commit(f"drop database {name}", changes)
