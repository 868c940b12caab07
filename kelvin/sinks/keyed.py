"""Keyed external sinks written from the executors in batches.

Clients are created per task by a factory, so nothing but the factory is
shipped from the driver; each task writes its own partition's rows. Writes
are idempotent: hash fields and database rows are set to the latest value
per key, and documents carry their own id, so replaying a batch after a
failure leaves the same state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame

BATCH = 500


def _chunks(rows: Iterable, size: int) -> Iterator[list]:
    chunk: list = []
    for row in rows:
        chunk.append(row)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_hash(df: DataFrame, connect: Callable[[], object], name: str,
               field: str = "field", value: str = "value", batch: int = BATCH) -> None:
    """``HSET name field value`` for every row, pipelined per chunk.

    ``connect()`` returns a client with ``hset(name, mapping=dict)`` (a Redis
    client, for instance). Feed it one row per field (latest value already
    chosen) so the final state does not depend on write order.
    """
    def write(rows: Iterator) -> None:
        client = connect()
        try:
            for chunk in _chunks(rows, batch):
                client.hset(name, mapping={r[field]: r[value] for r in chunk})
        finally:
            close = getattr(client, "close", None)
            if close:
                close()
    df.select(field, value).foreachPartition(write)


def write_documents(df: DataFrame, connect: Callable[[], object], index: str, doc_type: str,
                    id_column: str | None = "seq", batch: int = BATCH) -> None:
    """Bulk-index every row as a document of string fields.

    ``connect()`` returns a client with ``bulk(index, doc_type, docs)`` where
    ``docs`` is a list of ``(doc_id, dict)``. With ``id_column`` the document
    id is that column, so a replay overwrites instead of duplicating.
    """
    fields = [c for c in df.columns if c != id_column]

    def write(rows: Iterator) -> None:
        client = connect()
        try:
            for chunk in _chunks(rows, batch):
                docs = [(None if id_column is None else str(r[id_column]),
                         {f: r[f] for f in fields}) for r in chunk]
                client.bulk(index, doc_type, docs)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()
    df.foreachPartition(write)


def upsert_rows(df: DataFrame, connect: Callable[[], object], table: str, key: str,
                value: str, batch: int = BATCH, placeholder: str = "?") -> None:
    """Update-or-insert ``(key, value)`` rows through a DB-API connection.

    For each row an ``UPDATE`` sets the value of every row with that key; when
    it changed nothing, an ``INSERT`` adds the key. Feed one row per key
    (latest value already chosen): keys then never meet in two tasks, and
    running the job again gives the same table.
    """
    p = placeholder
    update = f"UPDATE {table} SET {value} = {p} WHERE {key} = {p}"
    insert = f"INSERT INTO {table} ({key}, {value}) VALUES ({p}, {p})"

    def write(rows: Iterator) -> None:
        conn = connect()
        try:
            cur = conn.cursor()
            for chunk in _chunks(rows, batch):
                for r in chunk:
                    cur.execute(update, (r[value], r[key]))
                    if cur.rowcount == 0:
                        cur.execute(insert, (r[key], r[value]))
                conn.commit()
        finally:
            conn.close()
    df.select(key, value).foreachPartition(write)


def merge_rows(df: DataFrame, connect: Callable[[], object], table: str, key: str, merged: Mapping[str, str],
               batch_id: int, batch: int = BATCH, placeholder: str = "?") -> None:
    """Merge one micro-batch into a database table; a repeated batch changes nothing.

    ``merged`` says what each column of an existing row becomes, in SQL over the
    stored row (by the table's name) and the new one (``excluded``). The row's column
    ``batch`` keeps the number of the last batch merged into it, and is written by the
    same statement: a batch that is repeated after a failure finds its number
    there. ``df`` has one row per key; the table needs a unique key, and a database
    with ``INSERT ... ON CONFLICT``.
    """
    columns = [key, *merged]
    changes = ", ".join(f"{c} = {sql}" for c, sql in merged.items())
    statement = (f"INSERT INTO {table} ({', '.join(columns)}, batch) VALUES ({', '.join([placeholder] * (len(columns) + 1))}) "
                 f"ON CONFLICT ({key}) DO UPDATE SET {changes}, batch = excluded.batch WHERE {table}.batch < excluded.batch")

    def write(rows: Iterator) -> None:
        conn = connect()
        try:
            cur = conn.cursor()
            for chunk in _chunks(rows, batch):
                cur.executemany(statement, [(*row, batch_id) for row in chunk])
                conn.commit()
        finally:
            conn.close()
    df.select(*columns).foreachPartition(write)
