"""Exact duplicates by Grace hashing: equal texts meet in one bucket, where whole texts are compared.

1. Each task first brings together the equal texts among its own rows.  What
   it sends on is each text once and, apart from it, the ids of its rows, so
   the copies of a frequent text are never sent to one task.
2. Texts are dealt by hash into buckets.  A bucket goes through a hash table
   with open addressing (Python's dict), which compares complete texts.
3. A full table still takes in copies of what it holds.  Texts that no longer
   fit are written out and dealt again by another hash, until none is left.

White space does not count: texts are equal when they are identical without
spaces, tabs, line breaks, vertical tabs and form feeds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.session import checkpoint_dir

WHITE_SPACE = b" \t\n\v\f\r"
TABLE_BYTES = 96 << 20
BATCH_ROWS = 200_000  # ids that a task holds before it sends them on
ENTRY_BYTES = 400  # of a table entry besides its text

# part: equal texts of one task.  Its longest row is number `place` of its ids and has id `best` and `points` characters.
PARTS = "hash bigint, part bigint, place int, ids array<bigint>, text binary, points bigint, best bigint, size bigint"
GROUPS = PARTS + ", keep_part bigint, keep_id bigint, group_size bigint, text_sha256 string"
PART_COLUMNS = [x.split()[0] for x in PARTS.split(", ")]


def _rank(points: int, row_id: int | None) -> tuple[int, bool, int]:
    """The row with the highest rank stays: most characters, then the smallest id; no id comes last."""
    return points, row_id is not None, -(row_id or 0)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _arrow(names: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "array<bigint>": pa.list_(pa.int64()), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in names.split(", "))])


def _equal_nearby(table_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bring together the equal texts of a task: a row with the text and a row with the ids of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow(PARTS)
        part = TaskContext.get().partitionId() << 33

        def sent(table: dict[bytes, list]) -> Iterator[pa.RecordBatch]:
            nonlocal part
            rows = []
            for text, members in table.items():
                place = max(range(len(members)), key=lambda i: (*_rank(*members[i]), -i))
                points, best = members[place]
                rows.append((xxhash.xxh64_intdigest(text) >> 1, part, None, None, text, points, best, len(members)))
                rows.append((part, part, place, [m[1] for m in members], None, None, None, None))
                part += 1
            yield _batch(rows, schema)

        table: dict[bytes, list] = {}
        held = count = 0
        for batch in batches:
            for row_id, points, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = (text or b"").translate(None, WHITE_SPACE)
                members = table.get(text)
                if members is None:
                    members = table[text] = []
                    held += len(text) + ENTRY_BYTES
                members.append((points, row_id))
                count += 1
                if held > table_bytes // 3 or count >= BATCH_ROWS:
                    yield from sent(table)
                    table, held, count = {}, 0, 0
        if table:
            yield from sent(table)

    return run


def _compare(table_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Group a bucket's parts by their whole text; parts whose text no longer fits are passed on as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow(GROUPS)
        table: dict[bytes, list] = {}
        held = 0
        for batch in batches:
            keep = pc.is_null(batch["text"]).to_pylist()  # rows of ids, and texts left over
            fields = (batch[c].to_pylist() for c in ("text", "points", "best", "size", "part"))
            for i, (text, points, best, size, part) in enumerate(zip(*fields)):
                if text is None:
                    continue
                group = table.get(text)
                if group is None:
                    if held > table_bytes:
                        keep[i] = True
                        continue
                    held += len(text) + ENTRY_BYTES
                    group = table[text] = [0, None, []]
                group[0] += size
                group[1] = max(x for x in (group[1], (*_rank(points, best), -part, best)) if x)
                group[2].append(part)
            rest = batch.filter(pa.array(keep))
            if rest.num_rows:
                empty = [pa.nulls(rest.num_rows, f.type) for f in list(schema)[rest.num_columns:]]
                yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(rest.columns, schema)), *empty], schema=schema)
        rows = []
        for text, (size, (*_, keep_part, keep_id), parts) in table.items():
            digest = hashlib.sha256(text).hexdigest()
            for part in parts:
                rows.append((None, part, None, None, None, None, None, None, -keep_part, keep_id, size, digest))
                if len(rows) == BATCH_ROWS:
                    yield _batch(rows, schema)
                    rows = []
        yield _batch(rows, schema)

    return run


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """id, keep_id, group_size, kept and text_sha256 (of the text without white space) for every row.

    Of equal texts the row with the most characters stays, white space
    included, then the one with the smallest id; an id comes before none.
    keep_id is the id of the row that stays.  Null texts count as empty, and
    all empty texts are equal.  Rows that repeat an id count one by one: only
    one of them stays.  Other columns are not read.

    The buckets of the first round are as many as the session's shuffle
    partitions; table_bytes bounds the text that a task holds.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.length(text_col), F.lit(0)).alias("points"),
                       F.col(text_col).cast("binary").alias("text"))
    left = rows.mapInArrow(_equal_nearby(table_bytes), PARTS)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids, groups = None, None
    while True:
        out = left.repartition(buckets, "hash").mapInArrow(_compare(table_bytes), GROUPS).checkpoint()
        found = out.where("keep_part is not null").select("part", "keep_part", "keep_id", "group_size", "text_sha256")
        groups = found if groups is None else groups.unionAll(found)
        ids = out.where("ids is not null").select(F.col("part").alias("own"), "place", "ids") if ids is None else ids
        left = out.where("text is not null")
        rest = left.agg(F.count("part"), F.sum(F.octet_length("text") + ENTRY_BYTES)).first()
        if not rest[0]:
            break
        buckets = -(-rest[1] // (table_bytes // 2))
        left = left.select(F.xxhash64("hash", F.lit(buckets)).alias("hash"), *PART_COLUMNS[1:])
    named = ids.join(groups, F.col("own") == F.col("part"))
    return named.select("own", "place", "keep_part", "keep_id", "group_size", "text_sha256", F.posexplode("ids").alias("i", "id")).select(
        "id", "keep_id", "group_size", ((F.col("own") == F.col("keep_part")) & (F.col("i") == F.col("place"))).alias("kept"), "text_sha256")
