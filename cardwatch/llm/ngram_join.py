"""Groups documents whose sets of word n-grams have a Jaccard similarity above a bound, exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.storage import Workspace
from cardwatch.llm.text import utf8, words

N = 5
PERCENT = 80
#: One in so many documents is looked at to learn which n-grams are common, and how many of those must have one.
#: They set only the order in which n-grams are compared.
ORDER_SHARE, ORDER_COUNT = 10, 3
#: Documents on each side of one block of the product.
BLOCK_ROWS, BLOCK_COLUMNS = 256, 2_048
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FIELD_BITS = 26
#: Bytes of parity fields compared at a time.
_FIELD_BYTES = 32 << 20


def shingle_set(raw: bytes | None, n: int = N) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``n`` words, or of the whole text if it has fewer words."""
    split = words(raw)
    if not split:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, split), np.uint64, len(split))
    width = min(n, len(split))
    out = np.full(len(split) - width + 1, width, np.uint64)
    for at in range(width):
        out = (out ^ hashes[at:at + len(out)]) * _MIX
        out ^= out >> np.uint64(31)
    return np.unique(out).view(np.int64)


def parity_field(shingles: np.ndarray) -> bytes:
    """Whether each bucket of n-grams, by their lowest bits, holds an odd number of the set's n-grams.

    There are as many buckets as n-grams, rounded up to a power of two and at least 64.  Each n-gram that only one of
    two sets has flips one bit, so fields of one length differ in at most as many bits as the sets differ in n-grams.
    """
    buckets = 1 << max(6, (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount(shingles & (buckets - 1), minlength=buckets) & 1).tobytes()


def least_differences(fields: list[bytes], others: list[bytes], at: np.ndarray, other_at: np.ndarray) -> np.ndarray:
    """For each pair ``fields[at], others[other_at]``: a number of n-grams in which the two sets differ at least.

    The longer field of a pair is folded to the length of the other, which joins its buckets.
    """
    length, other_length = (np.array(list(map(len, side)))[places] for side, places in ((fields, at), (others, other_at)))
    shorter, least = np.minimum(length, other_length), np.zeros(len(at), np.int64)
    for width in np.unique(shorter).tolist():
        pairs = np.flatnonzero(shorter == width)
        sides = []
        for side, places in ((fields, at[pairs]), (others, other_at[pairs])):
            used, place = np.unique(places, return_inverse=True)
            folded = [np.bitwise_xor.reduce(np.frombuffer(side[i], np.uint64).reshape(-1, width // 8)) for i in used]
            sides.append((np.stack(folded), place))
        (left, left_at), (right, right_at) = sides
        step = max(1, _FIELD_BYTES // width)
        for start in range(0, len(pairs), step):
            part = slice(start, start + step)
            least[pairs[part]] = np.bitwise_count(left[left_at[part]] ^ right[right_at[part]]).sum(1, dtype=np.int64)
    return least


def _overlap_needed(size, percent: int):
    return (percent * size + 99) // 100


def _bit_field(values: DataFrame) -> np.ndarray:
    """A field of fixed size with a bit for each number in the first column, chosen by its lowest bits."""
    bit = F.col(values.columns[0]).bitwiseAND(F.lit((1 << _FIELD_BITS) - 1))
    words_set = (
        values.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 31 AS INT)))").alias("bits")).toArrow()
    )
    field = np.zeros(1 << (_FIELD_BITS - 5), np.uint32)
    field[words_set.column(0).to_numpy()] = words_set.column(1).to_numpy().astype(np.uint32)
    return field


def _is_set(field: np.ndarray, values: np.ndarray) -> np.ndarray:
    bit = values & ((1 << _FIELD_BITS) - 1)
    return (field[bit >> 5] >> (bit & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def _common_shingles(documents: DataFrame, n: int) -> np.ndarray:
    """Bit field of the n-grams that about ``ORDER_SHARE * ORDER_COUNT`` documents or more have.

    Any n-gram may share a bit with a common one: every order of n-grams gives the same links.
    """
    sample = documents.where(F.pmod(F.xxhash64("id"), F.lit(ORDER_SHARE)) == 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(raw, n) for raw in batch.column(1).to_pylist()]
            if sets:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets))], ["shingle"])

    counts = sample.mapInArrow(run, "shingle bigint").groupBy("shingle").count()
    return _bit_field(counts.where(F.col("count") >= ORDER_COUNT).select("shingle"))


def _sketches(documents: DataFrame, common: np.ndarray, n: int, percent: int) -> DataFrame:
    """Size, fingerprint and leading n-grams of each document's set.

    In any one order of all n-grams, two sets that are similar enough share one of their leading
    ``size - needed + 1`` n-grams.  Common ones come last in the order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, lead, last, parity = [], [], [], [], [], []
            for raw in batch.column(1).to_pylist():
                found = shingle_set(raw, n)
                size = len(found)
                sizes.append(size)
                one.append(int(found.sum()))
                two.append(int(np.bitwise_xor.reduce((found.view(np.uint64) * _MIX) >> np.uint64(1), initial=np.uint64(0))))
                parity.append(parity_field(found))
                late = _is_set(shared.value, found)
                found, late = np.concatenate([found[~late], found[late]]), np.sort(late)
                lead.append(found[:size - _overlap_needed(size, percent) + 1] if size else found)
                # the place of the last leading n-gram in the common order, as a number
                end = len(lead[-1]) - 1
                last.append((int(found[end]) % (1 << 64) >> 2) + (int(late[end]) << 62) if size else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(lead, pa.list_(pa.int64())), pa.array(last, pa.int64()), pa.array(parity, pa.binary())],
                ["id", "size", "one", "two", "lead", "last", "parity"],
            )

    return documents.mapInArrow(run, "id bigint, size bigint, one bigint, two bigint, lead array<bigint>, last bigint, parity binary")


def _sets_of(documents: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """(node, size, set) of the documents in ``nodes`` and of a few others.

    The ids travel as a bit field of fixed size, so no text is shuffled; an id that shares a bit costs time only.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_bit_field(nodes.select(F.xxhash64("node"))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = np.flatnonzero(_is_set(shared.value, batch.column(2).to_numpy()))
            if len(wanted):
                batch = batch.take(pa.array(wanted))
                found = [shingle_set(raw, n) for raw in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(list(map(len, found)), pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["node", "size", "set"],
                )

    with_hash = documents.where("id IS NOT NULL").withColumn("hash", F.xxhash64("id"))
    return with_hash.mapInArrow(run, "node bigint, size bigint, set array<bigint>")


def _roots(pairs: Iterable[tuple[int, int]]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def multiply_block(rows: list[np.ndarray], columns: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and overlap counts: a sparse product of the two incidence matrices, in slices of bounded size."""
    row_size = np.array([len(r) for r in rows])
    entries = np.concatenate(rows)
    order = np.argsort(entries, kind="stable")
    entries, owner = entries[order], np.repeat(np.arange(len(rows)), row_size)[order]
    column_size = np.array([len(c) for c in columns])
    values = np.concatenate(columns)
    first = np.searchsorted(entries, values, "left")
    count = np.searchsorted(entries, values, "right") - first
    hit = np.flatnonzero(count)
    first, count, column = first[hit], count[hit], np.repeat(np.arange(len(columns)), column_size)[hit]
    total = np.cumsum(count)
    start = 0
    while start < len(hit):
        # as many whole columns as make about half a million products
        end = int(np.searchsorted(total, (total[start - 1] if start else 0) + 500_000, "right"))
        end = int(np.searchsorted(column, column[max(end - 1, start)], "right"))
        part = count[start:end]
        offsets = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
        low = column[start]
        cells = (np.repeat(column[start:end], part) - low) * len(rows) + owner[np.repeat(first[start:end], part) + offsets]
        overlap = np.bincount(cells)
        cell = np.flatnonzero(overlap)
        yield cell % len(rows), cell // len(rows) + low, overlap[cell]
        start = end


def _product(needed: DataFrame, rows: DataFrame, sets: DataFrame, pick: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Applies ``pick`` to the product of each block's ``rows`` with the nodes it ``needed``, both (block, node, component).

    ``sets`` has node, size, set and what else ``pick`` needs.  ``pick`` gets the block, the overlaps between
    different components, and the columns of both sides by name.
    """
    parts = needed.groupBy("block").count().select("block", F.ceil(F.col("count") / BLOCK_COLUMNS).cast("int").alias("parts"))
    row_side = rows.join(parts, "block").select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "node", "component", F.lit(True).alias("is_row"))
    column_side = needed.join(parts, "block").select("block", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"), "node", "component", F.lit(False).alias("is_row"))

    def multiply(block: pa.Table) -> pa.Table:
        columns = {name: block.column(name).to_numpy() for name in block.column_names if name not in ("block", "part", "set")}
        component, is_row = columns["component"], columns["is_row"]
        lists = block.column("set").combine_chunks()
        flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        row, column = np.flatnonzero(is_row), np.flatnonzero(~is_row)
        found = multiply_block(*([flat[ends[i]:ends[i + 1]] for i in side] for side in (row, column))) if len(row) and len(column) else ()
        apart = (
            (r[other], c[other], overlap[other])
            for r, c, overlap in found for other in [component[row[r]] != component[column[c]]]
        )
        sides = ({name: values[side] for name, values in columns.items()} for side in (row, column))
        return pick(block.column("block")[0].as_py(), apart, *sides)

    return row_side.union(column_side).join(sets, "node").groupBy("block", "part").applyInArrow(multiply, schema)


def _linked(needed: DataFrame, rows: DataFrame, leads: DataFrame, source: DataFrame, n: int, percent: int, work: Workspace) -> DataFrame:
    """Links (a, b) that, with the components known so far, connect all similar documents of each block.

    The product of the leading n-grams alone bounds each overlap from above, as the rest of one of the two sets is
    all that can come on top; so do the parity fields.  Whole sets travel only where both bounds leave a chance.
    """

    def possible(block, found, row, column) -> pa.Table:
        keep_row, keep = np.zeros(len(row["node"]), bool), np.zeros(len(column["node"]), bool)
        for r, c, overlap in found:
            a, b, a_last, b_last = row["size"][r], column["size"][c], row["last"][r], column["last"][c]
            # the set whose leading n-grams end first has been compared with all of the other's up to there
            rest = np.where(a_last < b_last, _overlap_needed(a, percent), _overlap_needed(b, percent)) - 1
            most = overlap + np.where(a_last == b_last, np.maximum(a, b), rest)
            chance = np.flatnonzero((100 + percent) * most >= percent * (a + b))
            r, c, both = r[chance], c[chance], (a + b)[chance]
            apart = least_differences(row["parity"], column["parity"], r, c)
            chance = (100 + percent) * (both - apart) >= 2 * percent * both
            keep_row[r[chance]] = True
            keep[c[chance]] = True

        def kept(name: str) -> pa.Array:
            return pa.array(np.concatenate([row[name][keep_row], column[name][keep]]))

        nodes = kept("node")
        return pa.table({
            "block": pa.array(np.full(len(nodes), block, np.int64)), "node": nodes, "component": kept("component"), "is_row": kept("is_row"),
        })

    def similar(block, found, row, column) -> pa.Table:
        pairs = []
        for r, c, overlap in found:
            link = 100 * overlap >= percent * (row["size"][r] + column["size"][c] - overlap)
            pairs += zip(row["node"][r[link]].tolist(), column["node"][c[link]].tolist())
        links = [(a, b) for a, b in _roots(pairs).items() if a != b]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    left = work.keep(_product(needed, rows, leads, possible, "block bigint, node bigint, component bigint, is_row boolean").distinct())
    rows, needed = left.where("is_row").drop("is_row"), left.where("NOT is_row").drop("is_row")
    sets = work.keep(_sets_of(source, left.select("node"), n))
    links = work.keep(_product(needed, rows, sets, similar, "a bigint, b bigint"))
    work.drop(left, sets)
    return links


def _blocks(nodes: DataFrame) -> DataFrame:
    """(block, node) for nodes (home, node): a large home is spread over blocks of its own, small ones share blocks."""
    sizes = nodes.groupBy("home").count()
    total = sizes.agg(F.sum("count")).first()[0] or 1
    common = max(1, total // BLOCK_ROWS)
    parts = F.ceil(F.col("count") / BLOCK_ROWS)
    own = F.xxhash64("home", F.pmod(F.xxhash64("node"), parts))
    shared = F.pmod(F.xxhash64("home"), F.lit(common))
    return nodes.join(sizes, "home").select(F.when(parts > 1, own).otherwise(shared).alias("block"), "node", *[c for c in nodes.columns if c not in ("home", "node")])


def similar_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", n: int = N, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents``.

    Two documents are linked when ``100 * intersection >= percent * union`` for their sets of ``n``-word runs; a
    component is what links reach, named by its smallest id.  No link between different texts is lost:

    1. Equal sets become one node, so copies are never paired.
    2. Nodes meet where they share a leading n-gram (see ``_sketches``).
    3. Each is multiplied with one leader of each such meeting.  Then only nodes outside the meeting's
       largest component are multiplied with its other members.

    An empty or null text has no n-grams and no links.  Rows without an id get a null component.  Repeated rows
    come out repeated; where rows share an id but not a text, each gets the component of its own text.
    """
    work = Workspace(documents.sparkSession, "ngram-join")
    source = documents.select(F.col(doc_id).cast("long").alias("id"), utf8(text).alias("text"))
    sketches = work.keep(_sketches(source, _common_shingles(source, n), n, percent))
    key = ["size", "one", "two"]
    groups = work.keep(
        sketches.where("size > 0 AND id IS NOT NULL").groupBy(*key).agg(F.min("id").alias("node"), F.min_by("lead", "id").alias("lead"), F.min_by("last", "id").alias("last"), F.min_by("parity", "id").alias("parity"))
    )

    entries = groups.select(F.explode("lead").alias("shingle"), "node", "size")
    shared = entries.groupBy("shingle").count().where("count > 1")
    met = work.keep(entries.join(shared, "shingle"))

    leaders = met.groupBy("shingle").agg(F.min_by(F.struct("node", "size"), F.xxhash64("node")).alias("leader"))
    size, leader_size = F.col("size"), F.col("leader.size")
    pairs = work.keep(
        met.join(leaders, "shingle")
        .where((F.col("node") != F.col("leader.node")) & (100 * F.least(size, leader_size) >= percent * F.greatest(size, leader_size)))
        .select("node", F.col("leader.node").alias("leader")).distinct()
    )
    leads = met.groupBy("node", "size").agg(F.collect_set("shingle").alias("set")).join(groups.select("node", "last", "parity"), "node")
    leads = work.keep(leads.select("node", "size", "set", "last", "parity"))
    homes = met.join(leaders.select("shingle", F.col("leader.node").alias("home")), "shingle").groupBy("node").agg(F.min("home").alias("home"))
    homes = work.keep(homes)
    # the leading n-grams have served their turn
    ids, members = work.keep(sketches.select("id", *key)), work.keep(groups.select("node", *key))
    work.drop(sketches, groups)

    rows = work.keep(_blocks(pairs.select(F.col("leader").alias("node")).distinct().join(homes, "node")))
    work.drop(homes)
    needed = pairs.join(rows.select("block", F.col("node").alias("leader")), "leader").select("block", "node").distinct()
    alone = F.col("node").alias("component")
    first = _linked(needed.select("*", alone), rows.select("*", alone), leads, source, n, percent, work)
    work.drop(pairs, rows)

    # What the leaders have not connected: members outside their meeting's largest component, against all its members.
    component = F.coalesce("component", "node").alias("component")
    placed = work.keep(met.where("count > 2").join(connected_components(first, work), "node", "left").select("shingle", "node", "size", component))
    work.drop(met)
    # Each outsider is at home in its largest open meeting, so that a meeting spreads over few blocks.
    largest = (
        placed.groupBy("shingle", "component").agg(F.count("*").alias("count"), F.min(F.struct(F.xxhash64("node"), "node")).alias("leader"))
        .groupBy("shingle").agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts"),
            F.struct((F.sum("count") - F.max("count")).alias("outside"), F.min("leader")["node"].alias("home")).alias("meeting"),
        ).where("parts > 1")
    )
    open_entries = work.keep(placed.join(largest, "shingle"))
    work.drop(placed)
    outside = open_entries.where("component <> largest")
    outside_rows = work.keep(_blocks(outside.groupBy("node", "component").agg(F.max("meeting")["home"].alias("home"))))
    by_block = outside.join(outside_rows.select("node", "block"), "node").groupBy("shingle", "block").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.min("component").alias("low"), F.max("component").alias("high"),
    )
    needed = (
        open_entries.select("shingle", "node", "size", "component").join(by_block, "shingle")
        .where((100 * F.col("size") >= percent * F.col("least")) & (percent * F.col("size") <= 100 * F.col("most")))
        .where("low <> component OR high <> component").select("block", "node", "component").distinct()
    )
    second = _linked(needed, outside_rows, leads, source, n, percent, work)
    work.drop(open_entries, outside_rows, leads)

    components = connected_components(first.union(second), work)
    named = members.join(components, "node", "left").select(*key, F.coalesce("component", "node").alias("component"))
    result = work.keep(
        ids.join(named, key, "left").select(
            F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
    )
    work.drop(ids, members, first, second)
    return result
