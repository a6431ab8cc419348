"""Documents whose sets of word shingles have a high Jaccard similarity: an exact, size-aware join.

Two sets are similar when their common shingles are a given share of all. The
join treats sets by size. Small ones list their rare shingles two by two, and
sets that share such a subset are compared. For large ones that would be too many
subsets: their single rare shingles are looked up in inverted lists. The size at
which one turns into the other is where both cost least on the given sets.

Few shingles suffice to lose nothing:

1. By hash, each set keeps its lowest shingles, so many that similar sets share
   at least k of them (``head_size``).
2. Of these, each drops all but the rarest that still guarantee a common subset.
   Passages that many documents repeat are dropped here.

Groups of near copies don't become pairs of all with all. Among the sets that share
a key, signatures tell the nearest ones, and only a tree of these is compared in
full. What that links is one component, and a second round compares only what
is still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import may_hold, stored
from eventide.llm.components import connected_components

#: Longs of a set's signature, which has the parity of the shingles at each bit.
SIGNATURE = 8
SIGNATURES = [f"s{i}" for i in range(SIGNATURE)]
#: Cost of writing, shuffling and sorting one more key, in comparisons of two sets.
KEY_COST = 100
#: Sets of one key that meet in a task; larger keys are cut into pairs of parts.
PART = 4096
#: Common shingles of two heads beyond half the number of those that may differ.
SPARE = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, shingle: int = 3) -> np.ndarray:
    """The distinct word shingles of a text as rising 64-bit hashes.

    A-Z count as a-z. Fewer words than a shingle form one; no words none.
    """
    words = text.lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return np.empty(0, np.int64)
    size = min(shingle, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _ODD + hashes[i : len(hashes) - size + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    return np.unique((mixed ^ (mixed >> np.uint64(29))).view(np.int64))


def common_in_heads(n: int, percent: int) -> int:
    """How many common shingles the heads of two similar sets have at least if the smaller has ``n``."""
    least = -(-n * percent // 100)
    return min(least, (n - least) // 2 + SPARE)


def head_size(n: int, percent: int) -> int:
    """Shingles in the head of a set of ``n``: those that may differ and those to be common."""
    return n - -(-n * percent // 100) + common_in_heads(n, percent)


def _signature(tokens: np.ndarray) -> np.ndarray:
    odd = np.bincount(tokens & (64 * SIGNATURE - 1), minlength=64 * SIGNATURE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _hashed(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Identity, size, head and signature of every row's set; ``sure`` is what heads of similar sets have in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t.as_py() or b"", shingle) for t in batch["text"]]
            ids = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            n = [len(s) for s in sets]
            # the smallest similar set decides what is surely common
            sure = [common_in_heads(-(-len(s) * percent // 100), percent) for s in sets]
            heads = pa.array([s[: head_size(len(s), percent)] for s in sets], pa.list_(pa.int64()))
            signatures = np.array([_signature(s) for s in sets]).reshape(-1, SIGNATURE).T
            values = [batch["doc_id"], batch["version"], pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(n, pa.int64()), pa.array(sure, pa.int64()), heads]
            yield pa.record_batch([*values, *map(pa.array, np.ascontiguousarray(signatures))], ["doc_id", "version", "set_id", "n", "sure", "head", *SIGNATURES])

    given = docs.select("doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, set_id long, n long, sure long, head array<long>, "
    return given.mapInArrow(run, kind + ", ".join(f"{s} long" for s in SIGNATURES))


def _close(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How far signatures differ, and whether sizes and signatures allow similar sets; both sides are (sizes, signatures).

    Each shingle that only one set has flips one bit at most.
    """
    total = one[0] + two[0]
    needed = -(-total * percent // (100 + percent))
    differing = np.bitwise_count((one[1] ^ two[1]).astype(np.uint64)).sum(-1, dtype=np.int64)
    sizes = np.minimum(one[0], two[0]) * 100 >= np.maximum(one[0], two[0]) * percent
    return differing, sizes & (differing <= total - 2 * needed)


def nearest_links(n: np.ndarray, signatures: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A forest of the closest pairs that spans all sets which pairs of close ones connect (by Prim's method)."""
    left = np.arange(len(n))
    distance, parent = np.full(len(n), 1 << 30), np.full(len(n), -1)
    links = []
    while len(left):
        at = distance[left].argmin()
        node, left = left[at], np.delete(left, at)
        if parent[node] >= 0:
            links.append((node, parent[node]))
        differing, close = _close((n[node], signatures[node]), (n[left], signatures[left]), percent)
        nearer = left[close & (differing < distance[left])]
        distance[nearer], parent[nearer] = differing[close & (differing < distance[left])], node
    return links


def open_links(n: np.ndarray, signatures: np.ndarray, roots: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """All close pairs of sets of different components."""
    values, sizes = np.unique(roots, return_counts=True)
    main = values[sizes.argmax()]
    links = []
    for node in np.flatnonzero(roots != main):
        others = np.flatnonzero((roots != roots[node]) & ((roots == main) | (np.arange(len(n)) < node)))
        links += [(node, other) for other in others[_close((n[node], signatures[node]), (n[others], signatures[others]), percent)[1]]]
    return links


def _candidates(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs ``set_id``, ``other`` of close sets that share a key: the nearest ones, or all of different roots if ``keys`` has a ``root``.

    Keys with more than ``PART`` sets are cut into parts, and each two of them meet in a task.
    """
    shared = keys.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    parts = F.ceil(F.col("holders") / PART).cast("int")
    mine, other = F.pmod(F.hash("set_id"), parts), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    cut = keys.join(shared, "key").select(*keys.columns, mine.alias("mine"), other)
    cut = cut.withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")}).drop("mine", "other")
    by = ["key", "low", "high"]
    columns = [*by, "set_id", "n", *SIGNATURES, *(["root"] if "root" in keys.columns else [])]

    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        """The pairs of whole groups, given as rows of ``columns``."""
        n, signatures = rows[:, 4], rows[:, 5 : 5 + SIGNATURE]
        starts = np.concatenate([[0], np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(1)) + 1, [len(rows)]])
        sizes = np.diff(starts)
        two = starts[:-1][sizes == 2]
        close = _close((n[two], signatures[two]), (n[two + 1], signatures[two + 1]), percent)[1]
        if "root" in columns:
            close &= rows[two, -1] != rows[two + 1, -1]
        found = [np.column_stack([two, two + 1])[close]]
        for at, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            group = slice(at, at + size)
            if "root" not in columns:
                links = nearest_links(n[group], signatures[group], percent)
            else:
                links = open_links(n[group], signatures[group], rows[group, -1], percent)
            if links:
                found.append(np.array(links) + at)
        ids = rows[:, 3][np.concatenate(found)]
        ids = np.unique(np.sort(ids, axis=1), axis=0)
        return pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in ids.T], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            rows = np.column_stack([batch[c].to_numpy() for c in columns])
            if not len(rows):
                continue
            start = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(1))
            cut = start[-1] + 1 if len(start) else 0
            if held and (cut or (held[-1][-1, :3] != rows[0, :3]).any()):
                yield pairs(np.concatenate([*held, rows[:cut]]))
                held = []
            elif cut:
                yield pairs(rows[:cut])
            held.append(rows[cut:])
        if held:
            yield pairs(np.concatenate(held))

    return cut.select(columns).repartition(*by).sortWithinPartitions(*by).mapInArrow(run, "a long, b long").distinct()


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """One row for each set and ``key``; similar sets share at least one."""
    heads = sets.select("set_id", F.explode("head").alias("token"))
    held = heads.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    # a shingle of one set only is rarest of all, takes a place in the prefix and finds nothing
    common = heads.join(held, "token").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("common"))
    prefix = lambda size: F.slice("common", 1, F.greatest(F.lit(0), F.size("common") - F.col("sure").cast("int") + size))
    ranked = sets.drop("head").join(common, "set_id").select("*", prefix(1).alias("single"), prefix(2).alias("double"))
    ranked = stored(ranked.drop("common", "sure").where(F.size("double") > 0), "rare_shingles")

    band = F.floor(F.log(F.col("n").cast("double")) * 10).alias("band")
    subsets = F.size("double") * (F.size("double") - 1) / 2
    scanned = F.aggregate("single", F.lit(0).cast("long"), lambda total, t: total + t["holders"])
    costs = ranked.groupBy(band).agg(F.max("n").alias("n"), F.sum(subsets * KEY_COST).alias("subsets"), F.sum(scanned + F.size("single") * KEY_COST).alias("lists"))
    boundary = best_boundary([(r["n"], r["subsets"], r["lists"]) for r in costs.collect()])

    pairs = F.flatten(F.transform("double", lambda a, i: F.transform(F.slice("double", i + 2, F.size("double")), lambda b: F.xxhash64(a["token"], b["token"]))))
    none = F.array().cast("array<long>")
    small = F.when(F.col("n") <= boundary, pairs).otherwise(none)
    large = F.when(F.col("n") * 100 > boundary * percent, F.transform("single", lambda t: t["token"])).otherwise(none)
    return ranked.select("*", F.explode(F.array_distinct(F.concat(small, large))).alias("key")).drop("single", "double")


def best_boundary(costs: list[tuple[int, float, float]]) -> int:
    """The size up to which subsets are used, from (largest size, cost of subsets, cost of lists) of each band of sizes."""
    costs = sorted(costs)
    choices = [(sum(c[1] for c in costs[:i]) + sum(c[2] for c in costs[i:]), costs[i - 1][0] if i else 0) for i in range(len(costs) + 1)]
    return min(choices)[1]


def similar_documents(docs: DataFrame, shingle: int = 3, similarity_percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked if common shingles are at least ``similarity_percent``
    (over 50) of all that either has; ``component_id`` is the smallest ``doc_id``
    that links lead to. Null and empty texts, and those without a word, have no
    shingle and are linked with nothing. Repeated rows return as often as they
    occur. A component whose ids are all null has a null ``component_id``.
    """
    if not 50 < similarity_percent <= 100:
        raise ValueError("the similarity has to be over 50 percent")
    percent = similarity_percent
    rows = stored(_hashed(docs, shingle, percent), "shingle_sets")
    # a smaller set can't be similar to another one
    able = rows.where((F.col("n") > 0) & (F.col("n") * 100 >= (F.col("n") + 1) * percent))
    sets = able.groupBy("set_id").agg(F.first(F.struct(*[c for c in rows.columns if c != "set_id"])).alias("s")).select("set_id", "s.*")
    links = _links(stored(sets, "distinct_sets"), docs, shingle, percent)
    roots = connected_components(links)
    named = rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    rooted = named.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "first", F.coalesce("root", "set_id").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = rooted.join(first, "root").select("set_id", "component_id")
    joined = rows.select("doc_id", "n", "set_id").join(component, "set_id", "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _links(sets: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of similar sets that connect all sets which similar pairs connect."""
    keys = stored(_keys(sets.drop("doc_id", "version"), percent), "shared_keys")
    near = _candidates(keys, percent).checkpoint()
    linked = _similar(near, _whole_sets(near, sets, docs, shingle), percent).checkpoint()
    roots = connected_components(linked)
    placed = keys.join(roots, F.col("set_id") == F.col("node"), "left").select(*keys.columns, F.coalesce("root", "set_id").alias("root"))
    rest = _candidates(placed, percent).join(near, ["a", "b"], "left_anti").checkpoint()
    return linked.unionAll(_similar(rest, _whole_sets(rest, sets, docs, shingle), percent))


def _whole_sets(pairs: DataFrame, sets: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """All shingles of the sets in ``pairs``, read again from one text of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [shingle_hashes(t.as_py(), shingle) for t in batch["text"]]
            yield pa.record_batch([batch["set_id"], pa.array(hashes, pa.list_(pa.int64()))], ["set_id", "tokens"])

    paired = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = stored(sets.select("set_id", "doc_id", "version").join(paired, "set_id", "left_semi"), "wanted_sets")
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("v"), F.col("text").cast("binary").alias("text"))
    texts = texts.where(may_hold(wanted.where("version is not null"), "version")(F.col("v")))
    found = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("v") == F.col("version")))
    return found.select("set_id", "text").mapInArrow(run, "set_id long, tokens array<long>").dropDuplicates(["set_id"])


def _similar(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of sets that are as similar as asked."""
    whole = stored(whole, "compared_sets")
    one, two = (whole.select(F.col("set_id").alias(f"id_{s}"), F.col("tokens").alias(f"tokens_{s}")) for s in "ab")
    both = pairs.join(one, F.col("a") == F.col("id_a")).join(two, F.col("b") == F.col("id_b"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(common * 100 >= (F.size("tokens_a") + F.size("tokens_b") - common) * percent).select("a", "b")
