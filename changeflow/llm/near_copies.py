"""Documents linked by the Jaccard similarity of their word shingles, exactly.

The join is a prefix join over groups.  Two sets that are similar enough share a shingle
among the first few of each in any common order, so only documents that share one of
these are compared.  The order puts shingles of many documents last: passages that many
documents share then lead to no comparisons.  Documents with equal sets count once, and
those with the same first shingles and size form one group, whose pairs with other groups
are filtered before members are compared.

A family of thousands of near copies would have millions of links.  Links are therefore
sought in two passes: first between each group and one partner per shared shingle, then
only between documents that the first pass left in different components.  No link between
components is lost, and none within a component is needed.

In the second pass the members of a large family still share most of their shingles, so they
are told apart by their differences from the family's centre, the shingles that most of them
hold.  Two members without a common difference link only if each also links to the member
nearest to the centre.  All others that link share a difference, and few members do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from changeflow.llm import frames, words
from changeflow.operators.graph import connected_components

#: Shingles held at a time while common ones are counted.
COUNTED = 4_000_000
#: A shingle in this many documents is common; rarer ones make short lists.
COMMON = 16
#: Bits of a bitmap over 64-bit hashes, whose size is the same for any corpus.
BITMAP = 26
MOST_COMMON = 1 << (BITMAP - 3)
#: Parts of the hash range for which a set keeps a one-byte checksum.
PARTS = 256
#: Groups that share a shingle with so many others are compared by their differences.
LONG = 64
#: Members of a family that take its centre from one copy.
LANE = 16
#: Documents for each file of a step that keeps a few numbers of each at most.
FILE_DOCS = 10_000
PART_STARTS = np.arange(1, PARTS, dtype=np.uint64) << np.uint64(56)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; words are folded to lower case (A to Z)."""
    data, offsets = words.text_bytes(texts)
    starts, ends, before = words.spans(data, offsets, words.SPACES)
    hashes = words.Hashes(data, words.FOLDED_CODES).of(starts, ends)
    for a, b in zip(before, before[1:]):
        yield np.unique(words.grams(hashes[a:b], width))


def bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the column ``h``, gathered as bits, so that its size is bounded."""
    slot = F.shiftrightunsigned("h", 64 - BITMAP)
    rows = (hashes.select(F.shiftright(slot, 5).alias("place"), F.expr("1L << int(" + f"shiftrightunsigned(h, {64 - BITMAP}) & 31)").alias("bit"))
            .groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << (BITMAP - 5), np.uint32)
    out[rows.column("place").to_numpy()] = rows.column("bits").to_numpy().astype(np.uint32)
    return out


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.astype(np.uint64) >> np.uint64(64 - BITMAP)
    return (bits[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def common_shingles(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """Hashes ``h`` of shingles that many different documents hold, kept in ``parts`` files.

    Tasks report what they met more than once, which finds what is common in the whole
    corpus without counting the many shingles of single documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, set()

        def report() -> pa.RecordBatch:
            found = np.concatenate([*held, np.zeros(0, np.uint64)])
            held.clear()
            found.sort()
            starts = np.flatnonzero(np.append(len(found) > 0, found[1:] != found[:-1]))
            counts = np.diff(np.append(starts, len(found)))
            repeated = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(found[starts[repeated]].view(np.int64)), pa.array(counts[repeated])], ["h", "n"])

        for part in frames.slices(batches, "text"):
            for shingles in shingle_sets(part.column("text"), width):
                key = (len(shingles), int(shingles.sum()))
                if len(shingles) and key not in seen:
                    seen.add(key)
                    held.append(shingles)
                    size += len(shingles)
            if size > COUNTED:
                yield report()
                held, size, seen = [], 0, set()
        yield report()

    counts = (docs.select("text").mapInArrow(run, "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= COMMON))
    counts = frames.stored(counts.repartition(parts), "common-shingles")
    # Beyond what the bitmap holds well, only the most common: the limit doubles until they fit.
    by_size = {r["size"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("size")).count().collect()}
    least, left = 0, sum(by_size.values())
    while left > MOST_COMMON:
        left -= by_size.get(least, 0)
        least += 1
    return counts.where(F.floor(F.log2("n")) >= least).select("h")


def checksums(shingles: np.ndarray) -> bytes:
    """One byte per part of the hash range.  Two sets differ in at least as many shingles as
    they have different bytes."""
    sums = np.append(np.uint64(0), np.cumsum(words.mix(shingles)))
    edges = np.concatenate([[0], np.searchsorted(shingles, PART_STARTS), [len(shingles)]])
    return np.diff(sums[edges]).astype(np.uint8).tobytes()


def sketches(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: n shingles, a key of the whole set, checksums of its parts, its first
    shingles and a key of these."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in frames.slices(batches, "text"):
            sizes, keys, parts, firsts = [], [], [], []
            for shingles in shingle_sets(part.column("text"), width):
                n = len(shingles)
                late = in_bitmap(shared.value, shingles)
                most = n - (percent * n + 99) // 100 + 1
                first = np.concatenate([shingles[~late][:most], shingles[late]])[:most]
                firsts.append(first.view(np.int64))
                sizes.append(n)
                parts.append(checksums(shingles))
                keys.append([int(x.sum()) for x in (shingles, words.mix(shingles ^ words.THIRD),
                                                    words.mix(first), words.mix(first ^ words.THIRD))])
            ends = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()),
                 *(pa.array(x.copy().view(np.int64)) for x in np.array(keys, np.uint64).reshape(-1, 4).T),
                 pa.array(parts, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(firsts)))],
                ["doc_id", "n", "key1", "key2", "first1", "first2", "parts", "first"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, key1 bigint, key2 bigint, "
                                                    "first1 bigint, first2 bigint, parts binary, first array<bigint>")


def shared_lists(rows: DataFrame, leaders: DataFrame) -> DataFrame:
    """(gid, n, place, shingle) for the first shingles that several groups share.

    Most first shingles belong to one group only.  A bitmap of those that do not keeps the
    rest out of every later join."""
    context = rows.sparkSession.sparkContext
    leading = context.broadcast(bitmap(leaders.select(F.xxhash64("gid").alias("h"))))
    rows = rows.select("doc_id", "n", "first", F.xxhash64("doc_id").alias("h"))

    def lists(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(in_bitmap(leading.value, batch.column("h").to_numpy().view(np.uint64))))
                first = batch.column("first")
                shingles = first.flatten().to_numpy()
                sizes = np.diff(first.offsets.to_numpy())
                owner = np.repeat(np.arange(len(sizes)), sizes)
                place = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                if shared:
                    kept = in_bitmap(shared.value, shingles.view(np.uint64))
                    shingles, owner, place = shingles[kept], owner[kept], place[kept]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)), batch.column("n").take(pa.array(owner)),
                     pa.array(place), pa.array(shingles)], ["gid", "n", "place", "shingle"])
        return rows.mapInArrow(run, "gid bigint, n bigint, place bigint, shingle bigint")

    repeated = lists(None).groupBy("shingle").count().where("count > 1").select(F.col("shingle").alias("h"))
    return lists(context.broadcast(bitmap(repeated))).join(leaders.select("gid"), "gid", "left_semi")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The compressed texts of the given documents (``id``).  A bitmap of the ids spares other
    documents the work; the join then leaves exactly those asked for."""
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(ids.select(F.xxhash64("id").alias("h"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=9).compress
        for batch in batches:
            batch = batch.filter(pa.array(in_bitmap(bits.value, batch.column("h").to_numpy().view(np.uint64))))
            for part in frames.slices([batch], "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([compress((t or "").encode()) for t in part.column("text").to_pylist()], pa.binary())], ["id", "held"])

    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("h")).mapInArrow(run, "id bigint, held binary")


def plausible(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) whose checksums do not already show too many differences."""
    sketch = rows.select("doc_id", "n", "parts")
    both = (pairs.join(sketch.toDF("u", "n1", "parts1"), "u").join(sketch.toDF("v", "n2", "parts2"), "v"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PARTS) for c in ("parts1", "parts2"))
            total = batch.column("n1").to_numpy() + batch.column("n2").to_numpy()
            # A shared part of percent of both together leaves this much to differ.
            kept = (one != two).sum(1) * (100 + percent) <= (100 - percent) * total
            yield batch.select(["u", "v"]).filter(pa.array(kept))

    return both.mapInArrow(run, "u bigint, v bigint")


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole sets are similar enough.  ``pairs`` is read several times.

    Compressed texts travel, as they take half the space of their shingles, which are made
    again where two texts meet."""
    ids = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    texts = texts_of(docs, ids)
    both = (pairs.join(texts.select(F.col("id").alias("u"), F.col("held").alias("a")), "u")
            .join(texts.select(F.col("id").alias("v"), F.col("held").alias("b")), "v"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress, latest, known = zstandard.ZstdDecompressor().decompress, None, None

        def shingles(held: pa.Scalar) -> np.ndarray:
            return next(shingle_sets(pa.array([decompress(held.as_py()).decode()], pa.string()), width))

        for batch in batches:
            kept = []
            for a, v, b in zip(batch.column("a"), batch.column("v").to_pylist(), batch.column("b")):
                if v != latest:  # pairs with the same partner come one after another
                    latest, known = v, shingles(b)
                own = shingles(a)
                shared = len(np.intersect1d(own, known, assume_unique=True))
                kept.append(100 * shared >= percent * (len(own) + len(known) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(kept, pa.bool_()))

    return both.select("u", "v", "a", "b").mapInArrow(run, "u bigint, v bigint")


def _may_link(percent: int):
    """Whether groups a and b that share the shingle at places a.place and b.place can be
    similar: sizes are near enough, and enough shingles follow on both sides."""
    a, b = F.col("a.n"), F.col("b.n")
    needed = F.ceil(percent * (a + b) / F.lit(100 + percent) - F.lit(1e-9))
    return ((100 * F.least(a, b) >= percent * F.greatest(a, b))
            & (F.least(a - F.col("a.place"), b - F.col("b.place")) >= needed))


def families(units: DataFrame, whole: DataFrame) -> DataFrame:
    """(gid, family) for groups in long lists and for large groups that lie in several components.

    A family takes its name from the component that most groups of a list belong to.  Any
    division into families gives the same links; one that keeps like texts together is fast."""
    held = units.groupBy("shingle", "low").agg(F.count(F.lit(1)).alias("held"))
    main = held.groupBy("shingle").agg(F.sum("held").alias("length"), F.max(F.struct("held", (-F.col("low")).alias("name"))).alias("main"))
    chosen = (units.join(main.where(F.col("length") >= LONG), "shingle").groupBy("gid").agg(F.max("main").alias("main"))
              .select("gid", (-F.col("main.name")).alias("family")))
    alone = F.when((F.col("low") != F.col("high")) & (F.col("members") >= LONG), F.col("gid"))
    return whole.join(chosen, "gid", "left").select("gid", F.coalesce("family", alone).alias("family")).where("family IS NOT NULL")


def differences(docs: DataFrame, kin: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per member of ``kin`` (id, component, family): n shingles, d differences from the centre of
    its family, and the first of these, rare ones before common ones.

    A text that links to one of n shingles differs from it in (100 - percent) / percent * n at
    most.  If the two share any difference, they share one among so many and one more."""
    shared = docs.sparkSession.sparkContext.broadcast(common)
    sizes = kin.groupBy("family").agg(F.count(F.lit(1)).alias("size")).withColumn("lanes", F.expr(f"1 + size DIV {LANE}"))
    held = frames.stored(texts_of(docs, kin.select("id")).join(kin, "id").join(F.broadcast(sizes), "family")
                         .withColumn("lane", F.expr("pmod(xxhash64(id), lanes)")), "kin")

    def sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        for text in batch.column("held"):
            yield next(shingle_sets(pa.array([decompress(text.as_py()).decode()], pa.string()), width))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x[in_bitmap(shared.value, x)].view(np.int64) for x in sets(batch)]
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([batch.column("family").take(pa.array(owner)), batch.column("size").take(pa.array(owner)),
                                              pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["family", "size", "h"])

    centres = (held.select("family", "size", "held").mapInArrow(frequent, "family bigint, size bigint, h bigint")
               .groupBy("family", "size", "h").count().where("2 * count > size").groupBy("family").agg(F.collect_list("h").alias("centre")))
    lanes = centres.join(sizes, "family").select("family", "centre", F.explode(F.expr("sequence(0L, lanes - 1)")).alias("lane"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, counts, firsts = [], [], []
            for own, centre in zip(sets(batch), batch.column("centre")):
                centre = np.array(centre.as_py() or [], np.int64).view(np.uint64)
                apart = np.setxor1d(own, centre, assume_unique=True)
                late = in_bitmap(shared.value, apart)
                sizes.append(len(own))
                counts.append(len(apart))
                firsts.append(np.concatenate([apart[~late], apart[late]])[:(100 - percent) * len(own) // percent + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("family", "id", "component")), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(firsts, pa.list_(pa.int64()))], ["family", "id", "component", "n", "d", "first"])

    return (held.join(lanes, ["family", "lane"], "left").select("family", "id", "component", "held", "centre")
            .mapInArrow(run, "family bigint, id bigint, component bigint, n bigint, d bigint, first array<bigint>"))


def family_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of a family's members in different components that may link, as far as they
    are needed to connect all that do.

    Texts link if their ``excess`` together is at most ``step`` for each difference they share.
    So two that link without a shared one both link to the member of least excess, the hub."""
    step = 2 * (100 + percent)
    members = members.withColumn("excess", (100 + percent) * F.col("d") - (100 - percent) * F.col("n"))
    hubs = members.groupBy("family").agg(F.min(F.struct("excess", "id", "component")).alias("hub"))
    members = members.join(F.broadcast(hubs), "family")
    near = F.col("excess") + F.col("hub.excess") <= 0
    to_hub = members.where(near & (F.col("component") != F.col("hub.component"))).select(F.col("id").alias("a"), F.col("hub.id").alias("b"))

    def shared(one, other):  # differences that two texts must share to link
        return F.greatest(F.lit(1), F.ceil((one + other) / F.lit(step)))

    # One of the two does not link to the hub.  It is the one of greater excess.
    listed = members.select("*", F.posexplode("first").alias("place", "h")).withColumn("left", F.col("d") - F.col("place"))
    columns = ["family", "h", "id", "component", "n", "left", "excess"]
    far = listed.where(~near & (F.col("left") >= shared(F.col("excess"), F.col("hub.excess")))).select(*columns)
    all_ = listed.where(F.col("left") >= shared(F.col("excess"), F.greatest(F.col("excess"), 1 - F.col("hub.excess")))).select(*columns)
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    met = far.alias("a").join(all_.alias("b"), (a("family") == b("family")) & (a("h") == b("h")) & (a("component") != b("component"))
                              & (F.struct(b("excess"), b("id")) < F.struct(a("excess"), a("id")))
                              & (100 * F.least(a("n"), b("n")) >= percent * F.greatest(a("n"), b("n")))
                              & (F.least(a("left"), b("left")) >= shared(a("excess"), b("excess"))))
    return (met.select(a("id").alias("a"), b("id").alias("b")).unionByName(to_hub)
            .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))


def components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Documents link when the shared part of their shingle sets is at least ``percent`` of
    both together.  A NULL or empty text has no shingles and no links; a text of fewer
    words than a shingle is one shingle.  Document ids must be distinct and not NULL."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # Most steps are small next to the texts.  Written as it leaves a shuffle, each would be hundreds
    # of tiny files, and Hadoop's local file system starts several processes for each of them.  Lists
    # of shingles are larger: they stay as they are, as another shuffle would take more disk.
    parts = 1 + docs.count() // FILE_DOCS

    def kept(frame: DataFrame, name: str) -> DataFrame:
        return frames.stored(frame.repartition(parts), name)

    common = bitmap(common_shingles(docs, width, parts))
    rows = frames.stored(sketches(docs, width, percent, common), "sketches")
    key = ["n", "key1", "key2"]
    # One document stands for all with the same set.
    classes = rows.where("n > 0").groupBy(*key).agg(
        F.min("doc_id").alias("id"), F.min("first1").alias("first1"), F.min("first2").alias("first2"))
    classes = kept(classes, "classes")
    alike = ["n", "first1", "first2"]
    leaders = kept(classes.groupBy(*alike).agg(F.min("id").alias("gid")), "leaders")
    members = kept(classes.join(leaders, alike).select("id", "gid"), "members")
    lists = frames.stored(shared_lists(rows, leaders), "lists")

    # First pass: each member with its group, each group with the first of each shared list.
    # The first is taken among sets of about the same size, as others could not link to it.
    lists = lists.withColumn("band", F.floor(F.log("n") / F.log(F.lit(100 / percent))))
    best = lists.groupBy("shingle", "band").agg(F.min(F.struct("place", "gid", "n")).alias("best"), F.count(F.lit(1)).alias("held")).where("held > 1")
    best = best.select("shingle", "band", "best.*")
    stars = (lists.alias("a").join(best.alias("b"), ["shingle", "band"]).where(_may_link(percent) & (F.col("a.gid") != F.col("b.gid")))
             .select(F.greatest("a.gid", "b.gid").alias("u"), F.least("a.gid", "b.gid").alias("v")))
    inner = members.where("id != gid").select(F.col("id").alias("u"), F.col("gid").alias("v"))
    near = kept(plausible(stars.unionByName(inner).distinct(), rows, percent), "pairs")
    frames.release(docs.sparkSession)
    links = kept(verified(near, docs, width, percent), "links")
    frames.release(docs.sparkSession)
    found = kept(connected_components(links, classes.select(F.col("id").alias("node")), parts), "found")

    # Second pass: all other pairs of groups, but only members in different components.
    labelled = members.join(found.select(F.col("node").alias("id"), "component"), "id")
    labelled = kept(labelled, "labelled")
    whole = labelled.groupBy("gid").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"))
    units = lists.join(whole, "gid")
    # Most shared shingles now lie within one component.  Its groups, thousands in a large family,
    # are never paired with each other: sides that share a shingle are found first, then their groups.
    mixed = units.groupBy("shingle").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least != most").select("shingle")
    units = frames.stored(units.join(mixed, "shingle").select("shingle", "gid", "n", "place", "low", "high"), "units")
    related = kept(families(units, whole), "families")
    kin = kept(labelled.join(related, "gid").select("id", "component", "family"), "relatives")
    within = family_pairs(kept(differences(docs, kin, common, width, percent), "differences"), percent)
    # A side is a family, a group that lies in several components, or a component.
    split = F.col("low") != F.col("high")
    kind = F.when(F.col("family").isNotNull(), 2).when(split, 1).otherwise(0)
    units = units.join(related, "gid", "left").select("shingle", "gid", "n", "place", "low", "high", F.struct(
        kind.alias("kind"), F.coalesce("family", F.when(split, F.col("gid")), "low").alias("of")).alias("side"))
    units = frames.stored(units, "sides")
    frames.release(docs.sparkSession)
    sides = units.select("shingle", "side").distinct()
    meeting = sides.alias("x").join(sides.alias("y"), "shingle").where("x.side < y.side").select("shingle", F.col("x.side").alias("one"), F.col("y.side").alias("other"))
    pairs = (units.alias("a").join(meeting.alias("m"), (F.col("a.shingle") == F.col("m.shingle")) & (F.col("a.side") == F.col("m.one")))
             .join(units.alias("b"), (F.col("b.shingle") == F.col("m.shingle")) & (F.col("b.side") == F.col("m.other")))
             .where(_may_link(percent) & (F.least("a.low", "b.low") != F.greatest("a.high", "b.high")))
             .select(F.least("a.gid", "b.gid").alias("left"), F.greatest("a.gid", "b.gid").alias("right")).distinct())
    pairs = pairs.unionByName(whole.where("low != high").join(related, "gid", "left_anti").select(F.col("gid").alias("left"), F.col("gid").alias("right")))
    one = labelled.select(F.col("gid").alias("left"), F.col("id").alias("u"), F.col("component").alias("cu"))
    other = labelled.select(F.col("gid").alias("right"), F.col("id").alias("v"), F.col("component").alias("cv"))
    crossing = (pairs.join(one, "left").join(other, "right").where("cu != cv")
                .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    # A pair that was verified before and still lies in two components is no link.
    crossing = crossing.unionByName(within).distinct().join(near, ["u", "v"], "left_anti")
    crossing = kept(plausible(crossing, rows, percent), "crossing")
    frames.release(docs.sparkSession)

    # Families meet by one partner per document first; what they leave apart is tried in full.
    for thorough in (False, True):
        label = found.select(F.col("node").alias("v"), F.col("component").alias("cv"))
        apart = crossing.join(label.toDF("u", "cu"), "u").join(label, "v").where("cu != cv")
        if thorough:
            apart = apart.join(tried, ["u", "v"], "left_anti")
        else:
            apart = apart.groupBy("u").agg(F.min("v").alias("v"))
        tried = kept(apart.select("u", "v"), "pairs")
        more = kept(verified(tried, docs, width, percent), "links")
        frames.release(docs.sparkSession)
        edges = more.unionByName(found.where("node != component").select(F.col("node").alias("u"), F.col("component").alias("v")))
        found = kept(connected_components(edges, classes.select(F.col("id").alias("node")), parts), "found")

    labels = classes.select(*key, F.col("id").alias("node")).join(found, "node").select(*key, "component")
    return (rows.select("doc_id", *key).join(labels, key, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return components(frames.table(spark, folder, "documents"), width=3, percent=90)
