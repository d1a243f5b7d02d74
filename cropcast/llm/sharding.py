"""Even shards of documents from a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of hash values.  A document belongs
to the first node clockwise from its own hash.  A shard takes its own documents up
to its bound; those beyond it continue clockwise to shards with room.  The bounds
add up to the number of documents, so counts differ by one at most, and only the
overflow of too full shards leaves its place on the ring.

The ring has a fixed number of nodes, so placing the overflow is work on a table of
that size.  Documents are numbered in ring order in many small slices, and a
document's number decides its shard and its place there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.session import materialize

#: Hash values on the ring.  Nodes are looked up by the upper 12 bits.
RING, CELL_BITS = 1 << 62, 50
#: Documents numbered together.
SLICE = 50_000


def _before(value: str, window: Window) -> Column:
    """Sum of ``value`` over the rows before each row."""
    return F.sum(value).over(window) - F.col(value)


def ring_arcs(spark: SparkSession, shards: int, nodes: int) -> DataFrame:
    """The ring cut at its nodes: ``arc, home, low, high``, each arc ending at a node of shard ``home``.

    The arc after the last node is cut at the end of the ring and leads on to the first node.
    """
    node = spark.range(shards * nodes, numPartitions=1).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(RING)).alias("at"), (F.col("id") % shards).cast("int").alias("home"))
    ends = node.agg(F.array_sort(F.collect_list(F.struct("at", "home"))).alias("ends")).select(
        F.concat("ends", F.array(F.struct(F.lit(RING).alias("at"), F.col("ends")[0]["home"].alias("home")))).alias("ends"))
    return ends.select("ends", F.posexplode("ends").alias("arc", "end")).select(
        "arc", "end.home", F.when(F.col("arc") > 0, F.get("ends", F.col("arc") - 1)["at"]).otherwise(-1).alias("low"),
        F.col("end.at").alias("high"))


def overflow_moves(arcs: DataFrame, shards: int) -> DataFrame:
    """Where the documents of each arc go: ``arc, moves`` with ``moves`` an array of ``first, shard, slot``.

    ``arcs`` holds ``arc, home, n``.  The documents of an arc from number ``first`` on
    go to ``shard`` and lie there from ``slot`` on, until the next move begins.

    Overflow and room are both laid out along the ring, a shard's room in equal parts at
    its nodes.  Counted from the place behind which overflow always comes before room, the
    k-th document that overflows takes the k-th free place.
    """
    whole, home = Window.partitionBy(), Window.partitionBy("home")
    ring, home_ring = whole.orderBy("arc"), home.orderBy("arc")
    total, share = F.sum("n").over(whole), F.row_number().over(home_ring)
    loads = arcs.withColumn("bound", ((total - total % shards) / shards).cast("long") + (F.col("home") < total % shards).cast("long"))
    loads = loads.select(
        "arc", "home", "n", "bound", _before("n", home_ring).alias("first_slot"), F.sum("n").over(home).alias("own"),
        share.alias("share"), F.count("*").over(home).alias("shares"))
    spare = F.greatest(F.col("bound") - F.col("own"), F.lit(0))
    part = lambda k: F.floor(spare * k / F.col("shares"))
    loads = loads.select(
        "arc", "home", "n", "first_slot", F.least("n", F.greatest(F.col("bound") - F.col("first_slot"), F.lit(0))).alias("stay"),
        (part(F.col("share")) - part(F.col("share") - 1)).alias("room"), (F.col("own") + part(F.col("share") - 1)).alias("room_slot"))
    loads = loads.withColumn("over", F.col("n") - F.col("stay")).withColumn("balance", F.sum(F.col("over") - F.col("room")).over(ring))
    start = F.max_by("arc", F.struct(-F.col("balance"), "arc")).over(whole)
    turned = whole.orderBy(F.col("arc") <= F.col("start"), "arc")
    loads = loads.withColumn("start", start).withColumn("over_at", _before("over", turned)).withColumn("room_at", _before("room", turned))
    # Both series of ranges cover the same numbers; every beginning of a range begins a move.
    leaves = loads.where("over > 0").select(
        F.col("over_at").alias("at"), F.struct("arc", "stay", "over_at").alias("leaving"), F.lit(None).alias("taking"))
    takes = loads.where("room > 0").select(
        F.col("room_at").alias("at"), F.lit(None).alias("leaving"), F.struct("home", "room_slot", "room_at").alias("taking"))
    so_far = whole.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    moves = leaves.union(takes).select(
        "at", F.last("leaving", True).over(so_far).alias("leaving"), F.last("taking", True).over(so_far).alias("taking")).distinct().select(
        "leaving.arc", (F.col("leaving.stay") + F.col("at") - F.col("leaving.over_at")).alias("first"),
        F.col("taking.home").alias("shard"), (F.col("taking.room_slot") + F.col("at") - F.col("taking.room_at")).alias("slot"))
    stays = loads.where("stay > 0").select("arc", F.lit(0).cast("long").alias("first"), F.col("home").alias("shard"), F.col("first_slot").alias("slot"))
    return stays.union(moves).groupBy("arc").agg(F.array_sort(F.collect_list(F.struct("first", "shard", "slot"))).alias("moves"))


def assign_shards(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shards: int = 40, nodes: int = 100,
                  overhead: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards whose counts differ by one at most.

    Returns ``key, size, text_crc32, shard, slot``: the text's bytes in UTF-8 plus
    ``overhead`` (a null text has none), its checksum, and the document's place in its
    shard, numbered from 0 without gaps.  A document's hash covers its key, size and
    checksum, so null and repeated keys spread over the ring; rows equal in all three are
    counted before they move and get places of their own.  The same table always gives the
    same shards.  Other columns are ignored; an empty table gives no rows.
    """
    spark, data = docs.sparkSession, F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(data) + overhead).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    rows = rows.groupBy("key", "size", "text_crc32").agg(F.count("*").alias("copies")).withColumn(
        "at", F.pmod(F.xxhash64("key", "size", "text_crc32"), F.lit(RING)))
    rows = materialize(rows, "shard-rows")
    slices = max(1, rows.count() // SLICE)

    arcs = materialize(ring_arcs(spark, shards, nodes), "ring")
    cell = lambda at: F.shiftright(at, CELL_BITS)
    cells = arcs.withColumn("cell", F.explode(F.sequence(cell(F.greatest("low", F.lit(0))), cell("high"))))
    placed = rows.withColumn("cell", cell(F.col("at"))).join(F.broadcast(cells), "cell").where("at > low and at <= high").select(
        "key", "size", "text_crc32", "copies", "at", "arc", F.floor(F.col("at") / F.lit(-(-RING // slices))).alias("slice"))

    counts = materialize(placed.groupBy("arc", "slice").agg(F.sum("copies").alias("n")), "ring-counts")
    loads = arcs.join(counts.groupBy("arc").agg(F.sum("n").alias("n")), "arc", "left").select("arc", "home", F.coalesce("n", F.lit(0)).alias("n"))
    firsts = counts.select("arc", "slice", _before("n", Window.partitionBy("arc").orderBy("slice")).alias("slice_first"))
    in_slice = Window.partitionBy("arc", "slice").orderBy("at", "key", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    numbered = placed.withColumn("first", _before("copies", in_slice)).join(firsts, ["arc", "slice"]).join(
        F.broadcast(overflow_moves(loads, shards)), "arc").withColumn(
        "number", F.explode(F.sequence(F.col("slice_first") + F.col("first"), F.col("slice_first") + F.col("first") + F.col("copies") - 1)))
    move = F.element_at(F.filter("moves", lambda m: m["first"] <= F.col("number")), -1)
    return numbered.withColumn("move", move).select(
        F.col("key").alias(key), "size", "text_crc32", "move.shard", (F.col("move.slot") + F.col("number") - F.col("move.first")).alias("slot"))
